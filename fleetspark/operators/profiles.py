"""Per-inverter profiles, donor imputation and per-plant standardisation.

A profile condenses an inverter's whole history into four means, so every
later model (PCA, clustering, density anomalies) works on one row per inverter
instead of on readings. The profile is one hash aggregation keyed by inverter.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetspark.functions.columns import dc_power_kw
from fleetspark.operators.cleaning import with_clean
from fleetspark.sources.tables import IMPUTE_DONOR, IMPUTE_TARGET, cohort

FEATURES = ("ac_power_kw", "dc_current_a", "dc_voltage_v", "efficiency_pct")
Z_FEATURES = ("z_ac_power", "z_dc_current", "z_dc_voltage", "z_efficiency")


def device_profiles(t: DataFrame, keys: Sequence[str] = ("plant_id", "inverter_id"),
                    min_dc_kw: float = 0.1) -> DataFrame:
    """Per inverter: means of AC power, DC current and DC voltage, and mean efficiency.

    Each mean skips its own NULLs and keeps zero readings. Efficiency is 100
    times the mean of AC/DC ratios over readings whose DC power is strictly
    above ``min_dc_kw`` kW - a mean of ratios, not a ratio of sums - and ratios
    above 1 are kept. An inverter without a voltage sensor gets NULL voltage
    and efficiency.
    """
    p = dc_power_kw()
    ratio = F.when((p > F.lit(min_dc_kw)) & F.col("ac_power").isNotNull(), F.col("ac_power") / p)
    return (t.groupBy(*keys)
            .agg(F.avg("ac_power").alias("ac_power_kw"),
                 F.avg("dc_current").alias("dc_current_a"),
                 F.avg("dc_voltage").alias("dc_voltage_v"),
                 (F.lit(100.0) * F.avg(ratio)).alias("efficiency_pct"),
                 F.count(F.lit(1)).alias("n_readings")))


def impute_from_donors(profiles: DataFrame, donors: DataFrame, targets: DataFrame,
                       keys: Sequence[str] = ("plant_id",), id_col: str = "inverter_id",
                       columns: Sequence[str] = ("dc_voltage_v", "efficiency_pct")) -> DataFrame:
    """Overwrite the targets' ``columns`` with the unweighted mean over the donors.

    ``donors`` and ``targets`` list ``(*keys, id_col)``. The mean is taken over
    the donors' non-null values; a target that is also a donor counts among
    them. Targets are overwritten even when their own value is present, and a
    target with no donor value gets NULL. ``imputed`` is true exactly for
    targets.
    """
    keys = list(keys)
    flagged = targets.select(*keys, id_col).distinct().withColumn("_target", F.lit(True))
    out = profiles.join(flagged, [*keys, id_col], "left")
    if keys:
        # The donor mean is a window over each key's inverters, so the profiles (an
        # aggregation over the whole telemetry) are computed once, not once per use.
        is_donor = donors.select(*keys, id_col).distinct().withColumn("_donor", F.lit(True))
        out = out.join(is_donor, [*keys, id_col], "left")
        per_key = Window.partitionBy(*keys)
        for c in columns:
            out = out.withColumn(f"_donor_{c}", F.avg(F.when(F.col("_donor"), F.col(c))).over(per_key))
    else:
        # Without keys the donor mean is a single row.
        donor_means = (profiles.join(donors.distinct(), [id_col], "left_semi")
                       .agg(*[F.avg(c).alias(f"_donor_{c}") for c in columns]))
        out = out.crossJoin(donor_means)
    out = out.withColumn("imputed", F.coalesce(F.col("_target"), F.lit(False)))
    for c in columns:
        out = out.withColumn(c, F.when(F.col("imputed"), F.col(f"_donor_{c}")).otherwise(F.col(c)))
    return out.select(*profiles.columns, "imputed")


def imputed_profiles(profiles: DataFrame, members: DataFrame) -> DataFrame:
    """Fill each plant's impute targets with the mean of its donor inverters' profiles."""
    return impute_from_donors(profiles, cohort(members, IMPUTE_DONOR), cohort(members, IMPUTE_TARGET))


def standardize(df: DataFrame, columns: Sequence[str], out_columns: Sequence[str],
                keys: Sequence[str] = ("plant_id",)) -> DataFrame:
    """Z-scores per key with the population deviation.

    Each column is standardised over its non-null values; a column with zero
    deviation gives 0 and a NULL stays NULL. With keys the moments are window
    aggregates over each key's rows, so ``df`` is evaluated once; without keys
    they are one global row.
    """
    keys = list(keys)
    if keys:
        per_key = Window.partitionBy(*keys)
        out = df
        for c in columns:
            out = (out.withColumn(f"_mean_{c}", F.avg(c).over(per_key))
                   .withColumn(f"_sd_{c}", F.stddev_pop(c).over(per_key)))
    else:
        aggs = []
        for c in columns:
            aggs += [F.avg(c).alias(f"_mean_{c}"), F.stddev_pop(c).alias(f"_sd_{c}")]
        out = df.crossJoin(df.agg(*aggs))
    for c, o in zip(columns, out_columns):
        x, m, s = F.col(c), F.col(f"_mean_{c}"), F.col(f"_sd_{c}")
        out = out.withColumn(o, F.when(x.isNull(), None).when(s == 0, F.lit(0.0)).otherwise((x - m) / s))
    return out.drop(*[f"_mean_{c}" for c in columns], *[f"_sd_{c}" for c in columns])


def standardize_profiles(imputed: DataFrame) -> DataFrame:
    """Z-score the four profile features of every inverter within its plant."""
    z = standardize(imputed, FEATURES, Z_FEATURES)
    return z.select("plant_id", "inverter_id", *Z_FEATURES)


def complete_points(z: DataFrame, columns: Sequence[str] = Z_FEATURES) -> DataFrame:
    """Standardised profiles with every feature present."""
    cond = F.lit(True)
    for c in columns:
        cond = cond & F.col(c).isNotNull()
    return z.filter(cond)


# Reference SQL (DuckDB) over the raw tables.
_PROFILES_SQL = """
prof AS (
  SELECT plant_id, inverter_id, avg(ac_power) AS ac_power_kw, avg(dc_current) AS dc_current_a,
         avg(dc_voltage) AS dc_voltage_v,
         100 * avg(CASE WHEN dc_voltage * dc_current / 1000 > 0.1 AND ac_power IS NOT NULL
                        THEN ac_power / (dc_voltage * dc_current / 1000) END) AS efficiency_pct,
         count(*) AS n_readings
  FROM t GROUP BY ALL
)"""

_IMPUTED_SQL = _PROFILES_SQL + """,
donor AS (SELECT DISTINCT plant_id, inverter_id FROM cohort_members WHERE cohort = 'impute_donor'),
target AS (SELECT DISTINCT plant_id, inverter_id FROM cohort_members WHERE cohort = 'impute_target'),
dm AS (SELECT p.plant_id, avg(dc_voltage_v) AS v, avg(efficiency_pct) AS e
       FROM prof p JOIN donor USING (plant_id, inverter_id) GROUP BY ALL),
imp AS (
  SELECT p.plant_id, p.inverter_id, ac_power_kw, dc_current_a,
         CASE WHEN tg.inverter_id IS NOT NULL THEN dm.v ELSE dc_voltage_v END AS dc_voltage_v,
         CASE WHEN tg.inverter_id IS NOT NULL THEN dm.e ELSE efficiency_pct END AS efficiency_pct,
         n_readings, tg.inverter_id IS NOT NULL AS imputed
  FROM prof p LEFT JOIN target tg USING (plant_id, inverter_id) LEFT JOIN dm USING (plant_id)
)"""

_STANDARDIZED_SQL = _IMPUTED_SQL + """,
mom AS (
  SELECT plant_id,
         avg(ac_power_kw) m1, stddev_pop(ac_power_kw) s1, avg(dc_current_a) m2, stddev_pop(dc_current_a) s2,
         avg(dc_voltage_v) m3, stddev_pop(dc_voltage_v) s3, avg(efficiency_pct) m4, stddev_pop(efficiency_pct) s4
  FROM imp GROUP BY ALL
),
z AS (
  SELECT plant_id, inverter_id,
    CASE WHEN ac_power_kw IS NULL THEN NULL WHEN s1 = 0 THEN 0.0 ELSE (ac_power_kw - m1) / s1 END AS z_ac_power,
    CASE WHEN dc_current_a IS NULL THEN NULL WHEN s2 = 0 THEN 0.0 ELSE (dc_current_a - m2) / s2 END AS z_dc_current,
    CASE WHEN dc_voltage_v IS NULL THEN NULL WHEN s3 = 0 THEN 0.0 ELSE (dc_voltage_v - m3) / s3 END AS z_dc_voltage,
    CASE WHEN efficiency_pct IS NULL THEN NULL WHEN s4 = 0 THEN 0.0 ELSE (efficiency_pct - m4) / s4 END AS z_efficiency
  FROM imp JOIN mom USING (plant_id)
)"""

DEVICE_PROFILES_SQL = with_clean(", " + _PROFILES_SQL + "\nSELECT * FROM prof")
IMPUTED_PROFILES_SQL = with_clean(", " + _IMPUTED_SQL + "\nSELECT * FROM imp")
STANDARDIZE_PROFILES_SQL = with_clean(", " + _STANDARDIZED_SQL + "\nSELECT * FROM z")
