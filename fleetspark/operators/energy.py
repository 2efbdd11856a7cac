"""Plant output, benchmark output, daily energy and the capacity gap.

Everything is expressed as shrinking aggregations over the telemetry table:
readings -> per (plant, timestamp) -> per (plant, day) -> per plant. The
cohort flags come from a small dimension table joined once to the readings
(adaptive execution turns it into a broadcast when its runtime size is small)
and the plant output and benchmark mean are computed in the same aggregation,
so the telemetry is shuffled once for both.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetspark.functions.columns import interval_energy_mwh
from fleetspark.operators.cleaning import with_clean
from fleetspark.sources.tables import BENCHMARK, PLANT_OUTPUT


def cohort_flags(members: DataFrame, cohorts: Sequence[str] = (PLANT_OUTPUT, BENCHMARK)) -> DataFrame:
    """One row per ``(plant_id, inverter_id)`` with a boolean ``in_<cohort>`` per cohort."""
    return (members.groupBy("plant_id", "inverter_id")
            .agg(*[F.max(F.col("cohort") == F.lit(c)).alias(f"in_{c}") for c in cohorts]))


def annotate_cohorts(t: DataFrame, members: DataFrame,
                     cohorts: Sequence[str] = (PLANT_OUTPUT, BENCHMARK)) -> DataFrame:
    """Telemetry with ``in_<cohort>`` flags (false for inverters in no cohort)."""
    flags = cohort_flags(members, cohorts)
    out = t.join(flags, ["plant_id", "inverter_id"], "left")
    for c in cohorts:
        out = out.withColumn(f"in_{c}", F.coalesce(F.col(f"in_{c}"), F.lit(False)))
    return out


def power_by_timestamp(annotated: DataFrame, keys: Sequence[str] = ("plant_id",),
                       output_flag: str = f"in_{PLANT_OUTPUT}",
                       benchmark_flag: str = f"in_{BENCHMARK}") -> DataFrame:
    """Per key and ``measured_on``: plant output and benchmark mean power.

    ``plant_power_kw`` sums the non-null AC power of the output inverters and is
    0 (never NULL) when none reported; ``mean_power_kw`` averages the benchmark
    inverters that reported and stays NULL when none did. Unused columns are
    pruned by the optimizer, so asking for one of the two costs nothing extra.
    """
    ac_out = F.when(F.col(output_flag), F.col("ac_power"))
    ac_bench = F.when(F.col(benchmark_flag), F.col("ac_power"))
    return (annotated.groupBy(*keys, "measured_on")
            .agg(F.coalesce(F.sum(ac_out), F.lit(0.0)).alias("plant_power_kw"),
                 F.count(ac_out).alias("n_reporting"),
                 F.avg(ac_bench).alias("mean_power_kw"),
                 F.count(ac_bench).alias("n_benchmark")))


def fleet_power(t: DataFrame, members: DataFrame) -> DataFrame:
    """Per plant and timestamp: total AC power of the plant-output inverters."""
    p = power_by_timestamp(annotate_cohorts(t, members, (PLANT_OUTPUT, BENCHMARK)))
    return p.select("plant_id", "measured_on", "plant_power_kw", "n_reporting")


def benchmark_power(t: DataFrame, members: DataFrame) -> DataFrame:
    """Per plant and timestamp: mean AC power of the benchmark inverters that reported."""
    p = power_by_timestamp(annotate_cohorts(t, members, (PLANT_OUTPUT, BENCHMARK)))
    return p.select("plant_id", "measured_on", "mean_power_kw",
                    F.col("n_benchmark").alias("n_reporting"))


def daily_energy_from_power(power: DataFrame, keys: Sequence[str] = ("plant_id",)) -> DataFrame:
    """Per key and calendar day: output energy, benchmark energy and timestamp count.

    Each timestamp counts as five minutes whatever the real spacing. A NULL
    benchmark mean counts as 0 energy.
    """
    return (power.groupBy(*keys, F.to_date("measured_on").alias("day"))
            .agg(F.sum(interval_energy_mwh("plant_power_kw")).alias("energy_mwh"),
                 F.count(F.lit(1)).alias("n_timestamps"),
                 F.sum(interval_energy_mwh(F.coalesce(F.col("mean_power_kw"), F.lit(0.0))))
                 .alias("benchmark_energy_mwh")))


def daily_energy(t: DataFrame, members: DataFrame) -> DataFrame:
    """Per plant and day: energy delivered by the plant-output inverters."""
    p = power_by_timestamp(annotate_cohorts(t, members, (PLANT_OUTPUT, BENCHMARK)))
    return daily_energy_from_power(p).select("plant_id", "day", "energy_mwh", "n_timestamps")


def inverter_daily_energy(t: DataFrame) -> DataFrame:
    """Per inverter and day: AC energy, reading count and missing AC readings."""
    return (t.groupBy("plant_id", "inverter_id", F.to_date("measured_on").alias("day"))
            .agg(F.coalesce(F.sum(interval_energy_mwh("ac_power")), F.lit(0.0)).alias("energy_mwh"),
                 F.count(F.lit(1)).alias("n_readings"),
                 F.count(F.when(F.col("ac_power").isNull(), 1)).alias("n_null_ac")))


def capacity_gap_from_daily(daily: DataFrame, fleet_size: DataFrame,
                            keys: Sequence[str] = ("plant_id",), month_days: int = 30) -> DataFrame:
    """Actual against potential mean daily energy, and the daily, percent and monthly loss.

    ``daily`` carries ``energy_mwh`` and ``benchmark_energy_mwh`` per key and
    day; ``fleet_size`` carries ``fleet_size`` per key. The potential output is
    the fleet size times the benchmark inverter's mean daily energy.
    """
    per_key = (daily.groupBy(*keys)
               .agg(F.avg("energy_mwh").alias("actual_mwh"), F.avg("benchmark_energy_mwh").alias("benchmark_mwh"),
                    F.count(F.lit(1)).alias("_days"))
               # Without keys an empty table would still give one row.
               .filter(F.col("_days") > 0))
    out = per_key.join(fleet_size, list(keys), "left") if keys else per_key.crossJoin(fleet_size)
    size = F.coalesce(F.col("fleet_size"), F.lit(0)).cast("long")
    potential = size * F.col("benchmark_mwh")
    loss = potential - F.col("actual_mwh")
    return out.select(
        *keys, size.alias("fleet_size"), F.col("actual_mwh"), potential.alias("potential_mwh"),
        loss.alias("loss_mwh"),
        F.when(potential != 0, F.lit(100.0) * loss / potential).alias("loss_pct"),
        (F.lit(float(month_days)) * loss).alias("monthly_loss_mwh"))


def inverter_losses(t: DataFrame, members: DataFrame, inverters: DataFrame) -> DataFrame:
    """Per inverter: its share of the plant's capacity gap, and how much of it is missing data.

    An inverter could have delivered the benchmark mean at every timestamp of
    its plant. The mean is a window per plant and timestamp, and each row carries
    an equal part of it, so the plant's total is a plain sum of rows and the
    telemetry is shuffled once for all of this. All energies are daily means.
    """
    moment = Window.partitionBy("plant_id", "measured_on")
    marked = annotate_cohorts(t, members)
    mean = F.coalesce(F.avg(F.when(F.col(f"in_{BENCHMARK}"), F.col("ac_power"))).over(moment), F.lit(0.0))
    rows = (marked.withColumn("_mean", mean).withColumn("_part", F.col("_mean") / F.count(F.lit(1)).over(moment))
            .withColumn("day", F.to_date("measured_on")))
    reported = F.col("ac_power").isNotNull()
    days = (rows.groupBy("plant_id", "inverter_id", "day").agg(
        F.sum("_part").alias("_part"), F.sum(F.when(reported, F.col("_mean"))).alias("_covered"),
        F.sum(F.when(F.col(f"in_{PLANT_OUTPUT}"), F.col("ac_power"))).alias("_delivered")))
    own = days.groupBy("plant_id", "inverter_id").agg(F.sum("_covered").alias("_covered"), F.sum("_delivered").alias("_delivered"))
    plant = days.groupBy("plant_id").agg(F.sum("_part").alias("_potential"), F.countDistinct("day").alias("_days"))
    zero = F.lit(0.0)
    daily = lambda kw: interval_energy_mwh(kw) / F.col("_days")
    out = (inverters.select("plant_id", "inverter_id").join(plant, "plant_id", "inner")
           .join(own, ["plant_id", "inverter_id"], "left"))
    return out.select(
        "plant_id", "inverter_id", daily(F.col("_potential")).alias("potential_mwh"),
        daily(F.coalesce("_delivered", zero)).alias("delivered_mwh"),
        daily(F.col("_potential") - F.coalesce("_delivered", zero)).alias("loss_mwh"),
        daily(F.greatest(F.col("_potential") - F.coalesce("_covered", zero), zero)).alias("unreported_mwh"))


def capacity_gap(t: DataFrame, members: DataFrame, inverters: DataFrame) -> DataFrame:
    """Per plant: actual against potential daily energy if every inverter matched the benchmark."""
    p = power_by_timestamp(annotate_cohorts(t, members, (PLANT_OUTPUT, BENCHMARK)))
    daily = daily_energy_from_power(p)
    size = inverters.groupBy("plant_id").agg(F.count(F.lit(1)).alias("fleet_size"))
    return capacity_gap_from_daily(daily, size)


# Reference SQL (DuckDB) over the raw tables, used by the tests.
_FLAGS_SQL = """
flags AS (
  SELECT plant_id, inverter_id,
         bool_or(cohort = 'plant_output') AS in_out, bool_or(cohort = 'benchmark') AS in_bench
  FROM cohort_members GROUP BY ALL
),
p AS (
  SELECT t.plant_id, t.measured_on,
         coalesce(sum(CASE WHEN f.in_out THEN t.ac_power END), 0) AS plant_power_kw,
         count(CASE WHEN f.in_out THEN t.ac_power END) AS n_out,
         avg(CASE WHEN f.in_bench THEN t.ac_power END) AS mean_power_kw,
         count(CASE WHEN f.in_bench THEN t.ac_power END) AS n_bench
  FROM t LEFT JOIN flags f USING (plant_id, inverter_id)
  GROUP BY ALL
)"""

FLEET_POWER_SQL = with_clean(f""", {_FLAGS_SQL}
SELECT plant_id, measured_on, CAST(plant_power_kw AS DOUBLE) AS plant_power_kw, n_out AS n_reporting FROM p
""")

BENCHMARK_POWER_SQL = with_clean(f""", {_FLAGS_SQL}
SELECT plant_id, measured_on, mean_power_kw, n_bench AS n_reporting FROM p
""")

DAILY_ENERGY_SQL = with_clean(f""", {_FLAGS_SQL}
SELECT plant_id, CAST(measured_on AS DATE) AS day, sum(plant_power_kw * 5 / 60000) AS energy_mwh,
       count(*) AS n_timestamps
FROM p GROUP BY ALL
""")

INVERTER_DAILY_ENERGY_SQL = with_clean("""
SELECT plant_id, inverter_id, CAST(measured_on AS DATE) AS day,
       coalesce(sum(ac_power * 5 / 60000), 0) AS energy_mwh, count(*) AS n_readings,
       count(*) FILTER (WHERE ac_power IS NULL) AS n_null_ac
FROM t GROUP BY ALL
""")

CAPACITY_GAP_SQL = with_clean(f""", {_FLAGS_SQL},
d AS (
  SELECT plant_id, CAST(measured_on AS DATE) AS day, sum(plant_power_kw * 5 / 60000) AS e,
         sum(coalesce(mean_power_kw, 0) * 5 / 60000) AS b
  FROM p GROUP BY ALL
),
g AS (SELECT plant_id, avg(e) AS actual_mwh, avg(b) AS bench FROM d GROUP BY ALL),
s AS (SELECT plant_id, count(*) AS fleet_size FROM inverters GROUP BY ALL)
SELECT g.plant_id, coalesce(s.fleet_size, 0) AS fleet_size, actual_mwh,
       coalesce(s.fleet_size, 0) * bench AS potential_mwh,
       coalesce(s.fleet_size, 0) * bench - actual_mwh AS loss_mwh,
       CASE WHEN coalesce(s.fleet_size, 0) * bench <> 0
            THEN 100 * (coalesce(s.fleet_size, 0) * bench - actual_mwh) / (coalesce(s.fleet_size, 0) * bench) END
         AS loss_pct,
       30 * (coalesce(s.fleet_size, 0) * bench - actual_mwh) AS monthly_loss_mwh
FROM g LEFT JOIN s USING (plant_id)
""")

INVERTER_LOSSES_SQL = with_clean("""
, m AS (SELECT DISTINCT plant_id, inverter_id, cohort FROM cohort_members),
b AS (SELECT t.plant_id, t.measured_on, avg(CASE WHEN m.inverter_id IS NOT NULL THEN ac_power END) AS kw
      FROM t LEFT JOIN m ON m.plant_id = t.plant_id AND m.inverter_id = t.inverter_id AND m.cohort = 'benchmark' GROUP BY ALL),
d AS (SELECT plant_id, count(DISTINCT CAST(measured_on AS DATE)) * 12000 AS per FROM t GROUP BY ALL),
p AS (SELECT plant_id, coalesce(sum(kw), 0) AS kw FROM b GROUP BY ALL),
o AS (SELECT t.plant_id, t.inverter_id, sum(t.ac_power) AS kw FROM t JOIN m ON m.plant_id = t.plant_id
      AND m.inverter_id = t.inverter_id AND m.cohort = 'plant_output' GROUP BY ALL),
c AS (SELECT t.plant_id, t.inverter_id, sum(b.kw) AS kw FROM t JOIN b ON b.plant_id = t.plant_id
      AND b.measured_on = t.measured_on WHERE t.ac_power IS NOT NULL GROUP BY ALL)
SELECT i.plant_id, i.inverter_id, p.kw / per AS potential_mwh, coalesce(o.kw, 0) / per AS delivered_mwh,
       (p.kw - coalesce(o.kw, 0)) / per AS loss_mwh, (p.kw - coalesce(c.kw, 0)) / per AS unreported_mwh
FROM inverters i JOIN p ON p.plant_id = i.plant_id JOIN d ON d.plant_id = i.plant_id
LEFT JOIN o ON o.plant_id = i.plant_id AND o.inverter_id = i.inverter_id
LEFT JOIN c ON c.plant_id = i.plant_id AND c.inverter_id = i.inverter_id
""")
