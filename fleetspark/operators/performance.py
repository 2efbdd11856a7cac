"""Inverter performance over time: AC clipping at the rating and long-term degradation.

Both are shrinking aggregations over the clean telemetry. Clipping needs the
previous reading of the same inverter on the same day, a window whose
partitions hold at most one inverter-day (a few hundred rows), and its
``(inverter_id, day)`` hash partitioning already satisfies the per-day
aggregation that follows, so the telemetry is shuffled once. Degradation
compares each reading with the benchmark mean of its plant and timestamp, a
window over ``(plant_id, measured_on)`` whose partitions hold one plant's
inverters at one instant.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetspark.functions.columns import INTERVAL_MINUTES, dc_power_kw
from fleetspark.operators import explore, profiles, regression
from fleetspark.operators.cleaning import with_clean
from fleetspark.operators.energy import annotate_cohorts
from fleetspark.sources.tables import BENCHMARK

# AC power at or above this share of the inverter's AC rating counts as clipped.
CLIP_SHARE = 0.98


def clipping_hours(t: DataFrame, inverters: DataFrame, clip_share: float = CLIP_SHARE,
                   minutes: int = INTERVAL_MINUTES) -> DataFrame:
    """Per inverter and day: readings held at the AC rating, and those where DC power still rose.

    A reading is clipped when its AC power is at least ``clip_share`` times the
    inverter's ``rated_ac_kw``. It is clipped with rising DC when, in addition,
    its DC power exceeds that of the inverter's previous reading of the same day:
    the array offers more power than the inverter passes on. Inverters without a
    rating or without a voltage sensor get no clipped or no rising-DC readings.
    Every inverter-day with readings has a row, clipped or not.
    """
    rating = inverters.select("inverter_id", "rated_ac_kw")
    day = F.to_date("measured_on")
    w = Window.partitionBy("inverter_id", "day").orderBy("measured_on")
    dc = dc_power_kw()
    # The rating is joined before the window: should the join shuffle by inverter, that
    # partitioning already serves the window and the aggregation.
    steps = (t.select("plant_id", "inverter_id", "measured_on", "ac_power", dc.alias("dc_kw"))
             .join(rating, "inverter_id", "left")
             .withColumn("day", day)
             .withColumn("prev_dc_kw", F.lag("dc_kw").over(w)))
    clipped = F.col("ac_power") >= F.lit(clip_share) * F.col("rated_ac_kw")
    rising = clipped & (F.col("dc_kw") > F.col("prev_dc_kw"))
    n_clipped = F.count(F.when(clipped, 1))
    return (steps.groupBy("plant_id", "inverter_id", "day")
            .agg(F.max("rated_ac_kw").alias("rated_ac_kw"),
                 F.count("ac_power").alias("n_readings"),
                 n_clipped.alias("n_clipped"),
                 F.count(F.when(rising, 1)).alias("n_clipped_dc_rising"),
                 (n_clipped * F.lit(minutes) / F.lit(60.0)).alias("clipped_hours"),
                 F.max("ac_power").alias("peak_ac_kw")))


def inverter_report(t: DataFrame) -> DataFrame:
    """Per inverter, side by side: its history, means, conversion line and spread of AC power.

    All parts group the telemetry by inverter and are joined by inverter. On a table
    that is stored by inverter none of them needs a shuffle.
    """
    span = t.groupBy("plant_id", "inverter_id").agg(
        F.min("measured_on").alias("first_reading"), F.max("measured_on").alias("last_reading"),
        F.countDistinct(F.to_date("measured_on")).alias("days_with_readings"))
    means = profiles.device_profiles(t).drop("plant_id")
    line = regression.linear_fit(regression.features(t)).drop("plant_id", "n").withColumnRenamed("r2", "line_r2")
    spread = (explore.box_stats(t).filter(F.col("channel") == "ac_power")
              .select("inverter_id", F.col("median").alias("median_ac_kw"), F.col("upper_whisker").alias("high_ac_kw"),
                      "n_outliers"))
    return span.join(means, "inverter_id", "inner").join(line, "inverter_id", "left").join(spread, "inverter_id", "left").select(
        "plant_id", "inverter_id", "first_reading", "last_reading", "days_with_readings", "n_readings", "ac_power_kw",
        "dc_current_a", "dc_voltage_v", "efficiency_pct", "intercept", "coef_current", "coef_voltage", "line_r2",
        "median_ac_kw", "high_ac_kw", "n_outliers")


def month_index_years(month: str = "month"):
    """A month start as a fractional year (2023-01 -> 2023.0, 2023-07 -> 2023.5)."""
    return F.year(month) + (F.month(month) - F.lit(1)) / F.lit(12.0)


def inverter_degradation(t: DataFrame, members: DataFrame, min_dc_kw: float = 0.1) -> DataFrame:
    """Per inverter: monthly efficiency and benchmark-relative output, and their yearly trends.

    For each inverter and calendar month, ``efficiency_pct`` is 100 times the
    mean AC/DC ratio over readings with DC power above ``min_dc_kw`` kW, and
    ``relative_energy`` is the inverter's AC energy over the benchmark mean
    energy at the same timestamps (only timestamps where both reported). The
    trends are least-squares slopes of these monthly values against time in
    years, so a negative efficiency trend is a loss in percentage points per
    year. A trend needs at least two months with a value.
    """
    # The benchmark mean of each plant and timestamp is a window over that timestamp's
    # readings (one plant's inverters), so the telemetry is read and cleaned once.
    at_time = Window.partitionBy("plant_id", "measured_on")
    flagged = annotate_cohorts(t, members, (BENCHMARK,))
    bench_ac = F.when(F.col(f"in_{BENCHMARK}"), F.col("ac_power"))
    p = dc_power_kw()
    ratio = F.when((p > F.lit(min_dc_kw)) & F.col("ac_power").isNotNull(), F.col("ac_power") / p)
    both = F.col("ac_power").isNotNull() & F.col("mean_power_kw").isNotNull()
    monthly = (flagged.withColumn("mean_power_kw", F.avg(bench_ac).over(at_time))
               .groupBy("plant_id", "inverter_id",
                        F.trunc(F.to_date("measured_on"), "month").alias("month"))
               .agg((F.lit(100.0) * F.avg(ratio)).alias("efficiency_pct"),
                    F.sum(F.when(both, F.col("ac_power"))).alias("own_kw"),
                    F.sum(F.when(both, F.col("mean_power_kw"))).alias("bench_kw"))
               .withColumn("relative_energy",
                           F.when(F.col("bench_kw") > 0, F.col("own_kw") / F.col("bench_kw")))
               .withColumn("x", month_index_years()))
    return (monthly.groupBy("plant_id", "inverter_id")
            .agg(F.count(F.lit(1)).alias("n_months"),
                 F.min("month").alias("first_month"),
                 F.max("month").alias("last_month"),
                 F.avg("efficiency_pct").alias("efficiency_pct"),
                 F.regr_slope("efficiency_pct", "x").alias("efficiency_trend_per_year"),
                 F.avg("relative_energy").alias("relative_energy"),
                 F.regr_slope("relative_energy", "x").alias("relative_energy_trend_per_year")))


# Reference SQL (DuckDB) over the raw tables, used by the tests.
CLIPPING_HOURS_SQL = with_clean(f""",
s AS (
  SELECT t.plant_id, t.inverter_id, t.measured_on, t.ac_power, CAST(t.measured_on AS DATE) AS day,
         t.dc_voltage * t.dc_current / 1000 AS dc_kw,
         lag(t.dc_voltage * t.dc_current / 1000) OVER (
           PARTITION BY t.inverter_id, CAST(t.measured_on AS DATE) ORDER BY t.measured_on) AS prev_dc_kw,
         i.rated_ac_kw
  FROM t LEFT JOIN inverters i USING (inverter_id)
)
SELECT plant_id, inverter_id, day, max(rated_ac_kw) AS rated_ac_kw, count(ac_power) AS n_readings,
       count(*) FILTER (WHERE ac_power >= {CLIP_SHARE} * rated_ac_kw) AS n_clipped,
       count(*) FILTER (WHERE ac_power >= {CLIP_SHARE} * rated_ac_kw AND dc_kw > prev_dc_kw)
         AS n_clipped_dc_rising,
       count(*) FILTER (WHERE ac_power >= {CLIP_SHARE} * rated_ac_kw) * {INTERVAL_MINUTES} / 60.0
         AS clipped_hours,
       max(ac_power) AS peak_ac_kw
FROM s GROUP BY ALL
""")

INVERTER_DEGRADATION_SQL = with_clean(""",
flags AS (
  SELECT plant_id, inverter_id, bool_or(cohort = 'benchmark') AS in_bench
  FROM cohort_members GROUP BY ALL
),
b AS (
  SELECT t.plant_id, t.measured_on, avg(CASE WHEN f.in_bench THEN t.ac_power END) AS mean_power_kw
  FROM t LEFT JOIN flags f USING (plant_id, inverter_id) GROUP BY ALL
),
m AS (
  SELECT t.plant_id, t.inverter_id, date_trunc('month', t.measured_on)::DATE AS month,
         100 * avg(CASE WHEN t.dc_voltage * t.dc_current / 1000 > 0.1 AND t.ac_power IS NOT NULL
                        THEN t.ac_power / (t.dc_voltage * t.dc_current / 1000) END) AS efficiency_pct,
         sum(CASE WHEN t.ac_power IS NOT NULL AND b.mean_power_kw IS NOT NULL THEN t.ac_power END) AS own_kw,
         sum(CASE WHEN t.ac_power IS NOT NULL AND b.mean_power_kw IS NOT NULL THEN b.mean_power_kw END)
           AS bench_kw
  FROM t LEFT JOIN b USING (plant_id, measured_on) GROUP BY ALL
),
x AS (
  SELECT *, CASE WHEN bench_kw > 0 THEN own_kw / bench_kw END AS relative_energy,
         year(month) + (month(month) - 1) / 12.0 AS x
  FROM m
)
SELECT plant_id, inverter_id, count(*) AS n_months, min(month) AS first_month, max(month) AS last_month,
       avg(efficiency_pct) AS efficiency_pct, regr_slope(efficiency_pct, x) AS efficiency_trend_per_year,
       avg(relative_energy) AS relative_energy,
       regr_slope(relative_energy, x) AS relative_energy_trend_per_year
FROM x GROUP BY ALL
""")
