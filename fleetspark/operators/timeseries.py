"""Regular daily and monthly energy series, holdout splits and seasonal-naive scoring.

A plant's daily series is bounded by the length of its history (one row per
calendar day), whatever the number of readings behind it, so windows
partitioned by plant stay small. Gap filling pairs each kept day with the next
one (``lead``) and explodes the days between them, interpolating linearly.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetspark.operators.energy import DAILY_ENERGY_SQL


def daily_series(daily: DataFrame, keys: Sequence[str] = ("plant_id",), day_col: str = "day",
                 value_col: str = "energy_mwh", min_value: float = 1.0) -> DataFrame:
    """Drop low days and rebuild a gap-free series filled by linear interpolation.

    Days with ``value_col`` strictly above ``min_value`` are kept. Every day from
    the first to the last kept day appears once; a kept day keeps its value and
    any other day gets ``v0 + (v1 - v0) * (d - d0) / (d1 - d0)`` from the nearest
    kept days around it, with ``is_interpolated`` true. Low days at either end
    therefore shorten the series, and a key with no kept day has no rows.
    """
    keys = list(keys)
    kept = (daily.filter(F.col(value_col) > F.lit(min_value))
            .select(*keys, F.col(day_col).alias("period"), F.col(value_col).cast("double").alias("value")))
    # Each kept day carries the next kept day and emits itself plus the gap up to that
    # day, so the input is used once and no calendar join is needed. A partition is
    # one key's kept days, bounded by the calendar.
    w = Window.partitionBy(*keys).orderBy("period")
    steps = (kept.withColumn("_d1", F.lead("period").over(w))
             .withColumn("_v1", F.lead("value").over(w)))
    until = F.greatest(F.col("period"), F.coalesce(F.date_sub("_d1", 1), F.col("period")))
    days = steps.select(*keys, F.col("period").alias("_d0"), F.col("value").alias("_v0"), "_d1", "_v1",
                        F.explode(F.sequence("period", until, F.expr("INTERVAL 1 DAY"))).alias("period"))
    known = F.col("period") == F.col("_d0")
    interp = F.col("_v0") + (F.col("_v1") - F.col("_v0")) * F.datediff("period", "_d0") / F.datediff("_d1", "_d0")
    return days.select(*keys, "period",
                       F.when(known, F.col("_v0")).otherwise(interp).alias("value"),
                       (~known).alias("is_interpolated"))


def monthly_totals(series: DataFrame, keys: Sequence[str] = ("plant_id",)) -> DataFrame:
    """Per key and calendar month: total of the series, labelled by month end.

    Partial months are kept as they are, and ``n_days`` says how many days they hold.
    """
    return (series.groupBy(*keys, F.last_day("period").alias("period"))
            .agg(F.sum("value").alias("value"), F.count(F.lit(1)).alias("n_days")))


def peak_and_trough(series: DataFrame, keys: Sequence[str] = ("plant_id",)) -> DataFrame:
    """Per key: the period with the largest and the smallest value; the earliest wins a tie."""
    pv = F.struct("period", "value")
    agg = (series.groupBy(*keys)
           .agg(F.min_by(pv, F.struct(-F.col("value"), F.col("period"))).alias("_peak"),
                F.min_by(pv, F.struct(F.col("value"), F.col("period"))).alias("_trough")))
    return agg.select(*keys, F.col("_peak.period").alias("peak_period"), F.col("_peak.value").alias("peak_value"),
                      F.col("_trough.period").alias("trough_period"),
                      F.col("_trough.value").alias("trough_value"))


def holdout_split(series: DataFrame, keys: Sequence[str] = ("plant_id",), n_test: int = 30) -> DataFrame:
    """Mark the last ``n_test`` periods of each key as test and the rest as train."""
    w = Window.partitionBy(*keys).orderBy(F.col("period").desc())
    return (series.withColumn("_rn", F.row_number().over(w))
            .withColumn("split", F.when(F.col("_rn") <= n_test, "test").otherwise("train"))
            .drop("_rn"))


def recent_history(series: DataFrame, keys: Sequence[str] = ("plant_id",), n: int = 90) -> DataFrame:
    """The last ``n`` periods of each key (a top-n per key, planned as a group limit)."""
    w = Window.partitionBy(*keys).orderBy(F.col("period").desc())
    return series.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") <= n).drop("_rn")


def error_metrics(aligned: DataFrame, keys: Sequence[str] = ("plant_id",),
                  actual: str = "actual", forecast: str = "forecast") -> DataFrame:
    """Per key: n, MAE, RMSE and MAPE over the rows with a forecast.

    MAPE is ``100 * mean(|(actual - forecast) / actual|)`` over the rows whose
    actual is not zero, NULL when there are none.
    """
    a, f = F.col(actual), F.col(forecast)
    has = f.isNotNull() & a.isNotNull()
    err = F.when(has, a - f)
    ape = F.when(has & (a != 0), F.abs((a - f) / a))
    return (aligned.groupBy(*keys)
            .agg(F.count(err).alias("n"), F.avg(F.abs(err)).alias("mae"),
                 F.sqrt(F.avg(err * err)).alias("rmse"), (F.lit(100.0) * F.avg(ape)).alias("mape")))


def seasonal_naive_metrics(series: DataFrame, keys: Sequence[str] = ("plant_id",), n_test: int = 30,
                           lag_days: int = 7) -> DataFrame:
    """Score a seasonal-naive forecast (the value ``lag_days`` earlier) on the last ``n_test`` days."""
    keys = list(keys)
    test = holdout_split(series, keys, n_test).filter(F.col("split") == "test")
    lagged = series.select(*keys, F.date_add("period", lag_days).alias("period"), F.col("value").alias("forecast"))
    aligned = test.join(lagged, [*keys, "period"], "left").withColumnRenamed("value", "actual")
    return error_metrics(aligned, keys)


def period_slice(series: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """The part of a series between two dates, both included; nothing if ``start`` is after ``end``."""
    return series.filter(F.col("period").between(F.lit(start), F.lit(end)))


def outage_periods(series: DataFrame, daily: DataFrame, keys: Sequence[str] = ("plant_id",)) -> DataFrame:
    """Runs of days that the series fills in, with the energy measured and the energy assumed.

    Days of a run share the difference between their date and their rank among
    the filled days, so runs are groups and need no self-join.
    """
    keys = list(keys)
    measured = daily.select(*keys, F.col("day").alias("period"), "energy_mwh")
    filled = series.filter("is_interpolated").join(measured, [*keys, "period"], "left")
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy("period"))
    runs = (filled.withColumn("_run", F.date_sub("period", rank)).groupBy(*keys, "_run")
            .agg(F.min("period").alias("start_day"), F.max("period").alias("end_day"),
                 F.count(F.lit(1)).alias("n_days"), F.count(F.when(F.col("energy_mwh").isNull(), 1)).alias("n_missing"),
                 F.coalesce(F.sum("energy_mwh"), F.lit(0.0)).alias("measured_mwh"), F.sum("value").alias("filled_mwh")))
    return runs.select(*keys, "start_day", "end_day", "n_days", "n_missing", "measured_mwh", "filled_mwh",
                       (F.col("filled_mwh") - F.col("measured_mwh")).alias("shortfall_mwh"))


# Reference SQL (DuckDB) for the series built from the plant's daily energy.
_SERIES_SQL = DAILY_ENERGY_SQL.replace(
    "SELECT plant_id, CAST(measured_on AS DATE) AS day, sum(plant_power_kw * 5 / 60000) AS energy_mwh,\n"
    "       count(*) AS n_timestamps\nFROM p GROUP BY ALL\n",
    """, de AS (SELECT plant_id, CAST(measured_on AS DATE) AS day, sum(plant_power_kw * 5 / 60000) AS energy_mwh
       FROM p GROUP BY ALL),
kept AS (SELECT plant_id, day AS period, energy_mwh AS value FROM de WHERE energy_mwh > 1.0),
b AS (SELECT plant_id, min(period) AS lo, max(period) AS hi FROM kept GROUP BY ALL),
cal AS (SELECT plant_id, CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS period FROM b),
j AS (SELECT cal.plant_id, cal.period, kept.value FROM cal LEFT JOIN kept USING (plant_id, period)),
f AS (
  SELECT *,
    last_value(value IGNORE NULLS) OVER (PARTITION BY plant_id ORDER BY period ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) v0,
    last_value(CASE WHEN value IS NOT NULL THEN period END IGNORE NULLS) OVER (PARTITION BY plant_id ORDER BY period ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) d0,
    first_value(value IGNORE NULLS) OVER (PARTITION BY plant_id ORDER BY period ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) v1,
    first_value(CASE WHEN value IS NOT NULL THEN period END IGNORE NULLS) OVER (PARTITION BY plant_id ORDER BY period ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) d1
  FROM j
),
s AS (
  SELECT plant_id, period,
         coalesce(value, v0 + (v1 - v0) * (period - d0) / (d1 - d0)) AS value, value IS NULL AS is_interpolated
  FROM f
)
""")

DAILY_ENERGY_SERIES_SQL = _SERIES_SQL + "SELECT plant_id, period, value, is_interpolated FROM s"

MONTHLY_ENERGY_SQL = _SERIES_SQL + """
SELECT plant_id, last_day(period) AS period, sum(value) AS value, count(*) AS n_days FROM s GROUP BY ALL
"""

PEAK_AND_TROUGH_SQL = _SERIES_SQL + """
, m AS (SELECT plant_id, last_day(period) AS period, sum(value) AS value FROM s GROUP BY ALL)
SELECT plant_id,
       arg_min(period, (-value, period)) AS peak_period, max(value) AS peak_value,
       arg_min(period, (value, period)) AS trough_period, min(value) AS trough_value
FROM m GROUP BY ALL
"""

FORECAST_METRICS_SQL = _SERIES_SQL + """
, ranked AS (SELECT *, row_number() OVER (PARTITION BY plant_id ORDER BY period DESC) AS rn FROM s),
a AS (
  SELECT r.plant_id, r.value AS actual, l.value AS forecast
  FROM ranked r LEFT JOIN s l ON l.plant_id = r.plant_id AND l.period = r.period - INTERVAL 7 DAY
  WHERE r.rn <= 30
)
SELECT plant_id, count(forecast) AS n, avg(abs(actual - forecast)) AS mae,
       sqrt(avg((actual - forecast) * (actual - forecast))) AS rmse,
       100 * avg(CASE WHEN forecast IS NOT NULL AND actual <> 0 THEN abs((actual - forecast) / actual) END) AS mape
FROM a GROUP BY ALL
"""

PERIOD_SLICE_SQL = f"""
SELECT * FROM ({DAILY_ENERGY_SERIES_SQL}) WHERE period BETWEEN DATE '2023-08-15' AND DATE '2023-11-20'
"""

OUTAGE_PERIODS_SQL = f"""
SELECT plant_id, min(period) AS start_day, max(period) AS end_day, count(*) AS n_days,
       count(*) - count(energy_mwh) AS n_missing, coalesce(sum(energy_mwh), 0) AS measured_mwh,
       sum(value) AS filled_mwh, sum(value) - coalesce(sum(energy_mwh), 0) AS shortfall_mwh
FROM (
  SELECT s.plant_id, s.period, s.value, d.energy_mwh,
         date_diff('day', DATE '2000-01-01', s.period)
           - row_number() OVER (PARTITION BY s.plant_id ORDER BY s.period) AS run
  FROM ({DAILY_ENERGY_SERIES_SQL}) s
  LEFT JOIN ({DAILY_ENERGY_SQL}) d ON d.plant_id = s.plant_id AND d.day = s.period
  WHERE s.is_interpolated
) GROUP BY plant_id, run
"""
