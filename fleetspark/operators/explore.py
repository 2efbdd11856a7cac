"""Exploratory statistics per inverter: box plots, histograms, curves, correlations.

All of them are grouped aggregations of the telemetry. The wide-to-long step
for box statistics uses ``stack`` (a narrow projection), and correlation
moments for the three channel pairs come from one aggregation per inverter
rather than three passes.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetspark.functions.columns import CHANNELS, dc_power_kw
from fleetspark.operators.cleaning import with_clean
from fleetspark.session import ensure_checkpoint_dir, spread_groups

BOX_COLUMNS = ["plant_id", "inverter_id", "channel", "n", "q1", "median", "q3",
               "lower_whisker", "upper_whisker", "n_outliers"]
#: Inverters in a block, readings in a chunk of it and timestamps in a matrix when devices are correlated.
BLOCK_DEVICES, CHUNK_READINGS, SLICE_TIMES = 256, 1 << 20, 1 << 13
CHANNEL_PAIRS = (("dc_current", "dc_voltage"), ("dc_current", "ac_power"), ("dc_voltage", "ac_power"))


def channel_values(t: DataFrame) -> DataFrame:
    """Long form ``(plant_id, inverter_id, channel, value)`` of the non-null channel values."""
    expr = "stack(3, " + ", ".join(f"'{c}', {c}" for c in CHANNELS) + ") AS (channel, value)"
    return t.selectExpr("plant_id", "inverter_id", expr).filter(F.col("value").isNotNull())


def _whiskers(values: DataFrame, quartiles: DataFrame) -> DataFrame:
    """Whiskers and outlier counts from reported quartiles (1.5 IQR fences)."""
    iqr = F.col("q3") - F.col("q1")
    lo_fence = F.col("q1") - F.lit(1.5) * iqr
    hi_fence = F.col("q3") + F.lit(1.5) * iqr
    v = F.col("value")
    fenced = (values.join(quartiles, ["plant_id", "inverter_id", "channel"])
              .groupBy("plant_id", "inverter_id", "channel")
              .agg(F.min(F.when(v >= lo_fence, v)).alias("lower_whisker"),
                   F.max(F.when(v <= hi_fence, v)).alias("upper_whisker"),
                   F.count(F.when((v < lo_fence) | (v > hi_fence), 1)).alias("n_outliers")))
    return quartiles.join(fenced, ["plant_id", "inverter_id", "channel"]).select(*BOX_COLUMNS)


def box_stats(t: DataFrame) -> DataFrame:
    """Per inverter and channel: exact quartiles (linear interpolation), whiskers and outliers.

    Exact quartiles need a group's values together anyway, so they are a window
    over the group and the fences are applied in one aggregation on the same
    partitioning: the values are shuffled once and never joined back.
    """
    keys = ["plant_id", "inverter_id", "channel"]
    group = Window.partitionBy(*keys)
    quartiles = F.percentile("value", F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75))).over(group)
    v = channel_values(t).withColumn("_q", quartiles)
    q1, med, q3 = F.col("_q")[0], F.col("_q")[1], F.col("_q")[2]
    lo_fence = q1 - F.lit(1.5) * (q3 - q1)
    hi_fence = q3 + F.lit(1.5) * (q3 - q1)
    x = F.col("value")
    return (v.groupBy(*keys)
            .agg(F.count(F.lit(1)).alias("n"), F.max(q1).alias("q1"), F.max(med).alias("median"),
                 F.max(q3).alias("q3"),
                 F.min(F.when(x >= lo_fence, x)).alias("lower_whisker"),
                 F.max(F.when(x <= hi_fence, x)).alias("upper_whisker"),
                 F.count(F.when((x < lo_fence) | (x > hi_fence), 1)).alias("n_outliers"))
            .select(*BOX_COLUMNS))


def approx_box_stats(t: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Box statistics from approximate quartiles, in bounded memory per group.

    ``percentile_approx`` keeps a compact quantile summary per group (relative
    rank error about ``1 / accuracy``), so a very large inverter history never
    has to be held as a whole. Whiskers and outliers follow exactly from the
    reported quartiles.
    """
    values = channel_values(t)
    q = (values.groupBy("plant_id", "inverter_id", "channel")
         .agg(F.count(F.lit(1)).alias("n"),
              F.percentile_approx("value", [0.25, 0.5, 0.75], accuracy).alias("_q")))
    q = q.select("plant_id", "inverter_id", "channel", "n", F.col("_q")[0].alias("q1"),
                 F.col("_q")[1].alias("median"), F.col("_q")[2].alias("q3"))
    return _whiskers(values, q)


def histogram(t: DataFrame, column: str = "ac_power", bins: int = 10) -> DataFrame:
    """Per inverter: counts in ``bins`` equal-width bins between its minimum and maximum.

    The top bin is closed; when minimum equals maximum every value is in bin 1.
    Every bin appears, empty ones with count 0. The range comes from a window
    over the inverter's values and the counts from one aggregation on the same
    partitioning, so the telemetry is read once and no join is needed.
    """
    v = F.col(column)
    per_inverter = Window.partitionBy("plant_id", "inverter_id")
    vals = (t.select("plant_id", "inverter_id", v.alias("v")).filter(F.col("v").isNotNull())
            .withColumn("lo", F.min("v").over(per_inverter))
            .withColumn("hi", F.max("v").over(per_inverter)))
    b = F.when(F.col("hi") == F.col("lo"), F.lit(1)).otherwise(
        F.least(F.lit(bins), (F.lit(1) + F.floor((F.col("v") - F.col("lo")) * F.lit(bins)
                                                 / (F.col("hi") - F.col("lo")))).cast("int")))
    counts = (vals.withColumn("bin", b)
              .groupBy("plant_id", "inverter_id")
              .agg(F.min("lo").alias("lo"), F.max("hi").alias("hi"),
                   F.array(*[F.count(F.when(F.col("bin") == k, 1)) for k in range(1, bins + 1)]).alias("_counts")))
    w = (F.col("hi") - F.col("lo")) / F.lit(bins)
    return (counts.select("plant_id", "inverter_id", "lo", "hi", F.posexplode("_counts").alias("_i", "count"))
            .select("plant_id", "inverter_id", (F.col("_i") + 1).cast("int").alias("bin"),
                    (F.col("lo") + F.col("_i") * w).alias("bin_lo"),
                    (F.col("lo") + (F.col("_i") + 1) * w).alias("bin_hi"),
                    F.col("count").cast("long").alias("count")))


def conversion_curve(t: DataFrame, bin_kw: float = 1.0, min_dc_kw: float = 0.1) -> DataFrame:
    """Per inverter and DC-power bin: reading count, mean AC power and mean efficiency."""
    complete = t.filter(F.col("dc_current").isNotNull() & F.col("dc_voltage").isNotNull()
                        & F.col("ac_power").isNotNull())
    p = dc_power_kw()
    ratio = F.when(p > F.lit(min_dc_kw), F.col("ac_power") / p)
    return (complete.groupBy("plant_id", "inverter_id",
                             F.floor(p / F.lit(bin_kw)).cast("long").alias("bin"))
            .agg(F.count(F.lit(1)).alias("n"), F.avg("ac_power").alias("mean_ac_power_kw"),
                 (F.lit(100.0) * F.avg(ratio)).alias("efficiency_pct")))


def mppt_curve(t: DataFrame, bin_v: float = 10.0) -> DataFrame:
    """Per inverter and voltage bin: count, mean and maximum DC current (the tracking curve)."""
    pairs = t.filter(F.col("dc_current").isNotNull() & F.col("dc_voltage").isNotNull())
    vb = (F.floor(F.col("dc_voltage") / F.lit(bin_v)) * F.lit(bin_v)).cast("double")
    return (pairs.groupBy("plant_id", "inverter_id", vb.alias("volt_bin"))
            .agg(F.count(F.lit(1)).alias("n"), F.avg("dc_current").alias("mean_dc_current"),
                 F.max("dc_current").alias("max_dc_current")))


def _varies(x: str, y: str):
    """Whether both values change over the rows that have both.

    Summed variances of a constant can end slightly above zero; its minimum and maximum are equal.
    """
    both = F.col(x).isNotNull() & F.col(y).isNotNull()
    spread = [F.min(F.when(both, F.col(c))) < F.max(F.when(both, F.col(c))) for c in (x, y)]
    return F.coalesce(spread[0] & spread[1], F.lit(False))


def _pearson(n, sxy, sxx, syy, varies):
    """Pearson r from co-moments, NULL for fewer than 2 rows or a constant, clamped to [-1, 1]."""
    r = sxy / F.sqrt(sxx * syy)
    return F.when((n >= 2) & varies & (sxx > 0) & (syy > 0), F.greatest(F.lit(-1.0), F.least(F.lit(1.0), r)))


def channel_correlation(t: DataFrame) -> DataFrame:
    """Per inverter: Pearson r for each channel pair over pairwise-complete readings.

    One aggregation computes the co-moments of all three pairs; the small result
    is then unpivoted to three rows per inverter.
    """
    aggs = []
    for i, (x, y) in enumerate(CHANNEL_PAIRS):
        aggs += [F.expr(f"regr_count({y}, {x})").alias(f"n{i}"), F.expr(f"regr_sxy({y}, {x})").alias(f"sxy{i}"),
                 F.expr(f"regr_sxx({y}, {x})").alias(f"sxx{i}"), F.expr(f"regr_syy({y}, {x})").alias(f"syy{i}"),
                 _varies(x, y).alias(f"varies{i}")]
    m = t.groupBy("plant_id", "inverter_id").agg(*aggs)
    rows = F.array(*[F.struct(F.lit(x).alias("x"), F.lit(y).alias("y"),
                              F.coalesce(F.col(f"n{i}"), F.lit(0)).cast("long").alias("n"),
                              _pearson(F.col(f"n{i}"), F.col(f"sxy{i}"), F.col(f"sxx{i}"),
                                       F.col(f"syy{i}"), F.col(f"varies{i}")).alias("r"))
                     for i, (x, y) in enumerate(CHANNEL_PAIRS)])
    return m.select("plant_id", "inverter_id", F.inline(rows))


def _low_high(x: np.ndarray, in_x: np.ndarray, in_y: np.ndarray, n: np.ndarray, total: np.ndarray, squares: np.ndarray
              ) -> tuple[np.ndarray, np.ndarray]:
    """Smallest and largest reading in ``x`` that each pair shares; no limits where the sums show that they differ.

    Rounded sums cannot tell a constant from a value that hardly moves, so only there the readings are looked at.
    """
    low, high = np.where(n > 0, -np.inf, np.inf), np.where(n > 0, np.inf, -np.inf)
    low[n == 1] = high[n == 1] = total[n == 1]
    with np.errstate(invalid="ignore"):
        same = (n > 1) & (squares - total * total / n <= 1e-9 * squares)
    for i, j in zip(*np.nonzero(same)):
        shared = x[i][(in_x[i] > 0) & (in_y[j] > 0)]
        low[i, j], high[i, j] = shared.min(), shared.max()
    return low, high


def _shared_moments(t: pa.Table) -> pa.Table:
    """Moments of all pairs between two blocks of inverters over the timestamps of one chunk, as matrix products.

    ``t`` has the readings of both blocks. With readings as rows of a matrix,
    zeros where there are none and a mask of those that there are, each sum over
    shared timestamps is one product.
    """
    first = t.slice(0, 1).to_pylist()[0]
    time = np.unique(t.column("measured_on").to_numpy(), return_inverse=True)[1]
    order = np.argsort(time, kind="stable")
    place, side, value = (t.column(c).to_numpy()[order] for c in ("place", "side", "value"))
    time = time[order]
    blocks = [np.unique(place[side == first[c]]) for c in "ab"]

    def matrices(number: int, rows: slice, start: int) -> tuple[np.ndarray, np.ndarray]:
        own = side[rows] == first["ab"[number]]
        x, there = np.zeros((2, len(blocks[number]), SLICE_TIMES))
        at = np.searchsorted(blocks[number], place[rows][own]), time[rows][own] - start
        x[at], there[at] = value[rows][own], 1.0
        return x, there

    totals: dict[str, np.ndarray] = {}
    for start in range(0, int(time[-1]) + 1, SLICE_TIMES):
        rows = slice(*np.searchsorted(time, [start, start + SLICE_TIMES]))
        x, in_x = matrices(0, rows, start)
        y, in_y = (x, in_x) if first["a"] == first["b"] else matrices(1, rows, start)
        part = {"n": in_x @ in_y.T, "sx": x @ in_y.T, "sy": in_x @ y.T, "sxx": (x * x) @ in_y.T, "syy": in_x @ (y * y).T,
                "sxy": x @ y.T}
        low_x, high_x = _low_high(x, in_x, in_y, part["n"], part["sx"], part["sxx"])
        low_y, high_y = _low_high(y, in_y, in_x, part["n"].T, part["sy"].T, part["syy"].T)
        part |= {"low_x": low_x, "low_y": low_y.T, "high_x": high_x, "high_y": high_y.T}
        add = {"l": np.minimum, "h": np.maximum}
        totals = {c: add.get(c[0], np.add)(totals[c], m) if totals else m for c, m in part.items()}
    i, j = np.nonzero((blocks[0][:, None] < blocks[1][None, :]) & (totals["n"] > 0))
    return pa.table({"plant_id": pa.array(np.full(len(i), first["plant_id"])), "place_a": pa.array(blocks[0][i]),
                     "place_b": pa.array(blocks[1][j])} | {c: pa.array(m[i, j]) for c, m in totals.items()})


def device_correlation(t: DataFrame) -> DataFrame:
    """Per plant: Pearson r of AC power between every pair of its inverters over shared timestamps.

    A plant's inverters are cut into blocks and its timestamps into chunks. Each
    pair of blocks gets its readings of one chunk as two matrices, and their
    products hold the sums of all pairs, so no row is made for a pair and a
    timestamp. Values are taken relative to the inverter's mean, which keeps the
    sums small. Pairs of inverters that never share a timestamp still appear, with
    n = 0 and r NULL.
    """
    ensure_checkpoint_dir(t.sparkSession)
    # Means come first and the products second, so the readings are stored once in between.
    t = t.select("plant_id", "inverter_id", "measured_on", "ac_power").checkpoint()
    devices = t.groupBy("plant_id", "inverter_id").agg(F.avg("ac_power").alias("_mean"), F.count("ac_power").alias("_n")).checkpoint()
    per_plant = Window.partitionBy("plant_id")
    devices = (devices.withColumn("place", F.row_number().over(per_plant.orderBy("inverter_id")).cast("long") - 1)
               .withColumn("_blocks", F.ceil(F.count(F.lit(1)).over(per_plant) / BLOCK_DEVICES).cast("int"))
               .withColumn("_chunks", (1 + F.floor(F.sum("_n").over(per_plant) / F.col("_blocks") / CHUNK_READINGS)).cast("int")))
    own = F.floor(F.col("place") / BLOCK_DEVICES).cast("int")
    others = F.sequence(F.lit(0), F.col("_blocks") - 1)
    pair = F.explode(F.transform(others, lambda o: F.struct(F.least(o, own).alias("a"), F.greatest(o, own).alias("b"))))
    readings = (t.filter(F.col("ac_power").isNotNull()).drop("plant_id")
                .join(devices, "inverter_id", "inner")
                .select("plant_id", pair.alias("_pair"), F.pmod(F.xxhash64("measured_on"), F.col("_chunks")).cast("int").alias("chunk"),
                        own.alias("side"), "place", "measured_on", (F.col("ac_power") - F.col("_mean")).alias("value"))
                .select("plant_id", "_pair.a", "_pair.b", "chunk", "side", "place", "measured_on", "value"))
    merge = {c: F.sum for c in ("n", "sx", "sy", "sxx", "syy", "sxy")} | {
        "low_x": F.min, "low_y": F.min, "high_x": F.max, "high_y": F.max}
    schema = "plant_id long, place_a long, place_b long, " + ", ".join(f"{c} double" for c in merge)
    block_pair = ["plant_id", "a", "b", "chunk"]
    found = (spread_groups(readings, *block_pair).groupBy(*block_pair).applyInArrow(_shared_moments, schema)
             .groupBy("plant_id", "place_a", "place_b")
             .agg(*[f(c).alias(c) for c, f in merge.items()]))
    n = F.col("n")
    moment = lambda xy, x, y: F.col(xy) - F.col(x) * F.col(y) / n
    varies = (F.col("low_x") < F.col("high_x")) & (F.col("low_y") < F.col("high_y"))
    r = _pearson(n, moment("sxy", "sx", "sy"), moment("sxx", "sx", "sx"), moment("syy", "sy", "sy"), varies)
    name = lambda side: devices.select("plant_id", F.col("place").alias(f"place_{side}"), F.col("inverter_id").alias(f"inverter_{side}"))
    pairs = (name("a").join(name("b"), "plant_id", "inner").filter(F.col("place_a") < F.col("place_b")))
    return (pairs.join(found.select("plant_id", "place_a", "place_b", "n", r.alias("r")), ["plant_id", "place_a", "place_b"], "left")
            .select("plant_id", "inverter_a", "inverter_b", F.coalesce(n, F.lit(0)).cast("long").alias("n"), "r"))


# Reference SQL (DuckDB) over the raw tables.
_LONG_SQL = """
v AS (
  SELECT plant_id, inverter_id, 'dc_current' AS channel, dc_current AS value FROM t WHERE dc_current IS NOT NULL
  UNION ALL SELECT plant_id, inverter_id, 'dc_voltage', dc_voltage FROM t WHERE dc_voltage IS NOT NULL
  UNION ALL SELECT plant_id, inverter_id, 'ac_power', ac_power FROM t WHERE ac_power IS NOT NULL
),
q AS (
  SELECT plant_id, inverter_id, channel, count(*) AS n, quantile_cont(value, 0.25) AS q1,
         quantile_cont(value, 0.5) AS median, quantile_cont(value, 0.75) AS q3
  FROM v GROUP BY ALL
)"""

BOX_STATS_SQL = with_clean(", " + _LONG_SQL + """
SELECT q.plant_id, q.inverter_id, q.channel, n, q1, median, q3,
       min(value) FILTER (WHERE value >= q1 - 1.5 * (q3 - q1)) AS lower_whisker,
       max(value) FILTER (WHERE value <= q3 + 1.5 * (q3 - q1)) AS upper_whisker,
       count(*) FILTER (WHERE value < q1 - 1.5 * (q3 - q1) OR value > q3 + 1.5 * (q3 - q1)) AS n_outliers
FROM q JOIN v USING (plant_id, inverter_id, channel)
GROUP BY ALL
""")

HISTOGRAM_SQL = with_clean("""
, r AS (SELECT plant_id, inverter_id, min(ac_power) lo, max(ac_power) hi FROM t WHERE ac_power IS NOT NULL GROUP BY ALL),
c AS (
  SELECT t.plant_id, t.inverter_id,
         CASE WHEN hi = lo THEN 1 ELSE least(10, 1 + CAST(floor((ac_power - lo) * 10 / (hi - lo)) AS INTEGER)) END AS bin,
         count(*) AS cnt
  FROM t JOIN r USING (plant_id, inverter_id) WHERE ac_power IS NOT NULL GROUP BY ALL
)
SELECT r.plant_id, r.inverter_id, CAST(b.bin AS INTEGER) AS bin, lo + (b.bin - 1) * ((hi - lo) / 10) AS bin_lo,
       lo + b.bin * ((hi - lo) / 10) AS bin_hi, CAST(coalesce(cnt, 0) AS BIGINT) AS count
FROM r CROSS JOIN range(1, 11) b(bin) LEFT JOIN c ON c.plant_id = r.plant_id AND c.inverter_id = r.inverter_id AND c.bin = b.bin
""")

CONVERSION_CURVE_SQL = with_clean("""
SELECT plant_id, inverter_id, CAST(floor(dc_voltage * dc_current / 1000) AS BIGINT) AS bin, count(*) AS n,
       avg(ac_power) AS mean_ac_power_kw,
       100 * avg(CASE WHEN dc_voltage * dc_current / 1000 > 0.1 THEN ac_power / (dc_voltage * dc_current / 1000) END)
         AS efficiency_pct
FROM t WHERE dc_current IS NOT NULL AND dc_voltage IS NOT NULL AND ac_power IS NOT NULL
GROUP BY ALL
""")

MPPT_CURVE_SQL = with_clean("""
SELECT plant_id, inverter_id, CAST(floor(dc_voltage / 10) * 10 AS DOUBLE) AS volt_bin, count(*) AS n,
       avg(dc_current) AS mean_dc_current, max(dc_current) AS max_dc_current
FROM t WHERE dc_current IS NOT NULL AND dc_voltage IS NOT NULL
GROUP BY ALL
""")


def _pearson_sql(x: str, y: str) -> str:
    return (f"CASE WHEN regr_count({y}, {x}) >= 2 AND regr_sxx({y}, {x}) > 0 AND regr_syy({y}, {x}) > 0 "
            f"THEN greatest(-1, least(1, regr_sxy({y}, {x}) / sqrt(regr_sxx({y}, {x}) * regr_syy({y}, {x})))) END")


CHANNEL_CORRELATION_SQL = with_clean("\n" + "\nUNION ALL\n".join(
    f"SELECT plant_id, inverter_id, '{x}' AS x, '{y}' AS y, regr_count({y}, {x}) AS n, "
    f"{_pearson_sql(x, y)} AS r FROM t GROUP BY ALL" for x, y in CHANNEL_PAIRS))

DEVICE_CORRELATION_SQL = with_clean("""
, d AS (SELECT DISTINCT plant_id, inverter_id FROM t),
pairs AS (SELECT p.plant_id, p.inverter_id AS inverter_a, q.inverter_id AS inverter_b
          FROM d p JOIN d q ON p.plant_id = q.plant_id AND p.inverter_id < q.inverter_id),
s AS (
  SELECT a.plant_id, a.inverter_id AS inverter_a, b.inverter_id AS inverter_b,
         regr_count(b.ac_power, a.ac_power) AS n, regr_sxy(b.ac_power, a.ac_power) AS sxy,
         regr_sxx(b.ac_power, a.ac_power) AS sxx, regr_syy(b.ac_power, a.ac_power) AS syy
  FROM t a JOIN t b ON a.plant_id = b.plant_id AND a.measured_on = b.measured_on AND a.inverter_id < b.inverter_id
  WHERE a.ac_power IS NOT NULL AND b.ac_power IS NOT NULL
  GROUP BY ALL
)
SELECT plant_id, inverter_a, inverter_b, coalesce(n, 0) AS n,
       CASE WHEN n >= 2 AND sxx > 0 AND syy > 0 THEN greatest(-1, least(1, sxy / sqrt(sxx * syy))) END AS r
FROM pairs LEFT JOIN s USING (plant_id, inverter_a, inverter_b)
""")
