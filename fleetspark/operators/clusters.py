"""Cluster summaries of the healthy inverters: centroids, ellipses, names, silhouettes.

The labels are either K-Means clusters or the stand-in labelling that marks
each plant's benchmark inverters as cluster 1 and the others as cluster 0.

Silhouettes need the mean distance from every point to every cluster, which
no shortcut gives for Euclidean distance. The pairs are therefore evaluated
in blocks: each key's points are hashed into blocks of at most
``block_size``, every pair of blocks of a key meets in one cogroup task, and
that task reduces its block pair to per-point, per-label distance sums with
numpy. Only those sums are shuffled, never the pairs, and the work of a
large key spreads over as many tasks as it has block pairs.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetspark.session import ensure_checkpoint_dir
from fleetspark.sources.tables import BENCHMARK, IMPUTE_DONOR, cohort

BLOCK_SIZE = 2048


def benchmark_labels(points: DataFrame, members: DataFrame, out: str = "cluster") -> DataFrame:
    """``points`` with ``out`` = 1 for the plant's benchmark inverters, else 0."""
    bench = cohort(members, BENCHMARK).withColumn("_bench", F.lit(1))
    return (points.join(bench, ["plant_id", "inverter_id"], "left")
            .withColumn(out, F.coalesce(F.col("_bench"), F.lit(0)).cast("int")).drop("_bench"))


def healthy_with_labels(imputed: DataFrame, members: DataFrame) -> DataFrame:
    """Imputed profiles of each plant's impute donors, with the stand-in labels."""
    donors = imputed.join(cohort(members, IMPUTE_DONOR), ["plant_id", "inverter_id"], "left_semi")
    return benchmark_labels(donors, members)


def centroids(labelled: DataFrame, keys: Sequence[str] = ("plant_id",), label: str = "cluster") -> DataFrame:
    """Per key and cluster: member count, mean AC power and mean efficiency (original units)."""
    return (labelled.groupBy(*keys, label)
            .agg(F.count(F.lit(1)).alias("n_inverters"), F.avg("ac_power_kw").alias("ac_power_kw"),
                 F.avg("efficiency_pct").alias("efficiency_pct"))
            .withColumnRenamed(label, "cluster"))


def confidence_ellipse(labelled: DataFrame, x: str = "ac_power_kw", y: str = "efficiency_pct",
                       keys: Sequence[str] = ("plant_id",), label: str = "cluster", n_std: float = 1.5
                       ) -> DataFrame:
    """Per key and cluster: the ``n_std``-deviation confidence ellipse of ``y`` against ``x``.

    The ellipse is a circle of radii ``sqrt(1 + r)`` and ``sqrt(1 - r)``
    rotated by 45 degrees, scaled by ``n_std`` sample deviations and moved to
    the centre. Clusters with fewer than 2 complete points or with zero
    variance in either axis give no row.
    """
    pts = labelled.filter(F.col(x).isNotNull() & F.col(y).isNotNull())
    g = (pts.groupBy(*keys, label)
         .agg(F.count(F.lit(1)).alias("_n"), F.avg(x).alias("centre_x"), F.avg(y).alias("centre_y"),
              F.stddev_samp(x).alias("_sx"), F.stddev_samp(y).alias("_sy"), F.covar_samp(x, y).alias("_cov"),
              ((F.min(x) < F.max(x)) & (F.min(y) < F.max(y))).alias("_varies")))
    g = g.filter((F.col("_n") >= 2) & F.col("_varies"))
    r = F.greatest(F.lit(-1.0), F.least(F.lit(1.0), F.col("_cov") / (F.col("_sx") * F.col("_sy"))))
    return (g.withColumn("r", r)
            .select(*keys, F.col(label).alias("cluster"), "centre_x", "centre_y", "r",
                    F.sqrt(F.lit(1.0) + F.col("r")).alias("radius_x"),
                    F.sqrt(F.lit(1.0) - F.col("r")).alias("radius_y"),
                    (F.lit(n_std) * F.col("_sx")).alias("scale_x"),
                    (F.lit(n_std) * F.col("_sy")).alias("scale_y")))


def efficiency_names(cents: DataFrame, keys: Sequence[str] = ("plant_id",)) -> DataFrame:
    """Name clusters 'high', 'moderate' or 'low efficiency' by rank of mean efficiency.

    Highest first, ties to the smaller cluster id, NULL efficiency last; the
    first is high, the last low, the rest moderate, and a lone cluster high.
    """
    w = Window.partitionBy(*keys).orderBy(F.col("efficiency_pct").desc_nulls_last(), F.col("cluster"))
    n = F.count(F.lit(1)).over(Window.partitionBy(*keys))
    rank = F.row_number().over(w)
    name = (F.when(rank == 1, F.lit("high efficiency"))
            .when(rank == n, F.lit("low efficiency")).otherwise(F.lit("moderate efficiency")))
    return cents.select(*keys, "cluster", "efficiency_pct", name.alias("profile_name"))


# --- silhouettes -------------------------------------------------------------

def _blocks(df: DataFrame, keys: Sequence[str], block_size: int, out: str) -> DataFrame:
    """Hash each point into one of ``ceil(n / block_size)`` blocks of its key."""
    keys = list(keys)
    sizes = df.groupBy(*keys).agg(F.count(F.lit(1)).alias(f"{out}_n"))
    with_n = df.join(sizes, keys, "inner") if keys else df.crossJoin(sizes)
    n_blocks = F.ceil(F.col(f"{out}_n") / F.lit(block_size)).cast("int")
    return (with_n.withColumn(f"{out}_blocks", n_blocks)
            .withColumn(out, F.pmod(F.xxhash64("_id"), F.col(f"{out}_blocks")).cast("int"))
            .drop(f"{out}_n"))


def pair_distance_sums(left: DataFrame, right: DataFrame, columns: Sequence[str],
                       keys: Sequence[str] = ("plant_id",), block_size: int = BLOCK_SIZE) -> DataFrame:
    """For every left point and right label: sum and count of distances to the right points.

    ``left`` has ``keys``, ``_id`` and ``columns``; ``right`` the same plus
    ``_label``. A point is never paired with itself (same ``_id``). Returns
    ``keys``, ``_id``, ``_label``, ``dist_sum`` and ``n``.
    """
    keys, columns = list(keys), list(columns)
    lb = _blocks(left, keys, block_size, "_bl")
    rb = _blocks(right, keys, block_size, "_br")
    r_blocks = rb.groupBy(*keys).agg(F.max("_br_blocks").alias("_nr"))
    l_blocks = lb.groupBy(*keys).agg(F.max("_bl_blocks").alias("_nl"))
    lx = (lb.join(r_blocks, keys, "inner") if keys else lb.crossJoin(r_blocks))
    lx = lx.withColumn("_br", F.explode(F.sequence(F.lit(0), F.col("_nr") - 1)))
    rx = (rb.join(l_blocks, keys, "inner") if keys else rb.crossJoin(l_blocks))
    rx = rx.withColumn("_bl", F.explode(F.sequence(F.lit(0), F.col("_nl") - 1)))
    group = [*keys, "_bl", "_br"]
    lx = lx.select(*group, "_id", *columns)
    # The right side gets its own column names: both sides may derive from one
    # DataFrame, and a cogroup must tell their grouping columns apart.
    rx = rx.select(*[F.col(c).alias(f"r{c}") for c in [*group, "_id", "_label", *columns]])
    key_types = {f.name: f.dataType.simpleString() for f in left.schema.fields}

    def reduce_block(lp: pd.DataFrame, rp: pd.DataFrame) -> pd.DataFrame:
        if lp.empty or rp.empty:
            return pd.DataFrame(columns=[*keys, "_id", "_label", "dist_sum", "n"])
        a = lp[columns].to_numpy(dtype=float)
        b = rp[[f"r{c}" for c in columns]].to_numpy(dtype=float)
        dist = np.sqrt(((a[:, None, :] - b[None, :, :]) ** 2).sum(axis=2))
        not_self = lp["_id"].to_numpy()[:, None] != rp["r_id"].to_numpy()[None, :]
        right_labels = rp["r_label"].to_numpy()
        parts = []
        for lab in np.unique(right_labels):
            mask = not_self & (right_labels == lab)[None, :]
            parts.append(pd.DataFrame({"_id": lp["_id"].to_numpy(), "_label": lab,
                                       "dist_sum": (dist * mask).sum(axis=1), "n": mask.sum(axis=1)}))
        out = pd.concat(parts, ignore_index=True)
        for k in keys:
            out.insert(0, k, lp[k].iloc[0])
        return out[[*keys, "_id", "_label", "dist_sum", "n"]]

    schema = ", ".join([*(f"{k} {key_types[k]}" for k in keys), "_id long", "_label int", "dist_sum double",
                        "n long"])
    sums = lx.groupBy(*group).cogroup(rx.groupBy(*[f"r{c}" for c in group])).applyInPandas(reduce_block, schema)
    return sums.groupBy(*keys, "_id", "_label").agg(F.sum("dist_sum").alias("dist_sum"), F.sum("n").alias("n"))


def silhouette_from_sums(sums: DataFrame, own: DataFrame, keys: Sequence[str] = ("plant_id",)) -> DataFrame:
    """Per point silhouette from distance sums; ``own`` has ``keys``, ``_id``, ``_own`` and ``_own_size``.

    ``a`` is the mean distance to the other points of the own cluster and
    ``b`` the smallest mean distance to another cluster; ``s = (b - a) /
    max(a, b)``, and 0 for a point alone in its cluster or when a = b = 0.
    """
    keys = list(keys)
    j = sums.join(own, [*keys, "_id"], "inner")
    mean = F.when(F.col("n") > 0, F.col("dist_sum") / F.col("n"))
    per = (j.groupBy(*keys, "_id")
           .agg(F.max(F.when(F.col("_label") == F.col("_own"), mean)).alias("_a"),
                F.min(F.when((F.col("_label") != F.col("_own")) & (F.col("n") > 0), mean)).alias("_b"),
                F.max("_own_size").alias("_own_size")))
    a, b = F.coalesce(F.col("_a"), F.lit(0.0)), F.col("_b")
    s = (F.when(F.col("_own_size") <= 1, F.lit(0.0))
         .when((a == 0) & (b == 0), F.lit(0.0))
         .otherwise((b - a) / F.greatest(a, b)))
    return per.select(*keys, "_id", s.alias("s"))


def silhouette(points: DataFrame, columns: Sequence[str], label: str = "cluster",
               keys: Sequence[str] = ("plant_id",), id_col: str = "inverter_id",
               block_size: int = BLOCK_SIZE) -> DataFrame:
    """Exact mean silhouette per key; keys need 2 <= clusters <= points - 1."""
    keys = list(keys)
    pts = points.select(*keys, F.col(id_col).alias("_id"), F.col(label).cast("int").alias("_label"), *columns)
    # One row per point, read several times below: store it once.
    ensure_checkpoint_dir(pts.sparkSession)
    pts = pts.checkpoint()
    sizes = pts.groupBy(*keys, "_label").agg(F.count(F.lit(1)).alias("_own_size"))
    own = pts.join(sizes, [*keys, "_label"], "inner").select(*keys, "_id", F.col("_label").alias("_own"),
                                                                "_own_size")
    sums = pair_distance_sums(pts.select(*keys, "_id", *columns), pts.select(*keys, "_id", "_label", *columns),
                              columns, keys, block_size)
    per_point = silhouette_from_sums(sums, own, keys)
    summary = (pts.groupBy(*keys).agg(F.count(F.lit(1)).alias("n_points"),
                                      F.countDistinct("_label").alias("n_clusters")))
    score = per_point.groupBy(*keys).agg(F.avg("s").alias("silhouette"))
    out = summary.join(score, keys, "inner") if keys else summary.crossJoin(score)
    return (out.filter((F.col("n_clusters") >= 2) & (F.col("n_clusters") <= F.col("n_points") - 1))
            .select(*keys, "n_points", "n_clusters", "silhouette"))


def approx_silhouette(points: DataFrame, columns: Sequence[str], label: str = "cluster",
                      id_col: str = "inverter_id", max_error: float = 0.02, risk: float = 1e-4, seed: int = 17) -> DataFrame:
    """Mean silhouette over one set of points, estimated within ``max_error``.

    A silhouette lies between -1 and 1, so by Hoeffding's inequality the mean
    over ``2 ln(2 / risk) / max_error**2`` random points misses the true mean by
    more than ``max_error`` with a probability of at most ``risk``. So many are
    expected in the sample. Each is evaluated exactly, against all points, so the
    sample is the only source of error and the work grows in proportion to the
    points. Points are drawn by a hash of their id and ``seed``, so reruns agree.
    ``n_points`` and ``n_clusters`` are exact.
    """
    drawn = 2 * math.log(2 / risk) / max_error ** 2
    pts = points.select(F.col(id_col).alias("_id"), F.col(label).cast("int").alias("_label"), *columns)
    ensure_checkpoint_dir(pts.sparkSession)
    pts = pts.checkpoint()
    sizes = pts.groupBy("_label").agg(F.count(F.lit(1)).alias("_own_size"))
    total = pts.agg(F.count(F.lit(1)).alias("_total"))
    u = (F.pmod(F.xxhash64("_id", F.lit(seed)), F.lit(1_000_000)) / F.lit(1_000_000.0))
    ref = pts.select(F.lit(0).alias("_k"), "_id", "_label", *columns)
    ev = (pts.crossJoin(total).filter(u < F.lit(drawn) / F.col("_total"))
          .select(F.lit(0).alias("_k"), "_id", *columns))
    own = (pts.join(sizes, "_label", "inner")
           .select(F.lit(0).alias("_k"), "_id", F.col("_label").alias("_own"), "_own_size"))
    sums = pair_distance_sums(ev, ref, columns, ["_k"])
    per_point = silhouette_from_sums(sums, own, ["_k"])
    summary = pts.agg(F.count(F.lit(1)).alias("n_points"), F.countDistinct("_label").alias("n_clusters"))
    score = per_point.agg(F.avg("s").alias("silhouette"))
    return (summary.crossJoin(score).filter(F.col("n_clusters") >= 2)
            .select("n_points", "n_clusters", "silhouette"))


def healthy_centroids(imputed: DataFrame, members: DataFrame) -> DataFrame:
    return centroids(healthy_with_labels(imputed, members))


def healthy_ellipses(imputed: DataFrame, members: DataFrame) -> DataFrame:
    return confidence_ellipse(healthy_with_labels(imputed, members))


def healthy_names(imputed: DataFrame, members: DataFrame) -> DataFrame:
    return efficiency_names(healthy_centroids(imputed, members))



# --- vote and density summaries ----------------------------------------------

def vote_accuracy(pred: DataFrame, keys: Sequence[str] = ("plant_id",)) -> DataFrame:
    """Per key: points, correct votes and their share."""
    return (pred.groupBy(*keys)
            .agg(F.count(F.lit(1)).alias("n"),
                 F.count(F.when(F.col("predicted") == F.col("label"), 1)).alias("correct"))
            .withColumn("accuracy", F.col("correct") / F.col("n")))


def confusion(pred: DataFrame, keys: Sequence[str] = ("plant_id",), labels: Sequence[int] = (0, 1)) -> DataFrame:
    """Per key: count of every (label, predicted) pair over ``labels``, zero cells included."""
    keys = list(keys)
    cells = F.array(*[F.struct(F.lit(a).alias("label"), F.lit(b).alias("predicted"))
                      for a in labels for b in labels])
    grid = pred.select(*keys).distinct().select(*keys, F.explode(cells).alias("_c")).select(
        *keys, F.col("_c.label").cast("int").alias("label"), F.col("_c.predicted").cast("int").alias("predicted"))
    counts = pred.groupBy(*keys, "label", "predicted").agg(F.count(F.lit(1)).alias("count"))
    return (grid.join(counts, [*keys, "label", "predicted"], "left")
            .select(*keys, "label", "predicted", F.coalesce(F.col("count"), F.lit(0)).cast("long").alias("count")))


def density_summary(labels: DataFrame, keys: Sequence[str] = ("plant_id",)) -> DataFrame:
    """Per key: points, clusters (labels other than -1) and points per role."""
    return (labels.groupBy(*keys)
            .agg(F.count(F.lit(1)).alias("n_points"),
                 F.countDistinct(F.when(F.col("label") != -1, F.col("label"))).alias("n_clusters"),
                 F.count(F.when(F.col("role") == "core", 1)).alias("n_core"),
                 F.count(F.when(F.col("role") == "border", 1)).alias("n_border"),
                 F.count(F.when(F.col("role") == "noise", 1)).alias("n_noise")))


# Reference SQL (DuckDB) for the summaries under the benchmark-cohort labelling.
def _labelled_sql() -> str:
    from fleetspark.operators.profiles import _IMPUTED_SQL
    return _IMPUTED_SQL + """,
bench_set AS (SELECT DISTINCT plant_id, inverter_id, 1 AS b FROM cohort_members WHERE cohort = 'benchmark'),
healthy AS (SELECT DISTINCT plant_id, inverter_id FROM cohort_members WHERE cohort = 'impute_donor'),
lab AS (
  SELECT i.*, CAST(coalesce(bs.b, 0) AS INTEGER) AS cluster
  FROM imp i JOIN healthy USING (plant_id, inverter_id) LEFT JOIN bench_set bs USING (plant_id, inverter_id)
),
cent AS (
  SELECT plant_id, cluster, count(*) AS n_inverters, avg(ac_power_kw) AS ac_power_kw,
         avg(efficiency_pct) AS efficiency_pct
  FROM lab GROUP BY ALL
)"""


def _sql(body: str) -> str:
    from fleetspark.operators.cleaning import with_clean
    return with_clean(", " + _labelled_sql() + "\n" + body)


CLUSTER_CENTROIDS_SQL = _sql("SELECT * FROM cent")

CLUSTER_ELLIPSE_SQL = _sql("""
, e AS (
  SELECT plant_id, cluster, count(*) AS n, avg(ac_power_kw) AS centre_x, avg(efficiency_pct) AS centre_y,
         stddev_samp(ac_power_kw) AS sx, stddev_samp(efficiency_pct) AS sy,
         covar_samp(ac_power_kw, efficiency_pct) AS cxy
  FROM lab WHERE ac_power_kw IS NOT NULL AND efficiency_pct IS NOT NULL GROUP BY ALL
),
r AS (SELECT *, greatest(-1.0, least(1.0, cxy / (sx * sy))) AS r FROM e WHERE n >= 2 AND sx > 0 AND sy > 0)
SELECT plant_id, cluster, centre_x, centre_y, r, sqrt(1 + r) AS radius_x, sqrt(1 - r) AS radius_y,
       1.5 * sx AS scale_x, 1.5 * sy AS scale_y
FROM r
""")

CLUSTER_NAMES_SQL = _sql("""
, ranked AS (
  SELECT *, row_number() OVER (PARTITION BY plant_id ORDER BY efficiency_pct DESC NULLS LAST, cluster) AS rk,
         count(*) OVER (PARTITION BY plant_id) AS n
  FROM cent
)
SELECT plant_id, cluster, efficiency_pct,
       CASE WHEN rk = 1 THEN 'high efficiency' WHEN rk = n THEN 'low efficiency'
            ELSE 'moderate efficiency' END AS profile_name
FROM ranked
""")
