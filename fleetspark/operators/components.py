"""Connected components of a graph held in DataFrames."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetspark.session import ensure_checkpoint_dir


def star_components(edges: DataFrame, keys: Sequence[str] = (), a: str = "a", b: str = "b") -> DataFrame:
    """``keys``, ``node`` and ``root``: the smallest node reachable from each node that has an edge.

    ``edges`` links ``a`` and ``b`` within equal ``keys``, in either direction.
    Every round rewires each node's larger neighbours, then its smaller ones, to
    the smallest node around (the large-star and small-star steps of Kiveris et
    al., 2014). Trees shrink towards stars, so the rounds grow with the
    logarithm of the longest path, and no round holds more edges than the last.
    Rounds go on until the edges no longer change; each is checkpointed, so the
    plan stays short. Minima are merged before the shuffle, and a node with very
    many edges is split by the skew handling of the joins.
    """
    keys = list(keys)
    ensure_checkpoint_dir(edges.sparkSession)
    stars = (edges.filter(F.col(a).isNotNull() & F.col(b).isNotNull() & (F.col(a) != F.col(b)))
             .select(*keys, F.greatest(a, b).alias("node"), F.least(a, b).alias("root"))).distinct().checkpoint()
    seen = _signature(stars)
    while True:
        stars = _small_star(_large_star(stars, keys), keys).checkpoint()
        now = _signature(stars)
        if now == seen:
            break
        seen = now
    roots = stars.select(*keys, F.col("root").alias("node"), "root").distinct()
    return stars.unionByName(roots)


def _signature(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64(*edges.columns)),
                           F.sum(F.xxhash64(*edges.columns).cast("decimal(38,0)"))).first())


def _large_star(edges: DataFrame, keys: list[str]) -> DataFrame:
    """Link every neighbour above a node to the smallest of the node and its neighbours."""
    both = edges.unionByName(edges.select(*keys, F.col("root").alias("node"), F.col("node").alias("root")))
    low = both.groupBy(*keys, "node").agg(F.min("root").alias("_low"))
    return (both.join(low, [*keys, "node"], "inner").filter(F.col("root") > F.col("node"))
            .select(*keys, F.col("root").alias("node"), F.least("node", "_low").alias("root")).distinct())


def _small_star(edges: DataFrame, keys: list[str]) -> DataFrame:
    """Link a node and its smaller neighbours to the smallest of them."""
    low = edges.groupBy(*keys, "node").agg(F.min("root").alias("_low"))
    moved = (edges.join(low, [*keys, "node"], "inner").filter(F.col("root") != F.col("_low"))
             .select(*keys, F.col("root").alias("node"), F.col("_low").alias("root")))
    return moved.unionByName(low.select(*keys, "node", F.col("_low").alias("root"))).distinct()
