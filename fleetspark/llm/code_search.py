"""Exact nearest neighbours of binary codes by multi-index hashing.

A 64-bit code is cut into segments, and every segment has an index of its
values. If no segment of a code lies within s bits of the query's segment, the
code differs in at least segments * (s + 1) bits. So the search looks up ever
larger radii and stops once the k-th best distance found is below that bound:
nothing unseen can be nearer.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import cache, reduce
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetspark.session import ensure_checkpoint_dir

BITS, SEGMENTS = 64, 4
_WIDTH = BITS // SEGMENTS
#: Distinct codes and queries that one task holds.
SHARD_CODES, QUERY_BLOCK = 16384, 4096


@cache
def flips(radius: int, width: int = _WIDTH) -> np.ndarray:
    """All values of a segment with exactly ``radius`` bits set."""
    return np.array([sum(1 << b for b in bits) for bits in combinations(range(width), radius)], dtype=np.int64)


class MultiIndex:
    """Segment indexes over distinct codes."""

    def __init__(self, codes: np.ndarray) -> None:
        self.codes = codes
        self.values = [((codes >> np.uint64(_WIDTH * s)) & np.uint64((1 << _WIDTH) - 1)).astype(np.int64)
                       for s in range(SEGMENTS)]
        self.order = [np.argsort(v, kind="stable") for v in self.values]
        self.starts = [np.searchsorted(v[o], np.arange((1 << _WIDTH) + 1)) for v, o in zip(self.values, self.order)]

    def nearest(self, query: np.uint64, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Positions and distances of all codes up to the distance of the k-th nearest, ties included."""
        seen = np.zeros(len(self.codes), dtype=bool)
        found, distances = np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64)
        for radius in range(_WIDTH + 1):
            fresh = []
            for s in range(SEGMENTS):
                own = int(query >> np.uint64(_WIDTH * s)) & ((1 << _WIDTH) - 1)
                keys = own ^ flips(radius)
                lo, n = self.starts[s][keys], self.starts[s][keys + 1] - self.starts[s][keys]
                lo, n = lo[n > 0], n[n > 0]
                fresh.append(self.order[s][np.repeat(lo - (np.cumsum(n) - n), n) + np.arange(n.sum())])
            fresh = np.unique(np.concatenate(fresh))
            fresh = fresh[~seen[fresh]]
            seen[fresh] = True
            found = np.concatenate([found, fresh])
            distances = np.concatenate([distances, np.bitwise_count(self.codes[fresh] ^ query).astype(np.int64)])
            if len(found) >= k:
                kth = np.partition(distances, k - 1)[k - 1]
                if kth < SEGMENTS * (radius + 1):
                    return found[distances <= kth], distances[distances <= kth]
        return found, distances


def sign_codes(vectors: DataFrame, id_col: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """``id`` and ``code``: one bit per dimension, set where the value is above zero.

    Missing dimensions and nulls give 0. A vector of more than 64 dimensions stops
    the job, as a code cannot hold them all. Rows without id or vector are left out.
    """
    set_ = lambda i: F.coalesce(F.nanvl(F.get(vector, F.lit(i)), F.lit(0.0)) > 0, F.lit(False))
    # The last bit is the sign of a long.
    bits = [F.when(set_(i), F.lit(1 << i if i < 63 else -(1 << 63)).cast("long")).otherwise(F.lit(0).cast("long"))
            for i in range(BITS)]
    code = (F.when(F.size(vector) > BITS, F.raise_error(F.lit(f"a vector has more than {BITS} dimensions")))
            .otherwise(reduce(lambda a, b: a.bitwiseOR(b), bits)))
    return (vectors.filter(F.col(id_col).isNotNull() & F.col(vector).isNotNull())
            .select(F.col(id_col).alias("id"), code.cast("long").alias("code")))


def _search(k: int) -> Callable:
    def run(queries: pd.DataFrame, shard: pd.DataFrame) -> pd.DataFrame:
        if not len(queries) or not len(shard):
            return pd.DataFrame({"query": [], "code": [], "distance": []}).astype("int64")
        codes = shard["code"].to_numpy().view(np.uint64)
        index, out = MultiIndex(codes), []
        for q in queries["query"].to_numpy():
            at, distance = index.nearest(np.int64(q).view(np.uint64), k)
            out.append(pd.DataFrame({"query": q, "code": codes[at].view(np.int64), "distance": distance}))
        return pd.concat(out)

    return run


def nearest_codes(codes: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` codes nearest to each query by Hamming distance, the query's own row among them.

    Both inputs have ``id`` and ``code``. Returns ``query_id, rank, id,
    distance``; ties go to the smaller id. Fewer than ``k`` rows in ``codes``
    give fewer results; rows stored twice count once; empty inputs give no rows.

    Equal codes are searched once. Of their rows only the ``k`` smallest ids can
    be among the nearest, and Spark drops the rest before it shuffles. Blocks of
    queries meet shards of codes, so no task holds more than a block and a shard.
    """
    ensure_checkpoint_dir(codes.sparkSession)
    by_code = Window.partitionBy("code").orderBy("id")
    members = (codes.filter("id is not null and code is not null").distinct()
               .withColumn("_n", F.row_number().over(by_code)).filter(F.col("_n") <= k).drop("_n")).checkpoint()
    queries = queries.filter("id is not null and code is not null").distinct()
    distinct, asked = members.select("code").distinct(), queries.select(F.col("code").alias("query")).distinct()
    shards, blocks = (max(1, -(-d.count() // n)) for d, n in ((distinct, SHARD_CODES), (asked, QUERY_BLOCK)))
    part = lambda c, n: F.pmod(F.xxhash64(c), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    left = asked.select("query", part("query", blocks).alias("_block"), every(shards).alias("_shard"))
    right = distinct.select("code", part("code", shards).alias("_shard"), every(blocks).alias("_block"))
    # With a number of its own a partition stays as it is, though its few bytes hide much work.
    left, right = (d.repartition(shards * blocks, "_shard", "_block") for d in (left, right))
    found = (left.groupBy("_shard", "_block").cogroup(right.groupBy("_shard", "_block"))
             .applyInPandas(_search(k), "query long, code long, distance long"))
    # Each shard answers for itself; only codes that can be among the k nearest of all go on.
    near = Window.partitionBy("query").orderBy("distance")
    found = found.withColumn("_r", F.rank().over(near)).filter(F.col("_r") <= k).drop("_r")
    best = Window.partitionBy("query").orderBy("distance", "id")
    top = (found.join(members, "code", "inner").withColumn("rank", F.row_number().over(best).cast("int"))
           .filter(F.col("rank") <= k))
    return (queries.select(F.col("id").alias("query_id"), F.col("code").alias("query")).join(top, "query", "inner")
            .select("query_id", "rank", "id", F.col("distance").cast("int").alias("distance")))
