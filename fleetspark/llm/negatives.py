"""Hard negatives: rows of another label that score almost as high as an anchor's positives.

Vectors are stored by dimension. An anchor reads one dimension after the other,
those with its largest values first, and adds them to the partial scores of the rows
still in question. The smallest and largest that the unread dimensions can add bound
every final score (branch and bound on decomposed data), so rows that cannot be among
the wanted ones leave early. Scores are whole numbers, and those of the rows that are
left at the end are exact.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetspark.session import ensure_checkpoint_dir

#: Rows and anchors that one task holds.
SHARD_ROWS, ANCHOR_BLOCK = 1 << 15, 1 << 11
#: Dimensions that are read between two looks at the bounds.
STRIDE = 8
#: Components up to this size give scores that fit a long, in vectors of up to 2^15 dimensions.
MAX_COMPONENT = 1 << 23


def whole_vectors(vectors: DataFrame, id_col: str = "vec_id", vector: str = "embedding", label: str = "label",
                  scale: int = 256) -> DataFrame:
    """``id, label, v``: every component as ``floor(scale * x)``.

    Rows without id or label, without a vector, or with a component that is null
    or not finite are left out. Of rows that share an id the smallest counts. A
    component beyond ``MAX_COMPONENT`` stops the job, as its scores would not fit.
    """
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    whole = F.transform(vector, lambda x: F.floor(x.cast("double") * scale))
    fits = F.forall(whole, lambda x: F.abs(x) <= MAX_COMPONENT)
    rows = (vectors.filter(F.col(id_col).isNotNull() & F.col(label).isNotNull() & F.col(vector).isNotNull()).filter(finite)
            .select(F.col(id_col).cast("long").alias("id"), F.struct(F.col(label).cast("long").alias("label"), F.when(
                fits, whole).otherwise(F.raise_error(F.lit("a vector component is too large to score"))).alias("v")).alias("_row")))
    return rows.groupBy("id").agg(F.min("_row").alias("_row")).select("id", "_row.label", "_row.v")


def _matrix(lists: pa.ChunkedArray, dimensions: int) -> np.ndarray:
    """The vectors as rows; missing components at their ends count as 0."""
    column = lists.combine_chunks()
    sizes = np.diff(column.offsets.to_numpy())
    out = np.zeros((len(column), dimensions), dtype=np.int64)
    out[np.arange(dimensions) < sizes[:, None]] = column.flatten().to_numpy()
    return out


class VerticalScan:
    """Vectors by dimension, with the range of each dimension's values."""

    def __init__(self, vectors: np.ndarray) -> None:
        self.columns = np.ascontiguousarray(vectors.T)
        self.low, self.high = self.columns.min(axis=1), self.columns.max(axis=1)

    def scores(self, anchor: np.ndarray, rows: np.ndarray, needed: Callable) -> tuple[np.ndarray, np.ndarray]:
        """Those of ``rows`` (a bitmap) that may be wanted, with their exact scores.

        ``needed`` takes the lower and upper bounds of the scores and returns
        which rows stay.
        """
        order = np.argsort(-np.abs(anchor), kind="stable")
        order = order[anchor[order] != 0]
        ends = np.stack([anchor[order] * self.low[order], anchor[order] * self.high[order]])
        # What the dimensions from each place of the order on can add, at least and at most.
        least, most = (np.concatenate([np.cumsum(e[::-1])[::-1], [0]]) for e in (ends.min(axis=0), ends.max(axis=0)))
        at = np.flatnonzero(rows)
        partial, whole = np.zeros(len(at), dtype=np.int64), len(at) == len(rows)
        for start in range(0, len(order), STRIDE):
            for d in order[start:start + STRIDE]:
                column = self.columns[d]
                partial += anchor[d] * (column if whole else column[at])
            end = min(start + STRIDE, len(order))
            stay = needed(partial + least[end], partial + most[end])
            if not stay.all():
                at, partial, whole = at[stay], partial[stay], False
        return at, partial


def _kth_largest(values: np.ndarray, k: int) -> int:
    return np.partition(values, len(values) - k)[len(values) - k] if len(values) >= k else np.iinfo(np.int64).min


def _best(ids: np.ndarray, scores: np.ndarray, k: int) -> np.ndarray:
    """Positions of the ``k`` largest scores, ties by smaller id."""
    return np.lexsort((ids, -scores))[:k]


def _positives(dimensions: int, k: int) -> Callable:
    """The ``k`` best rows of each anchor's own label within one shard."""
    def run(anchors: pa.Table, shard: pa.Table) -> pa.Table:
        out = []
        if anchors.num_rows and shard.num_rows:
            ids, labels = shard.column("row_id").to_numpy(), shard.column("row_label").to_numpy()
            scan = VerticalScan(_matrix(shard.column("row_v"), dimensions))
            enough = lambda low, high: high >= _kth_largest(low, k)
            for own, label, v in _anchors(anchors, dimensions):
                at, scores = scan.scores(v, (labels == label) & (ids != own), enough)
                best = _best(ids[at], scores, k)
                out += zip([own] * len(best), ids[at][best].tolist(), scores[best].tolist())
        return _table(out, ["anchor_id", "positive_id", "positive_score"])

    return run


def _windows(dimensions: int, k: int, share: tuple[int, int]) -> Callable:
    """The ``k`` best rows of other labels within one shard for each of an anchor's windows of scores."""
    def run(anchors: pa.Table, shard: pa.Table) -> pa.Table:
        out = []
        if anchors.num_rows and shard.num_rows:
            ids, labels = shard.column("row_id").to_numpy(), shard.column("row_label").to_numpy()
            scan = VerticalScan(_matrix(shard.column("row_v"), dimensions))
            tops = anchors.column("tops").to_pylist()
            for (own, label, v), windows in zip(_anchors(anchors, dimensions), tops):
                # The lowest whole score that reaches the share, and the positive's score.
                windows = [(-(-share[0] * top // share[1]), top) for top in windows if top >= 0]

                def needed(low: np.ndarray, high: np.ndarray) -> np.ndarray:
                    stay = np.zeros(len(low), dtype=bool)
                    for bottom, top in windows:
                        inside = (low >= bottom) & (high <= top)
                        stay |= (low <= top) & (high >= max(bottom, _kth_largest(low[inside], k)))
                    return stay

                if windows:
                    at, scores = scan.scores(v, labels != label, needed)
                    for bottom, top in windows:
                        inside = np.flatnonzero((scores >= bottom) & (scores <= top))
                        best = inside[_best(ids[at][inside], scores[inside], k)]
                        out += zip([own] * len(best), [top] * len(best), ids[at][best].tolist(), scores[best].tolist())
        return _table(out, ["anchor_id", "positive_score", "negative_id", "negative_score"])

    return run


def _anchors(anchors: pa.Table, dimensions: int) -> Iterator[tuple[int, int, np.ndarray]]:
    return zip(anchors.column("id").to_pylist(), anchors.column("label").to_pylist(), _matrix(anchors.column("v"), dimensions))


def _table(rows: list[tuple], names: list[str]) -> pa.Table:
    return pa.table({n: pa.array(c, pa.int64()) for n, c in zip(names, list(zip(*rows)) or [()] * len(names))})


def _in_blocks(anchors: DataFrame, rows: DataFrame, solve: Callable, schema: str) -> DataFrame:
    """Let every block of anchors meet every shard of rows, each pair in a group of its own."""
    shards, blocks = (max(1, -(-d.count() // n)) for d, n in ((rows, SHARD_ROWS), (anchors, ANCHOR_BLOCK)))
    part = lambda n: F.pmod(F.xxhash64("id"), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    left = anchors.withColumn("_block", part(blocks)).withColumn("_shard", every(shards))
    right = rows.select(*[F.col(c).alias(f"row_{c}") for c in ("id", "label", "v")], part(shards).alias("_s"), every(blocks).alias("_b"))
    # With a number of its own a partition stays as it is, though its few bytes hide much work.
    left, right = left.repartition(shards * blocks, "_shard", "_block"), right.repartition(shards * blocks, "_s", "_b")
    return left.groupBy("_shard", "_block").cogroup(right.groupBy("_s", "_b")).applyInArrow(solve, schema)


def hard_negatives(vectors: DataFrame, anchors: DataFrame, positives: int = 5, negatives: int = 5,
                   share: tuple[int, int] = (80, 100)) -> DataFrame:
    """For each anchor and each of its best positives, the best-scoring rows of other labels just below it.

    ``vectors`` has ``id, label, v`` as :func:`whole_vectors` makes it, and
    ``anchors`` is a part of it. A score is the inner product with the anchor. The
    positives are the anchor's ``positives`` best other rows of its own label, and
    a negative scores no more than its positive and at least ``share`` of that.
    Returns ``anchor_id, positive_id, rank, negative_id, positive_score,
    negative_score``, at most ``negatives`` rows for each positive, ranked from 1.
    Ties go to the smaller id. Missing components at the end of a vector count as 0;
    a positive with a negative score has no negatives; empty inputs give no rows.
    """
    ensure_checkpoint_dir(vectors.sparkSession)
    vectors, anchors = vectors.checkpoint(), anchors.checkpoint()
    dimensions = vectors.agg(F.max(F.size("v"))).first()[0] or 0
    top = Window.partitionBy("anchor_id").orderBy(F.desc("positive_score"), "positive_id")
    best = (_in_blocks(anchors, vectors, _positives(dimensions, positives),
                       "anchor_id long, positive_id long, positive_score long")
            .withColumn("_n", F.row_number().over(top)).filter(F.col("_n") <= positives).drop("_n")).checkpoint()
    tops = best.groupBy(F.col("anchor_id").alias("id")).agg(F.collect_set("positive_score").alias("tops"))
    found = _in_blocks(anchors.join(tops, "id", "inner"), vectors, _windows(dimensions, negatives, share),
                       "anchor_id long, positive_score long, negative_id long, negative_score long")
    near = Window.partitionBy("anchor_id", "positive_score").orderBy(F.desc("negative_score"), "negative_id")
    found = found.withColumn("rank", F.row_number().over(near)).filter(F.col("rank") <= negatives)
    return (best.join(found, ["anchor_id", "positive_score"], "inner")
            .select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"))
