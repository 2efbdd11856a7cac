"""k-d trees over many groups of points at once, for questions that need no list of neighbours.

How many points lie near a place, up to a limit, and which is the lowest label
among them can be told from whole branches of a tree: a branch whose box lies within
reach counts at once, one out of reach is left, and only leaves at the border are
looked at point by point. Spark deals the groups out; a group too large for one task
is dealt out in parts, whose answers are added up.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetspark.functions.groups import group_starts, whole_groups

#: Points in a leaf, and questions that are followed down the trees together.
LEAF, TOGETHER = 16, 2048
#: Points of one group that one task holds.
GROUP_PART = 1 << 16
#: Rows that a task collects before it builds trees.
ROWS = 1 << 16
NO_LABEL = np.iinfo(np.int64).max


def _ranges(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """All positions of the given ranges, one range after the other."""
    sizes = ends - starts
    return np.repeat(starts - (np.cumsum(sizes) - sizes), sizes) + np.arange(sizes.sum())


def _length(gaps: np.ndarray) -> np.ndarray:
    """Lengths of rows of coordinate differences, added up in the order of the columns."""
    total = np.zeros(len(gaps))
    for d in range(gaps.shape[1]):
        total += gaps[:, d] * gaps[:, d]
    return np.sqrt(total)


class Forest:
    """A tree for each group of ``points``; ``bounds`` are the groups' first rows and the end of the last one."""

    def __init__(self, points: np.ndarray, bounds: np.ndarray, labels: np.ndarray | None = None) -> None:
        labels = np.full(len(points), NO_LABEL) if labels is None else labels
        self.order = np.arange(len(points))
        starts, ends, nodes = bounds[:-1], bounds[1:], 0
        levels = []
        while len(starts):
            at, first = self.order[_ranges(starts, ends)], np.concatenate([[0], np.cumsum(ends - starts)[:-1]])
            low, high = np.minimum.reduceat(points[at], first), np.maximum.reduceat(points[at], first)
            split = (ends - starts > LEAF) & (high > low).any(axis=1)
            child = np.where(split, nodes + len(starts) + 2 * (np.cumsum(split) - 1), -1)
            levels.append((low, high, starts, ends, np.minimum.reduceat(labels[at], first), child))
            nodes += len(starts)
            # Each branch is halved along its longest side.
            s, e, side = starts[split], ends[split], (high - low)[split].argmax(axis=1)
            rows, own = _ranges(s, e), np.repeat(np.arange(len(s)), e - s)
            inside = self.order[rows]
            self.order[rows] = inside[np.lexsort((points[inside, side[own]], own))]
            middle = (s + e) // 2
            starts, ends = np.stack([s, middle], axis=1).ravel(), np.stack([middle, e], axis=1).ravel()
        self.low, self.high, self.start, self.end, self.label, self.child = (np.concatenate(c) for c in zip(*levels))
        self.points, self.labels = points[self.order], labels[self.order]

    def near(self, places: np.ndarray, group: np.ndarray, reach: float, limit: int | None) -> tuple[np.ndarray, np.ndarray]:
        """For each place: points of its group within ``reach`` and the lowest label among them.

        With a ``limit`` a place is done once it has found so many points. Without
        one, branches that hold no lower label than the lowest found are left out,
        so only the label is complete.
        """
        count, lowest = np.zeros(len(places), dtype=np.int64), np.full(len(places), NO_LABEL)
        for first in range(0, len(places), TOGETHER):
            place = np.arange(first, min(first + TOGETHER, len(places)))
            node = group[place]
            while len(place):
                wanted = count[place] < limit if limit is not None else self.label[node] < lowest[place]
                place, node = place[wanted], node[wanted]
                x, low, high = places[place], self.low[node], self.high[node]
                touches = _length(np.maximum(np.maximum(low - x, x - high), 0.0)) <= reach
                whole = touches & (_length(np.maximum(np.abs(x - low), np.abs(x - high))) <= reach)
                np.add.at(count, place[whole], (self.end - self.start)[node[whole]])
                np.minimum.at(lowest, place[whole], self.label[node[whole]])
                part, leaf = touches & ~whole, self.child[node] < 0
                self._look(places, place[part & leaf], node[part & leaf], reach, count, lowest)
                below = part & ~leaf
                place, node = np.repeat(place[below], 2), (self.child[node[below]][:, None] + [0, 1]).ravel()
        return count, lowest

    def _look(self, places: np.ndarray, place: np.ndarray, node: np.ndarray, reach: float, count: np.ndarray,
              lowest: np.ndarray) -> None:
        """Compare places with every point of the given leaves."""
        points = _ranges(self.start[node], self.end[node])
        place = np.repeat(place, self.end[node] - self.start[node])
        close = _length(places[place] - self.points[points]) <= reach
        np.add.at(count, place[close], 1)
        np.minimum.at(lowest, place[close], self.labels[points[close]])


def _answer(keys: Sequence[str], columns: Sequence[str], reach: float, limit: int | None) -> Callable:
    """Answer the questions of each group; rows arrive sorted by group and part."""
    group = [*keys, "_part"]

    def solve(t: pa.Table) -> pa.Table:
        starts = group_starts(t, group)
        groups = np.repeat(np.arange(len(starts)), np.diff(np.append(starts, t.num_rows)))
        x = np.column_stack([t.column(c).to_numpy() for c in columns])
        asks = t.column("_asks").to_numpy(zero_copy_only=False)
        # Groups with questions or points only have nothing to answer.
        held, own = np.unique(groups[~asks], return_index=True)
        known = asks & np.isin(groups, held)
        count = lowest = np.zeros(0, dtype=np.int64)
        if known.any():
            forest = Forest(x[~asks], np.append(own, (~asks).sum()), t.column("_value").to_numpy()[~asks])
            count, lowest = forest.near(x[known], np.searchsorted(held, groups[known]), reach, limit)
        answered = t.filter(pa.array(known)).select([*keys, "_value"])
        return (answered.append_column("_count", pa.array(count)).append_column("_lowest", pa.array(lowest))
                .filter(pa.array(count > 0)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for t in whole_groups(batches, group, ROWS):
            yield from solve(t).to_batches()

    return run


def near_points(questions: DataFrame, points: DataFrame, keys: Sequence[str], columns: Sequence[str], reach: float,
                id_col: str, limit: int | None = None, label: str | None = None) -> DataFrame:
    """What lies within ``reach`` of each question among the points of its group, without listing pairs.

    A group is what agrees in ``keys`` (never null); ``columns`` are the coordinates, and
    both inputs have an integer ``id_col``. Returns
    ``keys``, ``id_col`` of the question, ``_count`` (complete up to ``limit``) and
    ``_lowest``, the smallest ``label``; questions without any point near are left
    out. A group of more than ``GROUP_PART`` points is dealt out in parts, and each
    question meets every part.
    """
    keys = list(keys)
    sizes = points.groupBy(*keys).agg((1 + F.floor(F.count(F.lit(1)) / GROUP_PART)).cast("int").alias("_parts"))
    value = F.lit(NO_LABEL) if label is None else F.col(label).cast("long")
    spread = F.pmod(F.xxhash64(id_col), F.col("_parts")).cast("int")
    held = points.join(sizes, keys, "inner").select(*keys, spread.alias("_part"), F.lit(False).alias("_asks"),
                                                    value.alias("_value"), *columns)
    asked = questions.join(sizes, keys, "inner").select(
        *keys, F.explode(F.sequence(F.lit(0), F.col("_parts") - 1)).alias("_part"), F.lit(True).alias("_asks"),
        F.col(id_col).cast("long").alias("_value"), *columns)
    fields = {f.name: f.dataType.simpleString() for f in points.schema.fields}
    schema = ", ".join([*(f"{k} {fields[k]}" for k in keys), "_value long, _count long, _lowest long"])
    rows = held.unionByName(asked).repartition(*keys, "_part").sortWithinPartitions(*keys, "_part")
    return (rows.mapInArrow(_answer(keys, columns, float(reach), limit), schema)
            .groupBy(*keys, F.col("_value").alias(id_col))
            .agg(F.sum("_count").alias("_count"), F.min("_lowest").alias("_lowest")))
