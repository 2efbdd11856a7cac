"""Dividing documents into shards along a Hilbert curve through their metadata.

Language, source and id range span a grid. The Hilbert curve visits its cells so that
neighbours on the curve are neighbours in every dimension. Runs of it therefore have
narrow ranges of each column, and a reader that filters by any of them can skip most
files by their Parquet statistics.

Everything runs as DataFrame expressions inside the JVM.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetspark.llm.common import text_or_empty
from fleetspark.session import ensure_checkpoint_dir

#: Each dimension of the grid has 2 to this power steps.
LEVELS = 5
#: Bytes that a document takes besides its text.
OVERHEAD = 16
DIMENSIONS = ("lang", "source", "id_range")
#: Low bits of monotonically_increasing_id, which number the rows of one partition.
_ROW_BITS = 33


def numbered(rows: DataFrame, order: Sequence[str]) -> DataFrame:
    """Add ``number``, counting rows from 0 in the given order, and ``total``, their number.

    Ranges of the order are sorted apart from each other, and only their row
    counts meet to give each range its start. ``rows`` should be stored, as Spark
    samples them before it deals them out.
    """
    placed = (rows.repartitionByRange(*order).sortWithinPartitions(*order)
              .withColumn("_at", F.monotonically_increasing_id())).checkpoint()
    placed = placed.withColumn("_range", F.shiftright("_at", _ROW_BITS))
    ranges = placed.groupBy("_range").agg(F.count(F.lit(1)).alias("_rows"))
    everything = Window.orderBy("_range")
    starts = ranges.select("_range", (F.sum("_rows").over(everything) - F.col("_rows")).alias("_start"),
                           F.sum("_rows").over(everything.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
                           .alias("total"))
    # One row for each partition of the shuffle.
    return (placed.join(F.broadcast(starts), "_range", "inner")
            .withColumn("number", F.col("_start") + F.col("_at").bitwiseAND(F.lit((1 << _ROW_BITS) - 1)))
            .drop("_at", "_range", "_start"))


def with_curve(cells: DataFrame, steps: Sequence[str], levels: int = LEVELS) -> DataFrame:
    """Add ``curve``, the place on the Hilbert curve of the cell that the columns ``steps`` name.

    From the highest bit down, each dimension tells how the curve lies in its
    half: mirrored, or with two axes swapped. The bits that remain, the highest of
    every dimension first, are a Gray code of the place.
    """
    axes = [f"_axis{i}" for i in range(len(steps))]
    first = F.col(axes[0])
    cells = cells.withColumns({a: F.col(s).cast("int") for a, s in zip(axes, steps)})
    for level in range(levels - 1, 0, -1):
        below = (1 << level) - 1
        for a in axes:
            mirrored = F.col(a).bitwiseAND(F.lit(1 << level)) != 0
            swap = first.bitwiseXOR(F.col(a)).bitwiseAND(F.lit(below))
            turned = {a: F.when(mirrored, F.col(a)).otherwise(F.col(a).bitwiseXOR(swap)),
                      axes[0]: first.bitwiseXOR(F.when(mirrored, F.lit(below)).otherwise(swap))}
            cells = cells.withColumns(turned)
    gray = [F.shiftright(a, level).bitwiseAND(F.lit(1)) for level in range(levels - 1, -1, -1) for a in axes]
    bits = F.array(*gray)
    place = F.aggregate(bits, F.lit(0).cast("long"), lambda p, g: p * 2 + p.bitwiseAND(F.lit(1)).bitwiseXOR(g))
    return cells.withColumn("curve", place).drop(*axes)


def _value_steps(kinds: DataFrame, dimension: str) -> DataFrame:
    """Each value of a dimension with its step: values in order, about as many in one step as in another."""
    values = numbered(kinds.select(dimension).distinct(), [dimension])
    step = F.floor(F.col("number") * (1 << LEVELS) / F.col("total"))
    return values.select(F.col(dimension).alias("_value"), step.alias(f"_{dimension}"))


def _id_range(docs: DataFrame) -> Column:
    """Which of equally wide ranges an id lies in; null ids go with the smallest."""
    lo, hi = docs.agg(F.min("doc_id"), F.max("doc_id")).first()
    share = (F.col("doc_id").cast("double") - F.lit(float(lo or 0))) / F.lit(max(1.0, float(hi or 0) - float(lo or 0)))
    return F.coalesce(F.least(F.floor(share * (1 << LEVELS)), F.lit((1 << LEVELS) - 1)), F.lit(0)).cast("int")


def assign_shards(docs: DataFrame, shards: int = 40) -> DataFrame:
    """The shard of every document and its place there: runs of the Hilbert curve with equal numbers of rows.

    ``docs`` needs ``doc_id, text, lang, source``; other columns are ignored.
    Returns ``doc_id, size, text_crc32, lang, source, curve, shard, slot``; sizes are
    the UTF-8 bytes of the text (none for null) plus 16. Shards are numbered from 0
    along the curve and their row counts differ by one at most; slots count from 0
    without gaps. Documents of one cell are ordered by language, source and id, so a
    cell with a third of all rows is cut like any other. Nulls form a value of their
    own, rows stored twice take two slots, and an empty table gives no rows.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    text = text_or_empty()
    slim = docs.select("doc_id", "lang", "source", (F.octet_length(text) + OVERHEAD).cast("long").alias("size"),
                       F.crc32(text.cast("binary")).alias("text_crc32")).checkpoint()
    slim = slim.withColumn("id_range", _id_range(slim))
    kinds = slim.select(*DIMENSIONS).distinct().checkpoint()
    steps = kinds.withColumn("_id_range", F.col("id_range"))
    for dimension in ("lang", "source"):
        steps = (steps.join(_value_steps(kinds, dimension), F.col(dimension).eqNullSafe(F.col("_value")), "inner")
                 .drop("_value"))
    places = (with_curve(steps, [f"_{d}" for d in DIMENSIONS])
              .select(*[F.col(d).alias(f"_{d}") for d in DIMENSIONS], "curve"))
    same = reduce(lambda a, b: a & b, [F.col(d).eqNullSafe(F.col(f"_{d}")) for d in DIMENSIONS])
    placed = slim.join(places, same, "inner").select(*slim.columns, "curve").checkpoint()
    rows = numbered(placed, ["curve", "lang", "source", "doc_id", "text_crc32"])
    first = F.call_function("div", F.col("shard") * F.col("total") + (shards - 1), F.lit(shards))
    return (rows.withColumn("shard", F.call_function("div", F.col("number") * shards, F.col("total")).cast("int"))
            .withColumn("slot", F.col("number") - first)
            .select("doc_id", "size", "text_crc32", "lang", "source", "curve", "shard", "slot"))


def write_shards(docs: DataFrame, plan: DataFrame, path: str) -> None:
    """Write the documents as one file per shard, in the order of their slots.

    ``plan`` comes from :func:`assign_shards` for the same ``docs``. Rows that share
    an id and a text keep their number but not which of them takes which slot.
    """
    copy = Window.partitionBy("doc_id", "_crc")
    own = (docs.select(F.struct("*").alias("_row"), "doc_id", F.crc32(text_or_empty().cast("binary")).alias("_crc"))
           .withColumn("_copy", F.row_number().over(copy.orderBy("_crc"))).alias("d"))
    slots = (plan.select("doc_id", F.col("text_crc32").alias("_crc"), F.col("shard").alias("_shard"), F.col("slot").alias("_slot"))
             .withColumn("_copy", F.row_number().over(copy.orderBy("_shard", "_slot"))).alias("p"))
    same = reduce(lambda a, b: a & b, [F.col(f"d.{c}").eqNullSafe(F.col(f"p.{c}")) for c in ("doc_id", "_crc", "_copy")])
    shards = plan.agg(F.max("shard")).first()[0]
    (own.join(slots, same, "inner").repartition(1 + (shards or 0), "_shard").sortWithinPartitions("_shard", "_slot")
     .select("_row.*", F.col("_shard").alias("shard")).write.partitionBy("shard").parquet(path))
