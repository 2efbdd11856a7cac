"""Mixing text sources to target weights by capped water-filling.

Each source should give words in proportion to its weight, but no source may be
repeated more than ``max_epochs`` times. Sources whose share would exceed that
are clamped there and the excess goes to the others in proportion to their
weights, until none exceeds its cap.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window
from pyspark.sql import functions as F

from fleetspark.llm.common import SPACES, text_or_empty, word_count
from fleetspark.session import ensure_checkpoint_dir

#: Parts of each source's seeded order; a source with a third of all rows is summed in so many parts.
PARTS = 4096


def cyclic_weights(sources: DataFrame, weights: tuple[float, ...] = (1.0, 2.0, 3.0)) -> DataFrame:
    """``source, weight``: the given weights in turn, sources by code point and null last.

    ``sources`` has one row per source, so one task can number them.
    """
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    turn = F.element_at(F.array(*[F.lit(w) for w in weights]), F.pmod(place, F.lit(len(weights))) + 1)
    return sources.select("source", turn.cast("double").alias("weight"))


def water_fill(sources: DataFrame, max_epochs: float, budget: float | None = None) -> DataFrame:
    """Add ``target`` to ``source, source_size, weight``: the words each source gives.

    The common level (words per unit of weight) rises round by round as clamped
    sources leave their excess to the rest; only the level and sums return to
    the driver. If the budget exceeds what all caps allow, every source gives
    its cap.
    """
    cap = F.col("source_size") * F.lit(float(max_epochs))
    total = float(budget if budget is not None else sources.agg(F.sum("source_size")).first()[0] or 0)
    level, clamped_before = 0.0, -1
    while True:
        full = F.col("weight") * F.lit(level) >= cap
        clamped, taken, weight = sources.agg(
            F.count(F.when(full, 1)), F.coalesce(F.sum(F.when(full, cap)), F.lit(0.0)),
            F.coalesce(F.sum(F.when(~full, F.col("weight"))), F.lit(0.0))).first()
        if clamped == clamped_before or not weight:
            return sources.withColumn("target", F.when(full, cap).otherwise(F.col("weight") * F.lit(level)))
        level, clamped_before = max(level, (total - taken) / weight), clamped


def mix_sources(docs: DataFrame, weights: DataFrame | None = None, max_epochs: int = 3,
                budget: float | None = None, seed: int = 42, whole_documents: bool = False) -> DataFrame:
    """How many words the mix takes from each document.

    ``docs`` needs ``doc_id, text, source``; other columns are ignored.
    ``weights`` has one positive ``weight`` per ``source`` (default: 1, 2, 3 in
    turn). Returns ``doc_id, source, size, source_size, target, taken``.

    A target of 2.4 times a source's size takes every document twice and 0.4 of
    the source once more: documents in a seeded order until the words are
    reached. The one document at the edge is taken in part, so a source gives
    its rounded target exactly; with ``whole_documents`` it is taken whole or not
    at all, whichever comes nearer to the target. ``taken`` never exceeds ``max_epochs * size``,
    and the same input and seed give the same mix. A null text has no words, a
    null source is a source of its own, rows stored twice are two documents, and
    an empty table gives no rows.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    order = F.xxhash64("doc_id", F.lit(seed))
    sized = (docs.select("doc_id", "source", word_count(text_or_empty()).alias("size"), order.alias("_order"))
             .withColumn("_part", F.pmod(F.shiftright("_order", 17), F.lit(PARTS)).cast("int"))).checkpoint()
    parts = sized.groupBy("source", "_part").agg(F.sum("size").alias("_words")).checkpoint()
    sources = parts.groupBy("source").agg(F.sum("_words").alias("source_size"))
    weighed = cyclic_weights(sources) if weights is None else weights
    plan = water_fill(sources.alias("s").join(weighed.alias("w"), F.col("s.source").eqNullSafe(F.col("w.source")))
                      .select("s.source", "source_size", "weight").checkpoint(), max_epochs, budget)
    before = F.sum("_words").over(Window.partitionBy("source").orderBy("_part")) - F.col("_words")
    starts = parts.select("source", "_part", before.alias("_before"))
    plan = (plan.alias("p").join(starts.alias("b"), F.col("p.source").eqNullSafe(F.col("b.source")))
            .select("p.source", "source_size", "target", "_part", "_before"))
    same = F.col("d.source").eqNullSafe(F.col("p.source")) & (F.col("d._part") == F.col("p._part"))
    in_part = Window.partitionBy("d.source", "d._part").orderBy("_order", "doc_id", "size")
    start = F.col("_before") + F.sum("size").over(in_part.rowsBetween(Window.unboundedPreceding, 0)) - F.col("size")
    whole = F.floor(F.col("target") / F.greatest("source_size", F.lit(1)))
    rest = F.round("target").cast("long") - whole * F.col("source_size")
    extra = F.greatest(F.lit(0), F.least("size", rest - start))
    if whole_documents:
        extra = F.when(2 * extra >= F.col("size"), F.col("size")).otherwise(F.lit(0))
    return (sized.alias("d").join(plan.alias("p"), same, "inner")
            .withColumn("_extra", extra)
            .select("doc_id", "d.source", "size", "source_size", "target",
                    (whole * F.col("size") + F.col("_extra")).cast("long").alias("taken")))


def _first_words(text: Column, n: Column) -> Column:
    return F.array_join(F.slice(F.split(F.regexp_replace(text, f"^{SPACES}", ""), SPACES), F.lit(1), n), " ")


def apply_mix(docs: DataFrame, taken: DataFrame) -> DataFrame:
    """The mixed corpus: each document as often as ``taken`` says, with the columns of ``docs``.

    A document taken in part appears once more with its first words. Documents
    of which nothing is taken, among them those without words, leave the mix.
    """
    plan = taken.filter(F.col("taken") > 0).dropDuplicates(["doc_id"]).select("doc_id", "size", "taken")
    row = lambda c: F.col("row").getField(c)
    left = (F.col("taken") - (F.col("time") - 1) * F.col("size")).cast("int")
    text = F.when(left >= F.col("size"), row("text")).otherwise(_first_words(row("text"), left))
    # The rows travel whole, so no column of theirs can clash with those of the plan.
    return (docs.select("doc_id", F.struct("*").alias("row")).join(plan, "doc_id", "inner")
            .withColumn("time", F.explode(F.sequence(F.lit(1), F.ceil(F.col("taken") / F.col("size")).cast("int"))))
            .select(*[(text if c == "text" else row(c)).alias(c) for c in docs.columns]))
