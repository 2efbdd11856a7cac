"""Helpers shared by the corpus operators: words, long texts, batches and labelled samples."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: One or more of space, tab, line feed, vertical tab, form feed and carriage return.
SPACES = r"[\x20\x09-\x0D]+"
WORD = r"[^\x20\x09-\x0D]+"
#: Matches only where replacing SPACES by one space changes the text, so single spaces cost nothing.
_UNEVEN_SPACES = r"[\x09-\x0D][\x20\x09-\x0D]*|\x20[\x20\x09-\x0D]+"
TEXT_BATCH_ROWS = 128


def bound_text_batches(spark: SparkSession, rows: int = TEXT_BATCH_ROWS) -> None:
    """Let at most ``rows`` texts travel to a Python worker at once.

    Spark sends 10,000 rows per Arrow batch by default, which long documents
    turn into gigabytes. A smaller setting of the session is left alone.
    """
    key = "spark.sql.execution.arrow.maxRecordsPerBatch"
    now = int(spark.conf.get(key, "10000"))
    if now <= 0 or now > rows:
        spark.conf.set(key, str(rows))


def text_or_empty(col: str | Column = "text") -> Column:
    return F.coalesce(F.col(col) if isinstance(col, str) else col, F.lit(""))


def single_spaced(col: Column) -> Column:
    """The text with every run of white space replaced by one space."""
    return F.regexp_replace(col, _UNEVEN_SPACES, " ")


def word_count(col: Column) -> Column:
    return F.regexp_count(col, F.lit(WORD)).cast("long")


def byte_texts(column: pa.Array) -> list[bytes]:
    """UTF-8 bytes of a text column; null counts as empty."""
    return [t or b"" for t in column.cast(pa.binary()).to_pylist()]


def cut_points(data: bytes, size: int) -> Iterator[tuple[int, int]]:
    """Ranges of about ``size`` bytes that cover ``data`` and end at white space where there is any."""
    start, n = 0, len(data)
    while start < n:
        end = start + size
        if end < n:
            ends = [i for i in (data.find(b, end, end + size) for b in (b" ", b"\n")) if i >= 0]
            end = min(ends) if ends else _next_space(data, end)
        end = min(end, n)
        yield start, end
        start = end


def _next_space(data: bytes, start: int) -> int:
    ends = [i for i in (data.find(b, start) for b in (b" ", b"\n", b"\t", b"\r", b"\v", b"\f")) if i >= 0]
    return min(ends) if ends else len(data)


def word_blocks(data: bytes, size: int = 1 << 20) -> Iterator[list[bytes]]:
    """The words of a text in order, in lists of bounded size, so a huge text never becomes one list."""
    for start, end in cut_points(data, size):
        words = data[start:end].split()
        if words:
            yield words


def held_out(doc_id: str = "doc_id", folds: int = 5) -> Column:
    """Rows kept apart from training: crc32 of the id's decimal text is a multiple of ``folds``."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % folds == 0, F.lit(False))


def any_span(text: Column, size: int) -> Column:
    """At most ``size`` characters of a text, from a place that a hash of the id ``doc_id`` picks."""
    starts = F.greatest(F.length(text) - size + 1, F.lit(1))
    return F.substring(text, F.pmod(F.xxhash64("doc_id"), starts).cast("int") + 1, F.lit(size))


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, max_rows: int, max_chars: int,
                    train: Column | None = None) -> list[tuple[str, object]]:
    """A repeatable sample of labelled texts for fitting a model on the driver.

    The smallest ``max_rows`` label rows by a hash of the id are drawn, and at
    most ``max_chars`` characters from anywhere in each text, so the sample's size has
    a fixed bound. Rows without id, label or text take no part.
    """
    if train is not None:
        labels = labels.filter(train)
    ids = (labels.filter(F.col("doc_id").isNotNull() & F.col(label).isNotNull())
           .select(F.col("doc_id").alias("_id"), F.col(label).alias("_label"))
           .orderBy(F.xxhash64("_id"), "_id", "_label").limit(max_rows))
    found = (docs.filter(F.col("text").isNotNull())
             .select("doc_id", any_span(F.col("text"), max_chars).alias("_text"))
             .join(F.broadcast(ids), F.col("doc_id") == F.col("_id"), "inner")
             .select("_id", "_text", "_label"))
    rows = sorted(found.collect(), key=lambda r: (r["_id"], str(r["_label"]), r["_text"]))
    return [(r["_text"], r["_label"]) for r in rows]
