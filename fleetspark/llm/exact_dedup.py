"""Exact duplicates by polynomial fingerprints that are built from chunks.

A text is a number in base B modulo a prime. The hash of a chunk, shifted by
the chunk's place (times B to the power of the bytes before it), is its share
of that number, and the shares simply add up. So the chunks of a huge document
are separate rows that any task may hash, in any order, and Spark's partial
aggregation sums them. Texts with equal fingerprints are then compared chunk by
chunk before they count as equal.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetspark.llm.common import bound_text_batches, single_spaced, text_or_empty
from fleetspark.session import ensure_checkpoint_dir

CHUNK = 1 << 18
#: (prime, base) of the two independent fingerprints; both primes lie just below 2**31.
FIELDS = ((2147483647, 911382323), (2147483629, 972663749))


def powers(prime: int, base: int, n: int = CHUNK) -> np.ndarray:
    """base**0 .. base**(n-1) modulo prime, by repeated doubling."""
    out = np.ones(1, dtype=np.uint64)
    while len(out) < n:
        out = np.concatenate([out, out * np.uint64(pow(base, len(out), prime)) % np.uint64(prime)])
    return out[:n]


def chunk_share(chunk: bytes, place: int, field: int, table: np.ndarray, size: int = CHUNK) -> int:
    """What a chunk adds to its text's fingerprint, given that ``place`` chunks come before it."""
    prime, base = FIELDS[field]
    # A chunk has at most 2**18 bytes, so the sum stays below 2**57.
    own = int(np.dot(np.frombuffer(chunk, np.uint8).astype(np.uint64), table[:len(chunk)])) % prime
    return own * pow(base, place * size, prime) % prime if place else own


def _hash_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    tables = [powers(*f) for f in FIELDS]
    for b in batches:
        chunks, places = b.column("chunk").to_pylist(), b.column("chunk_no").to_pylist()
        shares = [pa.array([chunk_share(c, p, f, tables[f]) for c, p in zip(chunks, places)], pa.int64())
                  for f in range(2)]
        yield pa.RecordBatch.from_arrays(
            [b.column("doc_id"), b.column("text_sha256"), b.column("n_bytes"), b.column("chunk_no"), *shares],
            names=["doc_id", "text_sha256", "n_bytes", "chunk_no", "h0", "h1"])


def _chunk_rows(docs: DataFrame, *carry: str) -> DataFrame:
    """One row per chunk of each text, white space normalised; an empty text has one empty chunk."""
    data = docs.select("doc_id", *carry, single_spaced(text_or_empty()).cast("binary").alias("_data"))
    last = F.floor(F.greatest(F.length("_data") - 1, F.lit(0)) / CHUNK).cast("int")
    pieces = F.transform(F.sequence(F.lit(0), last),
                         lambda i: F.substring(F.col("_data"), i * CHUNK + 1, F.lit(CHUNK)))
    own = [] if carry else [F.sha2("_data", 256).alias("text_sha256"),
                            F.length("_data").cast("long").alias("n_bytes")]
    return data.select("doc_id", *carry, *own, F.posexplode(pieces).alias("chunk_no", "chunk"))


def fingerprints(docs: DataFrame) -> DataFrame:
    """``doc_id, text_sha256, n_bytes, f0, f1``: one row per document id and text."""
    bound_text_batches(docs.sparkSession)
    shares = _chunk_rows(docs).mapInArrow(
        _hash_chunks, "doc_id long, text_sha256 string, n_bytes long, chunk_no int, h0 long, h1 long")
    # A row that is stored m times adds every share m times, so dividing by m is exact.
    rows = F.sum(F.when(F.col("chunk_no") == 0, 1).otherwise(0))
    return (shares.groupBy("doc_id", "text_sha256", "n_bytes")
            .agg(*[F.sum(f"h{i}").alias(f"_s{i}") for i in range(2)], rows.alias("_rows"))
            .select("doc_id", "text_sha256", "n_bytes",
                    *[F.expr(f"(_s{i} div _rows) % {FIELDS[i][0]}").alias(f"f{i}") for i in range(2)]))


def exact_duplicates(docs: DataFrame) -> DataFrame:
    """Group the documents whose texts are equal up to white space.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. Returns
    ``doc_id, keep_id, group_size, kept, text_sha256``: the smallest id of a
    group stays. A null text counts as empty, and empty texts equal each other.
    A document stored twice with one text counts once. Rows without an id cannot
    be referred to and are left out. An empty table gives no rows.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    docs = docs.filter(F.col("doc_id").isNotNull())
    mark = ["f0", "f1", "n_bytes"]
    prints = fingerprints(docs).checkpoint()
    # Tables of repeated fingerprints are stored on their own, so that joins with them can split a
    # fingerprint that a third of all documents have.
    shared = prints.groupBy(*mark).agg(F.count(F.lit(1)).alias("_n")).filter("_n > 1").drop("_n").checkpoint()
    suspects = prints.join(shared, mark, "left_semi").select("doc_id", *mark).distinct()
    # Equal texts have equal chunks at every place. Minimum and maximum are merged on the map
    # side first, so thousands of copies of a chunk travel as one row per task.
    chunks = _chunk_rows(docs.select("doc_id", "text").join(suspects, "doc_id", "inner"), *mark)
    clashes = (chunks.groupBy(*mark, "chunk_no").agg((F.min("chunk") != F.max("chunk")).alias("_differs"))
               .filter("_differs").select(*mark).distinct().withColumn("_clash", F.lit(True)))
    # Different texts with one fingerprint are told apart by their digest.
    classed = (prints.join(clashes, mark, "left")
               .withColumn("_class", F.when(F.col("_clash"), F.col("text_sha256")).otherwise(F.lit("")))
               .drop("_clash")).checkpoint()
    groups = (classed.groupBy(*mark, "_class")
              .agg(F.min("doc_id").alias("_keep"), F.count(F.lit(1)).alias("_size"))
              .filter("_size > 1")).checkpoint()
    keep = F.coalesce("_keep", "doc_id")
    return (classed.join(groups, [*mark, "_class"], "left")
            .select("doc_id", keep.alias("keep_id"), F.coalesce("_size", F.lit(1).cast("long")).alias("group_size"),
                    (F.col("doc_id") == keep).alias("kept"), "text_sha256"))


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """The documents that stay, with all their columns; a row stored twice stays once."""
    kept = exact_duplicates(docs).filter("kept").select("doc_id", "text_sha256")
    digest = F.sha2(single_spaced(text_or_empty()).cast("binary"), 256)
    once = Window.partitionBy("doc_id", "text_sha256").orderBy("text_sha256")
    # The rows travel whole, so no column of theirs can clash with those added here.
    return (docs.select("doc_id", digest.alias("text_sha256"), F.struct("*").alias("row"))
            .join(kept, ["doc_id", "text_sha256"], "left_semi")
            .withColumn("copy", F.row_number().over(once)).filter("copy = 1").select("row.*"))
