"""How far the sources of each language differ in their use of words.

Every source gets smoothed shares of the terms its language knows. The distance
between two sources is the sum of the differences over all terms. Most terms are
missing from most sources, so sources are never compared term by term. As in
Gustavson's sparse product, each source walks through its own terms only, finds in
a term-major index who else has them, and adds to one dense row with a place for
every peer. What the missing terms contribute follows from the share that a
source gives to a term it never uses.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetspark.llm.common import bound_text_batches, byte_texts, text_or_empty, word_blocks
from fleetspark.session import ensure_checkpoint_dir

#: Terms are runs of ASCII letters and all characters beyond ASCII; A-Z count as a-z.
_LETTERS = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or 97 <= b <= 122 else 32 for b in range(256))
#: Counts that a task holds before it hands them on.
HELD_TERMS = 1 << 19
#: Places in the dense rows of one task, and postings in the part of the index that it reads.
ROW_PLACES, INDEX_POSTINGS = 1 << 21, 1 << 20
#: Shares are whole numbers of billionths.
UNIT = 1_000_000_000


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Uses of each term and documents that have it, by language and source.

    Each language and source also gives one row with an empty term, so that those without terms stay known.
    """
    held: dict[tuple[str, str], tuple[Counter, Counter]] = defaultdict(lambda: (Counter({b"": 0}), Counter()))

    def rows() -> Iterator[pa.RecordBatch]:
        for (lang, source), (uses, docs) in held.items():
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * len(uses), pa.string()), pa.array([source] * len(uses), pa.string()),
                 pa.array(list(uses), pa.binary()).cast(pa.string()), pa.array(uses.values(), pa.int64()),
                 pa.array([docs[t] for t in uses], pa.int64())], names=["lang", "source", "term", "n", "docs"])

    for b in batches:
        for lang, source, text in zip(b.column("lang").to_pylist(), b.column("source").to_pylist(), byte_texts(b.column("text"))):
            uses, docs = held[lang, source]
            seen: set[bytes] = set()
            for words in word_blocks(text.translate(_LETTERS)):
                uses.update(words)
                seen.update(words)
            docs.update(seen)
        if sum(len(uses) for uses, _ in held.values()) >= HELD_TERMS:
            yield from rows()
            held.clear()
    yield from rows()


def term_counts(docs: DataFrame) -> DataFrame:
    """``lang, source, term, n, docs``: uses of each term and documents that have it; nulls count as empty."""
    bound_text_batches(docs.sparkSession)
    return (docs.select(*[text_or_empty(c).alias(c) for c in ("lang", "source", "text")])
            .mapInArrow(_count_terms, "lang string, source string, term string, n long, docs long")
            .groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs")))


def _share(n: Column, total: Column, terms: Column, smoothing: int) -> Column:
    """``1 + floor(UNIT * (n + smoothing) / (total + smoothing * terms))`` in whole numbers of any size."""
    big = lambda c: c.cast("decimal(19,0)")
    whole = F.call_function("div", big(n + smoothing) * F.lit(UNIT).cast("decimal(10,0)"),
                            big(F.greatest(total + smoothing * terms, F.lit(1))))
    return 1 + whole


def _ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """All positions of the given ranges, one range after the other."""
    return np.repeat(starts - (np.cumsum(lengths) - lengths), lengths) + np.arange(lengths.sum())


def _scatter(heads: pa.Table, index: pa.Table) -> pa.Table:
    """Dense rows of a block of sources over one part of their language's index.

    ``heads`` has one row: the range of sources, and for every source of the
    language the share of a term it never uses. Each pair's distance is the sum
    of its rows' values over all parts.
    """
    head = heads.to_pylist()[0]
    never, peers = np.array(head["never"], dtype=np.int64), np.arange(len(head["never"]))
    lists = index.column("postings").combine_chunks()
    starts, (who, share) = lists.offsets.to_numpy(), (c.to_numpy() for c in lists.values.flatten())
    term = np.repeat(np.arange(len(lists)), np.diff(starts))
    order = np.argsort(who, kind="stable")
    rows = range(head["first"], min(head["first"] + head["rows"], len(never)))
    bounds = np.searchsorted(who[order], np.arange(rows.start, rows.stop + 1))
    out = []
    for g in rows:
        own = order[bounds[g - rows.start]:bounds[g - rows.start + 1]]
        apart = np.abs(never - never[g])
        # Own terms against peers that never use them, beyond what unused terms would give.
        ranked = np.sort(share[own])
        total, below = np.concatenate([[0], np.cumsum(ranked)]), np.searchsorted(ranked, never)
        row = never * (2 * below - len(own)) + total[-1] - 2 * total[below] - len(own) * apart
        if head["part"] == 0:
            row = row + np.where(peers > g, head["terms"] * apart, 0)
        # Terms that both use: take back what was added for either side. Every pair is corrected in its first row.
        sizes = starts[term[own] + 1] - starts[term[own]]
        at = _ranges(starts[term[own]], sizes)
        mine = np.repeat(share[own], sizes)[who[at] > g]
        at = at[who[at] > g]
        peer, theirs = who[at], share[at]
        both = np.abs(mine - theirs) - np.abs(mine - never[peer]) - np.abs(theirs - never[g]) + apart[peer]
        # Sums of shares stay far below 2^53, so adding them up as doubles is exact.
        row = row + np.bincount(peer, both, len(never)).astype(np.int64)
        others = peers != g
        out.append((np.minimum(peers, g)[others], np.maximum(peers, g)[others], row[others]))
    a, b, value = (np.concatenate(c).astype(np.int64) for c in zip(*out))
    return pa.table({"lang": pa.array([head["lang"]] * len(a), pa.string()), "a": a, "b": b, "value": value})


def _distances(groups: DataFrame, postings: DataFrame) -> DataFrame:
    """``lang, a, b, value``: the distance of every pair of a language's sources, by their numbers (a < b)."""
    never = F.transform(F.array_sort(F.collect_list(F.struct("place", "never"))), lambda g: g.getField("never"))
    langs = (groups.groupBy("lang").agg(never.alias("never"), F.max("terms").alias("terms"), F.sum("used").alias("_n"))
             .withColumn("rows", F.greatest(F.lit(1), F.floor(F.lit(ROW_PLACES) / F.size("never"))).cast("int"))
             .withColumn("parts", (1 + F.floor(F.col("_n") / INDEX_POSTINGS)).cast("int")))
    every = lambda n: F.explode(F.sequence(F.lit(0), n - 1))
    heads = (langs.withColumn("block", every(F.ceil(F.size("never") / F.col("rows")).cast("int")))
             .withColumn("part", every(F.col("parts")))
             .select("lang", "block", "part", "rows", (F.col("block") * F.col("rows")).alias("first"), "terms", "never"))
    # A term goes to the blocks of those sources that have it, with all its postings. The new name of the
    # language keeps both sides of the cogroup apart.
    blocks = F.array_distinct(F.transform("postings", lambda p: F.floor(p.getField("place") / F.col("rows")).cast("int")))
    index = (postings.groupBy("lang", "term").agg(F.collect_list(F.struct("place", "share")).alias("postings"))
             .join(langs.select("lang", "rows", "parts"), "lang", "inner")
             .select(F.col("lang").alias("_lang"), F.explode(blocks).alias("block"), F.pmod(F.xxhash64("term"), F.col("parts")).cast("int").alias("part"),
                     "postings"))
    return (heads.groupBy("lang", "block", "part").cogroup(index.groupBy("_lang", "block", "part")).applyInArrow(_scatter, "lang string, a long, b long, value long")
            .groupBy("lang", "a", "b").agg(F.sum("value").alias("value")))


def source_divergence(docs: DataFrame, min_docs: int = 30, smoothing: int = 5, top_terms: int = 50) -> DataFrame:
    """How much each source's use of words differs from other sources and from its language.

    ``docs`` needs ``text, lang, source``; other columns are ignored and nulls
    count as empty strings. A language keeps the terms that at least ``min_docs``
    of its documents have. With N uses of V kept terms, a term used n times has
    the share ``1 + floor(10^9 (n + smoothing) / (N + smoothing V))``. Returns
    ``lang, source, part, item, value, rank``:

    * part ``pair``: every other source of the language as ``item``, with the sum of
      the differences between both sources' shares over all kept terms;
    * part ``term``: the ``top_terms`` terms that the source uses more than its
      language does, with the difference in share.

    Ranks start at 1 for the largest value, ties in order of the item's bytes. A
    source without terms is compared like any other; rows stored twice are two
    documents; an empty table gives no rows.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    same_term = Window.partitionBy("lang", "term")
    kept = (term_counts(docs).withColumn("lang_docs", F.sum("docs").over(same_term))
            .withColumn("lang_n", F.sum("n").over(same_term))
            # One of a term's rows counts for the language.
            .withColumn("_first", F.col("source") == F.min("source").over(same_term))
            .filter((F.col("lang_docs") >= min_docs) | (F.col("term") == ""))
            .select("lang", "source", "term", "n", "lang_n", "_first")).checkpoint()
    term = F.col("term") != ""
    of_lang = Window.partitionBy("lang")
    groups = (kept.groupBy("lang", "source").agg(F.sum("n").alias("total"), F.count(F.when(term, 1)).alias("used"),
                                                 F.count(F.when(term & F.col("_first"), 1)).alias("_terms"))
              .withColumn("terms", F.sum("_terms").over(of_lang)).withColumn("lang_total", F.sum("total").over(of_lang))
              .withColumn("place", F.row_number().over(of_lang.orderBy("source")) - 1)
              .withColumn("never", _share(F.lit(0), F.col("total"), F.col("terms"), smoothing))
              .drop("_terms")).checkpoint()
    postings = (kept.filter(term).join(groups.drop("used", "never"), ["lang", "source"], "inner")
                .withColumn("share", _share(F.col("n"), F.col("total"), F.col("terms"), smoothing)))
    place = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item"))
    ranked = lambda df, part: df.select("lang", "source", F.lit(part).alias("part"), "item", "value", place.alias("rank"))
    usual = _share(F.col("lang_n"), F.col("lang_total"), F.col("terms"), smoothing)
    above = (postings.withColumn("value", F.col("share") - usual).filter(F.col("value") > 0)
             .withColumnRenamed("term", "item"))
    name = lambda place, out: groups.select("lang", F.col("place").cast("long").alias(place), F.col("source").alias(out))
    pairs = _distances(groups, postings).join(name("a", "_a"), ["lang", "a"], "inner").join(name("b", "_b"), ["lang", "b"], "inner")
    both_ways = F.array(*[F.struct(F.col(x).alias("source"), F.col(y).alias("item")) for x, y in (("_a", "_b"), ("_b", "_a"))])
    pairs = pairs.select("lang", "value", F.inline(both_ways))
    return ranked(pairs, "pair").unionByName(ranked(above, "term").filter(F.col("rank") <= top_terms))


# The same by comparing every pair of sources term by term (DuckDB).
SOURCE_DIVERGENCE_SQL = r"""
WITH d AS (
  SELECT row_number() OVER () AS id, coalesce(lang, '') AS lang, coalesce(source, '') AS source,
         translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS text
  FROM documents
),
w AS (SELECT id, lang, source, unnest(regexp_extract_all(text, '[^\x00-\x40\x5B-\x60\x7B-\x7F]+')) AS term FROM d),
kept AS (SELECT lang, term, count(*) AS n FROM w GROUP BY ALL HAVING count(DISTINCT id) >= 30),
v AS (SELECT lang, count(*) AS terms, sum(n) AS total FROM kept GROUP BY ALL),
g AS (SELECT DISTINCT lang, source FROM d),
uses AS (
  SELECT g.lang, g.source, k.term, count(w.id) AS n, any_value(k.n) AS lang_n
  FROM g JOIN kept k USING (lang) LEFT JOIN w ON w.lang = g.lang AND w.source = g.source AND w.term = k.term
  GROUP BY ALL
),
s AS (
  SELECT u.*, 1 + (1000000000 * (n + 5)::HUGEINT) // (sum(n) OVER (PARTITION BY u.lang, source) + 5 * terms) AS p,
         1 + (1000000000 * (lang_n + 5)::HUGEINT) // (total + 5 * terms) AS q
  FROM uses u JOIN v USING (lang)
),
found AS (
  SELECT a.lang, a.source, 'pair' AS part, b.source AS item, coalesce(sum(abs(x.p - y.p)), 0) AS value
  FROM g a JOIN g b ON a.lang = b.lang AND a.source <> b.source
  LEFT JOIN s x ON x.lang = a.lang AND x.source = a.source
  LEFT JOIN s y ON y.lang = b.lang AND y.source = b.source AND y.term = x.term
  GROUP BY ALL
  UNION ALL
  SELECT lang, source, 'term', term, p - q FROM s WHERE n > 0 AND p > q
)
SELECT lang, source, part, item, CAST(value AS BIGINT) AS value, CAST(rank AS INTEGER) AS rank FROM (
  SELECT *, row_number() OVER (PARTITION BY lang, source, part ORDER BY value DESC, item) AS rank FROM found
) WHERE part = 'pair' OR rank <= 50
"""
