"""Near-duplicate documents by SimHash fingerprints and BK-trees.

Two 64-bit fingerprints that differ in at most r bits agree on at least one of
r + 1 bit ranges, so linked fingerprints always meet in a shard named by such a
range. Each shard becomes a BK-tree, where a node's children are keyed by their
distance to it, and a search follows only the edges within the radius.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetspark.llm.common import bound_text_batches, byte_texts, word_blocks
from fleetspark.operators.components import star_components
from fleetspark.session import ensure_checkpoint_dir

BITS = 64
SEED = 42
#: Fingerprints in one tree; shards with more are compared block by block in several tasks.
SHARD_ROWS = 32768


def simhash(text: bytes, shingle: int) -> int:
    """The fingerprint of a text's word shingles, repeats included; zero if it has no word."""
    ones, total, carry = np.zeros(BITS, dtype=np.int64), 0, []
    for block in word_blocks(text.lower()):
        words = carry + block
        if len(words) >= shingle:
            hashes = _shingle_hashes(words, shingle)
            ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(
                axis=0, dtype=np.int64)
            total += len(hashes)
            carry = words[len(words) - shingle + 1:]
        else:
            carry = words
    if not total:
        return xxhash.xxh64_intdigest(b" ".join(carry), SEED) if carry else 0
    return int(np.packbits(ones * 2 > total, bitorder="little").view(np.uint64)[0])


def _shingle_hashes(words: list[bytes], shingle: int) -> np.ndarray:
    joined = b" ".join(words)
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    ends = np.cumsum(lengths + 1) - 1
    starts = (ends - lengths).tolist()
    digest = xxhash.xxh64_intdigest
    return np.array([digest(joined[s:e], SEED) for s, e in zip(starts, ends[shingle - 1:].tolist())],
                    dtype=np.uint64)


def simhashes(docs: DataFrame, shingle: int) -> DataFrame:
    """``doc_id`` and ``fp``, the fingerprint as a signed long."""
    bound_text_batches(docs.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            prints = np.array([simhash(t, shingle) for t in byte_texts(b.column("text"))], dtype=np.uint64)
            yield pa.RecordBatch.from_arrays([b.column("doc_id"), pa.array(prints.view(np.int64))],
                                             names=["doc_id", "fp"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, fp long")


# --- trees --------------------------------------------------------------------

def merge_links(label: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Component labels after adding the links a-b; every label names a node of its component."""
    while True:
        la, lb = label[a], label[b]
        open_ = la != lb
        if not open_.any():
            return label
        a, b, la, lb = a[open_], b[open_], la[open_], lb[open_]
        np.minimum.at(label, np.maximum(la, lb), np.minimum(la, lb))
        while True:
            up = label[label]
            if (up == label).all():
                break
            label = up


class BKForest:
    """BK-trees over distinct codes, one tree per group; all trees grow and are searched level by level."""

    def __init__(self, codes: np.ndarray, group: np.ndarray, radius: int) -> None:
        n = len(codes)
        self.codes, self.radius = codes, radius
        self.parent = np.full(n, -1, dtype=np.int64)
        self.edge = np.zeros(n, dtype=np.int64)
        self.levels: list[np.ndarray] = []
        order = np.argsort(group, kind="stable")
        key, links = group[order], []
        first_of_group = None
        while len(order):
            head = np.concatenate([[True], key[1:] != key[:-1]])
            nodes = order[head]
            if first_of_group is None:
                first_of_group = nodes
                self.root = np.empty(n, dtype=np.int64)
                self.root[order] = nodes[np.cumsum(head) - 1]
            self.levels.append(nodes)
            below, rest = nodes[np.cumsum(head) - 1][~head], order[~head]
            gap = np.bitwise_count(codes[rest] ^ codes[below]).astype(np.int64)
            self.parent[rest], self.edge[rest] = below, gap
            near = gap <= radius
            links.append((rest[near], below[near]))
            key = below * (BITS + 1) + gap
            by_key = np.argsort(key, kind="stable")
            order, key = rest[by_key], key[by_key]
        self.label = merge_links(np.arange(n), *(np.concatenate(x) for x in zip(*links))) if links else np.arange(n)
        inner = np.flatnonzero(self.parent >= 0)
        self.children = inner[np.argsort(self.parent[inner], kind="stable")]
        self.count = np.bincount(self.parent[inner], minlength=n)
        self.start = np.cumsum(self.count) - self.count

    def _mixed(self) -> np.ndarray:
        """Nodes whose subtree holds more than one component."""
        mixed = np.zeros(len(self.codes), dtype=bool)
        for nodes in reversed(self.levels[1:]):
            up = self.parent[nodes]
            mixed[up[mixed[nodes] | (self.label[nodes] != self.label[up])]] = True
        return mixed

    def connect(self, visits: int = 1 << 21) -> np.ndarray:
        """Component labels under links of at most the radius within each tree.

        A subtree that lies wholly in the searching code's own component is
        skipped, so a crowd of near copies costs about one search, not all pairs.
        """
        n = len(self.codes)
        sizes = np.bincount(self.root, minlength=n)[self.root] if n else np.zeros(0, dtype=np.int64)
        queries = np.argsort(self.root, kind="stable")
        # Each block of searches visits a bounded number of nodes at once.
        block = np.cumsum(sizes[queries]) // visits if n else sizes
        for part in np.split(queries, np.flatnonzero(np.diff(block)) + 1) if n else []:
            mixed = self._mixed()
            q, node = part, self.root[part]
            found = []
            while len(q):
                useful = mixed[node] | (self.label[q] != self.label[node])
                q, node = q[useful], node[useful]
                gap = np.bitwise_count(self.codes[q] ^ self.codes[node]).astype(np.int64)
                hit = gap <= self.radius
                found.append((q[hit], node[hit]))
                kids = self.count[node]
                q, far = np.repeat(q, kids), np.repeat(gap, kids)
                first = np.repeat(self.start[node] - (np.cumsum(kids) - kids), kids)
                node = self.children[first + np.arange(len(q))]
                within = np.abs(self.edge[node] - far) <= self.radius
                q, node = q[within], node[within]
            if found:
                self.label = merge_links(self.label, *(np.concatenate(x) for x in zip(*found)))
        return self.label


def _links(radius: int, rows: int = 1 << 17):
    """Search complete shards, which arrive sorted by their key, and return each component as a star."""

    def solve(keys: np.ndarray, codes: np.ndarray) -> pa.RecordBatch:
        pairs = np.unique(np.stack([keys.view(np.uint64), codes], axis=1), axis=0)
        codes = np.ascontiguousarray(pairs[:, 1])
        label = BKForest(codes, np.unique(pairs[:, 0], return_inverse=True)[1].ravel(), radius).connect()
        linked = np.flatnonzero(label != np.arange(len(label)))
        return pa.RecordBatch.from_arrays([pa.array(codes[linked].view(np.int64)),
                                           pa.array(codes[label[linked]].view(np.int64))], names=["a", "b"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held_keys, held_codes, held = [], [], 0
        for batch in batches:
            held_keys.append(batch.column("shard").to_numpy())
            held_codes.append(batch.column("fp").to_numpy().view(np.uint64))
            held += batch.num_rows
            if held >= rows and batch.num_rows:
                keys, codes = np.concatenate(held_keys), np.concatenate(held_codes)
                done = int(np.flatnonzero(keys != keys[-1])[-1]) + 1 if keys[0] != keys[-1] else 0
                if done:
                    yield solve(keys[:done], codes[:done])
                held_keys, held_codes, held = [keys[done:]], [codes[done:]], len(keys) - done
        if held:
            yield solve(np.concatenate(held_keys), np.concatenate(held_codes))

    return run


def _shards(prints: DataFrame, max_bits: int) -> DataFrame:
    """``fp`` and ``shard``: each fingerprint once for every bit range, and once per block pair of a full shard."""
    n = max_bits + 1
    edges = [BITS * i // n for i in range(n + 1)]
    ranges = F.array(*[
        F.struct(F.lit(i).alias("range"),
                 F.shiftrightunsigned("fp", lo).bitwiseAND(F.lit((1 << (hi - lo)) - 1)).alias("value"))
        for i, (lo, hi) in enumerate(zip(edges, edges[1:]))])
    keyed = prints.select("fp", F.explode(ranges).alias("_k")).select("fp", "_k.range", "_k.value")
    crowded = (keyed.groupBy("range", "value").agg(F.count(F.lit(1)).alias("_n"))
               .filter(F.col("_n") > SHARD_ROWS)
               .select("range", "value", F.ceil(F.col("_n") / SHARD_ROWS).cast("int").alias("_blocks")))
    own = F.pmod(F.xxhash64("fp", F.lit(7)), F.col("_blocks")).cast("int")
    return (keyed.join(crowded, ["range", "value"], "left")
            .withColumn("_blocks", F.coalesce("_blocks", F.lit(1)))
            .withColumn("_own", own)
            .withColumn("_other", F.explode(F.sequence(F.lit(0), F.col("_blocks") - 1)))
            .select("fp", F.xxhash64("range", "value", F.least("_own", "_other"), F.greatest("_own", "_other"))
                    .alias("shard")))


def near_duplicates(docs: DataFrame, shingle: int = 4, max_bits: int = 4) -> DataFrame:
    """Group documents whose SimHash fingerprints are linked by at most ``max_bits`` differing bits.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. Returns
    ``doc_id, fingerprint, component_id``, where ``component_id`` is the smallest
    id reachable over links. Words are split at ASCII white space and A-Z is
    lower-cased. A text with fewer than ``shingle`` words is one shingle; a null,
    empty or blank text has fingerprint zero. Repeated rows give repeated
    results. Rows without an id are left out. An empty table gives no rows.

    Equal fingerprints are merged before the search, so copies cost nothing
    there. The expected shard size is n / 2**(64 / (max_bits + 1)).
    """
    ensure_checkpoint_dir(docs.sparkSession)
    prints = simhashes(docs.filter(F.col("doc_id").isNotNull()), shingle).checkpoint()
    firsts = prints.groupBy("fp").agg(F.min("doc_id").alias("_first"))
    shards = _shards(firsts.select("fp"), max_bits)
    links = shards.repartition("shard").sortWithinPartitions("shard").mapInArrow(_links(max_bits), "a long, b long")
    groups = star_components(links).select(F.col("node").alias("fp"), "root")
    rooted = firsts.join(groups, "fp", "left").withColumn("root", F.coalesce("root", "fp"))
    lowest = rooted.groupBy("root").agg(F.min("_first").alias("component_id"))
    named = rooted.join(lowest, "root", "inner").select("fp", "component_id")
    return (prints.join(named, "fp", "inner")
            .select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id"))


def drop_near_duplicates(docs: DataFrame, shingle: int = 4, max_bits: int = 4) -> DataFrame:
    """The document with the smallest id of each group, with all its columns."""
    first = (near_duplicates(docs, shingle, max_bits).filter(F.col("doc_id") == F.col("component_id"))
             .select("doc_id").distinct())
    return docs.join(first, "doc_id", "left_semi").select(*[F.col(f"`{c}`") for c in docs.columns])
