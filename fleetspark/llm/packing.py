"""Packing tokenised documents into fixed-length training sequences.

Every task packs its own pieces best-fit into sequences and sets the nearly
full ones aside. The rest travel on as single items, residual space and all, to
fewer tasks, which pack them again, and so on up a tree.
"""

from __future__ import annotations

import json
import re
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetspark.llm.common import bound_text_batches, text_or_empty
from fleetspark.session import ensure_checkpoint_dir

#: How byte-level BPE splits a text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Characters that are tokenised at once. A space between two word characters always starts a token.
SPAN = 1 << 18
_BETWEEN_WORDS = re.compile(r"(?<=\w) (?=\w)")
#: Items that one task packs together, and tokens a sequence may lack and still count as full.
ITEMS = 100_000
SLACK = 2
PIECE = np.dtype([("doc_id", "<i8"), ("piece", "<i4"), ("start", "<i8"), ("length", "<i4"), ("crc", "<u4"),
                  ("offset", "<i4")])


def byte_bpe(path: str) -> tiktoken.Encoding:
    """A byte-level BPE vocabulary of a ``tokenizers`` JSON file, as a faster encoder with the same ids.

    Such files write each byte as a printable character: printable Latin-1 as
    itself, the others from code point 256 on. Tokens that the file adds to the
    vocabulary keep their own ids where a text contains them.
    """
    with open(path, encoding="utf-8") as f:
        spec = json.load(f)
    if spec["model"]["type"] != "BPE" or "ByteLevel" not in json.dumps(spec["pre_tokenizer"]):
        raise ValueError(f"{path} is no byte-level BPE vocabulary")
    plain = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174]
    byte_of = {chr(b): b for b in plain}
    byte_of |= {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in set(plain))}
    special = {t["content"]: t["id"] for t in spec.get("added_tokens", [])}
    ranks = {bytes(byte_of[c] for c in token): i for token, i in spec["model"]["vocab"].items() if token not in special}
    return tiktoken.Encoding("byte_bpe", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=special)


def encode(tokenizer: tiktoken.Encoding, text: str, end: int) -> np.ndarray:
    """Token ids of a whole text and the id that ends a document."""
    parts, start = [], 0
    while start < len(text):
        cut = _BETWEEN_WORDS.search(text, start + SPAN) if len(text) > start + SPAN else None
        stop = cut.start() if cut else len(text)
        parts.append(np.asarray(tokenizer.encode_to_numpy(text[start:stop], allowed_special="all"), dtype="<u4"))
        start = stop
    return np.concatenate([*parts, np.array([end], dtype="<u4")])


def best_fit(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Bin and offset of each item: longest first, into the fullest bin that still has room.

    Bins are kept by free space, and a bit mask of the spaces in use finds the
    smallest one that fits, so an item costs the same however many bins are open.
    """
    bins, offsets = np.empty(len(lengths), dtype=np.int64), np.empty(len(lengths), dtype=np.int64)
    by_space: list[list[int]] = [[] for _ in range(capacity + 1)]
    mask, made = 0, 0
    for i in np.argsort(-lengths, kind="stable").tolist():
        n = int(lengths[i])
        fits = mask >> n
        if fits:
            space = n + (fits & -fits).bit_length() - 1
            b = by_space[space].pop()
            if not by_space[space]:
                mask &= ~(1 << space)
        else:
            space, b, made = capacity, made, made + 1
        bins[i], offsets[i] = b, capacity - space
        if space > n:
            by_space[space - n].append(b)
            mask |= 1 << (space - n)
    return bins, offsets


def _merge(used: np.ndarray, members: list[np.ndarray], capacity: int) -> Iterator[tuple[int, np.ndarray]]:
    """Pack sequences as items; yields the used length and pieces of each new sequence."""
    bins, offsets = best_fit(used, capacity)
    order = np.lexsort((offsets, bins))
    for part in np.split(order, np.flatnonzero(np.diff(bins[order])) + 1) if len(order) else []:
        moved = []
        for i in part.tolist():
            m = members[i].copy()
            m["offset"] += offsets[i]
            moved.append(m)
        yield int(used[part].sum()), np.concatenate(moved)


def _packer(capacity: int, level: int):
    """Pack every ``ITEMS`` rows of ``used, pieces`` that reach a task."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        made = level << 56 | TaskContext.get().partitionId() << 32
        used, members = [], []

        def packed() -> Iterator[pa.RecordBatch]:
            nonlocal made
            done = list(_merge(np.array(used, dtype=np.int64), members, capacity))
            for i in range(0, len(done), 4096):
                part = done[i:i + 4096]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(range(made, made + len(part)), pa.int64()), pa.array([u for u, _ in part], pa.int32()),
                     pa.array([m.tobytes() for _, m in part], pa.binary())], names=["sequence_id", "used", "pieces"])
                made += len(part)
            used.clear()
            members.clear()

        for b in batches:
            used.extend(b.column("used").to_pylist())
            members.extend(np.frombuffer(p, PIECE) for p in b.column("pieces").to_pylist())
            if len(used) >= ITEMS:
                yield from packed()
        if used:
            yield from packed()

    return run


def _cutter(tokenizer_path: str, capacity: int, end: int):
    """Tokenise documents and cut those longer than a sequence; every piece becomes a sequence of its own."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = byte_bpe(tokenizer_path)
        for b in batches:
            used, members = [], []
            for doc_id, text in zip(b.column("doc_id").to_pylist(), b.column("text").to_pylist()):
                ids = encode(tokenizer, text, end)
                first = len(ids) % capacity or min(capacity, len(ids))
                cuts = [0, *range(first, len(ids) + 1, capacity)]
                for k, (i, j) in enumerate(zip(cuts, cuts[1:])):
                    used.append(j - i)
                    members.append(np.array([(doc_id, k, i, j - i, zlib.crc32(ids[i:j].tobytes()), 0)], PIECE).tobytes())
            yield pa.RecordBatch.from_arrays([pa.array(used, pa.int32()), pa.array(members, pa.binary())],
                                             names=["used", "pieces"])

    return run


def _unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for b in batches:
        members = [np.frombuffer(p, PIECE) for p in b.column("pieces").to_pylist()]
        if members:
            m = np.concatenate(members)
            sequence = np.repeat(b.column("sequence_id").to_numpy(), [len(x) for x in members])
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.ascontiguousarray(m[c]).astype(np.int64)) for c in ("doc_id",)]
                + [pa.array(np.ascontiguousarray(m["piece"]))]
                + [pa.array(np.ascontiguousarray(m[c]).astype(np.int64)) for c in ("start", "length", "crc")]
                + [pa.array(sequence), pa.array(np.ascontiguousarray(m["offset"]).astype(np.int64))],
                names=["doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset"])


def pack(docs: DataFrame, tokenizer_path: str, capacity: int = 1024, end: int = 2) -> DataFrame:
    """Pack documents into as few sequences of at most ``capacity`` tokens as best-fit finds.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. A document
    is its token ids and ``end``. Only longer ones are cut, into full pieces
    after a first one that may be shorter. Returns per piece ``doc_id, piece,
    start, length, ids_crc32, sequence_id, offset``. A null text is empty, so the
    document is the end token alone. A row stored twice is packed twice. Rows
    without an id are left out. An empty table gives no rows.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    bound_text_batches(docs.sparkSession)
    schema = "sequence_id long, used int, pieces binary"
    pieces = (docs.filter(F.col("doc_id").isNotNull()).select("doc_id", text_or_empty().alias("text"))
              .mapInArrow(_cutter(tokenizer_path, capacity, end), "used int, pieces binary"))
    packed = pieces.mapInArrow(_packer(capacity, 0), schema).checkpoint()
    full = packed.filter(F.col("used") >= capacity - SLACK)
    level, items = 0, None
    while True:
        rest = packed.filter(F.col("used") < capacity - SLACK)
        before, items = items, rest.count()
        tasks = -(-items // ITEMS)
        # One task has seen all that is left, or another round would save less than one sequence in 200.
        if items <= 1 or before is not None and (last_tasks == 1 or items > 0.995 * before):
            break
        level, last_tasks = level + 1, tasks
        packed = (rest.repartition(tasks, "sequence_id").mapInArrow(_packer(capacity, level), schema)).checkpoint()
        full = full.unionByName(packed.filter(F.col("used") >= capacity - SLACK))
    return full.unionByName(rest).mapInArrow(
        _unpack, "doc_id long, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long")
