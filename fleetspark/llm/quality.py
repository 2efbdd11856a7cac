"""Document quality by gradient-boosted trees over simple statistics of a text.

Trees are grown on histograms of binned features. A fitted ensemble is three
arrays (feature, threshold and leaf value of every tree), so a whole batch of
documents walks all trees at once.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame

from fleetspark.llm.common import bound_text_batches, byte_texts, labelled_sample, word_blocks

#: Words within which repetition is counted. A longer text repeats more by nature, which must not count against it.
SPAN = 256
BINS, DEPTH, TREES, RATE = 32, 3, 80, 0.15
FEATURES = ("log_words", "mean_word_bytes", "distinct_share", "top_word_share", "repeat_share", "upper_share",
            "digit_share", "symbol_share", "stop_share", "pipe_share", "beyond_ascii_share", "line_words",
            "distinct_line_share", "endings_share")
_UPPER = np.arange(65, 91)
_DIGIT = np.arange(48, 58)
_SYMBOL = np.frombuffer(b"#$%&*+/<=>@[\\]^_{|}~!?", np.uint8)
_STOP = np.frombuffer(b".,;:", np.uint8)


def text_statistics(text: bytes) -> np.ndarray:
    """The values named by ``FEATURES`` over the whole text; an empty text has zeros."""
    words = distinct = repeats = top = endings = 0
    for block in word_blocks(text):
        words += len(block)
        repeats += sum(map(eq, block, block[1:]))
        for start in range(0, len(block), SPAN):
            seen = Counter(block[start:start + SPAN])
            distinct += len(seen)
            top += max(seen.values())
            endings += len({w[-3:] for w in seen})
    if not words:
        return np.zeros(len(FEATURES))
    counts = np.zeros(256, dtype=np.int64)
    raw = np.frombuffer(text, np.uint8)
    for start in range(0, len(raw), 1 << 20):
        counts += np.bincount(raw[start:start + (1 << 20)], minlength=256)
    letters = max(1, len(raw) - int(counts[:33].sum()))
    lines = [x for x in text.split(b"\n") if x.strip()]
    return np.array([
        np.log(min(words, SPAN)), letters / words, distinct / words, top / words, repeats / words, counts[_UPPER].sum() / letters,
        counts[_DIGIT].sum() / letters, counts[_SYMBOL].sum() / letters, counts[_STOP].sum() / words,
        counts[ord("|")] / words, counts[128:].sum() / letters, np.log1p(words / max(1, len(lines))),
        len(set(lines)) / max(1, len(lines)), endings / words])


@dataclass
class Trees:
    """Complete binary trees; node i has children 2i + 1 and 2i + 2, and the leaves are numbered from the left."""

    feature: np.ndarray
    threshold: np.ndarray
    leaf: np.ndarray
    start: float

    def predict(self, x: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each row of features."""
        tree, row = np.arange(len(self.leaf))[None, :], np.arange(len(x))[:, None]
        node = np.zeros((len(x), len(self.leaf)), dtype=np.int64)
        for _ in range(DEPTH):
            node = 2 * node + 1 + (x[row, self.feature[tree, node]] > self.threshold[tree, node])
        return _sigmoid(self.start + self.leaf[tree, node - (2 ** DEPTH - 1)].sum(axis=1))


def _sigmoid(z: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(z, -30, 30)))


def fit_trees(x: np.ndarray, y: np.ndarray, ridge: float = 1.0) -> Trees:
    """Boost trees on the logistic loss, choosing every split from histograms of gradients."""
    edges = np.quantile(x, np.linspace(0, 1, BINS + 1)[1:-1], axis=0)
    binned = np.stack([np.searchsorted(edges[:, f], x[:, f], side="left") for f in range(x.shape[1])], axis=1)
    share = np.clip(y.mean(), 1e-3, 1 - 1e-3)
    out = Trees(np.zeros((TREES, 2 ** DEPTH - 1), dtype=np.int64), np.full((TREES, 2 ** DEPTH - 1), np.inf),
                np.zeros((TREES, 2 ** DEPTH)), float(np.log(share / (1 - share))))
    z = np.full(len(y), out.start)
    for t in range(TREES):
        p = _sigmoid(z)
        grad, curve = y - p, p * (1 - p)
        node = np.zeros(len(y), dtype=np.int64)
        for level in range(DEPTH):
            base, width = 2 ** level - 1, 2 ** level
            g, h = (np.stack([np.bincount((node - base) * BINS + binned[:, f], weights=v, minlength=width * BINS)
                              for f in range(x.shape[1])]).reshape(-1, width, BINS).cumsum(axis=2) for v in (grad, curve))
            gt, ht = g[:, :, -1:], h[:, :, -1:]
            gain = g ** 2 / (h + ridge) + (gt - g) ** 2 / (ht - h + ridge) - gt ** 2 / (ht + ridge)
            gain[(h < 1) | (ht - h < 1)] = 0
            gain = gain[:, :, :-1].transpose(1, 0, 2).reshape(width, -1)
            best = gain.argmax(axis=1)
            for i in np.flatnonzero(gain[np.arange(width), best] > 1e-9):
                f, b = divmod(int(best[i]), BINS - 1)
                out.feature[t, base + i], out.threshold[t, base + i] = f, edges[b, f]
            node = 2 * node + 1 + (x[np.arange(len(y)), out.feature[t, node]] > out.threshold[t, node])
        node -= 2 ** DEPTH - 1
        out.leaf[t] = RATE * (np.bincount(node, grad, 2 ** DEPTH) / (np.bincount(node, curve, 2 ** DEPTH) + ridge))
        z += out.leaf[t, node]
    return out


def fit_quality(samples: list[tuple[str, object]]) -> Trees:
    """Fit on texts labelled 1 (good) or 0; without any sample every text scores one half."""
    if not samples:
        return fit_trees(np.zeros((2, len(FEATURES))), np.array([0.0, 1.0]))
    return fit_trees(np.stack([text_statistics(t.encode()) for t, _ in samples]),
                     np.array([float(y) for _, y in samples]))


def score_quality(docs: DataFrame, labels: DataFrame, train: Column | None = None, threshold: float = 0.3,
                  max_rows: int = 6000, max_chars: int = 20000) -> DataFrame:
    """``doc_id, score, predicted``: how likely each whole text is good, as ``labels.quality`` marks it.

    The trees are fitted on at most ``max_rows`` labelled rows that satisfy
    ``train``, ``max_chars`` characters each; the statistics of every text cover
    all of it. A null text counts as empty and gets the score of a text without
    words. Repeated rows give repeated results, and an empty table none.
    """
    bound_text_batches(docs.sparkSession)
    trees = fit_quality(labelled_sample(docs, labels, "quality", max_rows, max_chars, train))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            if b.num_rows:
                scores = trees.predict(np.stack([text_statistics(t) for t in byte_texts(b.column("text"))]))
                yield pa.RecordBatch.from_arrays(
                    [b.column("doc_id"), pa.array(scores), pa.array((scores >= threshold).astype(np.int32))],
                    names=["doc_id", "score", "predicted"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, score double, predicted int")
