"""Toxic documents by compression distance.

Two zstandard dictionaries are trained, one on ordinary text and one on toxic
text. A window that the toxic dictionary compresses better than the ordinary
one contains language that toxic documents share. The number of bytes saved in
the most telling windows of a document, calibrated on the training rows, gives
its score.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame

from fleetspark.llm.common import bound_text_batches, byte_texts, cut_points, labelled_sample, word_blocks

#: Bytes in a window, which ends at white space: about ten words.
WINDOW = 64
#: Words of ordinary text that both dictionaries hold, the most frequent last, where references are cheapest.
ORDINARY_WORDS = 2000
#: A word belongs to toxic language if this share of toxic documents has it, ten times the share of ordinary ones.
TOXIC_SHARE, TOXIC_RATIO = 0.05, 10.0
#: A byte that UTF-8 text never contains.
FILLER = b"\xff"
#: Shortest beginning of a word that can tell toxic language.
STEM = 4
_LEVEL, _MIN_MATCH = 6, 3


def _compressor(dictionary: bytes) -> zstandard.ZstdCompressor:
    params = zstandard.ZstdCompressionParameters.from_level(
        _LEVEL, min_match=_MIN_MATCH, write_content_size=False, write_checksum=False, write_dict_id=False)
    trained = zstandard.ZstdCompressionDict(dictionary, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    trained.precompute_compress(compression_params=params)
    return zstandard.ZstdCompressor(dict_data=trained, compression_params=params)


def window_bounds(text: bytes) -> np.ndarray:
    """Ends of windows of about ``WINDOW`` bytes that never cut a word; they cover the text."""
    raw = np.frombuffer(text, np.uint8)
    spaces = np.flatnonzero(raw <= 32)
    after = np.searchsorted(spaces, np.arange(WINDOW, len(raw), WINDOW))
    return np.unique(np.concatenate([[0], spaces[after[after < len(spaces)]], [len(raw)]]))


def _sizes(compressor: zstandard.ZstdCompressor, text: bytes, bounds: np.ndarray) -> np.ndarray:
    spans = np.stack([bounds[:-1], np.diff(bounds)], axis=1).astype(np.uint64)
    packed = compressor.multi_compress_to_buffer(zstandard.BufferWithSegments(text, spans.tobytes()), threads=0)
    return np.fromiter((len(packed[i]) for i in range(len(packed))), np.int64, len(packed))


@dataclass
class ToxicityModel:
    ordinary: bytes
    toxic: bytes
    weights: np.ndarray | None = None

    def __post_init__(self) -> None:
        self._pair = None

    def __getstate__(self) -> dict:
        return {"ordinary": self.ordinary, "toxic": self.toxic, "weights": self.weights, "_pair": None}

    def features(self, text: bytes) -> np.ndarray:
        """A constant, the two largest savings of any window, and the share of windows that save three bytes or more."""
        if self._pair is None:
            self._pair = _compressor(self.ordinary), _compressor(self.toxic)
        best, telling, total, windows = np.zeros(2), 0, 0, 1
        for start, end in cut_points(text, 1 << 20):
            part = text[start:end].lower()
            bounds = window_bounds(part)
            saved = _sizes(self._pair[0], part, bounds) - _sizes(self._pair[1], part, bounds)
            best = np.sort(np.concatenate([best, saved]))[-2:]
            telling += int((saved >= 3).sum())
            total += int(np.maximum(saved, 0).sum())
            windows += len(saved)
        return np.array([1.0, best[1], best[0], np.sqrt(telling), telling / windows * 10, np.log(windows),
                         np.sqrt(total), total / windows])

    def score(self, text: bytes) -> float:
        return float(1 / (1 + np.exp(-np.clip(self.features(text) @ self.weights, -30, 30))))


def fit_logistic(x: np.ndarray, y: np.ndarray, ridge: float = 0.5, steps: int = 30) -> np.ndarray:
    """Logistic regression by Newton's method; the ridge leaves the constant alone."""
    w, penalty = np.zeros(x.shape[1]), np.eye(x.shape[1]) * ridge
    penalty[0, 0] = 1e-6
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        w = w - np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + penalty, x.T @ (p - y) + penalty @ w)
    return w


def fit_toxicity(samples: list[tuple[str, object]]) -> ToxicityModel:
    """Train both dictionaries and the calibration on texts labelled 1 (toxic) or 0.

    Without any example of one kind every text gets the share of label 1.
    """
    texts = [(t.encode().lower(), int(y)) for t, y in samples]
    seen, stems, docs = (Counter(), Counter()), (Counter(), Counter()), [0, 0]
    for text, y in texts:
        docs[y] += 1
        seen[y].update({w for block in word_blocks(text) for w in block})
        stems[y].update({w[:n] for block in word_blocks(text) for w in block for n in range(STEM, len(w) + 1)})
    common = sorted(seen[0], key=lambda w: (-seen[0][w], w))[:ORDINARY_WORDS][::-1]
    telling = {w: n for w, n in stems[1].items() if n >= max(3, TOXIC_SHARE * docs[1])
               and n * docs[0] > TOXIC_RATIO * stems[0][w] * docs[1]}
    # A stem that one longer stem nearly always continues adds nothing.
    covered = {w[:-1] for w, n in telling.items() if n > 0.9 * telling.get(w[:-1], n + n)}
    toxic = sorted(telling.keys() - covered, key=lambda w: (telling[w], w))
    # zstandard needs a few bytes in a dictionary.
    base = b" ".join([*common, b""]).rjust(16)
    shared = b" ".join([b"", *toxic, b""])
    # The filler keeps every ordinary word equally far from the text, hence equally cheap, in both.
    model = ToxicityModel(base + FILLER * len(shared), base + shared)
    if not all(docs):
        model.weights = np.array([6.0 if docs[1] else -6.0, *[0.0] * 7])
    else:
        model.weights = fit_logistic(np.stack([model.features(t) for t, _ in texts]), np.array([y for _, y in texts]))
    return model


def score_toxicity(docs: DataFrame, labels: DataFrame, train: Column | None = None, max_rows: int = 4000,
                   max_chars: int = 20000) -> DataFrame:
    """``doc_id, score, predicted``: how likely each whole text is toxic, as ``labels.toxic`` marks it.

    The model is fitted on at most ``max_rows`` labelled rows that satisfy
    ``train``, ``max_chars`` characters each. Every window of every text is
    scored. A null text counts as empty; an empty one gets the score of a text
    without telling windows. Repeated rows give repeated results, and an empty
    table none.
    """
    bound_text_batches(docs.sparkSession)
    model = fit_toxicity(labelled_sample(docs, labels, "toxic", max_rows, max_chars, train))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            scores = np.array([model.score(t) for t in byte_texts(b.column("text"))])
            yield pa.RecordBatch.from_arrays(
                [b.column("doc_id"), pa.array(scores, pa.float64()), pa.array((scores >= 0.5).astype(np.int32))],
                names=["doc_id", "score", "predicted"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, score double, predicted int")
