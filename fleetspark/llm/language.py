"""Language identification by a small convolutional network over bytes.

Filters of several widths slide over windows of a text's bytes, the strongest
response of each filter is kept (max pooling), and a softmax layer turns the
responses into languages. As the input is a single byte per place, a filter is
a table of 256 weights per place, so convolving is looking up and adding.
"""

from __future__ import annotations

from collections.abc import Collection, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetspark.llm.common import any_span, bound_text_batches

UNKNOWN = "und"
WIDTHS, FILTERS = (2, 3, 4), 16
WINDOW = 256
#: Windows convolved at once, which bounds the memory of a very long text.
_AT_ONCE = 512


def has_letter(text: str | None) -> bool:
    """Whether any character is a letter; digits of any kind and fractions are not."""
    return any(map(str.isalpha, text or ""))


def windows(text: str) -> np.ndarray:
    """The lower-cased text's bytes in rows of ``WINDOW``, the last one filled up with zeros."""
    raw = np.frombuffer(text.lower().encode(), np.uint8)
    out = np.zeros(max(1, -(-len(raw) // WINDOW)) * WINDOW, dtype=np.uint8)
    out[:len(raw)] = raw
    return out.reshape(-1, WINDOW)


@dataclass
class ByteNet:
    languages: list[str]
    tables: list[np.ndarray]
    out: np.ndarray
    bias: np.ndarray

    def pool(self, x: np.ndarray, places: bool = False) -> tuple[np.ndarray, list[np.ndarray]]:
        """Strongest response of each filter in each window, and where it was."""
        found, at = [], []
        for table in self.tables:
            width = len(table)
            n = x.shape[1] - width + 1
            response = table[0][x[:, :n]]
            for j in range(1, width):
                response += table[j][x[:, j:j + n]]
            found.append(response.max(axis=1))
            if places:
                at.append(response.argmax(axis=1))
        return np.concatenate(found, axis=1), at

    def log_shares(self, x: np.ndarray) -> np.ndarray:
        """Log probability of each language for each window."""
        z = np.concatenate([self.pool(x[i:i + _AT_ONCE])[0] for i in range(0, len(x), _AT_ONCE)]) @ self.out + self.bias
        z -= z.max(axis=1, keepdims=True)
        return z - np.log(np.exp(z).sum(axis=1, keepdims=True))


def fit_languages(samples: list[tuple[str, str]], epochs: int = 12, batch: int = 64, rate: float = 0.05,
                  seed: int = 1) -> ByteNet:
    """Train on labelled texts with AdaGrad; short pieces of each text teach it to judge little text.

    Without samples the only language is ``und``.
    """
    languages = sorted({y for _, y in samples}) or [UNKNOWN]
    rng = np.random.default_rng(seed)
    net = ByteNet(languages, [rng.normal(0, 0.3, (w, 256, FILTERS)).astype(np.float32) for w in WIDTHS],
                  rng.normal(0, 0.1, (FILTERS * len(WIDTHS), len(languages))).astype(np.float32),
                  np.zeros(len(languages), dtype=np.float32))
    if len(languages) == 1:
        return net
    rows, target = [], []
    for text, y in samples:
        own = windows(text)
        short = np.zeros_like(own[:1])
        n = int(rng.integers(8, 80))
        short[0, :n] = own[0, :n]
        rows += [own[rng.integers(len(own))][None], short]
        target += [languages.index(y)] * 2
    x, y = np.concatenate(rows), np.array(target)
    weights = [*net.tables, net.out, net.bias]
    squares = [np.full(w.shape, 1e-4, dtype=np.float32) for w in weights]
    for _ in range(epochs):
        order = rng.permutation(len(x))
        for start in range(0, len(order), batch):
            rows = order[start:start + batch]
            pooled, places = net.pool(x[rows], places=True)
            z = pooled @ net.out + net.bias
            p = np.exp(z - z.max(axis=1, keepdims=True))
            p /= p.sum(axis=1, keepdims=True)
            p[np.arange(len(rows)), y[rows]] -= 1
            p /= len(rows)
            back = p @ net.out.T
            steps = []
            for k, table in enumerate(net.tables):
                # Only the place that won the pooling passes its gradient on.
                step, filters = np.zeros_like(table), np.arange(FILTERS)[None, :]
                for j in range(len(table)):
                    np.add.at(step[j], (x[rows[:, None], places[k] + j], filters), back[:, k * FILTERS:(k + 1) * FILTERS])
                steps.append(step)
            for w, s, g in zip(weights, squares, [*steps, pooled.T @ p, p.sum(axis=0)]):
                s += g * g
                w -= rate * g / np.sqrt(s)
    return net


def training_texts(docs: DataFrame, train: Column | None, per_language: int, max_chars: int) -> list[tuple[str, str]]:
    """At most ``per_language`` texts of each language by a hash of the id, ``max_chars`` characters from anywhere in each."""
    known = docs.filter(F.col("doc_id").isNotNull() & F.col("lang").isNotNull())
    if train is not None:
        known = known.filter(train)
    # Ids are drawn first, so that no text is sorted. Of a large language only about three times as many
    # rows as are wanted, those with the smallest hashes, get as far as the window.
    order = F.shiftrightunsigned(F.xxhash64("doc_id"), 1)
    # One row per language, of which there are as many as the network has outputs, is safe to broadcast.
    sizes = known.groupBy("lang").agg(F.count(F.lit(1)).alias("_size"))
    near = known.select("doc_id", "lang", order.alias("_order")).join(F.broadcast(sizes), "lang", "inner").filter(
        F.col("_order") <= F.lit(2.0 ** 63 * 3 * per_language) / F.col("_size"))
    first = Window.partitionBy("lang").orderBy("_order", "doc_id")
    drawn = (near.withColumn("_n", F.row_number().over(first)).filter(F.col("_n") <= per_language)
             .select("doc_id").distinct())
    rows = (known.select("doc_id", "lang", any_span(F.col("text"), max_chars).alias("text"))
            .join(F.broadcast(drawn), "doc_id", "left_semi").collect())
    rows = [r for r in rows if has_letter(r["text"])]
    return [(r["text"], r["lang"]) for r in sorted(rows, key=lambda r: (r["doc_id"], r["lang"], r["text"]))]


def judge(net: ByteNet, texts: list[str | None]) -> tuple[list[str], np.ndarray]:
    """Language of each text and its score; those without a letter are ``und`` with score 0."""
    readable = [i for i, t in enumerate(texts) if has_letter(t)]
    names, scores = [UNKNOWN] * len(texts), np.zeros(len(texts))
    if readable:
        cut = [windows(texts[i]) for i in readable]
        shares = net.log_shares(np.concatenate(cut))
        starts = np.concatenate([[0], np.cumsum([len(c) for c in cut])[:-1]])
        totals = np.add.reduceat(shares, starts, axis=0)
        means = np.add.reduceat(np.exp(shares), starts, axis=0) / np.array([len(c) for c in cut])[:, None]
        for i, k, m in zip(readable, totals.argmax(axis=1), means):
            names[i], scores[i] = net.languages[k], min(1.0, float(m[k]))
    return names, scores


def identify_languages(docs: DataFrame, train: Column | None = None, per_language: int = 600,
                       max_chars: int = 2000) -> DataFrame:
    """``doc_id, lang_pred, score``: the language of each whole text.

    ``docs`` needs ``doc_id``, ``text`` and ``lang``; rows that satisfy ``train``
    and have a language teach the network, at most ``per_language`` of each. All
    windows of a text vote with their log probabilities, and ``score`` is the
    winner's mean share. A text that is null or has no letter is ``und`` with
    score 0. Repeated rows give repeated results, and an empty table none.
    """
    bound_text_batches(docs.sparkSession)
    net = fit_languages(training_texts(docs, train, per_language, max_chars))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            names, scores = judge(net, b.column("text").to_pylist())
            yield pa.RecordBatch.from_arrays([b.column("doc_id"), pa.array(names, pa.string()), pa.array(scores)],
                                             names=["doc_id", "lang_pred", "score"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, lang_pred string, score double")


def drop_unknown_languages(docs: DataFrame, train: Column | None = None, languages: Collection[str] | None = None,
                           per_language: int = 600, max_chars: int = 2000) -> DataFrame:
    """The documents with a text whose language can be told, with all their columns.

    With ``languages``, only those predicted to be in one of them stay. Rows are
    dropped where they are read, so no text is shuffled. Only texts without any
    letter score 0. The name says less: ``und`` can be a label, and is the only one
    where no document has a language.
    """
    bound_text_batches(docs.sparkSession)
    net = fit_languages(training_texts(docs, train, per_language, max_chars))
    wanted = None if languages is None else frozenset(languages)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            names, scores = judge(net, b.column("text").to_pylist())
            yield b.filter(pa.array([s > 0 and (wanted is None or n in wanted) for n, s in zip(names, scores)], pa.bool_()))

    return docs.mapInArrow(run, docs.schema)
