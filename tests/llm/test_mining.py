"""Source divergence, shards and hard negatives on rows made up for the test."""

import os
import zlib
from collections import defaultdict
from itertools import product

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from fleetspark.llm import divergence, jobs, negatives, sharding

DOCS = "doc_id long, text string, lang string, source string, term string, n long, place string, curve string, shard string"


def docs_of(spark, rows):
    """Documents with extra columns whose names the operators also use."""
    return spark.createDataFrame([(*r, "x", 1, "y", "z", "s") for r in rows], DOCS)


def wordy(n, seed=0):
    rng = np.random.default_rng(seed)
    words = np.array(["the", "of", "Été", "straße", "naïve", "x", "rare", "deep", "Sun", "grid", "日本", "volt-amp", "it's"])
    rows = []
    for i in range(n):
        lang, source = ["en", "fr", None][i % 3], ["a", "b", "c", None, "é"][rng.integers(5)]
        odds = rng.dirichlet(np.full(len(words), 0.3 + (source == "a")))
        rows.append((i, " ".join(rng.choice(words, rng.integers(0, 60), p=odds)), lang, source))
    # A source without terms, a language with one source, repeated rows, nulls and a text of several blocks.
    return rows + [(900, "12 - 34", "en", "digits"), (901, "alone", "eo", "one"), (902, None, None, None), rows[1], rows[1],
                   (903, "grid THE " * 200_000, "fr", "b"), (None, "the", "en", "a")]


def compare_divergence(spark, docs):
    con = duckdb.connect()
    con.register("documents", docs.select("text", "lang", "source").toArrow())
    want = con.execute(divergence.SOURCE_DIVERGENCE_SQL).fetchall()
    got = [tuple(r) for r in divergence.source_divergence(docs).collect()]
    assert len(got) == len(set(got)) and set(got) == set(want)
    return got


def test_sources_differ_as_term_by_term(spark):
    got = compare_divergence(spark, docs_of(spark, wordy(400)))
    assert {("en", "digits"), ("en", "a")} <= {(r[0], r[1]) for r in got if r[2] == "pair"}
    assert {r[3] for r in got if r[2] == "term"} >= {"Été", "日本", "the"}


def test_many_blocks_of_sources_and_terms_give_the_same(spark, monkeypatch):
    docs = docs_of(spark, wordy(300, seed=1)).repartition(5)
    whole = sorted(divergence.source_divergence(docs).collect())
    monkeypatch.setattr(divergence, "ROW_PLACES", 12)
    monkeypatch.setattr(divergence, "INDEX_POSTINGS", 9)
    monkeypatch.setattr(divergence, "HELD_TERMS", 20)
    assert sorted(divergence.source_divergence(docs).collect()) == whole


def test_no_documents_give_no_divergence(spark):
    assert divergence.source_divergence(docs_of(spark, [])).count() == 0


@pytest.mark.parametrize("levels, d", [(3, 3), (4, 2), (2, 4)])
def test_the_curve_visits_every_cell_and_only_steps_to_neighbours(spark, levels, d):
    names = [f"c{i}" for i in range(d)]
    cells = spark.createDataFrame(list(product(range(1 << levels), repeat=d)), ", ".join(f"{n} int" for n in names))
    at = {r.curve: np.array([r[n] for n in names]) for r in sharding.with_curve(cells, names, levels).collect()}
    assert sorted(at) == list(range(1 << levels * d))
    assert all(np.abs(at[i] - at[i + 1]).sum() == 1 for i in range(len(at) - 1))


def test_shards_have_equal_counts_and_gapless_slots(spark):
    rows = wordy(333)
    got = sharding.assign_shards(docs_of(spark, rows), shards=7).collect()
    assert sorted((str(r.doc_id), r.size, r.text_crc32) for r in got) == sorted(
        (str(i), len((t or "").encode()) + 16, zlib.crc32((t or "").encode())) for i, t, *_ in rows)
    slots = defaultdict(list)
    for r in got:
        slots[r.shard].append((r.slot, r.curve))
    sizes = [len(slots[s]) for s in range(7)]
    assert len(slots) == 7 and max(sizes) - min(sizes) <= 1
    order = [c for s in range(7) for c in sorted(slots[s])]
    assert [n for n, _ in order] == [n for size in sizes for n in range(size)]
    assert [c for _, c in order] == sorted(c for _, c in order)
    assert sharding.assign_shards(docs_of(spark, [])).count() == 0
    few = sharding.assign_shards(docs_of(spark, rows[:3]), shards=40).collect()
    assert len({r.shard for r in few}) == 3 and {r.slot for r in few} == {0}


def test_filters_by_any_dimension_skip_most_shards(spark):
    rows = [(i, "t", f"l{i * 7 % 8}", f"s{i * 13 % 31:02}") for i in range(8000)]
    got = sharding.assign_shards(docs_of(spark, rows), shards=64).collect()
    for value in (lambda r: r.lang, lambda r: r.source, lambda r: r.doc_id // 1000):
        held = defaultdict(set)
        for r in got:
            held[value(r)].add(r.shard)
        assert np.mean([len(s) for s in held.values()]) < 64 * 0.45


def test_sharding_runs_no_python_on_executors(spark):
    plan = sharding.assign_shards(docs_of(spark, wordy(20)))._jdf.queryExecution().executedPlan().toString()
    assert not any(word in plan for word in ("Python", "Arrow", "Pandas"))


def test_written_shards_hold_their_documents_in_order(spark, tmp_path):
    docs = docs_of(spark, [r for r in wordy(200) if r[0] != 903]).drop("shard")
    plan = sharding.assign_shards(docs, shards=5)
    sharding.write_shards(docs, plan, str(tmp_path / "shards"))
    where = sorted((r.shard, r.slot, r.doc_id) for r in plan.collect() if r.doc_id != 1)
    found = []
    for shard in range(5):
        files = [f for f in os.listdir(tmp_path / "shards" / f"shard={shard}") if f.endswith(".parquet")]
        assert len(files) == 1
        held = pq.ParquetFile(tmp_path / "shards" / f"shard={shard}" / files[0]).read()
        assert held.column_names == docs.columns
        found += [(shard, i, d) for i, d in enumerate(held.column("doc_id").to_pylist()) if d != 1]
    assert found == where


def mined(rows, anchors, k=5, share=(80, 100)):
    """Hard negatives by scoring everything; ``rows`` maps ids to label and vector."""
    out = set()
    for a in anchors:
        label, v = rows[a]
        scores = {i: int(np.dot(v, w)) for i, (_, w) in rows.items() if i != a}
        ranked = sorted(scores, key=lambda i: (-scores[i], i))
        for p in [i for i in ranked if rows[i][0] == label][:k]:
            near = [i for i in ranked if rows[i][0] != label
                    and share[0] * scores[p] <= share[1] * scores[i] <= share[1] * scores[p]]
            out |= {(a, p, n, i, scores[p], scores[i]) for n, i in enumerate(near[:k], 1)}
    return out


VECTORS = "vec_id long, embedding array<double>, label int, v string"


def test_hard_negatives_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(negatives, "SHARD_ROWS", 90)
    monkeypatch.setattr(negatives, "ANCHOR_BLOCK", 8)
    rng = np.random.default_rng(5)
    centres = rng.normal(size=(12, 20))
    values = (centres[rng.integers(12, size=500)] + rng.normal(scale=0.4, size=(500, 20))).round(3)
    values[100:180] = values[10]
    labels = rng.integers(0, 3, 500)
    rows = [(i * 10, v.tolist(), int(n), "x") for i, (v, n) in enumerate(zip(values, labels))]
    odd = [(7, None, 1, "x"), (8, [1.0] * 20, None, "x"), (9, [float("nan")] * 20, 1, "x"), (11, [None] * 20, 1, "x"),
           (12, [float("inf")] * 20, 1, "x"), (None, [1.0] * 20, 1, "x"), (13, [], 1, "x"), (14, [2.0, 1.5], 2, "x"), rows[4]]
    vectors = negatives.whole_vectors(spark.createDataFrame(rows + odd, VECTORS))
    plain = {i: (n, np.floor(256 * np.array([*v, *[0.0] * (20 - len(v))])).astype(int)) for i, v, n, _ in rows + odd[6:8]}
    got = negatives.hard_negatives(vectors, vectors.filter("id % 100 = 0 or id in (13, 14)")).collect()
    want = mined(plain, [i for i in plain if i % 100 == 0 or i in (13, 14)])
    assert len(got) == len(want) > 100
    assert {(r.anchor_id, r.positive_id, r["rank"], r.negative_id, r.positive_score, r.negative_score) for r in got} == want
    assert negatives.hard_negatives(vectors.limit(0), vectors.limit(0)).count() == 0


def test_the_scan_drops_rows_early_and_keeps_exact_scores():
    rng = np.random.default_rng(2)
    vectors = rng.integers(-20, 20, (3000, 64)) * np.geomspace(50, 1, 64).astype(int)
    scan, seen = negatives.VerticalScan(vectors), []

    def best(low, high):
        seen.append(len(low))
        return high >= negatives._kth_largest(low, 5)

    at, scores = scan.scores(vectors[0], np.ones(3000, dtype=bool), best)
    assert (scores == vectors[at] @ vectors[0]).all()
    assert set(np.argsort(-(vectors @ vectors[0]))[:5]) <= set(at)
    assert seen[-1] < 300


def test_components_too_large_to_score_are_refused(spark):
    vectors = spark.createDataFrame([(1, [1e9], 1, "x")], VECTORS)
    with pytest.raises(Exception, match="too large to score"):
        negatives.whole_vectors(vectors).collect()


def test_named_jobs_cover_their_tables(spark, odd):
    docs = spark.read.parquet(os.path.join(odd, "documents.parquet"))
    compare_divergence(spark, docs)
    assert jobs.source_word_use(spark, odd).columns == ["lang", "source", "part", "item", "value", "rank"]
    shards = jobs.document_shards(spark, odd)
    assert shards.columns == ["doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard"]
    assert shards.count() == docs.count() and shards.select("shard").distinct().count() == 40
