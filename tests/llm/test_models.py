"""Toxicity, quality and language models on held-out texts; all texts are made up for the test."""

import numpy as np

from fleetspark.llm import common, language, quality, toxicity

rng = np.random.default_rng(5)
SYLLABLES = {"aa": ["ka", "to", "ri", "mo", "sen"], "bb": ["über", "sch", "ung", "lich", "ge"], "cc": ["ção", "lh", "nh", "ei", "os"]}


def prose(lang, n):
    return " ".join("".join(rng.choice(SYLLABLES[lang], rng.integers(1, 4))) for _ in range(n))


def frame(spark, rows):
    return spark.createDataFrame([(i, t, y, 0.5, 1) for i, t, y in rows],
                                 "doc_id long, text string, lang string, score double, predicted int")


def with_word(text, word):
    words = text.split()
    words.insert(len(words) // 2, word)
    return " ".join(words)


def test_toxic_words_are_found_in_long_and_short_texts(spark):
    rows, marks = [], []
    for i in range(400):
        toxic = int(i % 4 == 0)
        text = prose("aa", int(rng.integers(20, 200)))
        rows.append((i, with_word(text, ["dreadfulgit", "wretchbag"][i % 8 // 4]) if toxic else text, None))
        marks.append((i, toxic))
    rows += [(1000, None, None), (1001, "", None), (1002, with_word(prose("aa", 30000), "dreadfulgit") * 2, None)]
    labels = spark.createDataFrame([*marks, (1000, None)], "doc_id long, toxic int")
    got = {r.doc_id: r for r in toxicity.score_toxicity(frame(spark, rows), labels, labels.doc_id % 5 != 0).collect()}
    assert len(got) == len(rows) and all(0 <= r.score <= 1 for r in got.values())
    held = [(got[i].predicted, y) for i, y in marks if i % 5 == 0]
    assert np.mean([p == y for p, y in held]) > 0.9
    assert got[1000].score == got[1001].score < 0.5


def test_windows_cover_the_text_without_cutting_words():
    text = ("word " * 40 + "x" * 300 + " end").encode()
    bounds = toxicity.window_bounds(text)
    assert bounds[0] == 0 and bounds[-1] == len(text)
    assert all(text[b] == 32 for b in bounds[1:-1])


def test_quality_trees_tell_junk_from_prose(spark):
    rows, marks = [], []
    for i in range(300):
        text = prose("aa", int(rng.integers(20, 300)))
        good = int(i % 5 != 1)
        rows.append((i, text if good else text.replace(" ", "$$$ ") if i % 2 else "junk " * 80, None))
        marks.append((i, good))
    labels = spark.createDataFrame(marks, "doc_id long, quality int")
    rows += [(900, None, None), (901, "", None)]
    got = {r.doc_id: r for r in quality.score_quality(frame(spark, rows), labels, labels.doc_id % 4 != 0).collect()}
    assert all(got[i].predicted == y for i, y in marks if i % 4 == 0)
    assert got[900].score == got[901].score


def test_flat_trees_walk_like_single_ones():
    x = rng.normal(size=(200, 3))
    y = ((x[:, 0] > 0.2) ^ (x[:, 1] > 0)).astype(float)
    trees = quality.fit_trees(x, y)

    def walk(row):
        total = trees.start
        for f, t, leaf in zip(trees.feature, trees.threshold, trees.leaf):
            node = 0
            while node < len(f):
                node = 2 * node + 1 + int(row[f[node]] > t[node])
            total += leaf[node - len(f)]
        return 1 / (1 + np.exp(-total))

    assert np.allclose(trees.predict(x), [walk(r) for r in x])
    assert np.mean((trees.predict(x) > 0.5) == y) > 0.95


def test_languages_of_held_out_texts(spark):
    rows = [(i, prose(lang, int(rng.integers(3, 400))), lang) for i, lang in enumerate(list(SYLLABLES) * 60)]
    rows += [(500, None, "aa"), (501, " 12 !? ½ ² ① Ⅷ", "aa"), (502, "", None), (503, prose("bb", 20000), None)]
    docs = frame(spark, rows)
    got = {r.doc_id: r for r in language.identify_languages(docs, docs.doc_id % 4 != 0).collect()}
    assert np.mean([got[i].lang_pred == y for i, _, y in rows[:180] if i % 4 == 0]) > 0.95
    assert [(got[i].lang_pred, got[i].score) for i in (500, 501, 502)] == [("und", 0.0)] * 3
    assert got[503].lang_pred == "bb"
    kept = language.drop_unknown_languages(docs)
    assert kept.columns == docs.columns and kept.count() == len(rows) - 3
    assert "Exchange" not in kept._jdf.queryExecution().executedPlan().toString()
    some = {r.doc_id for r in language.drop_unknown_languages(docs, languages=["bb"]).collect()}
    assert 503 in some and np.mean([(i in some) == (y == "bb") for i, _, y in rows[:180]]) > 0.95


def test_readable_texts_stay_without_usable_labels(spark):
    for label in (None, "und"):
        docs = frame(spark, [(1, "a text", label), (2, "noch ein Text", label), (3, " 12 !?", label), (4, None, label)])
        assert sorted(r.doc_id for r in language.drop_unknown_languages(docs).collect()) == [1, 2]


def test_pooled_filters_equal_a_plain_convolution():
    net = language.fit_languages([("abc def", "x"), ("ghi", "y")], epochs=1)
    x = language.windows("Some text, ÄÖ")
    plain = [max(sum(t[j][x[0, p + j]][f] for j in range(len(t))) for p in range(language.WINDOW - len(t) + 1))
             for t in net.tables for f in range(language.FILTERS)]
    assert np.allclose(net.pool(x)[0][0], plain, atol=1e-5)


def test_empty_tables_and_missing_labels(spark):
    none, labels = frame(spark, []), spark.createDataFrame([], "doc_id long, toxic int, quality int")
    some = frame(spark, [(1, "a text", None)])
    assert toxicity.score_toxicity(none, labels).count() == quality.score_quality(none, labels).count() == 0
    assert language.identify_languages(none).count() == 0
    assert 0 <= toxicity.score_toxicity(some, labels).first().score <= 1
    assert quality.score_quality(some, labels).first().score == 0.5
    assert language.identify_languages(some).first().lang_pred == "und"


def test_samples_come_from_the_whole_text(spark):
    docs = frame(spark, [(i, "a " * 500 + "end " * 500, "aa") for i in range(40)] + [(99, "short", "aa")])
    labels = docs.selectExpr("doc_id", "1 AS toxic")
    drawn = [t for t, _ in common.labelled_sample(docs, labels, "toxic", 100, 60)]
    assert {len(t) for t in drawn} == {60, 5}
    assert any("a a" in t for t in drawn) and any("end end" in t for t in drawn)
