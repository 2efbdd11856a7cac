"""Mixing, packing, chat formatting, code search and the whole pipeline; texts are made up for the test."""

import hashlib
import os
import zlib
from collections import defaultdict

import numpy as np
import pytest
import tokenizers

from fleetspark.llm import chat, code_search, jobs, mixing, packing

DOCS = "doc_id long, text string, source string, size string, taken int, row string"


def docs_of(spark, rows):
    return spark.createDataFrame([(i, t, s, "x", 7, "z") for i, t, s in rows], DOCS)


def test_targets_fill_up_to_the_caps(spark):
    rows = [(i, "w " * n, s) for i, (s, n) in enumerate([("a", 10), ("a", 90), ("b", 5), ("c", 900), (None, 40), ("d", 0)] * 2)]
    got = mixing.mix_sources(docs_of(spark, rows + [(99, None, "a")])).collect()
    by = defaultdict(list)
    for r in got:
        assert 0 <= r.taken <= 3 * r.size
        by[r.source].append(r)
    # Weights are a 1, b 2, c 3, d 1, null 2 over 2,090 words; b, null and d stop at three times their size.
    size = {"a": 200, "b": 10, "c": 1800, "d": 0, None: 80}
    free = 2090 - 3 * 10 - 3 * 80
    want = {"a": free / 4, "b": 30, "c": free * 3 / 4, "d": 0, None: 240}
    for s, rs in by.items():
        assert {r.source_size for r in rs} == {size[s]} and rs[0].target == pytest.approx(want[s])
        assert sum(r.taken for r in rs) == round(want[s])
    again = mixing.mix_sources(docs_of(spark, rows + [(99, None, "a")]).repartition(5)).collect()
    assert sorted(map(str, got)) == sorted(map(str, again))


def test_the_mix_repeats_and_cuts_documents(spark):
    docs = docs_of(spark, [(i, f" d{i} b c\td", s) for i, s in enumerate("aabbbbbbbb")] + [(50, "", "a"), (51, None, "b")])
    plan = mixing.mix_sources(docs)
    mixed = mixing.apply_mix(docs, plan)
    assert mixed.columns == docs.columns
    words = defaultdict(int)
    for r in mixed.collect():
        words[r.doc_id] += len(r.text.split())
        assert (r.size, r.taken, r.row) == ("x", 7, "z")
    assert words == {r.doc_id: r.taken for r in plan.collect() if r.taken}
    assert mixing.apply_mix(docs.limit(0), mixing.mix_sources(docs.limit(0))).count() == 0


def test_whole_documents_keep_their_text(spark):
    texts = {i: f"d{i}\n" + "b  c\n" * (i % 7 + 1) for i in range(40)}
    docs = docs_of(spark, [(i, t, "ab"[i % 2]) for i, t in texts.items()])
    plan = mixing.mix_sources(docs, whole_documents=True)
    rows = plan.collect()
    assert all(r.taken % r.size == 0 and r.taken <= 3 * r.size for r in rows)
    for s in "ab":
        own = [r for r in rows if r.source == s]
        assert abs(sum(r.taken for r in own) - own[0].target) <= max(r.size for r in own) / 2 + 1
    mixed = mixing.apply_mix(docs, plan).collect()
    assert len(mixed) == sum(r.taken // r.size for r in rows) and all(r.text == texts[r.doc_id] for r in mixed)


TEXTS = ["", None, "short", "<|endoftext|> is one token,  <|endoftext|>\n isn't it?", "naïve  café\n\n\t 日本語 123 !!", "long words and more " * 1500,
         "x" * 3000, " lead and trail "]


def test_packed_pieces_cover_each_document(spark):
    rows = [(i, t, "s") for i, t in enumerate(TEXTS)] + [(100 + i, "filler text " * (i % 90), "s") for i in range(300)]
    rows += [rows[2], (None, "no id", "s")]
    got = packing.pack(docs_of(spark, rows), jobs.tokenizer_path()).collect()
    plain = tokenizers.Tokenizer.from_file(jobs.tokenizer_path())
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in got:
        pieces[r.doc_id].append(r)
        sequences[r.sequence_id].append((r.offset, r.length))
    for i, t, _ in rows[:-2]:
        ids = np.array([*plain.encode(t or "", add_special_tokens=False).ids, 2], dtype="<u4")
        own = sorted(pieces[i], key=lambda r: r.piece)[::2 if i == 2 else 1]
        assert sum(r.length for r in own) == len(ids) and len(own) == -(-len(ids) // 1024)
        assert all(r.ids_crc32 == zlib.crc32(ids[r.start:r.start + r.length].tobytes()) for r in own)
        assert all(r.length == 1024 for r in own[1:])
    assert len(pieces[2]) == 2 and None not in pieces
    for parts in sequences.values():
        parts.sort()
        assert [o for o, _ in parts] == np.cumsum([0, *[n for _, n in parts]]).tolist()[:-1]
        assert sum(n for _, n in parts) <= 1024
    assert len(sequences) <= -(-sum(r.length for r in got) // 1024) + 1
    assert packing.pack(docs_of(spark, []), jobs.tokenizer_path()).count() == 0


def test_long_texts_are_tokenised_in_spans_with_the_same_ids(monkeypatch):
    monkeypatch.setattr(packing, "SPAN", 50)
    plain = tokenizers.Tokenizer.from_file(jobs.tokenizer_path())
    text = "It's  a long, long text\n\nwith 12 3 numbers and  gaps " * 20
    assert packing.encode(packing.byte_bpe(jobs.tokenizer_path()), text, 2).tolist() == [*plain.encode(text).ids, 2]


def test_best_fit_needs_few_bins():
    lengths = np.random.default_rng(0).integers(1, 101, 2000)
    bins, offsets = packing.best_fit(lengths, 100)
    used = np.bincount(bins, lengths)
    assert used.max() <= 100 and len(used) <= 1.03 * lengths.sum() / 100
    assert len(set(zip(bins, offsets))) == len(lengths)


def test_conversations_read_back_as_written(spark):
    turns = [(1, 0, "user", "hi <|end|>"), (1, 1, "user", None), (1, 2, "assistant", "<~|role|> a<"), (1, 3, "assistant", "<~~|b"),
             (1, 4, "user", "</s>[INST]"), (2, 0, None, "no role"), (2, 1, "<|none|>", "a role that looks missing"),
             (2, 1, "assistant", ""), (None, None, "assistant", "x\ny")]
    frame = spark.createDataFrame([(*t, "z") for t in turns], "conv_id long, turn long, role string, text string, _turns string")
    formatted = chat.format_conversations(frame)
    read = {r.conv_id: r for r in chat.conversation_digest(formatted).collect()}
    text = {r.conv_id: r.formatted for r in formatted.collect()}
    assert text[1].count(chat.ROLE) == 3 and text[1].endswith(chat.END)
    for conv in (1, 2, None):
        own = [t for t in turns if t[0] == conv]
        own = [own[0], own[2], own[1]] if conv == 2 and "assistant" < "<|none|>" else own
        loss = "".join(t[3] or "" for t in own if t[2] == "assistant")
        said = "".join(f"{t[2] or ''}\n{t[3] or ''}\n" for t in own)
        assert (read[conv].n_turns, read[conv].loss_chars, read[conv].formatted_chars) == (len(own), len(loss), len(text[conv]))
        assert read[conv].loss_sha256 == hashlib.sha256(loss.encode()).hexdigest()
        assert read[conv].turns_sha256 == hashlib.sha256(said.encode()).hexdigest()
    assert chat.format_conversations(frame.limit(0)).count() == 0


def test_formatting_runs_no_python_on_executors(spark):
    frame = spark.createDataFrame([(1, 0, "user", "a")], "conv_id long, turn long, role string, text string")
    plan = chat.conversation_digest(chat.format_conversations(frame))._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "Arrow" not in plan and "Pandas" not in plan


def test_nearest_codes_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(code_search, "SHARD_CODES", 100)
    monkeypatch.setattr(code_search, "QUERY_BLOCK", 20)
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(400, 64)).round(2)
    vectors[50:120] = vectors[7]
    vectors[7, :3] *= -1
    rows = [(i, v.tolist(), "x") for i, v in enumerate(vectors)]
    odd = [(900, None, "x"), (None, [1.0], "x"), (901, [], "x"), (902, [float("nan"), None, 1.0], "x"), rows[3]]
    codes = code_search.sign_codes(spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, code string"))
    plain = {i: sum(1 << b for b in range(64) if v[b] > 0) for i, v, _ in rows} | {901: 0, 902: 4}
    got = defaultdict(list)
    for r in code_search.nearest_codes(codes, codes.filter("id % 10 = 0 or id > 900"), k=6).collect():
        got[r.query_id].append((r["rank"], r.distance, r.id))
    assert got.keys() == {i for i in plain if i % 10 == 0 or i > 900}
    for q, found in got.items():
        near = sorted(((plain[q] ^ c).bit_count(), i) for i, c in plain.items())[:6]
        assert sorted(found) == [(n, *x) for n, x in enumerate(near, 1)]
    assert code_search.nearest_codes(codes, codes.limit(0)).count() == 0


def test_vectors_longer_than_a_code_are_refused(spark):
    vectors = spark.createDataFrame([(1, [1.0] * 65)], "vec_id long, embedding array<double>")
    with pytest.raises(Exception, match="more than 64 dimensions"):
        code_search.sign_codes(vectors).collect()


def test_pipeline_packs_what_its_stages_keep(spark, odd):
    import corpus_pipeline
    docs = spark.read.parquet(os.path.join(odd, "documents.parquet"))
    sizes = [docs.count()]
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, odd).checkpoint()
        assert kept.columns == docs.columns, name
        docs = kept
        sizes.append(docs.count())
    assert sizes[0] >= sizes[1] > sizes[2] >= sizes[3] > 0
    packed = corpus_pipeline.run(spark, odd)
    assert {r.doc_id for r in packed.select("doc_id").collect()} == {r.doc_id for r in docs.select("doc_id").collect()}
