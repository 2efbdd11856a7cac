"""The named corpus jobs on whole tables with nulls and repeated rows, against plain Python."""

import binascii
import hashlib
import os
import re
from collections import defaultdict

import numpy as np
import pandas as pd
import pytest
import tokenizers

from fleetspark.llm import jobs

WORD = re.compile(r"[^\x20\x09-\x0D]+")


@pytest.fixture(scope="module")
def texts(odd):
    docs = pd.read_parquet(os.path.join(odd, "documents.parquet"))
    return {int(i): t if isinstance(t, str) else None for i, t in zip(docs["doc_id"], docs["text"])}


def in_held_out_fold(doc_id):
    return binascii.crc32(str(doc_id).encode()) % 5 == 0


def test_source_mix_of_a_table(spark, odd, texts):
    docs = pd.read_parquet(os.path.join(odd, "documents.parquet"))
    source = {int(i): s if isinstance(s, str) else None for i, s in zip(docs["doc_id"], docs["source"])}
    size = {i: len(WORD.findall(t or "")) for i, t in texts.items()}
    total = defaultdict(int)
    for i, s in source.items():
        total[s] += size[i]
    weight = {s: n % 3 + 1 for n, s in enumerate(sorted(total, key=lambda s: (s is None, s or "")))}
    capped = set()
    while True:
        left = sum(total.values()) - sum(3 * total[s] for s in capped)
        free = sum(weight[s] for s in total if s not in capped)
        target = {s: 3 * total[s] if s in capped else left * weight[s] / free for s in total}
        above = {s for s in total if target[s] > 3 * total[s]}
        if not above:
            break
        capped |= above
    got = jobs.source_mix(spark, odd).collect()
    assert {r.doc_id: (r.size, r.source_size) for r in got} == {i: (size[i], total[source[i]]) for i in texts}
    taken = defaultdict(int)
    for r in got:
        assert r.target == pytest.approx(target[source[r.doc_id]]) and 0 <= r.taken <= 3 * r.size
        taken[source[r.doc_id]] += r.taken
    assert all(abs(taken[s] - target[s]) <= max(size.values()) for s in total)
    assert {r.doc_id: r.taken for r in got} == {r.doc_id: r.taken for r in jobs.source_mix(spark, odd).collect()}


@pytest.mark.parametrize("job, threshold", [(jobs.toxicity_scores, 0.5), (jobs.quality_scores, 0.3)])
def test_scores_of_a_table(spark, odd, texts, job, threshold):
    got = job(spark, odd).collect()
    assert sorted(r.doc_id for r in got) == sorted(texts)
    for r in got:
        assert r.held_out == in_held_out_fold(r.doc_id)
        assert 0 <= r.score <= 1 and r.predicted == (r.score >= threshold)


def test_languages_of_a_table(spark, odd, texts):
    got = jobs.document_languages(spark, odd).collect()
    assert sorted(r.doc_id for r in got) == sorted(texts)
    for r in got:
        assert r.held_out == in_held_out_fold(r.doc_id) and 0 <= r.score <= 1
        if not any(c.isalpha() for c in texts[r.doc_id] or ""):
            assert r.lang_pred == "und"


def test_packed_sequences_of_a_table(spark, odd, texts):
    plain = tokenizers.Tokenizer.from_file(jobs.tokenizer_path())
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in jobs.packed_sequences(spark, odd).collect():
        pieces[r.doc_id].append(r)
        sequences[r.sequence_id].append((r.offset, r.length))
    assert pieces.keys() == texts.keys()
    tokens = 0
    for i, own in pieces.items():
        ids = np.array([*plain.encode(texts[i] or "", add_special_tokens=False).ids, 2], dtype="<u4")
        own.sort(key=lambda r: r.piece)
        assert [r.piece for r in own] == list(range(len(own))) and len(own) == -(-len(ids) // 1024)
        assert [r.start for r in own] == np.cumsum([0, *(r.length for r in own)])[:-1].tolist()
        assert all(r.ids_crc32 == binascii.crc32(ids[r.start:r.start + r.length].tobytes()) for r in own)
        assert sum(r.length for r in own) == len(ids)
        tokens += len(ids)
    for placed in sequences.values():
        placed.sort()
        ends = np.cumsum([n for _, n in placed])
        assert [o for o, _ in placed] == [0, *ends[:-1]] and ends[-1] <= 1024
    assert len(sequences) <= 1.02 * tokens / 1024 + 1


def test_nearest_embeddings_of_a_table(spark, odd):
    vectors = pd.read_parquet(os.path.join(odd, "embeddings.parquet"))
    codes = {r.id: r.code & (1 << 64) - 1 for r in
             jobs.code_search.sign_codes(jobs.table(spark, odd, "embeddings")).collect()}
    want = {(q, rank): (d, i) for q in codes if q % 100 == 0 for rank, (d, i) in enumerate(
        sorted(((codes[q] ^ c).bit_count(), i) for i, c in codes.items())[:10], 1)}
    got = jobs.nearest_embeddings(spark, odd).collect()
    assert len(codes) <= len(vectors) and {(r.query_id, r.rank): (r.distance, r.id) for r in got} == want
