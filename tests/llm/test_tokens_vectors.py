"""Token counts, token alignment and whitening, against the tokenizer libraries and plain sums.

All texts and vectors are made up for the tests.
"""

import hashlib
import itertools
import os
import random
from collections import Counter
from fractions import Fraction

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from lodgelens.llm import token_alignment
from lodgelens.llm.token_alignment import align_documents, link_counts, score_alignments
from lodgelens.llm.token_counts import count_tokens, run_token_counts
from lodgelens.llm.whitening import run_whitened_embeddings

FOLDER = os.environ["TOKENIZER_DIR"]
WORDS, BYTES, PIECES = (os.path.join(FOLDER, f) for f in ("word_bpe_49k.json", "byte_bpe_50k.json", "piece_bpe_32k.model"))


@pytest.fixture(scope="module")
def texts():
    draw = random.Random(7)
    letters = ["abcdefghijklmnopqrstuvwxyz ", "aab ", "AB 'st'LL  \n\t.,!0½²٣", "中文字符日本語 かな", "éÉßİΣσ́ ", "😀👍🏽‍’ ",
               "<|endoftext|> <|startoftext|>", "\x00\x85\xa0\x1c a", "▁ a"]
    made = ["".join(draw.choices(draw.choice(letters), k=draw.choice([1, 4, 30]))) for _ in range(400)]
    return made + [None, "", " ", "one<|endoftext|>two <|startoftext|>", "same words again", "same words again", "a" * 50_000,
                   "".join(draw.choices("etaoinshr", k=20_000)), "word " * 20_000]


def test_token_counts_match_the_library(spark, documents, texts):
    library = Tokenizer.from_file(WORDS)
    rows = {r.doc_id: r for r in count_tokens(documents(texts), WORDS, limit=20).collect()}
    assert len(rows) == len(texts)
    for i, text in enumerate(texts):
        n = len(library.encode(text or "", add_special_tokens=False).ids)
        assert (rows[i].n_bytes, rows[i].n_tokens, rows[i].over_limit) == (len((text or "").encode()), n, n > 20)
    assert count_tokens(documents(texts).limit(0), WORDS).count() == 0


def test_registered_token_counts(spark, documents, tmp_path):
    documents(["a b c", None]).write.parquet(str(tmp_path / "documents.parquet"))
    found = run_token_counts(spark, str(tmp_path))
    assert found.dtypes == [("doc_id", "bigint"), ("n_bytes", "bigint"), ("n_tokens", "bigint"), ("over_limit", "boolean")]
    assert sorted(map(tuple, found.collect())) == [(0, 5, 3, False), (1, 0, 0, False)]


def brute_force(texts):
    """Groups and links of each text by comparing all ends of tokens."""
    first, second = Tokenizer.from_file(BYTES), sentencepiece.SentencePieceProcessor(model_file=PIECES)
    first.encode_special_tokens = True
    letters = {c: b for b, c in enumerate(token_alignment.byte_letters())}
    for text in texts:
        a = first.encode(" " + text, add_special_tokens=False).ids if text else []
        b = second.encode(text) if text else []
        a_bytes = [bytes(letters[c] for c in first.id_to_token(i)) for i in a]
        b_bytes = [bytes([int(p[3:5], 16)]) if second.is_byte(i) else p.replace("▁", " ").encode()
                   for i in b for p in [second.id_to_piece(i)]]
        if not text or not b"".join(a_bytes) == b"".join(b_bytes) == b" " + text.encode():
            yield 0, 0, "", []
            continue
        a_ends, b_ends = ({end: k for k, end in enumerate(itertools.accumulate(map(len, side)))} for side in (a_bytes, b_bytes))
        groups, links, i, j = [], [], 0, 0
        for end in sorted(a_ends.keys() & b_ends.keys()):
            p, q = a_ends[end] + 1, b_ends[end] + 1
            groups.append(",".join(map(str, a[i:p])) + "|" + ",".join(map(str, b[j:q])))
            links.append((a[p - 1], b[q - 1]))
            i, j = p, q
        yield len(a), len(b), ";".join(groups), links


@pytest.mark.parametrize("max_frequent", [300_000, 20])
def test_alignment_matches_brute_force(spark, documents, texts, tmp_path, monkeypatch, max_frequent):
    monkeypatch.setattr(token_alignment, "MAX_FREQUENT", max_frequent)
    documents(texts).write.parquet(str(tmp_path / "documents.parquet"))
    rows = {r.doc_id: r for r in token_alignment.run_token_alignment(spark, str(tmp_path)).collect()}
    expected = list(brute_force(texts))
    counts = Counter(link for *_, links in expected for link in links)
    best = Counter()
    for (_, b), n in counts.items():
        best[b] = max(best[b], n)
    assert len(rows) == len(texts)
    for i, (n_a, n_b, groups, links) in enumerate(expected):
        digest = groups and hashlib.sha256(groups.encode()).hexdigest()
        assert rows[i].asDict() == {
            "doc_id": i, "n_a": n_a, "n_b": n_b, "n_groups": len(links), "n_links": len(links),
            "n_best": sum(counts[link] == best[link[1]] for link in links),
            "count_sum": sum(counts[link] for link in links), "groups_sha256": digest}


def test_alignment_of_nothing(spark, documents):
    aligned = align_documents(documents([None, ""]), BYTES, PIECES)
    assert [(r.n_a, r.n_b, r.groups, r.links) for r in aligned.collect()] == [(0, 0, "", [])] * 2
    aligned = aligned.withColumn("row", F.col("doc_id"))
    counts = link_counts(aligned)
    assert counts.count() == 0 and score_alignments(aligned, counts).count() == 0


def embeddings_at(spark, path, vectors):
    spark.createDataFrame([(i, v, 0) for i, v in enumerate(vectors)], "vec_id long, embedding array<float>, n int") \
        .repartition(5).write.parquet(str(path / "embeddings.parquet"))
    return run_whitened_embeddings(spark, str(path))


@pytest.mark.parametrize("spread", [1.0, 1e9])  # the larger one needs more than 64 bits
def test_whitening(spark, tmp_path, spread):
    draw = np.random.default_rng(3)
    vectors = (draw.normal(size=(200, 6)) @ draw.normal(size=(6, 6)) * spread).astype(np.float32).tolist()
    odd = [None, [None] + [0.0] * 5, [float("nan")] * 6, [float("inf")] * 6, []]
    rows = embeddings_at(spark, tmp_path, [*vectors, vectors[0], *odd]).collect()
    vectors.append(vectors[0])
    x = np.floor(64 * np.array(vectors)).astype(np.int64) + 1_000_000
    n, sums = len(x), [sum(map(int, c)) for c in x.T]
    exact = [[Fraction(n * int(v) - s, n) for v, s in zip(row, sums)] for row in x]
    covariance = np.array([[float(sum(r[i] * r[j] for r in exact) / n) for j in range(6)] for i in range(6)])
    values, directions = np.linalg.eigh(covariance)
    assert len(rows) == n * 6 and {r.n for r in rows} == {n} and {r.component for r in rows} == set(range(1, 7))
    white = np.zeros((n, 6))
    for r in rows:
        white[r.vec_id, r.component - 1] = r.whitened
        deviation = int(sum((v * n) ** 2 for v in exact[r.vec_id]))
        assert r.deviation == (deviation if deviation < 1 << 63 else None)
        assert r.explained == pytest.approx(values[6 - r.component] / values.sum(), rel=1e-9)
        assert r.identity_error < 1e-9
    expected = np.array(exact, float) @ directions[:, ::-1] / np.sqrt(values[::-1])
    assert np.allclose(white * np.sign(white[0]), expected * np.sign(expected[0]), atol=1e-8)


def test_whitening_without_variance(spark, tmp_path):
    rows = embeddings_at(spark, tmp_path, [[1.0, 2.0]] * 3).collect()
    assert [(r.whitened, r.explained, r.deviation, r.identity_error) for r in rows] == [(0, 0, 0, 0)] * 6


def test_whitening_of_nothing(spark, tmp_path):
    assert embeddings_at(spark, tmp_path, [None, [None]]).count() == 0
