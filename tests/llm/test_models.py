"""Learned and numeric operators: held-out accuracy, sums to one, exact round trips."""

import os
import random
import time

import numpy as np
import pytest
from pyspark.sql import functions as F

from lodgelens.llm import lm_scoring
from lodgelens.llm.common import fold
from lodgelens.llm.fingerprints import run_edit_robustness
from lodgelens.llm.html_text import decode, extract_text, features, parse, render, train
from lodgelens.llm.lm_scoring import coded_bytes, contexts, score_documents, train_trie
from lodgelens.llm.quality import isotonic, score_quality
from lodgelens.llm.sentencepiece_codec import MODEL_FILE, PieceCodec, encode_documents
from lodgelens.llm.sharding import permute, shuffle_into_shards, unpermute

MODEL_PATH = os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE)


def test_quality_on_held_out_documents(spark, sf001):
    docs, labels = (spark.read.parquet(f"{sf001}/{t}.parquet") for t in ("documents", "labels"))
    scored = score_quality(docs, labels)
    seen = scored.filter("held_out").join(labels, "doc_id").select("predicted", "quality").collect()
    assert np.mean([r.predicted == r.quality for r in seen]) > 0.95
    assert scored.filter("score < 0 OR score > 1 OR score IS NULL").count() == 0


def test_quality_without_labels_or_text(spark, documents):
    labels = spark.createDataFrame([], "doc_id long, quality int")
    assert [r.score for r in score_quality(documents([None, "", "a"]), labels).collect()] == [0.5] * 3


def test_isotonic_curve_never_falls():
    x, y = isotonic(np.arange(4.0), np.array([1.0, 0, 3, 2]), np.array([2.0, 2, 3, 4]))
    assert list(y) == sorted(y) and np.isclose(y[0], 0.25)


def test_permutation_and_shards(spark, documents):
    for n in (1, 2, 7, 1000):
        there = permute(np.arange(n), n, key=5)
        assert sorted(there) == list(range(n)) and (unpermute(there, n, key=5) == np.arange(n)).all()
    rows = shuffle_into_shards(documents(["a"] * 21, [None, *range(20)]), ["doc_id"], 4).collect()
    slots = {s: sorted(r.slot for r in rows if r.shard == s) for s in range(4)}
    assert sorted(map(len, slots.values())) == [5, 5, 5, 6]
    assert all(v == list(range(len(v))) for v in slots.values())


def test_trie_probabilities_sum_to_one(spark, documents):
    trie = train_trie(documents(["the cat sat on the mat", "the dog", None, ""]))
    for context in (b"\n\n\n\n\n", b"n the", b"zzzzz"):
        keys = np.arange(256, dtype=np.uint64) | np.uint64(int.from_bytes(context, "big") << 8)
        assert np.isclose((10 ** trie.log10_probability(keys)).sum(), 1)


def test_language_scores(spark, documents):
    docs = documents(["a b a", "A c", None, "zebra"])
    rows = {r.doc_id: r for r in score_documents(docs, docs.filter("doc_id < 3")).collect()}
    # Training tokens: a three times, b, c and three ends; four distinct.
    want = np.log10(np.array([3.5, 1.5, 3.5, 3.5]) / (8 + 0.5 * 5)).sum()
    assert np.isclose(rows[0].base_score, want) and rows[0].n_known == rows[0].n_tokens == 4
    assert rows[3].n_known == 1 and rows[3].train_tokens == 8 and rows[2].n_tokens == 1


def test_rare_contexts_count_as_much_as_frequent_ones(spark, documents, monkeypatch):
    docs = documents(["the cat sat on the mat", "the dog sat on a log", "a cat and a dog", None, "the zebra sat"])
    training = docs.filter("doc_id < 4")
    trie = train_trie(training)
    monkeypatch.setattr(lm_scoring, "MAX_NODES", 20)  # most bytes in context are now too rare for every task
    for row in score_documents(docs, training).join(docs, "doc_id").collect():
        data, begins = coded_bytes([(row.text or "").encode()])
        want = sum(trie.log10_probability(keys[real]).sum() for _, keys, real in contexts(data, begins))
        assert np.isclose(row.score, want)


def test_encoding_equals_the_library(spark, documents):
    codec = PieceCodec(open(MODEL_PATH, "rb").read(), max_cached=50)
    draw = random.Random(3)
    for _ in range(3000):
        text = "".join(draw.choices("  ▁\n\tthein.,=zé漢😀\x00", k=draw.randint(0, 40)))
        assert codec.encode(text) == codec.processor.encode(text)
    texts = [None, "", " ", "  two  spaces\nhere", "hello world"]
    rows = {r.doc_id: r for r in encode_documents(documents(texts), MODEL_PATH).collect()}
    assert [rows[i].token_ids for i in range(5)] == [codec.processor.encode(t or "") for t in texts]


def test_fingerprints_tell_edits_from_neighbours(spark, sf0001):
    rows = run_edit_robustness(spark, sf0001)
    edited, other = rows.agg(F.avg("near_edited"), F.avg("near_next")).first()
    assert edited > 0.3 > 0.1 > other
    assert rows.groupBy("n_chars", "doc_id").count().filter("count > 1").count() == 0


def test_fingerprints_of_large_groups_of_copies(spark, sf0001, tmp_path):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet")
    text = docs.filter("length(text) > 2000").orderBy("doc_id").first().text
    # The copies are made up for this test.
    for name, copy in (("exact", F.lit(text)), ("near", F.concat(F.lit(f"{text} made-up-word-"), F.col("doc_id")))):
        copied = F.col("doc_id") % 3 == 0  # a third of all rows
        docs.withColumn("text", F.when(copied, copy).otherwise(F.col("text"))).write.parquet(
            f"{tmp_path}/{name}/documents.parquet")
        rows = run_edit_robustness(spark, f"{tmp_path}/{name}").groupBy(copied.alias("copied")).agg(
            F.avg("near_edited"), F.avg("near_next"))
        found = {r.copied: r[1:] for r in rows.collect()}
        assert found[True][0] > 0.3 > 0.1 > found[True][1] and found[False][0] > 0.3 > 0.1 > found[False][1]


# The page is made up for this test.
PAGE = """<div id=wrap><div class="cookie-notice">We use cookies <button>OK</button></div><nav><a href=/>Home</a></nav>
<div class="post-content"><h1>Salt &amp; light</h1><p>One two three
four five six seven<br>eight<p>A second paragraph of the article text</div>
<div class="comments"><div class=comment><p>I like this article very much indeed</p></div></div><footer>c</footer></div>"""


@pytest.fixture(scope="module")
def model(spark):
    return train(spark)


def test_page_text(spark, model):
    pages = spark.createDataFrame([(1, PAGE), (2, None), (3, ""), (4, "<p")], "page_id int, html string")
    texts = {r.page_id: r.text for r in extract_text(pages, ["page_id"], model=model).collect()}
    assert texts[1] == "Salt & light\nOne two three four five six seven eight\nA second paragraph of the article text"
    assert texts[2] == texts[3] == ""
    nodes, _ = parse(PAGE)
    kept = decode(nodes, model.odds(features(nodes)))
    assert all(kept[n.parent] for n, k in zip(nodes[1:], kept[1:]) if k)


# Pages made up for the test: articles that no tag or class name gives away.
SENTENCE = "The river runs past the old mill, and the town was built of stone in the winter when the letters came by road."


@pytest.mark.parametrize("page, lines", [
    (f"<html><body><h1>A quiet title</h1><p>{SENTENCE}</p><p>{SENTENCE}</p></body></html>", 3),
    (f"<body><div><h1>A quiet title</h1><p>{SENTENCE}</p><p>{SENTENCE}</p></div></body>", 3),
    (f"<div class='q9 zz'><div class=k33><h1>A quiet title</h1><p>{SENTENCE}</p><p>{SENTENCE}</p></div></div>", 3),
    (f"<body>{SENTENCE}<br>{SENTENCE}<br>{SENTENCE}</body>", 1),
    (f"<article><h1>A quiet title</h1><p>{SENTENCE}</p><p><a href='/more'>Read the whole story of the mill</a></p></article>", 3),
    (f"<article><svg viewBox='0'/><p>{SENTENCE}</p><select><p>{SENTENCE}</p></article>", 2)])
def test_articles_without_telling_names(page, lines, model):
    nodes, flow = parse(page)
    text = render(nodes, flow, decode(nodes, model.odds(features(nodes))))
    assert len(text.split("\n")) == lines and text.count(SENTENCE) == page.count(SENTENCE)


def test_unclosed_tags_take_linear_time():
    start = time.monotonic()
    for page in ("<font>" * 100_000, "<svg>" * 100_000 + "text", "<font>" * 50_000 + "</b>" * 50_000, "<p><font>" * 50_000):
        parse(page)
    assert time.monotonic() - start < 30


def test_folds_of_ids(spark):
    assert 0 <= spark.range(1).select(fold("id")).first()[0] < 5
