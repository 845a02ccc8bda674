"""Near-duplicate groups and passage removal against brute force over small texts."""

import hashlib
import random

import xxhash

from lodgelens.llm.near_dedup import near_duplicate_groups, simhash
from lodgelens.llm.passage_dedup import COVERS, remove_repeated_passages


def _texts(seed):
    draw = random.Random(seed)
    words = [f"w{i}" for i in range(300)]
    base = [" ".join(draw.choices(words, k=draw.randint(60, 200))) for _ in range(12)]
    near = [" ".join("changed" if i == 7 else w for i, w in enumerate(t.split())) for t in base[:6]]
    joined = [base[0][:300] + " " + base[1][-300:]]
    return [*base, *near, *joined, base[3], base[3], None, "", " \t\n", "one", "ONE", "É é"]


def test_fingerprint_bits_follow_most_shingles():
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in (b"a b c", b"b c d")]
    assert simhash(b"A  b\tc d") == hashes[0] & hashes[1]
    assert simhash(b"a b") == xxhash.xxh64_intdigest(b"a b", 42)
    assert simhash(None) == simhash(b" ") == 0


def test_groups_match_comparing_all_pairs(spark, documents):
    texts = _texts(1)
    rows = near_duplicate_groups(documents(texts), max_bits=4).collect()
    prints = {r.doc_id: int(r.fingerprint, 16) for r in rows}
    group = {i: i for i in prints}
    for _ in prints:  # spread the smallest id until nothing can change
        for a in prints:
            for b in prints:
                if (prints[a] ^ prints[b]).bit_count() <= 4:
                    group[a] = group[b] = min(group[a], group[b])
    assert {r.doc_id: r.component_id for r in rows} == group
    assert len(set(group.values())) < len(texts) - 5


def test_empty_table_and_null_ids(spark, documents):
    assert near_duplicate_groups(documents([])).count() == 0
    rows = near_duplicate_groups(documents(["a b c d", "a b c d"], [None, 5])).collect()
    assert sorted((str(r.doc_id), r.component_id) for r in rows) == [("5", 5), ("None", 5)]
    assert remove_repeated_passages(documents([])).count() == 0


def test_covers_align_every_pair_of_positions():
    for period, residues in COVERS.items():
        assert {(a - b) % period for a in residues for b in residues} == set(range(period))


def test_removed_words_match_brute_force(spark, documents):
    texts, window = _texts(2) + ["r " * 90, "r " * 70], 20
    ids = [*range(len(texts) - 1), 0]  # one id occurs twice
    rows = remove_repeated_passages(documents(texts, ids), window=window).collect()
    words = [(t or "").encode().split() for t in texts]
    first = {}
    for i, w in zip(ids, words):
        for a in range(len(w) - window + 1):
            key = tuple(w[a:a + window])
            first[key] = min(first.get(key, i), i)
    want = []
    for i, w in zip(ids, words):
        gone = {b for a in range(len(w) - window + 1) if first[tuple(w[a:a + window])] < i
                for b in range(a, a + window)}
        kept = b" ".join(x for b, x in enumerate(w) if b not in gone)
        want.append((i, len(w), len(gone), hashlib.sha256(kept).hexdigest(), kept.decode()))
    assert sorted(map(tuple, rows)) == sorted(want)
    assert sum(w[2] for w in want) > 300
