"""Near-duplicate documents by SimHash fingerprints linked through BK-trees.

A fingerprint has one bit per bit position of a 64-bit hash, set where most
of the document's word shingles have it set, so texts that share most
shingles get fingerprints a few bits apart.

Linking fingerprints within ``max_bits`` of each other without comparing all
pairs: cut the 64 bits into ``max_bits + 3`` blocks.  Two fingerprints that
differ in at most ``max_bits`` bits agree on at least three whole blocks, so
grouping by every choice of three blocks brings each such pair together at
least once.  Each group is a shard with its own BK-tree, in which a child
hangs under its parent by their Hamming distance and a search follows only
the edges within the radius.  A shard's members share at least three blocks,
which bounds how many distinct ones there can be however large the corpus
is.  The trees travel by shuffle, not by broadcast, because their total size
grows with the corpus.  A shard reports a spanning set of links, never all
its pairs; connected components over the links give the groups.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodgelens.llm.common import read_table, stored, text_bytes, with_workers
from lodgelens.operators.graph import connected_components

SHINGLE_WORDS = 3
MAX_BITS = 2
HASH_SEED = 42
_CHUNK = 1 << 16


def simhash(text: bytes | None, width: int = SHINGLE_WORDS) -> int:
    """The fingerprint of one UTF-8 text, as an unsigned 64-bit number; 0 if it has no words."""
    words = (text or b"").lower().split()
    if not words:
        return 0
    if len(words) < width:
        shingles = iter([b" ".join(words)])
        n = 1
    else:
        shingles = map(b" ".join, zip(*(words[i:] for i in range(width))))
        n = len(words) - width + 1
    hashes = map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED))
    ones = np.zeros(64, np.int64)
    for start in range(0, n, _CHUNK):
        part = np.fromiter(hashes, "<u8", min(_CHUNK, n - start))
        ones += np.unpackbits(part.view(np.uint8), bitorder="little").reshape(-1, 64).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > n, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                 width: int = SHINGLE_WORDS) -> DataFrame:
    """``(doc_id, fp)``: each row's fingerprint as a signed long; a NULL text has no words."""
    id_type = docs.schema[doc_id].dataType.simpleString()

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.array([simhash(t, width) for t in text_bytes(batch, "text")], np.uint64).view(np.int64)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(found)], ["doc_id", "fp"])

    rows = with_workers(docs).select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    return rows.mapInArrow(compute, f"doc_id {id_type}, fp long")


class BKTree:
    """Fingerprints by Hamming distance: each child hangs under its parent at their distance."""

    def __init__(self, root: int):
        self.root = root
        self.children: dict[int, dict[int, int]] = {root: {}}

    def add(self, value: int) -> None:
        node = self.root
        while value != node:
            below = self.children[node]
            distance = (node ^ value).bit_count()
            if distance not in below:
                below[distance] = value
                self.children[value] = {}
                return
            node = below[distance]

    def near(self, value: int, radius: int) -> list[int]:
        found, stack = [], [self.root]
        while stack:
            node = stack.pop()
            distance = (node ^ value).bit_count()
            if distance <= radius:
                found.append(node)
            stack += [child for edge, child in self.children[node].items() if abs(edge - distance) <= radius]
        return found


def spanning_links(members: list[int], radius: int) -> list[tuple[int, int]]:
    """Links that connect whatever is reachable through steps of at most ``radius`` bits."""
    parent = {members[0]: members[0]}

    def top(x: int) -> int:
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    tree = BKTree(members[0])
    for value in members[1:]:
        parent.setdefault(value, value)
        for other in tree.near(value, radius):
            a, b = top(value), top(other)
            parent[max(a, b)] = min(a, b)
        tree.add(value)
    return [(x, top(x)) for x in parent if top(x) != x]


def _block_masks(max_bits: int) -> list[int]:
    """Masks over every choice of three of ``max_bits + 3`` nearly equal blocks, as signed longs."""
    edges = np.linspace(0, 64, max_bits + 4).astype(int)
    blocks = [sum(1 << b for b in range(lo, hi)) for lo, hi in zip(edges, edges[1:])]
    masks = [a | b | c for a, b, c in combinations(blocks, 3)]
    return [m - (1 << 64) if m >> 63 else m for m in masks]


def fingerprint_links(distinct: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """``(src, dst)`` links between the distinct fingerprints ``fp`` at most ``max_bits`` apart."""
    keys = F.array(*[F.struct(F.lit(i).alias("choice"), F.col("fp").bitwiseAND(F.lit(m)).alias("bits"))
                     for i, m in enumerate(_block_masks(max_bits))])
    shards = (distinct.select("fp", F.explode(keys).alias("key"))
              .groupBy("key").agg(F.collect_list("fp").alias("members"))
              .filter(F.size("members") > 1).select("members"))

    def link(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            # Python's bit_count ignores the sign, so compare unsigned values.
            found = [pair for members in batch["members"]
                     for pair in spanning_links(members.astype(np.uint64).tolist(), max_bits)]
            ends = np.array(found, np.uint64).reshape(-1, 2).view(np.int64)
            yield pd.DataFrame({"src": ends[:, 0], "dst": ends[:, 1]})

    return with_workers(shards).mapInPandas(link, "src long, dst long")


def near_duplicate_groups(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                          width: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """Group documents whose fingerprints are linked by steps of at most ``max_bits`` bits.

    Returns one row per input row: ``doc_id``, ``fingerprint`` (16 hex digits)
    and ``component_id``, the smallest document id of the group.  Texts
    without words (NULL, empty, white space) share fingerprint zero and so
    one group.  Rows with a NULL id are grouped too; a group of only such
    rows has a NULL ``component_id``.  Repeated rows stay repeated.
    """
    prints = stored(fingerprints(docs, doc_id, text, width))
    distinct = prints.groupBy("fp").agg(F.min("doc_id").alias("first_id"))
    parts = connected_components(fingerprint_links(distinct.select("fp"), max_bits))
    placed = (distinct.join(parts.withColumnRenamed("vertex", "fp"), "fp", "left")
              .select("fp", "first_id", F.coalesce("component", "fp").alias("component")))
    smallest = placed.groupBy("component").agg(F.min("first_id").alias("component_id"))
    labels = placed.join(smallest, "component").select("fp", "component_id")
    return prints.join(labels, "fp").select(
        "doc_id", F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"), "component_id")


def run_near_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate groups of all documents."""
    return near_duplicate_groups(read_table(spark, root, "documents"))
