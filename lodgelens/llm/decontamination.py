"""Find benchmark questions and answers inside training documents.

All windows of the benchmark texts go into one Aho-Corasick automaton, and
each document is scanned once.  Both sides are normalised to lower-case
words joined by single spaces, with a space at either end, so a match always
starts and ends at word boundaries.  Hits are mapped back to code-point
offsets in the original text.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import reduce

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodgelens.llm.common import read_table, stored, text_bytes, with_workers

WINDOW_WORDS = 10
# ASCII letters and digits and everything beyond ASCII make up words.
_WORD_BYTES = bytes(b if chr(b).isalnum() and b < 128 or b > 127 else 32 for b in range(256))
_WORD = re.compile("[0-9A-Za-z\x80-\U0010ffff]+")
_SCANNERS: dict[int, tuple[ahocorasick.Automaton, int]] = {}

RESULT = ("n_words long, n_hit long, item_ids array<string>, "
          "spans array<struct<start:int,end:int>>")


def words_of(text: bytes | None) -> list[bytes]:
    """Lower-case words of a UTF-8 text."""
    return (text or b"").translate(_WORD_BYTES).lower().split()


def _padded(words: list[bytes]) -> str:
    # One character per byte, so offsets in the automaton's text are byte offsets.
    return (b" " + b" ".join(words) + b" ").decode("latin-1")


def build_automaton(items: list[tuple[str | None, bytes | None]], window: int) -> ahocorasick.Automaton:
    """Every window of every item, with its word count and the items that hold it."""
    owners: dict[str, tuple[int, set]] = {}
    for item_id, text in items:
        words = words_of(text)
        size = min(window, len(words))
        for start in range(len(words) - size + 1 if words else 0):
            owners.setdefault(_padded(words[start:start + size]), (size, set()))[1].add(item_id)
    automaton = ahocorasick.Automaton()
    for pattern, value in owners.items():
        automaton.add_word(pattern, value)
    if owners:
        automaton.make_automaton()
    return automaton


def scan(automaton: ahocorasick.Automaton, text: bytes | None) -> tuple[int, int, list[str], list[dict]]:
    """Words, words hit, ids of the items found, and the hit stretches of the original text.

    A stretch goes from ``start`` to ``end`` of the text and from word ``first`` up to ``last``.
    """
    words = words_of(text)
    padded = _padded(words)
    matches = list(automaton.iter(padded)) if words and len(automaton) else []
    if not matches:
        return len(words), 0, [], []
    spaces = np.flatnonzero(np.frombuffer(padded.encode("latin-1"), np.uint8) == 32)
    last = np.searchsorted(spaces, [end for end, _ in matches]) - 1
    change = np.zeros(len(words) + 1, np.int64)
    np.add.at(change, last + 1, -1)
    np.add.at(change, last + 1 - [size for _, (size, _) in matches], 1)
    hit = np.cumsum(change[:-1]) > 0
    edges = np.flatnonzero(np.diff(np.concatenate([[0], hit.view(np.int8), [0]])))
    places = [m.span() for m in _WORD.finditer(text.decode())]
    spans = [{"start": places[a][0], "end": places[b - 1][1], "first": a, "last": b}
             for a, b in edges.reshape(-1, 2).tolist()]
    items = set().union(*(ids for _, (_, ids) in matches)) - {None}
    return len(words), int(hit.sum()), sorted(items), spans


def find_benchmark_passages(docs: DataFrame, benchmark: DataFrame, doc_id: str = "doc_id", text: str = "text",
                            item_id: str = "item_id", item_text: str = "text", window: int = WINDOW_WORDS,
                            max_benchmark_bytes: int = 64_000_000) -> DataFrame:
    """Which benchmark items occur in each document, and where.

    An item occurs where ``window`` consecutive words of it do; an item with
    fewer words must occur whole, and one without words never does.  Returns
    per input row ``doc_id``, ``n_words``, ``n_hit`` (words inside any
    occurrence), ``item_ids`` (sorted as text, each once) and ``spans``
    (code-point offsets of the hit stretches in the original text, end
    exclusive).  A NULL text has no words.  An item with a NULL id counts in
    ``n_hit`` and ``spans`` but is not listed.

    A task holds the whole benchmark if its texts have at most
    ``max_benchmark_bytes``.  A larger one is dealt into parts of about half
    that size; each part is searched for in all documents, and what the parts
    find in a document is united.
    """
    items = benchmark.select(F.col(item_id).cast("string"), F.col(item_text).cast("binary")).distinct()
    size = items.agg(F.sum(F.length(items[1]))).first()[0] or 0
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    if size <= max_benchmark_bytes:
        return _scanned(rows, items, window, ["start", "end"])
    parts = 2 * size // max_benchmark_bytes + 1
    numbered = stored(rows.select(F.struct(F.monotonically_increasing_id().alias("row"), "doc_id").alias("doc_id"),
                                  "text"))
    part = F.pmod(F.xxhash64(*items.columns), F.lit(parts))
    return _united([_scanned(numbered, items.filter(part == i), window, ["start", "end", "first", "last"])
                    for i in range(parts)])


def _scanned(docs: DataFrame, items: DataFrame, window: int, fields: list[str]) -> DataFrame:
    """All documents searched for these items, with the given fields of each span."""
    shared = docs.sparkSession.sparkContext.broadcast([(r[0], bytes(r[1]) if r[1] is not None else None)
                                                       for r in items.collect()])
    key = shared._jbroadcast.id()
    id_type = docs.schema["doc_id"].dataType.simpleString()
    kinds = pa.struct([(field, pa.int32()) for field in fields])

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if key not in _SCANNERS:  # one automaton per Python worker
            _SCANNERS.clear()
            _SCANNERS[key] = build_automaton(shared.value, window)
        for batch in batches:
            rows = [scan(_SCANNERS[key], t) for t in text_bytes(batch, "text")]
            n_words, n_hit, ids, spans = zip(*rows) if rows else ((), (), (), ())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(n_words, pa.int64()), pa.array(n_hit, pa.int64()),
                 pa.array(ids, pa.list_(pa.string())), pa.array(spans, pa.list_(kinds))],
                ["doc_id", "n_words", "n_hit", "item_ids", "spans"])

    result = RESULT.replace("start:int,end:int", ",".join(f"{field}:int" for field in fields))
    return with_workers(docs).mapInArrow(compute, f"doc_id {id_type}, {result}")


def _united(found: list[DataFrame]) -> DataFrame:
    """One row for each document from those of all parts; stretches that meet or overlap become one."""
    each = reduce(DataFrame.unionAll, found).groupBy("doc_id.row").agg(
        F.max("doc_id.doc_id").alias("doc_id"), F.max("n_words").alias("n_words"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("item_ids")))).alias("item_ids"),
        F.array_sort(F.flatten(F.collect_list("spans"))).alias("spans")).drop("row")

    def unite(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kinds = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))
        for batch in batches:
            spans, n_hit = [], []
            for sorted_spans in batch.column("spans").to_pylist():
                kept = []
                for span in sorted_spans:
                    if not kept or span["first"] > kept[-1]["last"]:
                        kept.append(span)
                    elif span["last"] > kept[-1]["last"]:
                        kept[-1].update(last=span["last"], end=span["end"])
                spans.append(kept)
                n_hit.append(sum(span["last"] - span["first"] for span in kept))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("n_words"), pa.array(n_hit, pa.int64()), batch.column("item_ids"),
                 pa.array(spans, kinds)], ["doc_id", "n_words", "n_hit", "item_ids", "spans"])

    return each.mapInArrow(unite, f"doc_id {each.schema['doc_id'].dataType.simpleString()}, {RESULT}")


def run_benchmark_passages(spark: SparkSession, root: str) -> DataFrame:
    """Benchmark passages in all documents, with a digest of the items found."""
    found = find_benchmark_passages(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"),
                        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
                        (F.col("n_hit") > 0).alias("contaminated"), "spans")
