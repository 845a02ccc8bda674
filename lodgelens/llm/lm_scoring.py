"""Score documents by a byte-level language model: prediction by partial matching.

The model is a trie of byte contexts with the counts of what followed them in
the training documents.  A byte is coded in the longest context known; if it
never followed that context, an escape is coded and the next shorter context
tried, without the bytes that the longer one has ruled out (symbol
exclusion).  Half a count of every byte known after the context pays for the
escape.

All counts are kept, however rare, so the model grows with its training
texts.  Every task knows only the most frequent bytes in context.  The others
are dealt out by their nearest context bytes, together with the counts that
decide them: contexts that differ only further back share a part of the trie.

Texts are scored as their lower-case words joined by single spaces, and an
end mark, so that scores compare with those of a plain word-frequency model,
which is computed alongside.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lodgelens.llm.common import fold, read_table, slices, stored, text_bytes, with_workers
from lodgelens.llm.passage_dedup import word_hashes

ORDER = 5
HELD_OUT = 1
ROOTS = 3  # orders below this are few enough for every task
MAX_NODES = 1 << 22  # bytes in context that every task knows: those with at least this share of all bytes
MAX_FREQUENT = 50_000  # words that every task knows; no other word is a hot key
_BLOCK = 1 << 20
_END = b"\n"
_NODES_PER_PART = 1 << 21
# Rows that are dealt out, in the order in which a part needs them.
_PAIR, _WORD, _TEXT, _RARE_PAIRS, _RARE_WORDS = range(5)
_DEALT = {"part": "int", "kind": "int", "key": "long", "n": "long", "block": "long", "rows": "binary", "keys": "binary",
          "doc_id": "", "n_tokens": "long", "base": "double", "score": "double"}
# What comes back to a block of texts: each text, and for a part its sums over rare items of these texts.
_ANSWERS = {"block": "long", "kind": "int", "row": "long", "doc_id": "", "n_tokens": "long", "n_known": "long",
            "base": "double", "score": "double", "rows": "binary", "known": "binary", "sums": "binary"}
_SCORED = {"doc_id": "", "n_tokens": "long", "n_known": "long", "base": "double", "score": "double"}
_WAITING = 1 << 21  # rare items that a task gathers before it asks for them


def _mask(order: int) -> int:
    return (1 << 8 * (order + 1)) - 1


def coded_bytes(texts: list[bytes | None]) -> tuple[np.ndarray, np.ndarray]:
    """All texts in one array of bytes, each after ``ORDER`` end marks, and where each begins."""
    parts = [_END * ORDER + b" ".join((t or b"").lower().split()) + _END for t in texts]
    return np.frombuffer(b"".join(parts), np.uint8), np.cumsum([0, *map(len, parts)])


def contexts(data: np.ndarray, begins: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Blocks of keys, one for each byte: the byte lowest, the nearest context byte next to it.

    Also gives where the block starts and which of its bytes belong to texts.
    """
    padding = np.zeros(len(data), bool)
    padding[(begins[:-1, None] + np.arange(ORDER)).ravel()] = True
    for start in range(0, len(data), _BLOCK):
        stop = min(start + _BLOCK, len(data))
        keys = np.zeros(stop - start, np.uint64)
        for back in range(ORDER + 1):
            first = max(start - back, 0)
            keys[first - start + back:] |= data[first:stop - back].astype(np.uint64) << np.uint64(8 * back)
        yield start, keys, ~padding[start:stop]


def _find(table: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where sorted ``table`` has each wanted key, and whether it does."""
    if not len(table):
        return np.zeros(len(wanted), np.int64), np.zeros(len(wanted), bool)
    at = np.minimum(np.searchsorted(table, wanted), len(table) - 1)
    return at, table[at] == wanted


def _part(pair: np.ndarray | Column, parts: int) -> np.ndarray | Column:
    """Where a byte in context belongs: equal for all that share the nearest ``ROOTS`` context bytes."""
    return (pair % (1 << 8 * (ROOTS + 1)) - pair % 256) * 1_000_000_007 % ((1 << 31) - 1) % parts


def _shortened(pairs: np.ndarray, counts: np.ndarray, order: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorted pairs of a lower order, with their counts."""
    kept, back = np.unique(pairs & np.uint64(_mask(order)), return_inverse=True)
    return kept, np.bincount(back, counts, len(kept))


@dataclass
class Trie:
    """Counts by order: continuations seen, and for each context their sum and number, and the
    mass they rule out in the next shorter context."""

    pairs: list[np.ndarray]
    counts: list[np.ndarray]
    known: list[np.ndarray]
    total: list[np.ndarray]
    distinct: list[np.ndarray]
    ruled_out: list[np.ndarray]

    @classmethod
    def build(cls, tables: list[tuple[np.ndarray, np.ndarray]]) -> Trie:
        """From sorted ``(pairs, counts)`` of each order."""
        trie = cls([], [], [], [], [], [])
        for order, (pairs, counts) in enumerate(tables):
            known, first = np.unique(pairs >> np.uint64(8), return_index=True)
            shorter = np.zeros(len(pairs))
            if order and len(pairs):
                shorter = trie.counts[-1][_find(trie.pairs[-1], pairs & np.uint64(_mask(order - 1)))[0]]
            add = np.add.reduceat if len(first) else lambda values, _: values
            for to, column in zip((trie.pairs, trie.counts, trie.known, trie.total, trie.distinct, trie.ruled_out),
                                  (pairs, counts, known, add(counts, first), add(np.ones(len(pairs)), first),
                                   add(shorter, first))):
                to.append(column)
        return trie

    def log10_probability(self, keys: np.ndarray) -> np.ndarray:
        """Of the lowest byte of each key after its context; fastest with sorted keys."""
        logs = np.zeros(len(keys))
        mass, number = np.zeros(len(keys)), np.zeros(len(keys))  # ruled out by the longer context
        left = np.arange(len(keys))
        for order in range(ORDER, -1, -1):
            here = keys[left] & np.uint64(_mask(order))
            at, known = _find(self.known[order], here >> np.uint64(8))
            pair, seen = _find(self.pairs[order], here)
            if not len(self.known[order]):
                continue
            # What is left to the bytes not ruled out: those known here, and an escape.
            escape = (self.distinct[order][at] - number[left]) / 2
            total = self.total[order][at] - mass[left]
            seen &= known
            share = np.where(seen, self.counts[order][pair] - 0.5, escape) / np.maximum(total, 0.5)
            logs[left] += np.log10(np.where(known & (escape > 0), share, 1))
            mass[left] = np.where(known, self.ruled_out[order][at], mass[left])
            number[left] = np.where(known, self.distinct[order][at], number[left])
            left = left[~seen]
        logs[left] -= np.log10(np.maximum(256 - number[left], 1))
        return logs


def _columns(table: pa.Table | pa.RecordBatch, key: str) -> tuple[np.ndarray, np.ndarray]:
    return (table.column(key).to_numpy().astype(np.int64).view(np.uint64), table.column("n").to_numpy().astype(float))


def context_counts(docs: DataFrame, text: str = "text") -> DataFrame:
    """``(pair, n)``: how often each byte follows each context of the highest order in all texts."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in slices(whole, "text")):
            for _, keys, real in contexts(*coded_bytes(text_bytes(batch, "text"))):
                found, n = np.unique(keys[real], return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), pa.array(n)], ["pair", "n"])

    return (with_workers(docs).select(F.col(text).alias("text")).mapInArrow(count, "pair long, n long")
            .groupBy("pair").agg(F.sum("n").alias("n")))


def train_trie(docs: DataFrame, text: str = "text") -> Trie:
    """The whole trie of all texts in one place, for texts that are few."""
    counted = _columns(context_counts(docs, text).toArrow(), "pair")
    return Trie.build([_shortened(*counted, order) for order in range(ORDER + 1)])


def _frequent_pairs(counts: DataFrame, least: float) -> tuple[np.ndarray, np.ndarray]:
    """Sorted bytes in context that occur at least so often, and their log10 probability."""
    pairs, n = _columns(counts.filter(F.col("n") >= least).toArrow(), "pair")
    # A context occurs at least as often as any byte after it.
    known, total = _columns(counts.groupBy(F.shiftright("pair", 8).alias("context")).agg(F.sum("n").alias("n"))
                            .filter(F.col("n") >= least).toArrow(), "context")
    by_pair, by_context = np.argsort(pairs), np.argsort(known)
    pairs, n = pairs[by_pair], n[by_pair]
    at, _ = _find(known[by_context], pairs >> np.uint64(8))
    return pairs, np.log10((n - 0.5) / total[by_context][at]) if len(pairs) else n


def _filled(fields: dict[str, str], id_type: pa.DataType, **columns) -> pa.RecordBatch:
    """A batch with all ``fields``; those not given are NULL, and a single number stands in every row."""
    types = {"int": pa.int32(), "long": pa.int64(), "double": pa.float64(), "binary": pa.binary(), "": id_type}
    size = max(len(c) for c in columns.values() if not isinstance(c, int))
    arrays = []
    for name, kind in fields.items():
        column = columns.get(name)
        if isinstance(column, int):
            column = np.full(size, column)
        if isinstance(column, np.ndarray):
            column = pa.array(column).cast(types[kind], safe=False)
        arrays.append(pa.nulls(size, types[kind]) if column is None else column)
    return pa.RecordBatch.from_arrays(arrays, list(fields))


def _packed(parts: np.ndarray, rows: np.ndarray, keys: np.ndarray) -> dict[str, np.ndarray | pa.Array]:
    """For each part all its row numbers and keys, as bytes."""
    by_part = np.argsort(parts.astype(np.int32), kind="stable")
    part, first = np.unique(parts[by_part], return_index=True)
    ends = pa.py_buffer((np.append(first, len(parts)) * 8).astype(np.int32))
    rows, keys = (pa.Array.from_buffers(pa.binary(), len(part), [None, ends, pa.py_buffer(v[by_part])])
                  for v in (rows, keys))
    return {"part": part, "rows": rows, "keys": keys}


def _unpacked(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    rows, keys = (b"".join(batch.column(c).to_pylist()) for c in ("rows", "keys"))
    return np.frombuffer(rows, np.int64), np.frombuffer(keys, np.uint64)


def word_counts(docs: DataFrame, text: str = "text") -> DataFrame:
    """``(h, n)``: how often each lower-case word, by its hash, occurs in all texts."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in slices(whole, "text")):
            words, _ = word_hashes(pc.ascii_lower(batch.column("text")))
            found, n = np.unique(words, return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), pa.array(n)], ["h", "n"])

    return (with_workers(docs).select(F.col(text).alias("text")).mapInArrow(count, "h long, n long")
            .groupBy("h").agg(F.sum("n").alias("n")))


def score_documents(docs: DataFrame, training: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Log10 probability of each text under the trie and under word frequencies of ``training``.

    Returns per input row ``doc_id``, ``n_tokens`` (words and one end),
    ``n_known`` (of these, seen in training), ``train_tokens``,
    ``base_score`` (words drawn independently, with half a count added to
    every word) and ``score`` (the trie).  A NULL or empty text is just an
    end.  Frequent words and bytes in context are scored where the text is;
    the others are gathered for a block of many texts, which asks every part
    once for those it holds, and gets one answer from each.  None of them is
    frequent enough to be hot.
    """
    spark = docs.sparkSession
    pairs = stored(context_counts(training, text))
    size, nodes = pairs.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("n")).first()
    roots = _columns(pairs.groupBy(F.col("pair").bitwiseAND(F.lit(_mask(ROOTS - 1))).alias("pair"))
                     .agg(F.sum("n").alias("n")).toArrow(), "pair")
    vocabulary = stored(word_counts(training, text))
    ends = training.count()
    words, distinct = vocabulary.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("n")).first()
    tokens = words + ends
    scale = np.log10(tokens + 0.5 * (distinct + 2))  # the end is one more word, and V + 1 counts are added
    common_pair, common_word = size / MAX_NODES, max(words / MAX_FREQUENT, 1)
    hashes, n = _columns(vocabulary.filter(F.col("n") >= common_word).toArrow(), "h")
    by_hash = np.argsort(hashes)
    shared = spark.sparkContext.broadcast(
        (*_frequent_pairs(pairs, common_pair), hashes[by_hash], np.log10(n[by_hash] + 0.5) - scale))
    shared_roots = spark.sparkContext.broadcast(roots)
    end_score = float(np.log10(ends + 0.5) - scale)
    parts = max(int(spark.conf.get("spark.sql.shuffle.partitions")), nodes // _NODES_PER_PART)

    id_type = docs.schema[doc_id].dataType.simpleString()

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs, pair_logs, known, logs = shared.value
        waiting, block = {_RARE_PAIRS: [], _RARE_WORDS: []}, None

        def ask() -> Iterator[pa.RecordBatch]:
            for kind, found in waiting.items():
                if found:
                    packed = _packed(*map(np.concatenate, zip(*found)))
                    yield _filled(_DEALT, id_type, kind=kind, block=block, **packed)
                    found.clear()

        for batch in (part for whole in batches for part in slices(whole, "text")):
            data, begins = coded_bytes(text_bytes(batch, "text"))
            ids, row, sums = batch.column("doc_id"), batch.column("row").to_numpy(), np.zeros(len(batch))
            id_type = ids.type
            block = int(row[0]) if block is None else block
            for start, keys, real in contexts(data, begins):
                keys = keys[real]
                found, back = np.unique(keys, return_inverse=True)
                owner = np.searchsorted(begins, start + np.flatnonzero(real), "right") - 1
                at, common = _find(pairs, found)
                if len(pairs):
                    sums += np.bincount(owner, np.where(common, pair_logs[at], 0)[back], len(batch))
                rare = ~common[back]
                waiting[_RARE_PAIRS].append((_part(keys[rare].view(np.int64), parts), row[owner[rare]], keys[rare]))
            words, bounds = word_hashes(pc.ascii_lower(batch.column("text")))
            owner = np.repeat(np.arange(len(batch)), np.diff(bounds))
            at, common = _find(known, words)
            base = np.bincount(owner[common], logs[at[common]] if len(logs) else None, len(batch)) + end_score
            n_known = np.bincount(owner[common], minlength=len(batch)) + (ends > 0)
            waiting[_RARE_WORDS].append((words[~common].view(np.int64) % parts, row[owner[~common]], words[~common]))
            yield _filled(_DEALT, ids.type, kind=_TEXT, part=row % parts, key=row, n=n_known, block=block, doc_id=ids,
                          n_tokens=np.diff(bounds) + 1, base=base, score=sums)
            if sum(len(keys) for found in waiting.values() for *_, keys in found) >= _WAITING:
                yield from ask()
                block = None
        if block is not None:
            yield from ask()

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = {_PAIR: [(np.empty(0, np.uint64), np.empty(0))], _WORD: [(np.empty(0, np.uint64), np.empty(0))]}
        trie = vocabulary = None
        for batch in batches:
            kinds = batch.column("kind").to_numpy()
            for kind in np.unique(kinds):
                rows = batch.filter(pa.array(kinds == kind))
                ids = rows.column("doc_id")
                if kind in counts:
                    counts[kind].append(_columns(rows, "key"))
                    continue
                if kind == _TEXT:
                    yield _filled(_ANSWERS, ids.type, kind=_TEXT, row=rows.column("key"), n_known=rows.column("n"),
                                  doc_id=ids, **{c: rows.column(c) for c in ("block", "n_tokens", "base", "score")})
                    continue
                if kind == _RARE_PAIRS and trie is None:
                    here = [np.concatenate(c) for c in zip(*counts.pop(_PAIR))]
                    trie = Trie.build([_shortened(*(shared_roots.value if order < ROOTS else here), order)
                                       for order in range(ORDER + 1)])
                if kind == _RARE_WORDS and vocabulary is None:
                    hashes, n = (np.concatenate(c) for c in zip(*counts.pop(_WORD)))
                    by_hash = np.argsort(hashes)
                    vocabulary = hashes[by_hash], n[by_hash]
                for asked in range(len(rows)):
                    question = rows.slice(asked, 1)
                    owner, keys = _unpacked(question)
                    row, owner = np.unique(owner, return_inverse=True)
                    keys, back = np.unique(keys, return_inverse=True)
                    if kind == _RARE_PAIRS:
                        known, sums = np.zeros(len(row)), trie.log10_probability(keys)
                    else:
                        at, seen = _find(vocabulary[0], keys)
                        n = np.where(seen, vocabulary[1][at], 0) if len(vocabulary[0]) else np.zeros(len(keys))
                        known, sums = np.bincount(owner, seen[back], len(row)), np.log10(n + 0.5) - scale
                    answer = row, known, np.bincount(owner, sums[back], len(row))
                    yield _filled(_ANSWERS, ids.type, kind=int(kind), block=question.column("block"), **{
                        name: pa.array([values.tobytes()]) for name, values in zip(("rows", "known", "sums"), answer)})

    def put_together(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batches = list(batches)  # a part of all texts: a few numbers for each, and its answers
        if not batches:
            return
        table = pa.Table.from_batches(batches)
        texts = table.filter(pc.equal(table["kind"], _TEXT)).sort_by("row")
        row, n_known, base, score = (texts[c].to_numpy().copy() for c in ("row", "n_known", "base", "score"))
        for answer in table.filter(pc.not_equal(table["kind"], _TEXT)).select(["kind", "rows", "known", "sums"]).to_pylist():
            at = np.searchsorted(row, np.frombuffer(answer["rows"], np.int64))
            (score if answer["kind"] == _RARE_PAIRS else base)[at] += np.frombuffer(answer["sums"])
            n_known[at] += np.frombuffer(answer["known"]).astype(np.int64)
        yield from pa.table([texts["doc_id"], texts["n_tokens"], n_known, base, score], list(_SCORED)).to_batches()

    def schema(fields: dict[str, str]) -> str:
        return ", ".join(f"{name} {kind or id_type}" for name, kind in fields.items())

    rows = with_workers(docs).select(F.monotonically_increasing_id().alias("row"), F.col(doc_id).alias("doc_id"),
                                     F.col(text).alias("text"))
    dealt = rows.mapInArrow(compute, schema(_DEALT))
    for kind, table, key, part in ((_PAIR, pairs, "pair", _part(F.col("pair"), parts)),
                                   (_WORD, vocabulary, "h", F.pmod("h", F.lit(parts)))):
        dealt = dealt.unionByName(table.select(part.cast("int").alias("part"), F.lit(kind).alias("kind"),
                                               F.col(key).alias("key"), "n"), allowMissingColumns=True)
    answers = (dealt.repartitionById(parts, F.col("part")).sortWithinPartitions("kind")
               .mapInArrow(look_up, schema(_ANSWERS)))
    return answers.repartition(parts, "block").mapInArrow(put_together, schema(_SCORED)).select(
        "doc_id", "n_tokens", "n_known", F.lit(tokens).cast("long").alias("train_tokens"),
        F.col("base").alias("base_score"), "score")


def run_language_scores(spark: SparkSession, root: str) -> DataFrame:
    """Scores of all documents, learned from those outside the held-out fold."""
    docs = read_table(spark, root, "documents")
    held_out = fold("doc_id") == HELD_OUT
    return score_documents(docs, docs.filter(~held_out)).withColumn("held_out", held_out)
