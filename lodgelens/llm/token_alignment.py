"""Align the tokens of two tokenizers over the same texts, and count which tokens correspond.

Both tokenizers encode each whole text; their tokens then cover the same
bytes.  Where both start a token with a space at the same byte, the tokens
before end together too.  These anchors cut a text into short windows, mostly
words, each with a few ids on either side.  The same ids always align the same
way, so every pair of id sequences is worked out once per worker and then
looked up.

Within a window, bytes at which tokens of both sides end cut the ids into
groups, and the two tokens that end there are linked.  How often two ids are
linked in all texts tells which ids of one vocabulary stand for which of the
other.
"""

from __future__ import annotations

import gc
import hashlib
import json
import os
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from lodgelens.llm.common import read_table, slices, stored, with_workers
from lodgelens.llm.sentencepiece_codec import MODEL_FILE, SPACE
from lodgelens.llm.token_counts import PLAIN_TEXT, byte_letters
from lodgelens.session import run_folder

TOKENIZER_FILE = "byte_bpe_50k.json"
# How byte-level vocabularies of this kind split texts before merging.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
MAX_FREQUENT = 300_000  # pairs of ids that every task knows: those with at least this share of all links
_MARK = 0xFFFF  # between the ids of the two sides
_SLICE = 1_000_000  # bytes of text aligned at once
_ALIGNERS: dict[int, "Aligner"] = {}


class ByteEncoder:
    """Ids of a byte-level BPE tokenizer given as ``tokenizer.json``; special tokens in a text are ordinary text."""

    def __init__(self, tokenizer_json: str):
        config = json.loads(tokenizer_json)
        if (config["normalizer"] or config["model"]["type"] != "BPE" or config["pre_tokenizer"]["type"] != "ByteLevel"
                or config["pre_tokenizer"]["add_prefix_space"] or not config["pre_tokenizer"]["use_regex"]):
            raise ValueError("only byte-level BPE without normalising is supported")
        self.tokenizer_json, self.library = tokenizer_json, None
        byte_of = {letter: b for b, letter in enumerate(byte_letters())}
        special = {token["content"] for token in config["added_tokens"]}
        ranks = {bytes(map(byte_of.__getitem__, token)): i for token, i in config["model"]["vocab"].items()
                 if token not in special}
        self.tokens = [b""] * (max(ranks.values()) + 1)
        for token, i in ranks.items():
            self.tokens[i] = token
        # Ids in order of merging allow for a faster encoder, which splits usual characters alike.
        made = [ranks[bytes(map(byte_of.__getitem__, "".join(m.split(" ") if isinstance(m, str) else m)))]
                for m in config["model"]["merges"]]
        self.fast = tiktoken.Encoding("byte-level", pat_str=SPLIT, mergeable_ranks=ranks,
                                      special_tokens={}) if made == sorted(made) else None

    def encode(self, text: str) -> list[int]:
        if self.fast and PLAIN_TEXT.fullmatch(text):
            return self.fast.encode_ordinary(text)
        if not self.library:
            self.library = Tokenizer.from_str(self.tokenizer_json)
            self.library.encode_special_tokens = True
        return self.library.encode(text, add_special_tokens=False).ids


def piece_bytes(processor: sentencepiece.SentencePieceProcessor) -> list[bytes]:
    """The bytes that each piece stands for."""
    return [bytes([int(processor.id_to_piece(i)[1:-1], 16)]) if processor.is_byte(i)
            else b"" if processor.is_control(i) or processor.is_unknown(i)
            else processor.id_to_piece(i).replace(SPACE, " ").encode() for i in range(processor.get_piece_size())]


def _pack(ids: list[int]) -> bytes:
    return array("H", ids).tobytes()


def _joined(parts: pa.Array) -> np.ndarray:
    """All values of a text or binary array behind one another, and where each begins and ends."""
    if not len(parts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int32)
    ends = np.frombuffer(parts.buffers()[1], np.int32, len(parts) + 1, 4 * parts.offset)
    return np.frombuffer(parts.buffers()[2] or b"", np.uint8)[ends[0]:ends[-1]], ends - ends[0]


class Aligner:
    """Aligns texts, and remembers words with their ids and windows with their alignments.

    Of more than ``max_cached`` it keeps those that the last texts had.
    """

    def __init__(self, tokenizer_json: str, model: bytes, max_cached: int = 250_000):
        self.first = ByteEncoder(tokenizer_json)
        self.second = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.tokens = self.first.tokens, piece_bytes(self.second)
        if max(map(len, self.tokens)) >= 1 << 16:
            raise ValueError("ids are kept in 16 bits")
        # Words between single spaces are encoded apart if no piece holds a space after another character;
        # the pattern of the first side never goes on after a word.
        self.by_word = not any(b" " in token.lstrip(b" ") for token in self.tokens[1])
        self.arrays = [pa.array(tokens, pa.binary()) for tokens in self.tokens]
        self.sizes = [np.fromiter(map(len, tokens), np.int64) for tokens in self.tokens]
        self.lengths = [size.tolist() for size in self.sizes]
        self.decimals = [str(i) for i in range(max(map(len, self.tokens)))]
        self.spaced = [np.array([t.startswith(b" ") for t in tokens]) for tokens in self.tokens]
        self.max_cached = max_cached
        self.words: dict[str, tuple[bytes, bytes] | None] = {}  # None: not to be encoded apart
        self.windows: dict[bytes, int] = {}  # where the lists below have the alignment of a window
        self.groups: list[str] = []
        self.links: list[bytes] = []
        self.recent_words: set[str] = set()
        self.recent_windows: list[int] = []

    def encode(self, texts: list[str]) -> Iterator[tuple[bytes, bytes]]:
        """Ids of each text on both sides, as 16-bit numbers."""
        split = [text.split(" ") if self.by_word else [""] for text in texts]
        if len(self.words) > self.max_cached:
            self.words = {word: self.words[word] for word in self.recent_words}
        self.recent_words = set().union(*split)
        new = [word for word in self.recent_words if word not in self.words]
        for word, ids in zip(new, self.second.encode(new, num_threads=1)):
            # White space next to a space is split together with it.
            apart = word and word == word.strip() and SPACE not in word
            self.words[word] = (_pack(self.first.encode(" " + word)), _pack(ids)) if apart else None
        for text, words in zip(texts, split):
            found = list(map(self.words.__getitem__, words))
            if None in found:
                yield _pack(self.first.encode(" " + text)), _pack(self.second.encode(text))
            else:
                first, second = zip(*found)
                yield b"".join(first), b"".join(second)

    def align_window(self, window: bytes) -> int:
        """Align the ids of the first side with those behind the mark; both cover the same bytes."""
        ids = memoryview(window).cast("H").tolist()
        mark = ids.index(_MARK)
        first_sizes, second_sizes = self.lengths
        shown, groups, links = self.decimals, [], []
        begin = at = mark + 1  # begin: of the group among the second ids
        covered = end = 0  # bytes so far on both sides
        group = 0  # where the group begins among the first ids
        for place, i in enumerate(ids[:mark], 1):
            covered += first_sizes[i]
            while end < covered:
                end += second_sizes[ids[at]]
                at += 1
            if end == covered:
                groups += ",".join([shown[i] for i in ids[group:place]]), "|", ",".join([shown[i] for i in ids[begin:at]]), ";"
                links.append(i << 16 | ids[at - 1])
                begin, group = at, place
        self.groups.append("".join(groups))
        self.links.append(array("I", links).tobytes())
        return len(self.links) - 1

    def align(self, texts: list[str]) -> list[tuple[int, int, memoryview | bytes, np.ndarray]]:
        """For each text the number of ids on both sides, the groups as text and the links.

        Zeros and empty values for an empty text, and if a tokenizer changes bytes.
        """
        found = [(0, 0, b"", np.zeros(0, np.int32))] * len(texts)
        encoded, covered = [*zip(*self.encode(texts))], []
        for tokens, side in zip(self.arrays, encoded):
            data, ends = _joined(tokens.take(pa.array(np.frombuffer(b"".join(side), np.uint16))))
            data, at = data.tobytes(), ends[np.cumsum([0, *map(len, side)]) // 2].tolist()
            covered.append([data[i:j] for i, j in zip(at, at[1:])])
        rows = [row for row, text in enumerate(texts)
                if text and covered[0][row] == covered[1][row] == b" " + text.encode()]
        kept = [[np.frombuffer(side[row], np.uint16) for row in rows] for side in encoded]
        if not rows:
            return found
        ids = [np.concatenate(side) for side in kept]
        begins = [np.cumsum(size[side]) - size[side] for size, side in zip(self.sizes, ids)]
        texts_at = [np.cumsum([0, *map(len, side)]) for side in kept]
        # Anchors: bytes at which tokens of both sides begin with a space, and where texts begin.
        anchors = np.ones(begins[0][-1] + self.sizes[0][ids[0][-1]], bool)
        for marks, side, begin, at in zip(self.spaced, ids, begins, texts_at):
            here = np.zeros(len(anchors), bool)
            here[begin[marks[side]]] = here[begin[at[:-1]]] = True
            anchors &= here
        cuts = [np.append(np.flatnonzero(anchors[begin]), len(side)) for begin, side in zip(begins, ids)]
        # All windows behind one another: the ids of the first side, a mark, those of the second.
        ends = cuts[0] + cuts[1] + np.arange(len(cuts[0]))
        mixed = np.full(ends[-1], _MARK, np.uint16)
        for side, cut, before in zip(ids, cuts, (ends[:-1], ends[:-1] + np.diff(cuts[0]) + 1)):
            mixed[np.arange(len(side)) + np.repeat(before - cut[:-1], np.diff(cut))] = side
        raw, at = mixed.tobytes(), (2 * ends).tolist()
        if len(self.windows) > self.max_cached:
            recent = set(self.recent_windows)
            stay = [(window, number) for window, number in self.windows.items() if number in recent]
            self.windows = {window: number for number, (window, _) in enumerate(stay)}
            self.groups, self.links = ([values[number] for _, number in stay] for values in (self.groups, self.links))
        known, numbers = self.windows, []
        for i, j in zip(at, at[1:]):
            window = raw[i:j]
            if (number := known.get(window)) is None:
                number = known[window] = self.align_window(window)
            numbers.append(number)
        self.recent_windows = numbers
        numbers = pa.array(numbers)
        groups, groups_at = _joined(pa.array(self.groups).take(numbers))
        links, links_at = _joined(pa.array(self.links, pa.binary()).take(numbers))
        windows_at = np.searchsorted(cuts[0], texts_at[0])
        groups_at, links_at = groups_at[windows_at].tolist(), (links_at[windows_at] // 4).tolist()
        links = links.view(np.int32)
        for i, row in enumerate(rows):
            found[row] = (len(kept[0][i]), len(kept[1][i]), groups[groups_at[i]:groups_at[i + 1] - 1].data,
                          links[links_at[i]:links_at[i + 1]])
        return found


def align_documents(docs: DataFrame, tokenizer_file: str, model_file: str, doc_id: str = "doc_id", text: str = "text",
                    keep_groups: bool = True) -> DataFrame:
    """Align a byte-level tokenizer (of a space and the text) with a SentencePiece model (of the text).

    Returns per input row ``doc_id``, the numbers of ids ``n_a`` and ``n_b``,
    ``links`` (see ``link_ids``), ``groups_sha256`` and, with ``keep_groups``,
    ``groups``: ``a1,a2|b1;a3|b2,b3`` for ids a and b, in order.  A NULL or
    empty text has no tokens, nor has one of which a tokenizer changes bytes:
    zeros, no links and empty texts.  The files are read where the job is
    started and sent to the workers.
    """
    with open(tokenizer_file, encoding="utf-8") as a, open(model_file, "rb") as b:
        shared = docs.sparkSession.sparkContext.broadcast((a.read(), b.read()))
    key = shared._jbroadcast.id()

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if key not in _ALIGNERS:
            _ALIGNERS.clear()
            _ALIGNERS[key] = Aligner(*shared.value)
        aligner = _ALIGNERS[key]
        gc.disable()  # the caches hold many small objects without cycles
        for batch in (part for whole in batches for part in slices(whole, "text", _SLICE)):
            n_a, n_b, groups, links = zip(*aligner.align([t or "" for t in batch.column("text").to_pylist()]))
            ends = pa.array(np.cumsum([0, *map(len, links)]), pa.int32())
            columns = [batch.column("doc_id"), pa.array(n_a, pa.int64()), pa.array(n_b, pa.int64()),
                       pa.ListArray.from_arrays(ends, pa.array(np.concatenate(links))),
                       pa.array([hashlib.sha256(g).hexdigest() if len(g) else "" for g in groups])]
            names = ["doc_id", "n_a", "n_b", "links", "groups_sha256"]
            if keep_groups:
                columns.append(pa.array([str(g, "ascii") for g in groups]))
                names.append("groups")
            yield pa.RecordBatch.from_arrays(columns, names)
        gc.enable()

    id_type = docs.schema[doc_id].dataType.simpleString()
    schema = f"doc_id {id_type}, n_a long, n_b long, links array<int>, groups_sha256 string"
    return (with_workers(docs).select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
            .mapInArrow(compute, schema + (", groups string" if keep_groups else "")))


def link_ids(link: str | Column) -> tuple[Column, Column]:
    """The two ids that a link joins: of the byte-level tokenizer and of the SentencePiece model."""
    link = F.col(link) if isinstance(link, str) else link
    return F.shiftrightunsigned(link, 16), link.bitwiseAND(F.lit(0xFFFF))


def link_counts(aligned: DataFrame) -> DataFrame:
    """How often each two ids are linked in all texts.

    Returns ``link``, ``a_id``, ``b_id``, ``n`` and ``is_best``: no other id is
    linked with ``b_id`` more often.  The table is a map between the two
    vocabularies.
    """
    a_id, b_id = link_ids("link")
    counts = stored(aligned.select(F.explode("links").alias("link")).groupBy("link").agg(F.count("*").alias("n"))
                    .select("link", a_id.alias("a_id"), b_id.alias("b_id"), "n"))
    highest = counts.groupBy("b_id").agg(F.max("n").alias("highest"))  # 65,536 rows at most
    return (counts.join(F.broadcast(highest), "b_id")
            .select("link", "a_id", "b_id", "n", (F.col("n") == F.col("highest")).alias("is_best")))


def score_alignments(aligned: DataFrame, counts: DataFrame, row: str = "row") -> DataFrame:
    """How usual the links of each text are.

    Returns for each ``row`` with links ``n_links``, ``n_best`` (links that are
    the best of their ``b_id``) and ``count_sum``, the sum of the links' counts.
    Frequent links meet their counts in every task, without moving; a rare one
    is no hot key and joins by shuffle.
    """
    total = counts.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    common = F.col("n") >= max(total / MAX_FREQUENT, 1)
    counts = counts.select("link", "n", F.col("is_best").cast("long").alias("is_best"))
    frequent = F.broadcast(counts.filter(common))
    links = aligned.select(row, F.explode("links").alias("link"))
    found = (links.join(frequent, "link")
             .unionByName(links.join(frequent, "link", "left_anti").join(counts.filter(~common), "link")))
    return found.groupBy(row).agg(F.count("*").alias("n_links"), F.sum("is_best").alias("n_best"),
                                  F.sum("n").alias("count_sum"))


def run_token_alignment(spark: SparkSession, root: str) -> DataFrame:
    """How two tokenizers of the folder ``TOKENIZER_DIR`` align on all documents, and how usual the links are."""
    folder = os.environ["TOKENIZER_DIR"]
    aligned = align_documents(read_table(spark, root, "documents"), os.path.join(folder, TOKENIZER_FILE),
                              os.path.join(folder, MODEL_FILE), keep_groups=False)
    table = run_folder(spark, "token-alignment")
    aligned.withColumn("row", F.monotonically_increasing_id()).write.parquet(table)
    aligned = spark.read.parquet(table)
    scores = score_alignments(aligned, link_counts(aligned))
    none = F.lit(0).cast("long")
    sized = aligned.withColumn("n_groups", F.size("links").cast("long")).drop("links")
    return sized.join(scores, "row", "left").select(
        "doc_id", "n_a", "n_b", "n_groups",
        *(F.coalesce(c, none).alias(c) for c in ("n_links", "n_best", "count_sum")), "groups_sha256")
