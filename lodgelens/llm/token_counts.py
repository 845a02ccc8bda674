"""Count the tokens of texts under a word-level BPE tokenizer, without building the tokens.

BPE joins the best-ranked adjacent pair of a word until none is left.  Here
the words of many texts lie behind one another in one array.  Every step joins
the best-ranked pair of each word, in all words at once; the symbols that are
left at the end are the tokens.  Words are cut beforehand between symbols that
no merge ever puts next to each other, so long words become short ones.

The tokenizer is read from a ``tokenizer.json`` file.  Its vocabulary, merges,
split pattern and special tokens decide; special tokens written in a text count
as one token each, as the tokenizers library has it by default.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from lodgelens.llm.common import read_table, slices, with_workers

TOKENIZER_FILE = "word_bpe_49k.json"
LIMIT = 2048  # tokens that a model reads at once
# Latin letters and usual punctuation. Libraries agree on their classes and lower case, and they need no normalising.
PLAIN_TEXT = regex.compile("[\x00-ɏ‐-‧€]*+")
_NEVER = np.iinfo(np.int32).max
_COUNTERS: dict[int, "TokenCounter"] = {}


def byte_letters() -> list[str]:
    """The letter that stands for each byte in byte-level vocabularies.

    Visible Latin-1 characters stand for themselves, the other bytes in order
    for the characters from U+0100 on.
    """
    visible = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = iter(range(0x100, 0x200))
    return [chr(b if b in visible else next(others)) for b in range(256)]


class TokenCounter(dict):
    """Number of tokens by chunk of text between spaces, counted for all new chunks of a batch together.

    Keeps the counts of about ``max_cached`` chunks between batches.
    """

    def __init__(self, tokenizer_json: str, max_cached: int = 500_000):
        super().__init__()
        self.max_cached = max_cached
        config = json.loads(tokenizer_json)
        model, letters = config["model"], byte_letters()
        suffix = model.get("end_of_word_suffix") or ""
        steps = config["pre_tokenizer"].get("pretokenizers", [])
        if (model["type"] != "BPE" or not suffix or [s["type"] for s in steps] != ["Split", "ByteLevel"]
                or not steps[0]["invert"] or steps[1]["use_regex"] or steps[1]["add_prefix_space"]):
            raise ValueError("only byte-level BPE over words with an end mark is supported")
        added = config["added_tokens"]
        if any(t["lstrip"] or t["rstrip"] or t["single_word"] or t["normalized"] for t in added):
            raise ValueError("only special tokens that stand for their exact text are supported")
        self.words = regex.compile(steps[0]["pattern"]["Regex"])
        self.special = regex.compile("|".join(regex.escape(t) for t in sorted((t["content"] for t in added), key=len,
                                                                              reverse=True)) or r"(?!)")
        self.library = Tokenizer.from_str(tokenizer_json)
        self.byte_of = {letter: b for b, letter in enumerate(letters)}

        ids = model["vocab"]
        self.inner = np.array([ids[c] for c in letters])
        self.final = np.array([ids[c + suffix] for c in letters])
        self.size = max(ids.values()) + 1
        merges = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
        left, right, joined = np.array([(ids[a], ids[b], ids[a + b]) for a, b in merges]).T
        keys = left * self.size + right
        self.order = np.argsort(keys)
        self.keys, self.joined = keys[self.order], joined
        # Which symbols a merge can put next to each other: the last of its left and the first of its right part.
        first, last = np.arange(self.size), np.arange(self.size)
        self.meet = np.zeros(self.size, np.int64)  # where the table below has the symbol of a byte
        self.meet[self.inner], self.meet[self.final] = np.arange(256), np.arange(256, 512)
        self.neighbours = np.zeros((512, 512), bool)
        for a, b, ab in zip(left.tolist(), right.tolist(), joined.tolist()):
            self.neighbours[self.meet[last[a]], self.meet[first[b]]] = True
            first[ab], last[ab] = first[a], last[b]
        # A few merges make a symbol that an earlier merge goes on with; these go one by one.
        earliest = np.full(self.size, _NEVER)
        ranks = np.arange(len(merges))
        np.minimum.at(earliest, left, ranks)
        np.minimum.at(earliest, right, ranks)
        self.one_by_one = earliest[joined] < ranks

    def _ranks(self, symbols: np.ndarray, following: np.ndarray) -> np.ndarray:
        wanted = symbols * self.size + following
        at = np.minimum(np.searchsorted(self.keys, wanted), len(self.keys) - 1)
        return np.where(self.keys[at] == wanted, self.order[at], _NEVER)

    def count_words(self, words: list[bytes]) -> np.ndarray:
        """Number of tokens of each word; words aren't empty."""
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        data = np.frombuffer(b"".join(words), np.uint8)
        ends = np.cumsum(sizes) - 1
        symbols = self.inner[data]
        symbols[ends] = self.final[data[ends]]
        owner = np.repeat(np.arange(len(words)), sizes)
        counts = np.zeros(len(words), np.int64)
        # last: whether a symbol ends its sequence, a word or a part of one.
        last = np.ones(len(symbols), bool)
        last[:-1] = ~self.neighbours[self.meet[symbols[:-1]], self.meet[symbols[1:]]]
        last[ends] = True
        ranks = np.where(last, _NEVER, self._ranks(symbols, np.append(symbols[1:], 0)))
        while len(symbols):
            starts = np.flatnonzero(np.append(True, last[:-1]))
            lengths = np.diff(np.append(starts, len(symbols)))
            lowest = np.minimum.reduceat(ranks, starts)
            if (over := lowest == _NEVER).any():
                rest = ~np.repeat(over, lengths)
                counts += np.bincount(owner[~rest], minlength=len(words))
                symbols, owner, last, ranks = symbols[rest], owner[rest], last[rest], ranks[rest]
                lowest, lengths = lowest[~over], lengths[~over]
                starts = np.cumsum(lengths) - lengths
                if not len(symbols):
                    break
            hits = np.flatnonzero(ranks == np.repeat(lowest, lengths))
            # Of overlapping pairs in a run of equal symbols, every other one is joined, from the left.
            begins = np.append(True, np.diff(hits) > 1)
            place = np.arange(len(hits)) - np.flatnonzero(begins)[np.cumsum(begins) - 1]
            hits = hits[place % 2 == 0]
            if (single := self.one_by_one[ranks[hits]]).any():
                sequence = np.searchsorted(starts, hits, "right")
                hits = hits[~single | np.append(True, np.diff(sequence) > 0)]
            symbols[hits] = self.joined[ranks[hits]]
            last[hits] = last[hits + 1]
            keep = np.ones(len(symbols), bool)
            keep[hits + 1] = False
            hits -= np.arange(len(hits))
            symbols, owner, last, ranks = symbols[keep], owner[keep], last[keep], ranks[keep]
            changed = np.zeros(len(symbols), bool)
            changed[hits] = changed[np.maximum(hits - 1, 0)] = True
            changed = np.flatnonzero(changed)
            following = symbols[np.minimum(changed + 1, len(symbols) - 1)]
            ranks[changed] = np.where(last[changed], _NEVER, self._ranks(symbols[changed], following))
        return counts

    def split(self, text: str) -> list[bytes]:
        """The words of a text without special tokens."""
        if PLAIN_TEXT.fullmatch(text):
            return [word.encode() for word in self.words.findall(text.lower())]
        split = self.library.pre_tokenizer.pre_tokenize_str(self.library.normalizer.normalize_str(text))
        return [bytes(map(self.byte_of.__getitem__, word)) for word, _ in split]

    def learn(self, chunks: list[str]) -> None:
        """Count the tokens of new chunks of text, each distinct word once."""
        split = list(map(self.split, chunks))
        words = list({word for found in split for word in found})
        counts = dict(zip(words, self.count_words(words).tolist()))
        for chunk, found in zip(chunks, split):
            self[chunk] = sum(map(counts.__getitem__, found))

    def count(self, texts: list[str]) -> list[int]:
        """Number of tokens of each text."""
        if len(self) > self.max_cached:
            self.clear()
        special, chunks = [], []
        for text in texts:
            parts = self.special.split(text) if "<" in text else [text]
            special.append(len(parts) - 1)
            # No word holds a space, and characters combine with nothing across one.
            chunks.append([chunk for part in parts for chunk in part.split(" ")])
        new = [chunk for chunk in set().union(*chunks) if chunk not in self]
        if new:
            self.learn(new)
        found = [n + sum(map(self.__getitem__, parts)) for n, parts in zip(special, chunks)]
        for chunk in new:
            if len(chunk) > 64:
                del self[chunk]
        return found


def count_tokens(docs: DataFrame, tokenizer_file: str, limit: int = LIMIT, doc_id: str = "doc_id",
                 text: str = "text") -> DataFrame:
    """Size of each text in bytes and tokens, and whether it has more than ``limit`` tokens.

    Returns per input row ``doc_id``, ``n_bytes``, ``n_tokens`` and
    ``over_limit``.  A NULL or empty text has no bytes and no tokens.  Repeated
    rows are counted each.  The file is read where the job is started and sent
    to the workers; they hold a few million bytes of text at once, or one text.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        shared = docs.sparkSession.sparkContext.broadcast(f.read())
    key = shared._jbroadcast.id()

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if key not in _COUNTERS:
            _COUNTERS.clear()
            _COUNTERS[key] = TokenCounter(shared.value)
        for batch in (part for whole in batches for part in slices(whole, "text")):
            counts = _COUNTERS[key].count([t or "" for t in batch.column("text").to_pylist()])
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("n_bytes"),
                                              pa.array(counts, pa.int64())], ["doc_id", "n_bytes", "n_tokens"])

    id_type = docs.schema[doc_id].dataType.simpleString()
    rows = with_workers(docs).select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"),
                                     F.coalesce(F.octet_length(text), F.lit(0)).cast("long").alias("n_bytes"))
    return (rows.mapInArrow(compute, f"doc_id {id_type}, n_bytes long, n_tokens long")
            .withColumn("over_limit", F.col("n_tokens") > limit))


def run_token_counts(spark: SparkSession, root: str) -> DataFrame:
    """Token counts of all documents; the tokenizer lies in the folder ``TOKENIZER_DIR`` names."""
    return count_tokens(read_table(spark, root, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE))
