"""SentencePiece BPE encoding by backtracking, and decoding.

BPE merges the best-ranked adjacent pair until none is left.  The same
tokens can be found without merging: a token sequence is the BPE encoding of
a text exactly when every two neighbouring tokens are what BPE would make of
their joined text.  The encoder therefore takes the longest vocabulary match
at each position (from one Aho-Corasick pass), keeps it if it is compatible
with the token before, tries shorter matches if not, and steps back when
none fits.  A bitfield remembers positions from which no encoding can start,
so each is given up only once.

No piece holds a space after another character, so texts are cut before
spaces and repeated words are encoded once per worker.
"""

from __future__ import annotations

import hashlib
import heapq
import os
import re
from array import array
from collections.abc import Iterator

import ahocorasick
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodgelens.llm.common import read_table, slices, with_workers

SPACE = "▁"  # stands for a space inside pieces
MODEL_FILE = "piece_bpe_32k.model"
_CODECS: dict[int, "PieceCodec"] = {}


class PieceCodec(dict):
    """Encode and decode with a SentencePiece BPE model with byte fallback and no text normalisation.

    As a dictionary it maps segments of text to their ids (16-bit numbers in
    bytes), encoding a segment when it is first asked for.  It keeps at most
    ``max_cached`` recent segments and as many older ones.
    """

    def __init__(self, model: bytes, max_cached: int = 300_000):
        super().__init__()
        self.processor = sentencepiece.SentencePieceProcessor(model_proto=model)
        size = self.processor.get_piece_size()
        if size > 1 << 16:
            raise ValueError(f"the model has {size} pieces; ids are kept in 16 bits")
        ordinary = [i for i in range(size) if not (self.processor.is_control(i) or self.processor.is_unknown(i)
                                                   or self.processor.is_byte(i) or self.processor.is_unused(i))]
        self.ids = {self.processor.id_to_piece(i): i for i in ordinary}
        self.ranks = {piece: -self.processor.get_score(i) for piece, i in self.ids.items()}
        self.bytes = [self.processor.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        self.decimals = [str(i) for i in range(size)]
        self.matcher = ahocorasick.Automaton()
        for piece in self.ids:
            if len(piece) > 1:
                self.matcher.add_word(piece, (piece, len(piece) - 1))
        self.matcher.make_automaton()
        # Characters outside the vocabulary never merge, so they end a segment too.
        known = "".join(re.escape(p) for p in self.ids if len(p) == 1 and p != SPACE)
        self.segments = re.compile(f"{SPACE}+[{known}]*|[{known}]+|.", re.DOTALL)
        self.parts: dict[str, tuple[str, str] | None] = {}
        self.fits: dict[tuple[str, str], bool] = {}
        self.older: dict[str, bytes] = {}
        self.max_cached = max_cached

    def merge(self, text: str, barred: str = "") -> list[str]:
        """Plain BPE: join the best-ranked adjacent pair, leftmost first, until none makes a piece."""
        parts: list[str | None] = list(text)
        left, right = list(range(-1, len(parts) - 1)), list(range(1, len(parts) + 1))
        queue: list[tuple[float, int, int, str]] = []

        def offer(a: int, b: int) -> None:
            if a >= 0 and b < len(parts):
                joined = parts[a] + parts[b]
                if (rank := self.ranks.get(joined)) is not None and joined != barred:
                    heapq.heappush(queue, (rank, a, b, joined))

        for i in range(len(parts) - 1):
            offer(i, i + 1)
        while queue:
            _, a, b, joined = heapq.heappop(queue)
            if parts[a] is None or parts[b] is None or right[a] != b or parts[a] + parts[b] != joined:
                continue
            parts[a], parts[b] = joined, None
            right[a] = right[b]
            if right[b] < len(parts):
                left[right[b]] = a
            offer(left[a], a)
            offer(a, right[a])
        return [p for p in parts if p is not None]

    def halves(self, piece: str) -> tuple[str, str] | None:
        """The two tokens whose merge makes ``piece``; None for single characters and unreachable pieces."""
        if piece not in self.parts:
            made_of = self.merge(piece, barred=piece)
            self.parts[piece] = tuple(made_of) if len(made_of) == 2 else None
        return self.parts[piece]

    def compatible(self, first: str, second: str) -> bool:
        """Whether BPE of the joined text gives back these two tokens.

        Undoes the merges at the border, latest first.  The tokens that then
        face each other must not have merged with one another before the
        merge just undone; of two equal merges the left one goes first.
        """
        pair = (first, second)
        if (known := self.fits.get(pair)) is not None:
            return known
        ranks, never = self.ranks, float("inf")
        until, undo_first, fits = never, True, True
        while True:
            rank = ranks.get(first + second, never)
            if rank < until or rank == until != never and not undo_first:
                fits = False
                break
            if len(first) == 1 == len(second):
                break
            undo_first = len(second) == 1 or len(first) > 1 and ranks[first] > ranks[second]
            made_of = self.halves(first if undo_first else second)
            if made_of is None:
                fits = False
                break
            if undo_first:
                until, first = ranks[first], made_of[1]
            else:
                until, second = ranks[second], made_of[0]
        if len(self.fits) >= self.max_cached:
            self.fits.clear()
        self.fits[pair] = fits
        return fits

    def tokens(self, text: str) -> list[str]:
        """The pieces of one segment, by longest matches and backtracking."""
        if text in self.ids and (len(text) == 1 or self.halves(text)):
            return [text]
        matches = [[character] for character in text]
        for end, (piece, back) in self.matcher.iter(text):
            matches[end - back].append(piece)  # shorter pieces end, and so come, first
        fits = self.fits
        found: list[str] = []
        last = ""
        dead, at, size = 0, 0, len(text)  # bit i of dead: no encoding continues from position i
        options = matches[0]
        while at < size:
            while options:
                token = options.pop()
                if dead and dead >> (at + len(token)) & 1:
                    continue
                if last:
                    fit = fits.get((last, token))
                    if fit or fit is None and self.compatible(last, token):
                        break
                elif len(token) == 1 or self.halves(token):
                    break
            else:
                if not found:  # no compatible sequence: some piece here is reached in no usual way
                    return self.merge(text)
                dead |= 1 << at
                at -= len(found.pop())
                last = found[-1] if found else ""
                options = matches[at]
                continue
            found.append(token)
            last = token
            at += len(token)
            if at < size:
                options = matches[at]
        return found

    def __missing__(self, segment: str) -> bytes:
        packed = self.older.get(segment)
        if packed is None:
            if not segment:
                ids = []
            elif len(cut := self.segments.findall(segment)) > 1:
                ids = array("H", b"".join([self[part] for part in cut]))
            elif segment[0] not in self.ids:
                ids = [self.bytes[b] for b in segment.encode()]
            elif segment.startswith(SPACE * 2):
                # Runs of spaces are pieces of equal rank, whose order of merging only merging itself shows.
                ids = [self.ids[p] for p in self.merge(segment)]
            else:
                ids = [self.ids[p] for p in self.tokens(segment)]
            packed = array("H", ids).tobytes()
        if len(segment) <= 64:
            if len(self) >= self.max_cached:
                self.older = dict(self)
                self.clear()
            self[segment] = packed
        return packed

    def encode(self, text: str) -> list[int]:
        if not text:
            return []
        if text[0] == " " or "  " in text or SPACE in text:
            segments = self.segments.findall(SPACE + text.replace(" ", SPACE))
        else:
            segments = (SPACE + text.replace(" ", f" {SPACE}").replace("\n", " \n ")).split(" ")
        return array("H", b"".join(map(self.__getitem__, segments))).tolist()

    def decode(self, ids: list[int]) -> str:
        return self.processor.decode(ids)


def encode_documents(docs: DataFrame, model_file: str, doc_id: str = "doc_id", text: str = "text",
                     keep_ids: bool = True) -> DataFrame:
    """Encode each text and decode it again.

    Returns per input row ``doc_id``, ``n_tokens``, ``ids_sha256`` (of the
    decimal ids joined by commas), ``decoded_sha256`` and, with ``keep_ids``,
    ``token_ids``.  A NULL or empty text has no tokens.  The model file is
    read where the job is started and sent to the workers.
    """
    with open(model_file, "rb") as f:
        shared = docs.sparkSession.sparkContext.broadcast(f.read())
    key = shared._jbroadcast.id()
    id_type = docs.schema[doc_id].dataType.simpleString()

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if key not in _CODECS:
            _CODECS.clear()
            _CODECS[key] = PieceCodec(shared.value)
        codec = _CODECS[key]
        for batch in (part for whole in batches for part in slices(whole, "text")):
            counts, hashes, decoded, kept = [], [], [], []
            for value in batch.column("text").to_pylist():
                ids = codec.encode(value or "")
                counts.append(len(ids))
                shown = ",".join(map(codec.decimals.__getitem__, ids))
                hashes.append(hashlib.sha256(shown.encode()).hexdigest())
                decoded.append(hashlib.sha256(codec.decode(ids).encode()).hexdigest())
                if keep_ids:
                    kept.append(ids)
            columns = [batch.column("doc_id"), pa.array(counts, pa.int64()), pa.array(hashes), pa.array(decoded)]
            names = ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"]
            if keep_ids:
                columns.append(pa.array(kept, pa.list_(pa.int32())))
                names.append("token_ids")
            yield pa.RecordBatch.from_arrays(columns, names)

    rows = with_workers(docs).select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    schema = f"doc_id {id_type}, n_tokens long, ids_sha256 string, decoded_sha256 string"
    return rows.mapInArrow(compute, schema + (", token_ids array<int>" if keep_ids else ""))


def run_encoded_documents(spark: SparkSession, root: str) -> DataFrame:
    """Token counts and digests of all documents; the model lies in the folder ``TOKENIZER_DIR`` names."""
    return encode_documents(read_table(spark, root, "documents"),
                            os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE), keep_ids=False)
