"""Remove long passages that already occur in an earlier document.

Hashing every window of a corpus and shuffling it would move many times the
corpus.  Difference-cover anchors avoid that.  A difference cover is a small
set of positions modulo a period such that for any two texts aligned in any
way, some offset below the period puts both at cover positions.  So two
equal windows always share an equal shorter stretch, an anchor, that starts
at a cover position in both documents.  The job

1. hashes the anchors of all documents and finds those in more than one;
2. extends each shared anchor to the windows around it, and hashes these;
3. finds for each window hash the smallest document id that holds it;
4. removes the words covered by windows that an earlier document holds.

Step 2 recognises shared anchors by a bitmap of fixed largest size that
every task holds.  The bitmap only saves work: where it is wrong, a window is
hashed in vain, and step 3 decides.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodgelens.llm.common import read_table, slices, stored, text_bytes, with_workers

WINDOW_WORDS = 50
# Perfect difference sets: period, and positions whose differences hit every residue.
COVERS = {1: [0], 3: [0, 1], 7: [0, 1, 3], 13: [0, 1, 3, 9], 21: [3, 6, 7, 12, 14], 31: [1, 5, 11, 24, 25, 27]}
MAX_BITMAP_BITS = 1 << 29
_BITS_PER_ANCHOR = 16
_PROBES = (0, 17, 35)  # an anchor sets three bits, placed by different parts of its hash
_BITS_PER_ROW = 1 << 15  # what Spark's bitmap functions keep in one row

_BASE = 0x9E3779B97F4A7C15  # any odd number has an inverse modulo 2**64
_INVERSE = pow(_BASE, -1, 1 << 64)


def cover(window: int) -> tuple[int, np.ndarray, int]:
    """Period, cover positions and anchor length for windows of ``window`` words."""
    period = max(p for p in COVERS if p <= max(1, window * 2 // 3))
    return period, np.array(COVERS[period]), window - period + 1


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash of every word of a batch of texts, and where each text's words begin and end."""
    words = pc.ascii_split_whitespace(pc.fill_null(texts, ""))
    coded = words.flatten().dictionary_encode()
    names = coded.dictionary.cast(pa.large_binary()).to_pylist()
    table = np.fromiter(map(xxhash.xxh3_64_intdigest, names), np.uint64, len(names))
    codes = coded.indices.to_numpy(zero_copy_only=False)
    bounds = np.concatenate([[0], np.cumsum(pc.list_value_length(words).to_numpy(zero_copy_only=False))])
    # Splitting leaves an empty word before leading and after trailing white space.
    real = np.ones(len(codes), bool)
    if b"" in names:
        real = codes != names.index(b"")
    return table[codes[real]] if len(names) else np.empty(0, np.uint64), \
        np.concatenate([[0], np.cumsum(real)])[bounds.astype(np.int64)]


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    if n:
        out[0] = 1
    return np.multiply.accumulate(out)


def stretch_hashes(words: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    """The hash of ``length`` consecutive words from each start; equal words give equal hashes."""
    sums = np.concatenate([[np.uint64(0)], np.cumsum(words * _powers(_BASE, len(words)), dtype=np.uint64)])
    h = (sums[starts + length] - sums[starts]) * _powers(_INVERSE, len(words))[starts]
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


def anchor_starts(bounds: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions (in the batch's words) of all anchors, and the document each lies in."""
    period, residues, length = cover(window)
    sizes = np.diff(bounds)
    doc = np.repeat(np.arange(len(sizes)), sizes)
    local = np.arange(len(doc)) - bounds[doc]
    wanted = np.zeros(period, bool)
    wanted[residues] = True
    # Only documents long enough for a window can share one.
    at = np.flatnonzero(wanted[local % period] & (local + length <= sizes[doc]) & (sizes[doc] >= window))
    return at, doc[at]


def _shared_anchors(rows: DataFrame, window: int) -> DataFrame:
    """Hashes ``h`` of the anchors that occur in more than one document."""
    length = cover(window)[2]

    def anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in slices(whole, "text")):
            words, bounds = word_hashes(batch.column("text"))
            at, doc = anchor_starts(bounds, window)
            yield pa.RecordBatch.from_arrays(
                [pa.array(stretch_hashes(words, at, length).view(np.int64)), batch.column("doc_id").take(pa.array(doc))],
                ["h", "doc_id"])

    id_type = rows.schema["doc_id"].dataType.simpleString()
    found = rows.select("doc_id", "text").mapInArrow(anchors, f"h long, doc_id {id_type}")
    return (found.groupBy("h").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last"))
            .filter(F.col("first") < F.col("last")).select("h"))


def _bitmap(anchors: DataFrame) -> np.ndarray:
    """A Bloom filter of the anchors, as bytes; at most ``MAX_BITMAP_BITS`` bits."""
    anchors = stored(anchors)
    bits = min(max(_BITS_PER_ROW, 1 << (anchors.count() * _BITS_PER_ANCHOR).bit_length()), MAX_BITMAP_BITS)
    place = anchors.select(F.explode(F.array(*[F.shiftrightunsigned("h", probe).bitwiseAND(F.lit(bits - 1))
                                               for probe in _PROBES])).alias("bit"))
    rows = (place.groupBy(F.shiftright("bit", 15).alias("row"))
            .agg(F.bitmap_construct_agg(F.col("bit").bitwiseAND(F.lit(_BITS_PER_ROW - 1))).alias("part")).collect())
    out = np.zeros((bits // _BITS_PER_ROW, _BITS_PER_ROW // 8), np.uint8)
    for number, part in rows:
        out[number] = np.frombuffer(part, np.uint8)
    return out.ravel()


def _in_bitmap(bitmap: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    found = np.ones(len(hashes), bool)
    for probe in _PROBES:
        place = (hashes >> np.uint64(probe)) & np.uint64(len(bitmap) * 8 - 1)
        found &= (bitmap[place >> np.uint64(3)] >> (place & np.uint64(7)).astype(np.uint8)) & 1 == 1
    return found


def _candidate_windows(rows: DataFrame, bitmap: np.ndarray, window: int) -> DataFrame:
    """``(h, doc_id, variant, start)`` of every window that holds a shared anchor."""
    shared = rows.sparkSession.sparkContext.broadcast(bitmap)
    period, _, length = cover(window)

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in slices(whole, "text")):
            words, bounds = word_hashes(batch.column("text"))
            at, doc = anchor_starts(bounds, window)
            known = _in_bitmap(shared.value, stretch_hashes(words, at, length))
            at, doc = at[known], doc[known]
            # Windows around an anchor start up to a period before it, inside its document.
            change = np.zeros(len(words) + 2, np.int64)
            np.add.at(change, np.maximum(at - period + 1, bounds[doc]), 1)
            np.add.at(change, np.minimum(at, bounds[doc + 1] - window) + 1, -1)
            start = np.flatnonzero(np.cumsum(change) > 0)
            doc = np.searchsorted(bounds, start, "right") - 1
            owner = pa.array(doc)
            yield pa.RecordBatch.from_arrays(
                [pa.array(stretch_hashes(words, start, window).view(np.int64)), batch.column("doc_id").take(owner),
                 batch.column("variant").take(owner), pa.array((start - bounds[doc]).astype(np.int32))],
                ["h", "doc_id", "variant", "start"])

    id_type = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(windows, f"h long, doc_id {id_type}, variant int, start int")


def remove_repeated_passages(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                             window: int = WINDOW_WORDS, keep_text: bool = True) -> DataFrame:
    """Drop every word covered by a window of words that a document with a smaller id also holds.

    Words are separated by ASCII white space.  Windows are judged on the
    input, not on what is left of it.  Returns per input row ``doc_id``,
    ``n_words``, ``n_removed``, ``kept_sha256`` and, with ``keep_text``,
    ``kept`` (the kept words joined by single spaces).  A NULL text has no
    words.  Rows with a NULL id neither lose words nor make others lose any;
    documents with equal ids do not count as earlier than each other.
    """
    rows = with_workers(docs).select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"),
                                     F.hash(F.col(text)).alias("variant"))
    named = rows.filter(F.col("doc_id").isNotNull())
    bitmap = _bitmap(_shared_anchors(named, window))
    windows = _candidate_windows(named, bitmap, window)
    earliest = windows.groupBy("h").agg(F.min("doc_id").alias("first"))
    # Rows repeated in the input give the same starts twice; the mask below does not mind.
    covered = (windows.join(earliest, "h").filter(F.col("doc_id") > F.col("first"))
               .groupBy("doc_id", "variant").agg(F.collect_list("start").alias("starts")))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in slices(whole, "text")):
            counts, removed, hashes, texts = [], [], [], []
            for value, starts in zip(text_bytes(batch, "text"), batch.column("starts")):
                words = (value or b"").split()
                kept = words
                if starts.is_valid:
                    change = np.zeros(len(words) + 1, np.int64)
                    first = starts.values.to_numpy()
                    np.add.at(change, first, 1)
                    np.add.at(change, first + window, -1)
                    kept = [words[i] for i in np.flatnonzero(np.cumsum(change[:-1]) == 0)]
                joined = b" ".join(kept)
                counts.append(len(words))
                removed.append(len(words) - len(kept))
                hashes.append(hashlib.sha256(joined).hexdigest())
                if keep_text:
                    texts.append(joined.decode())
            columns = [batch.column("doc_id"), pa.array(counts, pa.int64()), pa.array(removed, pa.int64()),
                       pa.array(hashes, pa.string())]
            names = ["doc_id", "n_words", "n_removed", "kept_sha256"]
            if keep_text:
                columns.append(pa.array(texts, pa.string()))
                names.append("kept")
            yield pa.RecordBatch.from_arrays(columns, names)

    id_type = docs.schema[doc_id].dataType.simpleString()
    schema = f"doc_id {id_type}, n_words long, n_removed long, kept_sha256 string" + ", kept string" * keep_text
    return (rows.join(covered, ["doc_id", "variant"], "left").select("doc_id", "text", "starts")
            .mapInArrow(cut, schema))


def run_repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """All documents without the passages that earlier documents hold, as counts and digests."""
    return remove_repeated_passages(read_table(spark, root, "documents"), keep_text=False)
