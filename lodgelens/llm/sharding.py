"""Reproducible shuffle of a corpus into shards by a keyed permutation of row numbers.

Rows are numbered in id order; a Feistel network permutes the numbers
``0..n-1`` and the permuted number gives the shard and the slot in it.  The
shuffle needs no random numbers stored anywhere: any row's shard and slot
follow from its number, ``n`` and the key, and the inverse permutation gives
the row of any slot.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodgelens.llm.common import read_table, stored, with_workers

ROUNDS = 4


def _mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit numbers (the finaliser of SplitMix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _network(x: np.ndarray, half: int, key: int, rounds: range) -> np.ndarray:
    """One pass of the Feistel network over ``2 * half`` bits; rounds backwards invert it."""
    mask = np.uint64((1 << half) - 1)
    left, right = x >> np.uint64(half), x & mask
    for r in rounds:
        tweak = np.uint64((key * ROUNDS + r + 1) * 0x9E3779B97F4A7C15 % 2**64)
        left, right = right, left ^ (_mix(right + tweak) & mask)
    return (left << np.uint64(half)) | right


def permute(numbers: np.ndarray, n: int, key: int = 0) -> np.ndarray:
    """The position of each row number in a keyed permutation of ``0..n-1``.

    The network permutes a power of four of at least ``n`` numbers; results
    beyond ``n`` go through it again until they fall inside (cycle walking).
    """
    half = max(1, ((max(n, 1) - 1).bit_length() + 1) // 2)
    out = _network(np.asarray(numbers, np.uint64), half, key, range(ROUNDS))
    while (outside := out >= np.uint64(n)).any():
        out[outside] = _network(out[outside], half, key, range(ROUNDS))
    return out.astype(np.int64)


def unpermute(positions: np.ndarray, n: int, key: int = 0) -> np.ndarray:
    """The row number at each position: the inverse of ``permute``."""
    half = max(1, ((max(n, 1) - 1).bit_length() + 1) // 2)

    def back(x: np.ndarray) -> np.ndarray:
        # Swapping the halves before and after turns the network into its own inverse.
        h, mask = np.uint64(half), np.uint64((1 << half) - 1)
        x = _network(((x & mask) << h) | (x >> h), half, key, range(ROUNDS - 1, -1, -1))
        return ((x & mask) << h) | (x >> h)

    out = back(np.asarray(positions, np.uint64))
    while (outside := out >= np.uint64(n)).any():
        out[outside] = back(out[outside])
    return out.astype(np.int64)


def numbered(rows: DataFrame, order: list[str]) -> tuple[DataFrame, int]:
    """``rows`` with ``row_no``, their number from 0 in the given order, and how many there are.

    Rows are dealt to ranges of the order and stored, so that the numbers
    stay the same however often a task is repeated; each row's number is its
    place in its range plus the rows of the ranges before.
    """
    place = F.monotonically_increasing_id()
    columns = [F.col(c).asc_nulls_first() for c in order]
    ranged = stored(rows.repartitionByRange(*columns).sortWithinPartitions(*columns)
                    .withColumn("_range", F.shiftright(place, 33).cast("int"))
                    .withColumn("_place", place.bitwiseAND(F.lit((1 << 33) - 1))))
    counts = sorted(ranged.groupBy("_range").count().collect())  # one row per partition
    before, total = [], 0
    for number, count in counts:
        before.append((number, total))
        total += count
    offsets = F.broadcast(rows.sparkSession.createDataFrame(before, "_range int, _before long"))
    return (ranged.join(offsets, "_range").withColumn("row_no", F.col("_before") + F.col("_place"))
            .drop("_range", "_place", "_before"), total)


def shuffle_into_shards(rows: DataFrame, order: list[str], shards: int, key: int = 0) -> DataFrame:
    """``rows`` with ``row_no``, ``shard`` and ``slot``.

    Shard sizes differ by at most one row, and slots of a shard run from 0
    without gaps.  Rows are numbered by ``order``; rows equal in all of those
    columns take neighbouring numbers in any order, NULLs come first.  The
    same rows, order, shard count and key give the same result.
    """
    numbers, n = numbered(rows, order)

    @F.pandas_udf("long")
    def position(number: pd.Series) -> pd.Series:
        return pd.Series(permute(number.to_numpy(), n, key))

    placed = with_workers(numbers).withColumn("_position", position("row_no"))
    return (placed.withColumn("shard", (F.col("_position") % shards).cast("int"))
            .withColumn("slot", F.floor(F.col("_position") / shards).cast("long")).drop("_position"))


def run_corpus_shards(spark: SparkSession, root: str, shards: int = 8) -> DataFrame:
    """All documents shuffled into equal shards, by row count."""
    text = F.coalesce("text", F.lit(""))
    docs = read_table(spark, root, "documents").select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"))
    return shuffle_into_shards(docs, ["doc_id", "text_crc32", "size"], shards).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))
