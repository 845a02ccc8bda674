"""Small helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lodgelens.session import checkpoint_root, ship_package


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def stored(df: DataFrame) -> DataFrame:
    """``df`` computed once and written to the session's shared checkpoint folder.

    Later readers, and tasks repeated after an executor is lost, read the
    written rows instead of computing them anew.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint()


def with_workers(df: DataFrame) -> DataFrame:
    """``df``, after making this package importable by the Python workers."""
    ship_package(df.sparkSession)
    return df


def fold(doc_id: str | Column, folds: int = 5) -> Column:
    """Cross-validation fold of a document: CRC-32 of its id as text, modulo ``folds``."""
    column = F.col(doc_id) if isinstance(doc_id, str) else doc_id
    return F.coalesce(F.crc32(column.cast("string")) % folds, F.lit(0)).cast("int")


def slices(batch: pa.RecordBatch, text: str, max_bytes: int = 4_000_000) -> Iterator[pa.RecordBatch]:
    """``batch`` in consecutive slices of about ``max_bytes`` of text, at least one row each."""
    sizes = pc.fill_null(pc.binary_length(batch.column(text)), 0).to_numpy(zero_copy_only=False)
    start = total = 0
    for i, size in enumerate(sizes):
        if total and total + size > max_bytes:
            yield batch.slice(start, i - start)
            start, total = i, 0
        total += int(size)
    if start < len(sizes):
        yield batch.slice(start)


def text_bytes(batch: pa.RecordBatch, text: str) -> list[bytes | None]:
    """The texts of a batch as UTF-8 bytes, without decoding them."""
    column = batch.column(text)
    kind = pa.large_binary() if pa.types.is_large_string(column.type) else pa.binary()
    return column.cast(kind).to_pylist()
