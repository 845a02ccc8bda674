"""Readers for the landed input tables.

Inputs live as Parquet tables under one root folder:

* ``listing_snapshots`` -- raw listing records, all text, stamped with
  ``city``, ``snapshot_date``, ``shard`` (file number) and ``delivered_at``
* ``listing_files``     -- raw CSV files as delivered (path and content)
* ``tract_shapes``      -- tract boundary records with their rings
* ``tract_income``      -- rows of each city's household-income export
* ``tract_income_prior`` -- the same of the year before, on the boundaries of that year
* ``snapshot_manifest`` -- the snapshots to process and their boundary layer
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodgelens.operators.joins import broadcast_if_small

FILE_KEY = ("city", "snapshot_date", "shard")
SNAPSHOT_KEY = ("city", "snapshot_date")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one input table ``<root>/<name>.parquet``."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


@dataclass(frozen=True)
class Inputs:
    """The input tables of one landing root, read lazily."""

    spark: SparkSession
    root: str

    @property
    def snapshots(self) -> DataFrame:
        return read_table(self.spark, self.root, "listing_snapshots")

    @property
    def files(self) -> DataFrame:
        return read_table(self.spark, self.root, "listing_files")

    @property
    def shapes(self) -> DataFrame:
        return read_table(self.spark, self.root, "tract_shapes")

    @property
    def income(self) -> DataFrame:
        return read_table(self.spark, self.root, "tract_income")

    @property
    def prior_income(self) -> DataFrame:
        return read_table(self.spark, self.root, "tract_income_prior")

    @property
    def manifest(self) -> DataFrame:
        return read_table(self.spark, self.root, "snapshot_manifest")


def listed_snapshots(manifest: DataFrame) -> DataFrame:
    """Distinct manifest rows: one per (city, snapshot_date) to process."""
    return manifest.select("city", "snapshot_date", "tract_layer", "tract_vintage").distinct()


def manifest_rows(snapshots: DataFrame, manifest: DataFrame) -> DataFrame:
    """Snapshot rows whose (city, snapshot_date) the manifest lists."""
    listed = broadcast_if_small(manifest.select(*SNAPSHOT_KEY).distinct())
    return snapshots.join(listed, list(SNAPSHOT_KEY), "left_semi")


def latest_deliveries(rows: DataFrame) -> DataFrame:
    """The current delivery of every file: its latest ``delivered_at``.

    Aggregates the (small) file-delivery table, never the rows themselves,
    so a very large file does not become one hot task.
    """
    return rows.groupBy(*FILE_KEY).agg(F.max("delivered_at").alias("delivered_at"))


def current_deliveries(snapshots: DataFrame, manifest: DataFrame) -> DataFrame:
    """The current delivery of every file of a manifest-listed snapshot, with
    the snapshot's boundary layer and vintage (one small row per file)."""
    listed = listed_snapshots(manifest)
    return latest_deliveries(snapshots).join(listed, list(SNAPSHOT_KEY), "inner")


def current_rows(snapshots: DataFrame, manifest: DataFrame, with_layer: bool = False,
                 current: DataFrame | None = None) -> DataFrame:
    """Rows of manifest-listed snapshots from the latest delivery of their file.

    Repeated records stay.  The manifest filter and the latest-delivery
    filter are one join against the small, size-checked table of current
    file deliveries, so the wide listing rows are never shuffled.  With
    ``with_layer`` the rows also get ``tract_layer`` and ``tract_vintage``.
    ``current`` may be a size-checked :func:`current_deliveries` prepared by
    the caller.
    """
    if current is None:
        current = broadcast_if_small(current_deliveries(snapshots, manifest))
    keys = [*FILE_KEY, "delivered_at"]
    if with_layer:
        return snapshots.join(current, keys, "inner")
    return snapshots.join(current.select(*keys), keys, "left_semi")


def union_by_name(dfs: list[DataFrame]) -> DataFrame:
    """N-way union that keeps duplicates, aligns columns by name and fills a
    column missing from some inputs with NULL (for files whose headers drift)."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), dfs)
