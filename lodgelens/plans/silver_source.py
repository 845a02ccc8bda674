"""Stored silver and gold layers that downstream reports read.

Marts, quality reports and analyses start from the silver or gold tables,
as they would in production, instead of re-running the spatial join for
every report.  Within one application the layers are built once per input
root and written under the session's checkpoint folder (shared storage on a
cluster); they are keyed by a fingerprint of the input files, so changed
inputs are rebuilt.  Reading the written tables also cuts lineage, so a lost
executor never recomputes the enrichment.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from lodgelens.plans.gold import (HOST_FACT_COLUMNS, LISTING_FACT_COLUMNS, NB,
                                  NEIGHBORHOOD_FACT_COLUMNS, fact_host_summary, fact_listing_summary,
                                  fact_neighborhood_month, host_summaries, listing_months, neighborhood_months)
from lodgelens.plans.silver import SILVER_COLUMNS, listings_enriched
from lodgelens.session import fingerprint, path_exists, run_folder, table_folder
from lodgelens.sinks.writers import read_layer, run_concurrently, sink_full_overwrite
from lodgelens.sources.tables import Inputs

SILVER_INPUTS = ("listing_snapshots", "snapshot_manifest", "tract_shapes", "tract_income")
SILVER_PARTITIONS = ("city", "snapshot_date")
FACT_PARTITIONS = ("city", "year")

_DOUBLES = {"latitude", "longitude", "accommodates", "availability_365", "number_of_reviews",
            "reviews_per_month", "estimated_occupancy_l365d", "estimated_revenue_l365d", "median_income"}
SILVER_SCHEMA = T.StructType([
    T.StructField(c, T.DoubleType() if c in _DOUBLES else
                  T.DateType() if c == "snapshot_date" else T.StringType())
    for c in SILVER_COLUMNS])

NEIGHBORHOOD_FACT_SCHEMA = T.StructType(
    [T.StructField("city", T.StringType()), T.StructField(NB, T.StringType()),
     T.StructField("year", T.IntegerType()), T.StructField("month", T.IntegerType()),
     T.StructField("listing_count", T.LongType())]
    + [T.StructField(c, T.DoubleType()) for c in NEIGHBORHOOD_FACT_COLUMNS[5:]])
LISTING_FACT_SCHEMA = T.StructType(
    [T.StructField("listing_id", T.StringType()), T.StructField("city", T.StringType()),
     T.StructField(NB, T.StringType()), T.StructField("year", T.IntegerType()),
     T.StructField("month", T.IntegerType()), T.StructField("room_type", T.StringType())]
    + [T.StructField(c, T.DoubleType()) for c in LISTING_FACT_COLUMNS[6:]])

_stored: dict[tuple[str, str, str, str], str] = {}


def _key(spark: SparkSession, root: str, layer: str) -> tuple[str, str, str, str]:
    paths = [f"{root.rstrip('/')}/{t}.parquet" for t in SILVER_INPUTS]
    return (spark.sparkContext.applicationId, root, layer, fingerprint(spark, paths))


def read_silver(spark: SparkSession, path: str) -> DataFrame:
    return read_layer(spark, path, SILVER_SCHEMA, SILVER_COLUMNS)


def silver_of(spark: SparkSession, root: str) -> DataFrame:
    """Silver rows of the inputs under ``root``, from the stored silver table."""
    key = _key(spark, root, "silver")
    path = _stored.get(key)
    if path is None or not path_exists(spark, path):
        i = Inputs(spark, root)
        path = run_folder(spark, "silver")
        # Reports read all rows of few columns: without partitions the wide rows are neither shuffled nor sorted.
        sink_full_overwrite(listings_enriched(i.snapshots, i.manifest, i.shapes, i.income), path)
        _stored[key] = path
    return read_silver(spark, path)


def gold_of(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """The three fact tables of the inputs under ``root``, from stored gold tables."""
    key = _key(spark, root, "gold")
    base = _stored.get(key)
    if base is None or not path_exists(spark, f"{base}/_built"):
        silver = silver_of(spark, root)
        base = run_folder(spark, "gold")

        def summed_facts() -> None:
            months = f"{base}/listing_months"
            sink_full_overwrite(listing_months(silver), months)
            run_concurrently([
                lambda: sink_full_overwrite(neighborhood_months(spark.read.parquet(months)), f"{base}/fact_neighborhood_month"),
                lambda: sink_full_overwrite(host_summaries(spark.read.parquet(months)), f"{base}/fact_host_summary"),
            ])

        run_concurrently([
            summed_facts,
            lambda: sink_full_overwrite(fact_listing_summary(silver), f"{base}/fact_listing_summary"),
        ])
        spark.createDataFrame([("done",)], "state string").write.mode("overwrite").parquet(f"{base}/_built")
        _stored[key] = base
    return {
        "fact_neighborhood_month": read_layer(spark, f"{base}/fact_neighborhood_month",
                                              NEIGHBORHOOD_FACT_SCHEMA, NEIGHBORHOOD_FACT_COLUMNS),
        "fact_host_summary": read_layer(spark, f"{base}/fact_host_summary", columns=HOST_FACT_COLUMNS),
        "fact_listing_summary": read_layer(spark, f"{base}/fact_listing_summary",
                                           LISTING_FACT_SCHEMA, LISTING_FACT_COLUMNS),
    }


def run_fact_neighborhood_month(spark: SparkSession, root: str) -> DataFrame:
    """Write the neighbourhood fact by city and year, replacing the table of the run before."""
    path = table_folder(spark, root, "fact_neighborhood_month")
    sink_full_overwrite(fact_neighborhood_month(silver_of(spark, root)), path, FACT_PARTITIONS)
    return read_layer(spark, path, NEIGHBORHOOD_FACT_SCHEMA, NEIGHBORHOOD_FACT_COLUMNS)


def run_fact_host_summary(spark: SparkSession, root: str) -> DataFrame:
    """Write the host fact, replacing the table of the run before."""
    path = table_folder(spark, root, "fact_host_summary")
    sink_full_overwrite(fact_host_summary(silver_of(spark, root)), path)
    return read_layer(spark, path, columns=HOST_FACT_COLUMNS)


def run_fact_listing_summary(spark: SparkSession, root: str) -> DataFrame:
    """Write the listing fact by city and year, replacing the table of the run before."""
    path = table_folder(spark, root, "fact_listing_summary")
    sink_full_overwrite(fact_listing_summary(silver_of(spark, root)), path, FACT_PARTITIONS)
    return read_layer(spark, path, LISTING_FACT_SCHEMA, LISTING_FACT_COLUMNS)
