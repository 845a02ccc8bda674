import datetime as dt

import pytest
from pyspark.sql import functions as F

from lodgelens.plans import pipeline, silver
from lodgelens.plans.silver_source import read_silver
from lodgelens.sources.tables import Inputs
from tests.support import assert_same_rows, duckdb_rows


def test_bronze_to_silver_is_idempotent_and_dynamic(spark, sf001, tmp_path):
    inputs = Inputs(spark, sf001)
    target = str(tmp_path / "silver")
    first = pipeline.bronze_to_silver(spark, inputs, target, str(tmp_path / "quarantine"))
    assert_same_rows(first, sf001, silver.LISTINGS_ENRICHED_SQL)
    before = sorted(read_silver(spark, target).collect(), key=repr)
    pipeline.bronze_to_silver(spark, inputs, target)
    assert sorted(read_silver(spark, target).collect(), key=repr) == before
    bad = spark.read.parquet(str(tmp_path / "quarantine")).count()
    names, rows = duckdb_rows(sf001, silver.QUARANTINE_BAD_COORDINATES_SQL)
    assert bad == len(rows)


def test_raw_files_with_differing_headers_reach_silver(spark, sf0001, tmp_path):
    # Made-up files: one snapshot in two layouts, its second file delivered twice, and one snapshot not listed.
    one, two = (f"city=alpha/snapshot_date=2025-03-02/listings-0000{n}.csv.gz" for n in (1, 2))
    early, late = dt.datetime(2025, 3, 3), dt.datetime(2025, 3, 4)
    files = [(1, one, early, "id,latitude,longitude,neighbourhood_cleansed\n1,0.5,0.5, Old Town\n2,95,0.5,x\n\n"),
             (2, two, early, "longitude,id,latitude,calendar_updated\n0.5,3,0.5,today\n"),
             (3, two, late, "longitude,id,latitude,calendar_updated\n7.5,4,0.5,today\n"),
             (4, "city=beta/snapshot_date=2025-03-02/listings-00001.csv.gz", early, "id,latitude,longitude\n5,1,1\n")]
    tables = {
        "listing_files": (files, "file_id bigint, path string, delivered_at timestamp, content string"),
        "snapshot_manifest": ([("alpha", dt.date(2025, 3, 2), "layer", 2025)],
                              "city string, snapshot_date date, tract_layer string, tract_vintage int"),
        "tract_income": ([("1400000US00000000001", "52,000", "alpha")],
                         "GEO_ID string, B19013_001E string, city string"),
    }
    square = {"layer": "layer", "vintage": 2025, "record_no": 1, "GEOID": "00000000001",
              "rings": [[(0.0, 0.0), (1.0, 0.0), (1.0, 1.0), (0.0, 1.0), (0.0, 0.0)]]}
    shapes = Inputs(spark, sf0001).shapes.schema
    tables["tract_shapes"] = ([tuple(square.get(c) for c in shapes.names)], shapes)
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(f"{tmp_path}/{name}.parquet")
    for _ in range(2):  # the second run replaces the table of the first
        rows = {r.listing_id: r for r in pipeline.run_raw_files_to_silver(spark, str(tmp_path)).collect()}
        assert set(rows) == {"1", "4"}
    assert (rows["1"].neighbourhood_key, rows["1"].tract_geoid, rows["1"].median_income) == (
        "old town", "00000000001", 52000.0)
    assert rows["4"].tract_geoid is None
    assert (rows["1"].calendar_updated, rows["4"].calendar_updated) == (None, "today")


def test_partition_of_an_earlier_run_is_kept_but_not_returned(spark, sf0001, tmp_path):
    inputs, target = Inputs(spark, sf0001), str(tmp_path / "silver")
    before = pipeline.bronze_to_silver(spark, inputs, target).count()
    broken = inputs.snapshots.withColumn("latitude", F.when(F.col("city") != "northport", F.col("latitude")))
    again = pipeline.bronze_to_silver(spark, inputs, target, snapshots=broken)
    assert again.filter("city = 'northport'").count() == 0 < again.count()
    assert read_silver(spark, target).count() == before


def test_overwrite_modes(spark, sf001, tmp_path):
    s = pipeline.run_listings_enriched(spark, sf001)
    got = {r.mode: (r.partitions, r.rows) for r in
           pipeline.partition_overwrite_modes(spark, s, str(tmp_path)).collect()}
    northport = s.filter(F.col("city") == "northport")
    assert got["dynamic"] == (s.select("city", "snapshot_date").distinct().count(), s.count())
    assert got["static"] == (northport.select("snapshot_date").distinct().count(), northport.count())


def test_refresh_twice_gives_identical_tables(spark, sf0001, tmp_path):
    layout = pipeline.RefreshLayout(str(tmp_path / "run"))
    inputs = Inputs(spark, sf0001)
    report1 = sorted(pipeline.refresh_pipeline(spark, inputs, layout).collect(), key=repr)
    gold1 = {k: sorted(v.collect(), key=repr) for k, v in pipeline.read_gold(spark, layout.gold).by_name().items()}
    report2 = sorted(pipeline.refresh_pipeline(spark, inputs, layout).collect(), key=repr)
    gold2 = {k: sorted(v.collect(), key=repr) for k, v in pipeline.read_gold(spark, layout.gold).by_name().items()}
    assert report1 == report2 and gold1 == gold2
    assert all(r.success for r in report1)
    published = spark.table("FACT_HOST_SUMMARY")
    assert all(c == c.upper() for c in published.columns)


def test_tagged_union_keeps_duplicates(spark):
    a = spark.createDataFrame([("x", 1), ("x", 1)], "k string, v int")
    b = spark.createDataFrame([("y", 2)], "k string, v int")
    got = pipeline.union_tagged({"A": a, "B": b}).collect()
    assert sorted(tuple(r) for r in got) == [("A", "x", 1), ("A", "x", 1), ("B", "y", 2)]
