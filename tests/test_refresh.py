"""Refreshing stored tables in place, accounting for rows, and raw files under any name."""

from datetime import datetime
from pathlib import Path

import pytest

from lodgelens.plans import pipeline
from lodgelens.plans.gold import fact_host_summary, fact_listing_summary, fact_neighborhood_month
from lodgelens.plans.silver import listings_enriched
from tests.support import normalized


def same_rows(a, b):
    def key(row):
        return tuple(round(v, 6) if isinstance(v, float) else v for v in row)

    assert sorted(map(repr, map(key, normalized(a.collect())))) == sorted(map(repr, map(key, normalized(b.collect()))))


def files_of(folder):
    return {str(p.relative_to(folder)): p.stat().st_mtime_ns for p in Path(folder).rglob("*.parquet")}


def assert_current(spark, inputs, layout, snapshots):
    """The stored tables are those of a single run over all rows."""
    once = listings_enriched(snapshots, inputs.manifest, inputs.shapes, inputs.income).checkpoint()
    same_rows(pipeline.read_silver(spark, layout.silver), once)
    gold = pipeline.read_gold(spark, layout.gold)
    same_rows(gold.neighborhood_month, fact_neighborhood_month(once))
    same_rows(gold.host_summary, fact_host_summary(once))
    same_rows(gold.listing_summary, fact_listing_summary(once))


@pytest.mark.parametrize("name", ["city=a b/part", "plain"])
def test_large_partitions_get_several_files(spark, tmp_path, name):
    from lodgelens.sinks.writers import sink_full_overwrite
    spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "1m")
    try:
        rows = spark.range(600_000).selectExpr("uuid() AS text", "IF(id < 590000, 'large', 'small') AS part")
        sink_full_overwrite(rows, str(tmp_path / name), ["part"])
    finally:
        spark.conf.unset("spark.sql.adaptive.advisoryPartitionSizeInBytes")
    sizes = {part: len(list((tmp_path / name).glob(f"part={part}/*.parquet"))) for part in ("large", "small")}
    assert sizes["large"] > 1 == sizes["small"]
