"""Results follow the input of the moment, and odd text is read exactly."""

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from lodgelens.functions.parsing import parse_decimal
from lodgelens.operators.graph import connected_components
from lodgelens.plans.pipeline import split_by_city
from lodgelens.plans.silver import listings_enriched
from lodgelens.sources.income import parse_tract_income
from lodgelens.sources.tables import Inputs


def test_new_deliveries_are_seen_in_the_same_session(spark, sf0001, tmp_path):
    table = pq.read_table(f"{sf0001}/listing_snapshots.parquet")
    times = sorted(set(table.column("delivered_at").to_pylist()))
    early = table.filter(pc.less(table.column("delivered_at"), times[len(times) // 2]))
    path = str(tmp_path / "landed.parquet")
    inputs = Inputs(spark, sf0001)

    def rows() -> int:
        return listings_enriched(spark.read.parquet(path), inputs.manifest, inputs.shapes, inputs.income).count()

    pq.write_table(early, path)
    before = rows()
    pq.write_table(table, path)
    after = rows()
    assert before < after == listings_enriched(inputs.snapshots, inputs.manifest, inputs.shapes, inputs.income).count()


def test_long_chain_is_one_component(spark):
    # The smallest id stands at one end and ids fall after it.
    edges = [(0, 300)] + [(i, i - 1) for i in range(300, 1, -1)]
    found = connected_components(spark.createDataFrame(edges, "src long, dst long")).collect()
    assert len(found) == 301 and {r.component for r in found} == {0}


def test_numbers_and_ids_end_where_the_text_does(spark):
    values = spark.createDataFrame([("12\n",), ("12",)], "t string").select(parse_decimal("t").alias("n")).collect()
    assert [r.n for r in values] == [None, 12.0]
    income = spark.createDataFrame([("1400000US01234567890\n", "5", "a"), ("1400000US01234567890", "5", "a")],
                                   "GEO_ID string, B19013_001E string, city string")
    assert parse_tract_income(income).count() == 1


def test_city_without_tag_is_an_error(spark):
    with pytest.raises(ValueError, match="no tag"):
        split_by_city(spark.createDataFrame([("a",), ("b",)], "city string"), {"a": "A"})
