import pytest

from lodgelens.plans import gold, quality, silver_source


def _silver(spark, rows):
    schema = ("listing_id string, host_id string, city string, neighbourhood_cleansed string, "
              "snapshot_date date, number_of_reviews double, reviews_per_month double, "
              "availability_365 double, estimated_occupancy_l365d double, median_income double")
    return spark.createDataFrame(rows, schema)


def test_empty_profiles_give_null_rates(spark):
    df = spark.createDataFrame([], "city string, neighbourhood_cleansed string, host_count bigint, "
                                   "total_listings bigint, avg_listings_per_host double, largest_host_size bigint")
    r = quality.dq_host_null_rate(df).first()
    assert r.total_rows == 0 and r.pct_null_city is None


def test_injected_duplicates_are_reported(spark, sf0001):
    nfact = silver_source.run_fact_neighborhood_month(spark, sf0001)
    doubled = nfact.unionByName(nfact.limit(3))
    assert quality.dq_neighborhood_duplicates(doubled).count() == 3


def test_stored_layers_for_reports_are_written_without_dealing_out_rows(spark, sf001):
    rows = silver_source.silver_of(spark, sf001)
    listings = silver_source.gold_of(spark, sf001)["fact_listing_summary"]
    assert rows.count() == listings.count() > 0
    # Folders for each partition would need every wide row to be shuffled or sorted.
    assert not [f for df in (rows, listings) for f in df.inputFiles() if "city=" in f]
