"""Data-quality reports over the gold facts.

Each report is a small aggregate: NULL rates, duplicate keys, row counts per
key and value ranges.  Rates divide with ``try_divide``, so an empty table
gives NULL rates and a zero total instead of an error.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodgelens.functions.bands import safe_ratio
from lodgelens.operators.profiles import duplicate_keys, null_profile, rows_per, value_ranges
from lodgelens.plans.gold import HOST_FACT_DEF, LISTING_FACT_DEF, NB, NEIGHBORHOOD_FACT_DEF, with_facts
from lodgelens.plans.silver_source import gold_of

# City whose listing-fact NULL percentages are reported by default.
DEFAULT_NULL_PCT_CITY = "west_bay"

# Listing-fact columns profiled for NULLs, with their report names.
LISTING_NULL_COLUMNS = (
    ("accommodates", "pct_null_accommodates"),
    ("availability_365", "pct_null_availability_365"),
    ("estimated_occupancy_l365d", "pct_null_estimated_occupancy"),
    ("estimated_revenue_l365d", "pct_null_estimated_revenue"),
    ("listing_id", "pct_null_listing_id"),
    ("month", "pct_null_month"),
    (NB, "pct_null_neighbourhood"),
    ("number_of_reviews", "pct_null_number_of_reviews"),
    ("reviews_per_month", "pct_null_reviews_per_month"),
    ("room_type", "pct_null_room_type"),
)

NEIGHBORHOOD_NULL_COLUMNS = tuple(
    (c, f"pct_null_{c}") for c in (
        "city", NB, "month", "listing_count", "review_count", "avg_reviews_per_month",
        "avg_availability_365", "avg_estimated_occupancy", "median_income"))

HOST_NULL_COLUMNS = tuple(
    (c, f"pct_null_{c}") for c in (
        "city", NB, "host_count", "total_listings", "avg_listings_per_host", "largest_host_size"))


def dq_listing_null_pct(lfact: DataFrame, city: str = DEFAULT_NULL_PCT_CITY) -> DataFrame:
    """NULL percentages (0-100, two decimals) of the listing fact for one city."""
    return null_profile(lfact.filter(F.col("city") == city), LISTING_NULL_COLUMNS,
                        percent=True, digits=2)


def dq_listing_rows_by_month(lfact: DataFrame) -> DataFrame:
    """Listing-fact rows per (year, month), in calendar order."""
    return rows_per(lfact, ["year", "month"]).orderBy("year", "month")


def dq_listing_key_uniqueness(lfact: DataFrame) -> DataFrame:
    """All rows beside distinct (listing, year, month) keys with no NULL part."""
    return lfact.agg(F.count(F.lit(1)).alias("total_rows"),
                     F.count_distinct("listing_id", "year", "month").alias("unique_rows"))


def dq_neighborhood_null_rate(nfact: DataFrame) -> DataFrame:
    return null_profile(nfact, NEIGHBORHOOD_NULL_COLUMNS)


def dq_neighborhood_duplicates(nfact: DataFrame) -> DataFrame:
    return duplicate_keys(nfact, ["city", NB, "year", "month"])


def dq_neighborhood_rows_by_city(nfact: DataFrame) -> DataFrame:
    return rows_per(nfact, ["city"])


def dq_occupancy_range(nfact: DataFrame) -> DataFrame:
    return value_ranges(nfact, ["avg_estimated_occupancy"])


def dq_host_null_rate(hfact: DataFrame) -> DataFrame:
    return null_profile(hfact, HOST_NULL_COLUMNS)


def dq_host_duplicates(hfact: DataFrame) -> DataFrame:
    return duplicate_keys(hfact, ["city", NB])


def dq_host_count_ranges(hfact: DataFrame) -> DataFrame:
    return value_ranges(hfact, ["host_count", "total_listings"])


def dq_host_avg_range(hfact: DataFrame) -> DataFrame:
    return value_ranges(hfact, ["avg_listings_per_host"])


def dq_host_neighborhoods_by_city(hfact: DataFrame) -> DataFrame:
    return rows_per(hfact, ["city"], "neighborhoods")


def dq_host_ratio_check(hfact: DataFrame, n: int = 20) -> DataFrame:
    """Stored mean listings per host beside total listings / host count, first ``n`` keys.

    The two differ by design: the stored mean weights every listing row by
    its host's global portfolio.  This is a report, not an assertion.
    """
    return (hfact.select("city", NB, "avg_listings_per_host",
                         safe_ratio(F.col("total_listings"), F.col("host_count")).alias("calculated"))
            .orderBy(F.col("city").asc_nulls_last(), F.col(NB).asc_nulls_last())
            .limit(n))


def _nfact(spark: SparkSession, root: str) -> DataFrame:
    return gold_of(spark, root)["fact_neighborhood_month"]


def _hfact(spark: SparkSession, root: str) -> DataFrame:
    return gold_of(spark, root)["fact_host_summary"]


def _lfact(spark: SparkSession, root: str) -> DataFrame:
    return gold_of(spark, root)["fact_listing_summary"]


def run_dq_listing_null_pct(spark: SparkSession, root: str) -> DataFrame:
    return dq_listing_null_pct(_lfact(spark, root))


def run_dq_listing_rows_by_month(spark: SparkSession, root: str) -> DataFrame:
    return dq_listing_rows_by_month(_lfact(spark, root))


def run_dq_listing_key_uniqueness(spark: SparkSession, root: str) -> DataFrame:
    return dq_listing_key_uniqueness(_lfact(spark, root))


def run_dq_neighborhood_null_rate(spark: SparkSession, root: str) -> DataFrame:
    return dq_neighborhood_null_rate(_nfact(spark, root))


def run_dq_neighborhood_duplicates(spark: SparkSession, root: str) -> DataFrame:
    return dq_neighborhood_duplicates(_nfact(spark, root))


def run_dq_neighborhood_rows_by_city(spark: SparkSession, root: str) -> DataFrame:
    return dq_neighborhood_rows_by_city(_nfact(spark, root))


def run_dq_occupancy_range(spark: SparkSession, root: str) -> DataFrame:
    return dq_occupancy_range(_nfact(spark, root))


def run_dq_host_null_rate(spark: SparkSession, root: str) -> DataFrame:
    return dq_host_null_rate(_hfact(spark, root))


def run_dq_host_duplicates(spark: SparkSession, root: str) -> DataFrame:
    return dq_host_duplicates(_hfact(spark, root))


def run_dq_host_count_ranges(spark: SparkSession, root: str) -> DataFrame:
    return dq_host_count_ranges(_hfact(spark, root))


def run_dq_host_avg_range(spark: SparkSession, root: str) -> DataFrame:
    return dq_host_avg_range(_hfact(spark, root))


def run_dq_host_neighborhoods_by_city(spark: SparkSession, root: str) -> DataFrame:
    return dq_host_neighborhoods_by_city(_hfact(spark, root))


def run_dq_host_ratio_check(spark: SparkSession, root: str) -> DataFrame:
    return dq_host_ratio_check(_hfact(spark, root))


# ----------------------------------------------------------------------------
# Reference SQL (DuckDB)
# ----------------------------------------------------------------------------

def _rates(cols, src: str, percent: bool = False) -> str:
    parts = ["count(*) AS total_rows"]
    for c, name in cols:
        rate = f"CAST(count(*) FILTER (WHERE {c} IS NULL) AS DOUBLE) / NULLIF(count(*), 0)"
        if percent:
            rate = f"round({rate} * 100, 2)"
        parts.append(f"{rate} AS {name}")
    return "SELECT " + ", ".join(parts) + f" FROM {src}"


DQ_LISTING_NULL_PCT_SQL = with_facts(LISTING_FACT_DEF) + _rates(
    LISTING_NULL_COLUMNS, "fls WHERE city = 'west_bay'", percent=True)
DQ_LISTING_ROWS_BY_MONTH_SQL = with_facts(LISTING_FACT_DEF) + (
    "SELECT year, month, count(*) AS row_count FROM fls GROUP BY ALL ORDER BY year, month")
DQ_LISTING_KEY_UNIQUENESS_SQL = with_facts(LISTING_FACT_DEF) + (
    "SELECT count(*) AS total_rows, count(DISTINCT CASE WHEN listing_id IS NOT NULL AND year IS NOT NULL"
    " AND month IS NOT NULL THEN (listing_id, year, month) END) AS unique_rows FROM fls")
DQ_NEIGHBORHOOD_NULL_RATE_SQL = with_facts(NEIGHBORHOOD_FACT_DEF) + _rates(NEIGHBORHOOD_NULL_COLUMNS, "fnm")
DQ_NEIGHBORHOOD_DUPLICATES_SQL = with_facts(NEIGHBORHOOD_FACT_DEF) + (
    "SELECT city, neighbourhood_cleansed, year, month, count(*) AS row_count FROM fnm"
    " GROUP BY ALL HAVING count(*) > 1")
DQ_NEIGHBORHOOD_ROWS_BY_CITY_SQL = with_facts(NEIGHBORHOOD_FACT_DEF) + (
    "SELECT city, count(*) AS row_count FROM fnm GROUP BY city")
DQ_OCCUPANCY_RANGE_SQL = with_facts(NEIGHBORHOOD_FACT_DEF) + (
    "SELECT min(avg_estimated_occupancy) AS min_avg_estimated_occupancy,"
    " max(avg_estimated_occupancy) AS max_avg_estimated_occupancy FROM fnm")
DQ_HOST_NULL_RATE_SQL = with_facts(HOST_FACT_DEF) + _rates(HOST_NULL_COLUMNS, "fhs")
DQ_HOST_DUPLICATES_SQL = with_facts(HOST_FACT_DEF) + (
    "SELECT city, neighbourhood_cleansed, count(*) AS row_count FROM fhs GROUP BY ALL HAVING count(*) > 1")
DQ_HOST_COUNT_RANGES_SQL = with_facts(HOST_FACT_DEF) + (
    "SELECT min(host_count) AS min_host_count, max(host_count) AS max_host_count,"
    " min(total_listings) AS min_total_listings, max(total_listings) AS max_total_listings FROM fhs")
DQ_HOST_AVG_RANGE_SQL = with_facts(HOST_FACT_DEF) + (
    "SELECT min(avg_listings_per_host) AS min_avg_listings_per_host,"
    " max(avg_listings_per_host) AS max_avg_listings_per_host FROM fhs")
DQ_HOST_NEIGHBORHOODS_BY_CITY_SQL = with_facts(HOST_FACT_DEF) + (
    "SELECT city, count(*) AS neighborhoods FROM fhs GROUP BY city")
DQ_HOST_RATIO_CHECK_SQL = with_facts(HOST_FACT_DEF) + (
    "SELECT city, neighbourhood_cleansed, avg_listings_per_host,"
    " CAST(total_listings AS DOUBLE) / NULLIF(host_count, 0) AS calculated FROM fhs"
    " ORDER BY city NULLS LAST, neighbourhood_cleansed NULLS LAST LIMIT 20")
