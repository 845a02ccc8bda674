"""Silver to gold: the neighbourhood-month, host and listing fact tables.

* ``fact_neighborhood_month`` -- supply and demand per city, neighbourhood
  (``neighbourhood_cleansed`` as given; NULL is a group), year and month
* ``fact_host_summary``       -- host structure per city and neighbourhood
* ``fact_listing_summary``    -- one row per silver row, projected
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodgelens.plans.silver import SILVER_CTE

NB = "neighbourhood_cleansed"

NEIGHBORHOOD_FACT_COLUMNS = (
    "city", NB, "year", "month", "listing_count", "review_count", "avg_reviews_per_month",
    "avg_availability_365", "avg_estimated_occupancy", "median_income",
)
HOST_FACT_COLUMNS = (
    "city", NB, "host_count", "total_listings", "avg_listings_per_host", "largest_host_size",
)
LISTING_FACT_COLUMNS = (
    "listing_id", "city", NB, "year", "month", "room_type", "accommodates", "number_of_reviews",
    "reviews_per_month", "availability_365", "estimated_occupancy_l365d", "estimated_revenue_l365d",
)


def with_date_parts(silver: DataFrame) -> DataFrame:
    return silver.withColumn("year", F.year("snapshot_date")).withColumn("month", F.month("snapshot_date"))


# Means of the neighbourhood fact, by the silver column they average.
_MEANS = {"reviews_per_month": "avg_reviews_per_month", "availability_365": "avg_availability_365",
          "estimated_occupancy_l365d": "avg_estimated_occupancy", "median_income": "median_income"}


def listing_months(silver: DataFrame) -> DataFrame:
    """Silver summed up per listing, host, neighbourhood and month.

    The neighbourhood and host facts follow from these few narrow columns, so
    a job that writes both stores them once instead of scanning silver for
    every measure.
    """
    return (with_date_parts(silver)
            .groupBy("city", NB, "year", "month", "listing_id", "host_id")
            .agg(F.count(F.lit(1)).alias("rows"), F.sum("number_of_reviews").alias("reviews"),
                 *[F.sum(c).alias(f"{c}_sum") for c in _MEANS], *[F.count(c).alias(f"{c}_n") for c in _MEANS]))


def neighborhood_months(months: DataFrame) -> DataFrame:
    """The neighbourhood fact from :func:`listing_months`."""
    return (months.groupBy("city", NB, "year", "month")
            .agg(F.count_distinct("listing_id").alias("listing_count"), F.sum("reviews").alias("review_count"),
                 *[F.try_divide(F.sum(f"{c}_sum"), F.sum(f"{c}_n")).alias(name) for c, name in _MEANS.items()])
            .select(*NEIGHBORHOOD_FACT_COLUMNS))


def fact_neighborhood_month(silver: DataFrame) -> DataFrame:
    """Distinct listings, summed reviews and means per neighbourhood and month.

    ``median_income`` is the listing-weighted mean of tract medians.  Rows are
    first summed up per listing, so a very large neighbourhood is spread over
    many tasks.
    """
    return neighborhood_months(listing_months(silver))


def host_portfolio_sizes(months: DataFrame) -> DataFrame:
    """Distinct listings of every non-NULL host over all cities and snapshots."""
    return (months.filter(F.col("host_id").isNotNull())
            .groupBy("host_id").agg(F.count_distinct("listing_id").alias("host_size")))


def host_summaries(months: DataFrame) -> DataFrame:
    """The host fact from :func:`listing_months`.

    Instead of joining host sizes back onto every listing, rows are first
    counted per (city, neighbourhood, host); the join then carries one row per
    host and neighbourhood, so a host holding a large share of all rows is not
    a skewed join key, and the mean is the row-weighted mean of host sizes.
    """
    per_host = (months.filter(F.col("host_id").isNotNull())
                .groupBy("city", NB, "host_id").agg(F.sum("rows").alias("host_rows")))
    sized = per_host.join(host_portfolio_sizes(months), "host_id")
    hosts = sized.groupBy("city", NB).agg(
        F.count(F.lit(1)).alias("host_count"),
        (F.sum(F.col("host_rows") * F.col("host_size")).cast("double")
         / F.sum("host_rows").cast("double")).alias("avg_listings_per_host"),
        F.max("host_size").alias("largest_host_size"))
    listings = months.groupBy("city", NB).agg(F.count_distinct("listing_id").alias("total_listings"))
    joined = listings.join(
        hosts, (listings.city == hosts.city) & listings[NB].eqNullSafe(hosts[NB]), "left")
    return joined.select(
        listings.city, listings[NB],
        F.coalesce(hosts.host_count, F.lit(0)).alias("host_count"),
        "total_listings", "avg_listings_per_host", "largest_host_size")


def fact_host_summary(silver: DataFrame) -> DataFrame:
    """Hosts, listings, mean and largest host portfolio per neighbourhood.

    The mean is over the neighbourhood's rows (one term per row).
    """
    return host_summaries(listing_months(silver))


def fact_listing_summary(silver: DataFrame) -> DataFrame:
    """One row per silver row with date parts and the six metrics."""
    return with_date_parts(silver).select(*LISTING_FACT_COLUMNS)


def preview(df: DataFrame, order: list[str], n: int = 5) -> DataFrame:
    """First ``n`` rows in ``order`` (ascending, NULLs last)."""
    return df.orderBy(*[F.col(c).asc_nulls_last() for c in order]).limit(n)


# ----------------------------------------------------------------------------
# Reference SQL (DuckDB), over the silver rows of plans.silver.
# ----------------------------------------------------------------------------

# Fragments defining fnm, fhs and fls from the ``silver`` CTE.
NEIGHBORHOOD_FACT_DEF = """
fnm AS (
  SELECT city, neighbourhood_cleansed, CAST(year(snapshot_date) AS INTEGER) AS year,
         CAST(month(snapshot_date) AS INTEGER) AS month,
         count(DISTINCT listing_id) AS listing_count,
         sum(number_of_reviews) AS review_count,
         avg(reviews_per_month) AS avg_reviews_per_month,
         avg(availability_365) AS avg_availability_365,
         avg(estimated_occupancy_l365d) AS avg_estimated_occupancy,
         avg(median_income) AS median_income
  FROM silver GROUP BY ALL)
"""

HOST_FACT_DEF = """
host_size AS (SELECT host_id, count(DISTINCT listing_id) AS host_size FROM silver
              WHERE host_id IS NOT NULL GROUP BY host_id),
fhs AS (
  SELECT s.city, s.neighbourhood_cleansed,
         count(DISTINCT s.host_id) AS host_count,
         count(DISTINCT s.listing_id) AS total_listings,
         avg(h.host_size) AS avg_listings_per_host,
         max(h.host_size) AS largest_host_size
  FROM silver s LEFT JOIN host_size h ON s.host_id = h.host_id
  GROUP BY ALL)
"""

LISTING_FACT_DEF = """
fls AS (
  SELECT listing_id, city, neighbourhood_cleansed, CAST(year(snapshot_date) AS INTEGER) AS year,
         CAST(month(snapshot_date) AS INTEGER) AS month, room_type, accommodates,
         number_of_reviews, reviews_per_month, availability_365, estimated_occupancy_l365d,
         estimated_revenue_l365d
  FROM silver)
"""


def with_facts(*defs: str) -> str:
    """``WITH`` clause of the silver rows followed by the given fact fragments."""
    return "WITH " + SILVER_CTE + "".join("," + d for d in defs)


FACT_NEIGHBORHOOD_MONTH_SQL = with_facts(NEIGHBORHOOD_FACT_DEF) + "SELECT * FROM fnm"
FACT_HOST_SUMMARY_SQL = with_facts(HOST_FACT_DEF) + "SELECT * FROM fhs"
FACT_LISTING_SUMMARY_SQL = with_facts(LISTING_FACT_DEF) + "SELECT * FROM fls"
