"""Whole jobs: bronze to silver, silver to gold, publishing, and the full refresh.

Every job writes through :mod:`lodgelens.sinks.writers` and returns what it
wrote, read back from storage, so downstream steps start from the written
table (lineage is cut there) rather than recomputing upstream work.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lodgelens.operators.joins import broadcast_if_small
from lodgelens.operators.spatial import DEFAULT_CELL_SIZE
from lodgelens.plans.gold import (HOST_FACT_COLUMNS, LISTING_FACT_COLUMNS, LISTING_FACT_DEF, NB,
                                  NEIGHBORHOOD_FACT_COLUMNS, NEIGHBORHOOD_FACT_DEF, fact_listing_summary,
                                  host_summaries, listing_months, neighborhood_months, preview, with_facts)
from lodgelens.plans.marts import MART_NAMES, all_marts
from lodgelens.plans.silver import (SILVER_COLUMNS, listings_enriched, quarantine_bad_coordinates,
                                    valid_listing_rows)
from lodgelens.plans.silver_source import (LISTING_FACT_SCHEMA, NEIGHBORHOOD_FACT_SCHEMA, SILVER_SCHEMA,
                                           gold_of)
from lodgelens.session import checkpoint_root, run_folder, table_folder
from lodgelens.sinks.writers import (materialize_table, publish_table, read_layer, run_concurrently,
                                     sink_dynamic_overwrite, sink_full_overwrite)
from lodgelens.sources.csv_files import current_files, snapshots_from_files
from lodgelens.sources.tables import Inputs, current_rows

logger = logging.getLogger(__name__)

SILVER_PARTITIONS = ("city", "snapshot_date")
FACT_PARTITIONS = ("city", "year")
# Tags of the per-city tables combined by the tagged unions.
CITY_TAGS = {"northport": "NP", "cedar_valley": "CV", "east_harbor": "EH", "west_bay": "WB"}

# Published names of the gold tables.
PUBLISHED_NAMES = {
    "fact_neighborhood_month": "FACT_NEIGHBORHOOD_MONTH",
    "fact_host_summary": "FACT_HOST_SUMMARY",
    "fact_listing_summary": "FACT_LISTING_SUMMARY",
}


# ----------------------------------------------------------------------------
# Bronze to silver
# ----------------------------------------------------------------------------

def bronze_to_silver(spark: SparkSession, inputs: Inputs, silver_path: str,
                     quarantine_path: str | None = None, cell_size: float = DEFAULT_CELL_SIZE,
                     snapshots: DataFrame | None = None, extra_columns: tuple[str, ...] = ()) -> DataFrame:
    """Write silver by (city, snapshot_date), replacing only the partitions produced.

    Rows failing coordinate validation are written beside it when
    ``quarantine_path`` is given.  ``snapshots`` are the raw rows, by default
    the ``listing_snapshots`` table; their text columns ``extra_columns``
    follow the silver columns.  Returns the rows this run wrote, read back: a partition that an earlier run left and this one did not produce
    stays in the table but is not returned.  Re-running, or running again
    after a stop, leaves the same table: each partition is swapped in at commit.
    """
    if snapshots is None:
        snapshots = inputs.snapshots
    silver = listings_enriched(snapshots, inputs.manifest, inputs.shapes, inputs.income, cell_size,
                               extra_columns)
    # Every valid row reaches silver, so the partitions follow from a narrow scan.
    narrow = current_rows(snapshots, inputs.manifest).select(*SILVER_PARTITIONS, "id", "latitude", "longitude")
    produced = broadcast_if_small(valid_listing_rows(narrow).select(*SILVER_PARTITIONS).distinct())
    writes = [lambda: sink_dynamic_overwrite(silver, silver_path, SILVER_PARTITIONS)]
    if quarantine_path:
        bad = quarantine_bad_coordinates(current_rows(snapshots, inputs.manifest))
        writes.append(lambda: sink_dynamic_overwrite(bad, quarantine_path, SILVER_PARTITIONS))
    run_concurrently(writes)
    columns = (*SILVER_COLUMNS, *extra_columns)
    schema = T.StructType([*SILVER_SCHEMA, *[T.StructField(c, T.StringType()) for c in extra_columns]])
    written = read_layer(spark, silver_path, schema, columns)
    return written.join(produced, list(SILVER_PARTITIONS), "left_semi").select(*columns)


def read_silver(spark: SparkSession, silver_path: str) -> DataFrame:
    return read_layer(spark, silver_path, SILVER_SCHEMA, SILVER_COLUMNS)


# ----------------------------------------------------------------------------
# Silver to gold
# ----------------------------------------------------------------------------

@dataclass(frozen=True)
class GoldTables:
    """The three written fact tables, read back."""

    neighborhood_month: DataFrame
    host_summary: DataFrame
    listing_summary: DataFrame

    def by_name(self) -> dict[str, DataFrame]:
        return {"fact_neighborhood_month": self.neighborhood_month,
                "fact_host_summary": self.host_summary,
                "fact_listing_summary": self.listing_summary}


def gold_paths(gold_root: str) -> dict[str, str]:
    root = gold_root.rstrip("/")
    return {name: f"{root}/{name}" for name in PUBLISHED_NAMES}


def silver_to_gold(spark: SparkSession, silver: DataFrame, gold_root: str) -> GoldTables:
    """Write the three facts from one silver DataFrame, each fully replacing its table.

    Silver is scanned twice, side by side: once for the listing fact, which
    keeps every row, and once, narrower, for sums per listing and month, which
    are stored and give the other two facts.
    """
    paths = gold_paths(gold_root)
    checkpoint_root(spark)

    def summed_facts() -> None:
        months = listing_months(silver).checkpoint()
        run_concurrently([
            lambda: sink_full_overwrite(neighborhood_months(months), paths["fact_neighborhood_month"], FACT_PARTITIONS),
            lambda: sink_full_overwrite(host_summaries(months), paths["fact_host_summary"]),
        ])

    run_concurrently([
        summed_facts,
        lambda: sink_full_overwrite(fact_listing_summary(silver), paths["fact_listing_summary"], FACT_PARTITIONS),
    ])
    return read_gold(spark, gold_root)


def read_gold(spark: SparkSession, gold_root: str) -> GoldTables:
    paths = gold_paths(gold_root)
    return GoldTables(
        read_layer(spark, paths["fact_neighborhood_month"], NEIGHBORHOOD_FACT_SCHEMA,
                   NEIGHBORHOOD_FACT_COLUMNS),
        read_layer(spark, paths["fact_host_summary"], columns=HOST_FACT_COLUMNS),
        read_layer(spark, paths["fact_listing_summary"], LISTING_FACT_SCHEMA, LISTING_FACT_COLUMNS))


def preview_gold(gold: GoldTables, n: int = 5) -> dict[str, list]:
    """First ``n`` rows of each fact in grain order, for a run log."""
    grains = {"fact_neighborhood_month": ["city", NB, "year", "month"],
              "fact_host_summary": ["city", NB],
              "fact_listing_summary": ["city", NB, "year", "month", "listing_id"]}
    return {name: preview(df, grains[name], n).collect() for name, df in gold.by_name().items()}


# ----------------------------------------------------------------------------
# Publishing, marts and unions
# ----------------------------------------------------------------------------

REPORT_SCHEMA = "table_name string, row_count bigint, success boolean"
COUNT_SCHEMA = "name string, row_count bigint"


def publish_gold(spark: SparkSession, gold: GoldTables, target_root: str) -> DataFrame:
    """Create or replace the upper-case published tables; report rows loaded.

    ``success`` is true when the published table reads back with the row
    count of the gold table it came from.
    """
    def publish(name: str, df: DataFrame) -> tuple[str, int, bool]:
        published = PUBLISHED_NAMES[name]
        expected = df.count()
        publish_table(df, published, f"{target_root.rstrip('/')}/{published}")
        loaded = spark.table(published).count()
        return published, loaded, loaded == expected

    report = run_concurrently([lambda n=n, d=d: publish(n, d) for n, d in gold.by_name().items()])
    return spark.createDataFrame(report, REPORT_SCHEMA)


def register_marts(spark: SparkSession, gold: GoldTables) -> DataFrame:
    """Expose the six marts as temporary views named after them; report their rows."""
    marts = all_marts(gold.neighborhood_month, gold.listing_summary, gold.host_summary)
    for name, df in marts.items():
        df.createOrReplaceTempView(name)
    counts = run_concurrently(
        [lambda n=n: (n, spark.sql(f"SELECT count(*) AS n FROM {n}").first().n) for n in MART_NAMES])
    return spark.createDataFrame(counts, COUNT_SCHEMA)


def materialize_marts(spark: SparkSession, gold: GoldTables, location: str,
                      namespace: str = "mart") -> DataFrame:
    """Store the six marts as ``<namespace>.<name>`` tables; report their rows."""
    marts = all_marts(gold.neighborhood_month, gold.listing_summary, gold.host_summary)
    spark.sql(f"CREATE NAMESPACE IF NOT EXISTS `{namespace}` LOCATION '{location}'")

    def store(name: str) -> tuple[str, int]:
        qualified = materialize_table(marts[name], namespace, name, location)
        return name, spark.table(qualified).count()

    counts = run_concurrently([lambda n=n: store(n) for n in MART_NAMES])
    return spark.createDataFrame(counts, COUNT_SCHEMA)


def split_by_city(df: DataFrame, tags: dict[str, str]) -> dict[str, DataFrame]:
    """One table per tagged city, without the city column; a city without a tag is an error."""
    untagged = df.filter(F.col("city").isNull() | ~F.col("city").isin(list(tags))).select("city").distinct().take(10)
    if untagged:
        raise ValueError(f"no tag for cities {[row.city for row in untagged]}")
    return {tag: df.filter(F.col("city") == city).drop("city") for city, tag in tags.items()}


def union_tagged(tables_by_tag: dict[str, DataFrame]) -> DataFrame:
    """Positional UNION ALL of per-city tables with a leading ``CITY`` tag column."""
    tagged = [df.select(F.lit(tag).alias("CITY"), *df.columns) for tag, df in tables_by_tag.items()]
    return reduce(DataFrame.union, tagged)


# ----------------------------------------------------------------------------
# Partition overwrite modes
# ----------------------------------------------------------------------------

def partition_overwrite_modes(spark: SparkSession, silver: DataFrame, work: str,
                              city: str = "northport") -> DataFrame:
    """Rewrite one city's partitions in dynamic and then in static mode and count what is left."""
    path = f"{work}/silver"
    sink_full_overwrite(silver, path, SILVER_PARTITIONS)
    # Stored apart, since both rewrites replace the files it is read from.
    checkpoint_root(spark)
    subset = read_silver(spark, path).filter(F.col("city") == city).checkpoint()
    results = []
    for mode, rewrite in (("dynamic", sink_dynamic_overwrite), ("static", sink_full_overwrite)):
        rewrite(subset, path, SILVER_PARTITIONS)
        left = read_silver(spark, path).agg(
            F.count_distinct(*SILVER_PARTITIONS).alias("partitions"),
            F.count(F.lit(1)).alias("rows")).first()
        results.append((mode, left.partitions, left.rows))
    return spark.createDataFrame(results, "mode string, partitions bigint, rows bigint")


# ----------------------------------------------------------------------------
# Full refresh
# ----------------------------------------------------------------------------

@dataclass(frozen=True)
class RefreshLayout:
    """Where one refresh writes its layers."""

    root: str

    @property
    def silver(self) -> str:
        return f"{self.root}/silver/listings_enriched"

    @property
    def quarantine(self) -> str:
        return f"{self.root}/silver/quarantine_bad_coordinates"

    @property
    def gold(self) -> str:
        return f"{self.root}/gold"

    @property
    def published(self) -> str:
        return f"{self.root}/published"

    @property
    def marts(self) -> str:
        return f"{self.root}/mart.db"


def refresh_pipeline(spark: SparkSession, inputs: Inputs, layout: RefreshLayout) -> DataFrame:
    """Raw inputs to silver, gold and published tables, in that order.

    Every step fully determines its output from its input and replaces what
    it writes, so a second run, or a run restarted after a stop at any
    point, leaves the same tables as one clean run.
    """
    silver = bronze_to_silver(spark, inputs, layout.silver, layout.quarantine)
    gold = silver_to_gold(spark, silver, layout.gold)
    return publish_gold(spark, gold, layout.published)


def build_gold(spark: SparkSession, root: str) -> GoldTables:
    """Silver and gold for an input root, replacing those of the run before."""
    layout = RefreshLayout(table_folder(spark, root, "marts"))
    silver = bronze_to_silver(spark, Inputs(spark, root), layout.silver)
    return silver_to_gold(spark, silver, layout.gold)


# ----------------------------------------------------------------------------
# Jobs over an input root
# ----------------------------------------------------------------------------

def run_bronze_to_silver(spark: SparkSession, root: str) -> DataFrame:
    layout = RefreshLayout(table_folder(spark, root, "bronze_to_silver"))
    return bronze_to_silver(spark, Inputs(spark, root), layout.silver, layout.quarantine)


def run_listings_enriched(spark: SparkSession, root: str) -> DataFrame:
    return bronze_to_silver(spark, Inputs(spark, root), table_folder(spark, root, "listings_enriched"))


def run_raw_files_to_silver(spark: SparkSession, root: str) -> DataFrame:
    """Silver rows straight from the delivered CSV files, whatever their header layouts."""
    inputs = Inputs(spark, root)
    parsed = run_folder(spark, "parsed-files")
    snapshots_from_files(current_files(inputs.files, inputs.manifest)).write.parquet(parsed)
    silver = bronze_to_silver(spark, inputs, table_folder(spark, root, "raw_files_to_silver"),
                              snapshots=spark.read.parquet(parsed), extra_columns=("calendar_updated",))
    after = SILVER_COLUMNS.index("license") + 1  # the columns of the files stay together
    return silver.select(*SILVER_COLUMNS[:after], "calendar_updated", *SILVER_COLUMNS[after:])


def run_quarantine_bad_coordinates(spark: SparkSession, root: str) -> DataFrame:
    """Write the rows with unusable coordinates by city and snapshot, replacing those of the run before."""
    i = Inputs(spark, root)
    bad = quarantine_bad_coordinates(current_rows(i.snapshots, i.manifest))
    path = table_folder(spark, root, "quarantine_bad_coordinates")
    sink_full_overwrite(bad, path, SILVER_PARTITIONS)
    return read_layer(spark, path, bad.schema, bad.columns)


def run_silver_to_gold(spark: SparkSession, root: str) -> DataFrame:
    layout = RefreshLayout(table_folder(spark, root, "silver_to_gold"))
    silver = bronze_to_silver(spark, Inputs(spark, root), layout.silver)
    gold = silver_to_gold(spark, silver, layout.gold)
    for name, rows in preview_gold(gold).items():
        logger.info("first rows of %s: %s", name, rows)
    return gold.neighborhood_month


def run_publish_gold(spark: SparkSession, root: str) -> DataFrame:
    layout = RefreshLayout(table_folder(spark, root, "publish_gold"))
    silver = bronze_to_silver(spark, Inputs(spark, root), layout.silver)
    return publish_gold(spark, silver_to_gold(spark, silver, layout.gold), layout.published)


def run_end_to_end_refresh(spark: SparkSession, root: str) -> DataFrame:
    return refresh_pipeline(spark, Inputs(spark, root), RefreshLayout(table_folder(spark, root, "refresh")))


def run_register_marts(spark: SparkSession, root: str) -> DataFrame:
    return register_marts(spark, build_gold(spark, root))


def run_materialize_marts(spark: SparkSession, root: str) -> DataFrame:
    return materialize_marts(spark, build_gold(spark, root), run_folder(spark, "mart.db"))


def run_partition_overwrite_modes(spark: SparkSession, root: str) -> DataFrame:
    i = Inputs(spark, root)
    silver = listings_enriched(i.snapshots, i.manifest, i.shapes, i.income)
    return partition_overwrite_modes(spark, silver, run_folder(spark, "overwrite-modes"))


def run_union_neighborhood_all(spark: SparkSession, root: str) -> DataFrame:
    return union_tagged(split_by_city(gold_of(spark, root)["fact_neighborhood_month"], CITY_TAGS))


def run_union_listing_all(spark: SparkSession, root: str) -> DataFrame:
    return union_tagged(split_by_city(gold_of(spark, root)["fact_listing_summary"], CITY_TAGS))


# ----------------------------------------------------------------------------
# Reference SQL (DuckDB)
# ----------------------------------------------------------------------------

_TAG_CASE = ("CASE city " + " ".join(f"WHEN '{c}' THEN '{t}'" for c, t in CITY_TAGS.items())
             + " END AS CITY")
_TAGGED = "city IN (" + ", ".join(f"'{c}'" for c in CITY_TAGS) + ")"

UNION_NEIGHBORHOOD_ALL_SQL = with_facts(NEIGHBORHOOD_FACT_DEF) + (
    f"SELECT {_TAG_CASE}, * EXCLUDE (city) FROM fnm WHERE {_TAGGED}")
UNION_LISTING_ALL_SQL = with_facts(LISTING_FACT_DEF) + (
    f"SELECT {_TAG_CASE}, * EXCLUDE (city) FROM fls WHERE {_TAGGED}")

PARTITION_OVERWRITE_MODES_SQL = with_facts() + """
SELECT 'dynamic' AS mode, count(DISTINCT (city, snapshot_date)) AS partitions, count(*) AS rows FROM silver
UNION ALL
SELECT 'static', count(DISTINCT (city, snapshot_date)), count(*) FROM silver WHERE city = 'northport'"""


def _count_of(name: str, sql: str, label: str = "table_name") -> str:
    return f"SELECT '{name}' AS {label}, count(*) AS row_count FROM ({sql})"


def _publish_report_sql() -> str:
    from lodgelens.plans.gold import (FACT_HOST_SUMMARY_SQL, FACT_LISTING_SUMMARY_SQL,
                                      FACT_NEIGHBORHOOD_MONTH_SQL)
    parts = [_count_of("FACT_NEIGHBORHOOD_MONTH", FACT_NEIGHBORHOOD_MONTH_SQL),
             _count_of("FACT_HOST_SUMMARY", FACT_HOST_SUMMARY_SQL),
             _count_of("FACT_LISTING_SUMMARY", FACT_LISTING_SUMMARY_SQL)]
    return "SELECT table_name, row_count, true AS success FROM (" + " UNION ALL ".join(parts) + ")"


def _mart_counts_sql() -> str:
    from lodgelens.plans import marts
    sqls = {"market_health": marts.MARKET_HEALTH_SQL, "price_supply_trends": marts.PRICE_SUPPLY_TRENDS_SQL,
            "roomtype_by_income": marts.ROOMTYPE_BY_INCOME_SQL,
            "income_tier_comparison": marts.INCOME_TIER_COMPARISON_SQL,
            "host_concentration": marts.HOST_CONCENTRATION_SQL, "saturation_risk": marts.SATURATION_RISK_SQL}
    return " UNION ALL ".join(_count_of(n, sqls[n], "name") for n in MART_NAMES)


PUBLISH_GOLD_SQL = _publish_report_sql()
END_TO_END_REFRESH_SQL = PUBLISH_GOLD_SQL
REGISTER_MARTS_SQL = _mart_counts_sql()
MATERIALIZE_MARTS_SQL = REGISTER_MARTS_SQL
