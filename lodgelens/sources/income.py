"""Household-income export (census table B19013) to tract income."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodgelens.functions.parsing import TRACT_GEO_PREFIX, scrub_number
from lodgelens.sources.tables import Inputs

# Column of the export holding the median household income estimate.
INCOME_ESTIMATE_COLUMN = "B19013_001E"


def scan_income_csv(spark: SparkSession, path: str, city: str) -> DataFrame:
    """Read one city's income export CSV (header row, default quoting), all text."""
    return spark.read.option("header", True).csv(path).withColumn("city", F.lit(city))


def parse_tract_income(income: DataFrame) -> DataFrame:
    """Tract rows of the export as ``city, tract_geoid, median_income``.

    Keeps rows whose GEO_ID is a tract id: the prefix of summary level 140
    and 11 digits, nothing else.  Header repeats, county rows
    and malformed ids drop out; repeated rows stay.
    """
    geoid = F.regexp_extract("GEO_ID", rf"^{TRACT_GEO_PREFIX}([0-9]{{11}})\z", 1)
    parsed = income.select("city", geoid.alias("tract_geoid"), scrub_number(INCOME_ESTIMATE_COLUMN).alias("median_income"))
    return parsed.filter("tract_geoid <> ''")


PARSE_TRACT_INCOME_SQL = """
SELECT city,
       regexp_extract(GEO_ID, 'US([0-9]{11})$', 1) AS tract_geoid,
       CAST(NULLIF(regexp_replace(B19013_001E, '[^0-9]', '', 'g'), '') AS DOUBLE) AS median_income
FROM tract_income
WHERE starts_with(GEO_ID, '1400000US')
  AND length(regexp_extract(GEO_ID, 'US([0-9]{11})$', 1)) = 11
"""


def run_parse_tract_income(spark: SparkSession, root: str) -> DataFrame:
    """Parsed tract income of the export under ``root``."""
    return parse_tract_income(Inputs(spark, root).income)
