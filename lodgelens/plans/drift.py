"""Compare raw columns between snapshots, so that a half-empty or garbled delivery shows before it is published."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lodgelens.operators.joins import broadcast_if_small
from lodgelens.sources.tables import FILE_KEY, SNAPSHOT_KEY, Inputs, current_rows


def text_format(text: Column) -> Column:
    """The text with each run of digits as ``0`` and each run of ASCII letters as ``a``."""
    return F.regexp_replace(F.regexp_replace(text, "[0-9]+", "0"), "[A-Za-z]+", "a")


def snapshot_drift(rows: DataFrame) -> DataFrame:
    """How every column of each snapshot differs from the city's snapshot before.

    ``format_drift`` is the share of rows whose text format would have to
    change to get from one snapshot's mix of formats to the other's: 0 for
    equal mixes, 1 if no format is common.  NULL is a format of its own.

    Texts are told apart by their digests, so long ones aren't shuffled.
    """
    columns = [c for c in rows.columns if c not in (*FILE_KEY, "delivered_at")]
    cells = rows.select(*SNAPSHOT_KEY, F.explode(F.array(*[F.struct(
        F.lit(c).alias("column_name"), F.unhex(F.md5(c)).alias("value"),
        F.unhex(F.md5(text_format(F.col(c)))).alias("format")) for c in columns])).alias("cell")).select(*SNAPSHOT_KEY, "cell.*")
    key = [*SNAPSHOT_KEY, "column_name"]
    values = cells.groupBy(*key, "format", "value").agg(F.count(F.lit(1)).alias("n"))
    formats = values.groupBy(*key, "format").agg(F.sum("n").alias("n"), F.count("value").alias("distinct_values"))
    # Formats of free text grow with the rows, so they are stored rather than counted twice.
    formats = broadcast_if_small(formats, max_rows=0)
    totals = formats.groupBy(*key).agg(
        F.sum("n").alias("rows"), F.sum("distinct_values").alias("distinct_values"),
        F.coalesce(F.sum(F.when(F.col("format").isNull(), F.col("n"))), F.lit(0)).alias("nulls"))
    own = Window.partitionBy("city", "column_name").orderBy("snapshot_date")
    totals = broadcast_if_small(
        totals.withColumn("previous_date", F.lag("snapshot_date").over(own))
        .withColumn("previous_rows", F.lag("rows").over(own)).withColumn("next_date", F.lead("snapshot_date").over(own)))

    def exact(count: str) -> Column:
        return F.col(count).cast("decimal(18,0)")

    # Each count is set against the other snapshot's rows: whole numbers, without rounding.
    now = formats.join(totals.select(*key, "previous_rows"), key).select(
        *key, "format", (exact("n") * exact("previous_rows")).alias("weight"))
    before = (formats.join(totals.select(*key, "next_date"), key).filter(F.col("next_date").isNotNull())
              .select("city", F.col("next_date").alias("snapshot_date"), "column_name", "format", "n")
              .join(totals.select(*key, "rows"), key)
              .select(*key, "format", (-exact("n") * exact("rows")).alias("weight")))
    moved = (now.unionByName(before).groupBy(*key, "format").agg(F.sum("weight").alias("weight"))
             .groupBy(*key).agg(F.sum(F.abs("weight")).cast("double").alias("moved")))
    both = (exact("rows") * exact("previous_rows")).cast("double")
    return totals.join(moved, key, "left").select(
        *key, "rows", (F.col("nulls") / F.col("rows")).alias("null_share"), "distinct_values", "previous_date",
        F.round(F.col("moved") / (2 * both), 6).alias("format_drift"))


def run_snapshot_drift(spark: SparkSession, root: str) -> DataFrame:
    i = Inputs(spark, root)
    return snapshot_drift(current_rows(i.snapshots, i.manifest))
