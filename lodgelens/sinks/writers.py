"""Table writers: partitioned Parquet layers and catalog tables.

Writes go through Spark's commit protocol: files land in a staging area and
partitions are swapped in at job commit, so a run stopped midway leaves the
previous table in place and a re-run on the same input writes the same rows.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def well_sized(df: DataFrame, by: Sequence[str]) -> DataFrame:
    """``df`` dealt out so that a small partition becomes one file and a large one several.

    Adaptive execution splits and joins tasks to
    ``spark.sql.adaptive.advisoryPartitionSizeInBytes``.
    """
    return df.hint("rebalance", *map(F.col, by))


def sink_dynamic_overwrite(df: DataFrame, path: str, by: Sequence[str]) -> None:
    """Replace only the partitions present in ``df``; others stay as they were."""
    (well_sized(df, by).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*by).parquet(path))


def sink_full_overwrite(df: DataFrame, path: str, by: Sequence[str] = ()) -> None:
    """Replace the whole table, partitioned by ``by`` if given."""
    writer = (well_sized(df, by) if by else df).write.mode("overwrite").option("partitionOverwriteMode", "static")
    if by:
        writer = writer.partitionBy(*by)
    writer.parquet(path)


def replace_partitions(df: DataFrame, path: str, by: Sequence[str], changed: DataFrame, produced: DataFrame) -> None:
    """Make the partitions that ``changed`` lists hold exactly the rows of ``df``; others keep their files.

    ``df`` holds rows of changed partitions only, and ``produced`` lists those
    of which it has any.  The others are emptied where the table has them.
    """
    spark = df.sparkSession
    sink_dynamic_overwrite(df, path, by)
    stored = spark.read.schema(df.schema).parquet(path).select(*by).distinct()
    emptied = stored.join(changed, list(by), "left_semi").join(produced, list(by), "left_anti")
    escape = spark.sparkContext._jvm.org.apache.spark.sql.catalyst.catalog.ExternalCatalogUtils.escapePathName
    nothing = spark.createDataFrame([], df.drop(*by).schema)
    for row in emptied.select(*[F.col(c).cast("string") for c in by]).toLocalIterator():
        folder = "/".join(f"{c}={escape(row[c])}" for c in by)
        nothing.write.mode("overwrite").parquet(f"{path}/{folder}")


def read_layer(spark: SparkSession, path: str, schema: T.StructType | None = None,
               columns: Sequence[str] | None = None) -> DataFrame:
    """Read a written layer, recovering partition columns from folder names.

    With ``schema`` the partition columns get their declared types instead of
    inferred ones; ``columns`` restores the table's column order (partition
    columns otherwise come last).
    """
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    df = reader.parquet(path)
    return df.select(*columns) if columns else df


def publish_table(df: DataFrame, name: str, path: str) -> None:
    """Create or fully replace catalog table ``name`` stored at ``path``,
    with upper-cased column names."""
    upper = df.toDF(*[c.upper() for c in df.columns])
    upper.write.mode("overwrite").option("path", path).saveAsTable(name)


def materialize_table(df: DataFrame, namespace: str, name: str, location: str) -> str:
    """Store ``df`` as ``namespace.name``, creating the namespace if absent and
    fully replacing an existing table.  Returns the qualified name."""
    spark = df.sparkSession
    spark.sql(f"CREATE NAMESPACE IF NOT EXISTS `{namespace}` LOCATION '{location}'")
    qualified = f"`{namespace}`.`{name}`"
    df.write.mode("overwrite").saveAsTable(qualified)
    return qualified


def run_concurrently(actions: Sequence[Callable[[], object]], max_workers: int = 4) -> list:
    """Run independent Spark actions (such as table writes) as concurrent jobs.

    Spark schedules jobs submitted from several driver threads side by side,
    so small writes share the cluster instead of queueing; results come back
    in order and the first failure is raised.
    """
    if len(actions) <= 1:
        return [a() for a in actions]
    with ThreadPoolExecutor(max_workers=min(max_workers, len(actions))) as pool:
        futures = [pool.submit(a) for a in actions]
        return [f.result() for f in futures]
