"""Tract boundary records: decoding, validation and selection per city."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodgelens.operators.spatial import envelope_columns
from lodgelens.sources.tables import Inputs


def decode_tract_shapes(shapes: DataFrame) -> DataFrame:
    """Records with a shape as tract id, rings and bounding envelope."""
    return unique_records(shapes).filter(F.col("rings").isNotNull()).select(
        "layer", "record_no", F.col("GEOID").alias("tract_geoid"), "rings", *envelope_columns("rings"))


def unique_records(shapes: DataFrame) -> DataFrame:
    """One row per (layer, record_no); repeated deliveries of a record are copies."""
    return shapes.dropDuplicates(["layer", "record_no"])


def layer_polygons(shapes: DataFrame, layers: DataFrame) -> DataFrame:
    """Records with a shape of the given ``(tract_layer, tract_vintage)`` pairs."""
    wanted = layers.select(F.col("tract_layer").alias("layer"),
                           F.col("tract_vintage").alias("vintage")).distinct()
    return (unique_records(shapes.filter(F.col("rings").isNotNull())
                           .join(wanted, ["layer", "vintage"], "left_semi"))
            .select("layer", "record_no", F.col("GEOID").alias("tract_geoid"), "rings"))


def tract_shape_validation(shapes: DataFrame) -> DataFrame:
    """One row per (record, problem) that makes a record unsafe for a spatial join.

    Problems: ``null_shape`` (no rings), ``ring_too_short`` (a ring with fewer
    than four points), ``ring_not_closed`` (first and last point differ),
    ``bad_geoid`` (not 11 digits, or not state + county + tract) and
    ``duplicate_geoid`` (the id occurs in more than one record of its layer).
    """
    checks = shapes.select(
        "layer", "record_no", "GEOID",
        F.when(F.col("rings").isNull() | (F.size("rings") == 0), "null_shape").alias("p1"),
        F.when(F.expr("exists(rings, r -> r IS NULL OR size(r) < 4)"), "ring_too_short").alias("p2"),
        F.when(F.expr("exists(rings, r -> size(r) > 0 AND (r[0].x <> r[size(r) - 1].x "
                      "OR r[0].y <> r[size(r) - 1].y))"), "ring_not_closed").alias("p3"),
        F.when(~F.coalesce(F.col("GEOID").rlike(r"^[0-9]{11}$"), F.lit(False))
               | ~F.coalesce(F.col("GEOID") == F.concat("STATEFP", "COUNTYFP", "TRACTCE"), F.lit(False)),
               "bad_geoid").alias("p4"),
    )
    # Records per (layer, GEOID): a small aggregate over boundary records.
    per_id = shapes.groupBy("layer", "GEOID").agg(F.countDistinct("record_no").alias("n"))
    dup = (shapes.select("layer", "record_no", "GEOID").distinct()
           .join(per_id.filter(F.col("n") > 1), ["layer", "GEOID"], "left_semi")
           .select("layer", "record_no", "GEOID", F.lit("duplicate_geoid").alias("problem")))
    singles = checks.select(
        "layer", "record_no", "GEOID",
        F.explode(F.array_compact(F.array("p1", "p2", "p3", "p4"))).alias("problem"))
    return singles.unionByName(dup).distinct()


TRACT_SHAPE_VALIDATION_SQL = """
WITH s AS (SELECT DISTINCT layer, record_no, GEOID, STATEFP, COUNTYFP, TRACTCE, rings FROM tract_shapes),
single AS (
  SELECT layer, record_no, GEOID, 'null_shape' AS problem FROM s WHERE rings IS NULL OR len(rings) = 0
  UNION ALL
  SELECT layer, record_no, GEOID, 'ring_too_short' FROM s
   WHERE len(list_filter(rings, lambda r: r IS NULL OR len(r) < 4)) > 0
  UNION ALL
  SELECT layer, record_no, GEOID, 'ring_not_closed' FROM s
   WHERE len(list_filter(rings, lambda r: len(r) > 0 AND (r[1].x <> r[len(r)].x OR r[1].y <> r[len(r)].y))) > 0
  UNION ALL
  SELECT layer, record_no, GEOID, 'bad_geoid' FROM s
   WHERE NOT coalesce(regexp_full_match(GEOID, '[0-9]{11}'), false)
      OR NOT coalesce(GEOID = STATEFP || COUNTYFP || TRACTCE, false)
  UNION ALL
  SELECT layer, record_no, GEOID, 'duplicate_geoid' FROM s
   WHERE (layer, GEOID) IN (SELECT layer, GEOID FROM s GROUP BY 1, 2 HAVING count(DISTINCT record_no) > 1)
)
SELECT DISTINCT * FROM single
"""

DECODE_TRACT_SHAPES_SQL = """
SELECT layer, record_no, GEOID AS tract_geoid, rings,
       list_min(list_transform(flatten(rings), lambda p: p.x)) AS xmin,
       list_min(list_transform(flatten(rings), lambda p: p.y)) AS ymin,
       list_max(list_transform(flatten(rings), lambda p: p.x)) AS xmax,
       list_max(list_transform(flatten(rings), lambda p: p.y)) AS ymax
FROM tract_shapes WHERE rings IS NOT NULL
"""


def run_decode_tract_shapes(spark: SparkSession, root: str) -> DataFrame:
    return decode_tract_shapes(Inputs(spark, root).shapes)


def run_tract_shape_validation(spark: SparkSession, root: str) -> DataFrame:
    return tract_shape_validation(Inputs(spark, root).shapes)
