"""Bronze to silver: clean current listing rows, place them in tracts, add income.

The silver table ``listings_enriched`` holds one row per current listing
record with valid coordinates (repeats kept) and per containing tract, with
the tract's median household income.  It is the base of every gold fact,
mart and report.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodgelens.functions.parsing import (METRIC_COLUMNS, neighbourhood_key, parse_decimal,
                                         valid_latitude, valid_longitude)
from lodgelens.operators.joins import DEFAULT_BROADCAST_ROWS, broadcast_if_small
from lodgelens.operators.spatial import (DEFAULT_CELL_SIZE, bounding_boxes, envelope_columns,
                                         point_in_polygon_join, polygon_meets_box_expr,
                                         prepare_cells_checked, ring_edges_expr, tract_cells)
from lodgelens.sources.income import parse_tract_income
from lodgelens.sources.shapes import layer_polygons
from lodgelens.sinks.writers import run_concurrently
from lodgelens.sources.tables import Inputs, current_deliveries, current_rows, listed_snapshots

# Columns of the silver table, in order.
SILVER_COLUMNS = (
    "listing_id", "listing_url", "name", "description", "host_id", "host_name",
    "host_listings_count", "neighbourhood", "neighbourhood_cleansed", "latitude", "longitude",
    "property_type", "room_type", "accommodates", "bedrooms", "amenities", "price",
    "minimum_nights", "availability_365", "number_of_reviews", "last_review",
    "reviews_per_month", "estimated_occupancy_l365d", "estimated_revenue_l365d", "license",
    "city", "snapshot_date", "neighbourhood_key", "tract_geoid", "median_income",
)

CONFORMED_COLUMNS = (
    "listing_id", "city", "snapshot_date", "shard", "host_id", "neighbourhood_cleansed",
    "room_type", "latitude", "longitude", "accommodates", "number_of_reviews",
    "reviews_per_month", "availability_365", "estimated_occupancy_l365d", "estimated_revenue_l365d",
)


def conform_listings(rows: DataFrame) -> DataFrame:
    """Type raw rows: ``id`` becomes ``listing_id``; coordinates and metrics become doubles.

    Anything that is not plain decimal text becomes NULL rather than an
    error.  No row is removed; all other columns keep their text.
    """
    typed = rows.withColumnRenamed("id", "listing_id")
    numeric = [c for c in ("latitude", "longitude", *METRIC_COLUMNS) if c in typed.columns]
    return typed.withColumns({c: parse_decimal(c) for c in numeric})


def coordinate_failure(lat_text: str = "latitude", lon_text: str = "longitude") -> F.Column:
    """First failing reason of a row's coordinates, NULL when they are valid."""
    lat, lon = parse_decimal(lat_text), parse_decimal(lon_text)
    return (F.when(lat.isNull(), "latitude_unparsed")
            .when(lon.isNull(), "longitude_unparsed")
            .when(~valid_latitude(lat), "latitude_out_of_range")
            .when(~valid_longitude(lon), "longitude_out_of_range"))


def quarantine_bad_coordinates(rows: DataFrame) -> DataFrame:
    """Current rows whose coordinates fail validation, with the first reason."""
    return (rows.withColumn("reason", coordinate_failure())
            .filter(F.col("reason").isNotNull())
            .select("city", "snapshot_date", "shard", "id",
                    F.col("latitude").alias("latitude_text"),
                    F.col("longitude").alias("longitude_text"), "reason"))


def valid_listing_rows(rows: DataFrame) -> DataFrame:
    """Conformed rows whose coordinates are valid (the complement of the quarantine)."""
    typed = conform_listings(rows)
    return typed.filter(valid_latitude("latitude") & valid_longitude("longitude"))


def with_layers(points: DataFrame, manifest: DataFrame) -> DataFrame:
    """Attach the boundary layer and vintage the manifest names for each snapshot."""
    layers = broadcast_if_small(listed_snapshots(manifest))
    return points.join(layers, ["city", "snapshot_date"], "inner")


def manifest_tract_cells(shapes: DataFrame, manifest: DataFrame,
                         cell_size: float = DEFAULT_CELL_SIZE) -> DataFrame:
    """Grid cells of every boundary layer the manifest names (see ``tract_cells``)."""
    return tract_cells(layer_polygons(shapes, listed_snapshots(manifest)), cell_size)


def assign_tracts(points: DataFrame, shapes: DataFrame, manifest: DataFrame,
                  cell_size: float = DEFAULT_CELL_SIZE, cells: DataFrame | None = None) -> DataFrame:
    """Left point-in-polygon join of valid rows against their city's layer.

    ``points`` must carry ``city``, ``snapshot_date``, ``longitude`` and
    ``latitude`` (and may already carry ``tract_layer``/``tract_vintage``).
    Adds ``tract_geoid``; keeps every input row.  ``cells`` may be given when
    the caller reuses one cell table for many joins (built with the same
    ``cell_size``).
    """
    located = points if "tract_layer" in points.columns else with_layers(points, manifest)
    if cells is None:
        cells = manifest_tract_cells(shapes, manifest, cell_size)
    joined = point_in_polygon_join(located, cells, cell_size=cell_size)
    return joined.drop("tract_layer", "tract_vintage")


def pruned_tract_cells(points: DataFrame, shapes: DataFrame, manifest: DataFrame,
                       cell_size: float = DEFAULT_CELL_SIZE) -> DataFrame:
    """Cells of only the boundary records whose envelope meets a city's point box.

    A polygon holding a point meets the box of its city's points, so the
    join result is unchanged; a semi-join keeps each record once even when
    cities share a layer.
    """
    boxes = bounding_boxes(points.select("city", "longitude", "latitude"))
    city_layers = manifest.select("city", "tract_layer", "tract_vintage").distinct()
    candidates = broadcast_if_small(boxes.join(city_layers, "city"))
    polygons = layer_polygons(shapes, listed_snapshots(manifest)).join(
        shapes.select("layer", "record_no", "vintage").dropDuplicates(["layer", "record_no"]),
        ["layer", "record_no"])
    envelope = polygons.select("*", *envelope_columns("rings"))
    near = envelope.join(
        candidates,
        (envelope.layer == candidates.tract_layer) & (envelope.vintage == candidates.tract_vintage)
        & (envelope.xmin <= candidates.maxx) & (envelope.xmax >= candidates.minx)
        & (envelope.ymin <= candidates.maxy) & (envelope.ymax >= candidates.miny),
        "left_semi")
    return tract_cells(near.select("layer", "record_no", "tract_geoid", "rings"), cell_size)


def listings_enriched(snapshots: DataFrame, manifest: DataFrame, shapes: DataFrame,
                      income: DataFrame, cell_size: float = DEFAULT_CELL_SIZE,
                      extra_columns: tuple[str, ...] = (), cells: DataFrame | None = None,
                      cell_broadcast_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """The silver table: current, valid, tract-placed listing rows with income.

    ``extra_columns`` (such as ``shard``) are carried through after the
    silver columns; ``cells`` is an optional prebuilt cell table (as built by
    ``tract_cells``, or already passed through ``prepare_cells``).  When the
    cells of the whole layers are too large to broadcast, they are rebuilt
    from the records near the cities' points and checked again; beyond that
    the spatial join shuffles on the cell key.
    """
    whole = cells if cells is not None else manifest_tract_cells(shapes, manifest, cell_size)

    def cells_side():
        if "_pip_edges" in whole.columns:  # already prepared (and size-checked) by the caller
            return whole, True
        return prepare_cells_checked(whole, max_rows=cell_broadcast_rows)

    # The three small sides are independent: size-check them as concurrent jobs.
    current, (prepared, small), tract_income = run_concurrently([
        lambda: broadcast_if_small(current_deliveries(snapshots, manifest)),
        cells_side,
        lambda: broadcast_if_small(parse_tract_income(income)),
    ])
    rows = current_rows(snapshots, manifest, with_layer=True, current=current)
    valid = valid_listing_rows(rows).withColumn(
        "neighbourhood_key", neighbourhood_key("neighbourhood_cleansed", "neighbourhood"))
    if not small and cells is None:
        pruned = pruned_tract_cells(valid, shapes, manifest, cell_size)
        prepared, small = prepare_cells_checked(pruned, max_rows=cell_broadcast_rows)
    placed = assign_tracts(valid, shapes, manifest, cell_size, prepared)
    enriched = placed.join(tract_income, ["city", "tract_geoid"], "left")
    return enriched.select(*SILVER_COLUMNS, *extra_columns)


def tract_assignment(snapshots: DataFrame, manifest: DataFrame, shapes: DataFrame,
                     cell_size: float = DEFAULT_CELL_SIZE,
                     cell_broadcast_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Every valid current row with the tract that strictly contains it.

    Like the silver table, cells too large to broadcast are rebuilt from the
    records near the cities' points before falling back to a shuffled join.
    """
    current, (prepared, small) = run_concurrently([
        lambda: broadcast_if_small(current_deliveries(snapshots, manifest)),
        lambda: prepare_cells_checked(manifest_tract_cells(shapes, manifest, cell_size),
                                      max_rows=cell_broadcast_rows),
    ])
    rows = current_rows(snapshots, manifest, with_layer=True, current=current).select(
        "city", "snapshot_date", "id", "latitude", "longitude", "tract_layer", "tract_vintage")
    valid = valid_listing_rows(rows)
    if not small:
        prepared, _ = prepare_cells_checked(pruned_tract_cells(valid, shapes, manifest, cell_size),
                                            max_rows=cell_broadcast_rows)
    placed = assign_tracts(valid, shapes, manifest, cell_size, prepared)
    return placed.select("city", "snapshot_date", "listing_id", "longitude", "latitude", "tract_geoid")


def city_bounding_boxes(snapshots: DataFrame, manifest: DataFrame) -> DataFrame:
    """Extent of each city's valid listing points over all snapshots."""
    rows = current_rows(snapshots, manifest).select("city", "snapshot_date", "id", "latitude", "longitude")
    return bounding_boxes(valid_listing_rows(rows)).select("city", "minx", "miny", "maxx", "maxy")


def prune_tracts_to_city(snapshots: DataFrame, manifest: DataFrame, shapes: DataFrame) -> DataFrame:
    """Boundary records of a city's layer that share a point with the city's box."""
    boxes = city_bounding_boxes(snapshots, manifest)
    city_layers = manifest.select("city", "tract_layer", "tract_vintage").distinct()
    candidates = broadcast_if_small(boxes.join(city_layers, "city"))
    polygons = (shapes.filter(F.col("rings").isNotNull())
                .dropDuplicates(["layer", "record_no"])
                .select("layer", "vintage", "record_no", F.col("GEOID").alias("tract_geoid"),
                        F.expr(ring_edges_expr("rings")).alias("edges")))
    pairs = polygons.join(
        candidates,
        (polygons.layer == candidates.tract_layer) & (polygons.vintage == candidates.tract_vintage))
    meets = F.expr(polygon_meets_box_expr("edges", "minx", "miny", "maxx", "maxy"))
    return pairs.filter(meets).select("city", "layer", "record_no", "tract_geoid")


# ----------------------------------------------------------------------------
# Jobs over an input root
# ----------------------------------------------------------------------------

def run_conform_listings(spark: SparkSession, root: str) -> DataFrame:
    i = Inputs(spark, root)
    return conform_listings(current_rows(i.snapshots, i.manifest)).select(*CONFORMED_COLUMNS)


def run_tract_assignment(spark: SparkSession, root: str) -> DataFrame:
    i = Inputs(spark, root)
    return tract_assignment(i.snapshots, i.manifest, i.shapes)


def run_city_bounding_boxes(spark: SparkSession, root: str) -> DataFrame:
    i = Inputs(spark, root)
    return city_bounding_boxes(i.snapshots, i.manifest)


def run_prune_tracts_to_city(spark: SparkSession, root: str) -> DataFrame:
    i = Inputs(spark, root)
    return prune_tracts_to_city(i.snapshots, i.manifest, i.shapes)


# ----------------------------------------------------------------------------
# Reference SQL (DuckDB) stating what the silver queries return.  Containment
# is brute force over every edge of every candidate tract, independent of the
# grid join above.
# ----------------------------------------------------------------------------

def _decimal_sql(c: str) -> str:
    return (f"CASE WHEN regexp_full_match({c}, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')"
            f" OR {c} IN ('NaN', 'Infinity', '+Infinity', '-Infinity') THEN TRY_CAST({c} AS DOUBLE) END")


CURRENT_ROWS_CTE = """
manifest AS (SELECT DISTINCT city, snapshot_date, tract_layer, tract_vintage FROM snapshot_manifest),
listed AS (SELECT DISTINCT city, snapshot_date FROM manifest),
file_latest AS (
  SELECT s.city, s.snapshot_date, s.shard, max(s.delivered_at) AS delivered_at
  FROM listing_snapshots s JOIN listed l ON s.city = l.city AND s.snapshot_date = l.snapshot_date
  GROUP BY ALL),
cur AS (
  SELECT s.* FROM listing_snapshots s JOIN file_latest f
    ON s.city = f.city AND s.snapshot_date = f.snapshot_date AND s.shard = f.shard
   AND s.delivered_at = f.delivered_at)
"""

CONFORMED_CTE = CURRENT_ROWS_CTE + f""",
conf AS (
  SELECT * EXCLUDE (id, latitude, longitude, accommodates, availability_365, number_of_reviews,
                    reviews_per_month, estimated_occupancy_l365d, estimated_revenue_l365d),
         id AS listing_id,
         {_decimal_sql('latitude')} AS latitude,
         {_decimal_sql('longitude')} AS longitude,
         {_decimal_sql('accommodates')} AS accommodates,
         {_decimal_sql('availability_365')} AS availability_365,
         {_decimal_sql('number_of_reviews')} AS number_of_reviews,
         {_decimal_sql('reviews_per_month')} AS reviews_per_month,
         {_decimal_sql('estimated_occupancy_l365d')} AS estimated_occupancy_l365d,
         {_decimal_sql('estimated_revenue_l365d')} AS estimated_revenue_l365d
  FROM cur)
"""

VALID_ROWS_CTE = CONFORMED_CTE + """,
valid AS (
  SELECT c.*, m.tract_layer, m.tract_vintage, row_number() OVER () AS rid
  FROM conf c JOIN manifest m ON c.city = m.city AND c.snapshot_date = m.snapshot_date
  WHERE c.latitude IS NOT NULL AND NOT isnan(c.latitude) AND c.latitude BETWEEN -90 AND 90
    AND c.longitude IS NOT NULL AND NOT isnan(c.longitude) AND c.longitude BETWEEN -180 AND 180)
"""

ASSIGNED_CTE = VALID_ROWS_CTE + """,
polys AS (SELECT DISTINCT layer, vintage, record_no, GEOID, rings FROM tract_shapes WHERE rings IS NOT NULL),
ring_rows AS (SELECT layer, vintage, record_no, GEOID, unnest(rings) AS ring FROM polys),
edge_idx AS (SELECT layer, vintage, record_no, GEOID, ring, unnest(range(1, len(ring) + 1)) AS i
             FROM ring_rows WHERE len(ring) > 0),
edges AS (
  SELECT layer, vintage, record_no, x1, y1, x2, y2 FROM (
    SELECT layer, vintage, record_no, ring[i].x AS x1, ring[i].y AS y1,
           ring[i % len(ring) + 1].x AS x2, ring[i % len(ring) + 1].y AS y2 FROM edge_idx)
  WHERE NOT (x1 = x2 AND y1 = y2)),
env AS (
  SELECT layer, vintage, record_no, GEOID,
         list_min(list_transform(flatten(rings), lambda p: p.x)) AS xmin,
         list_max(list_transform(flatten(rings), lambda p: p.x)) AS xmax,
         list_min(list_transform(flatten(rings), lambda p: p.y)) AS ymin,
         list_max(list_transform(flatten(rings), lambda p: p.y)) AS ymax
  FROM polys),
cand AS (
  SELECT v.rid, v.longitude AS px, v.latitude AS py, p.layer, p.vintage, p.record_no, p.GEOID
  FROM valid v JOIN env p ON p.layer = v.tract_layer AND p.vintage = v.tract_vintage
   AND v.longitude BETWEEN p.xmin AND p.xmax AND v.latitude BETWEEN p.ymin AND p.ymax),
tested AS (
  SELECT c.rid, c.record_no, c.GEOID,
    bool_or(((e.x2 - e.x1) * (c.py - e.y1) - (c.px - e.x1) * (e.y2 - e.y1)) = 0
            AND c.px BETWEEN least(e.x1, e.x2) AND greatest(e.x1, e.x2)
            AND c.py BETWEEN least(e.y1, e.y2) AND greatest(e.y1, e.y2)) AS on_edge,
    sum(CASE WHEN ((e.y1 > c.py) <> (e.y2 > c.py))
              AND ((((e.x2 - e.x1) * (c.py - e.y1) - (c.px - e.x1) * (e.y2 - e.y1)) > 0) = (e.y2 > e.y1))
             THEN 1 ELSE 0 END) AS crossings
  FROM cand c JOIN edges e ON e.layer = c.layer AND e.vintage = c.vintage AND e.record_no = c.record_no
  GROUP BY c.rid, c.record_no, c.GEOID),
matched AS (SELECT rid, GEOID FROM tested WHERE NOT on_edge AND crossings % 2 = 1),
assigned AS (SELECT v.*, m.GEOID AS tract_geoid FROM valid v LEFT JOIN matched m ON v.rid = m.rid)
"""

SILVER_CTE = ASSIGNED_CTE + """,
income AS (
  SELECT city, regexp_extract(GEO_ID, 'US([0-9]{11})$', 1) AS tract_geoid,
         CAST(NULLIF(regexp_replace(B19013_001E, '[^0-9]', '', 'g'), '') AS DOUBLE) AS median_income
  FROM tract_income
  WHERE starts_with(GEO_ID, '1400000US') AND length(regexp_extract(GEO_ID, 'US([0-9]{11})$', 1)) = 11),
silver AS (
  SELECT a.listing_id, a.listing_url, a.name, a.description, a.host_id, a.host_name,
         a.host_listings_count, a.neighbourhood, a.neighbourhood_cleansed, a.latitude, a.longitude,
         a.property_type, a.room_type, a.accommodates, a.bedrooms, a.amenities, a.price,
         a.minimum_nights, a.availability_365, a.number_of_reviews, a.last_review,
         a.reviews_per_month, a.estimated_occupancy_l365d, a.estimated_revenue_l365d, a.license,
         a.city, a.snapshot_date, trim(lower(coalesce(a.neighbourhood_cleansed, a.neighbourhood)), ' ') AS neighbourhood_key,
         a.tract_geoid, i.median_income
  FROM assigned a LEFT JOIN income i ON a.city = i.city AND a.tract_geoid = i.tract_geoid)
"""

LISTINGS_ENRICHED_SQL = "WITH " + SILVER_CTE + "SELECT * FROM silver"

CONFORM_LISTINGS_SQL = "WITH " + CONFORMED_CTE + """
SELECT listing_id, city, snapshot_date, shard, host_id, neighbourhood_cleansed, room_type,
       latitude, longitude, accommodates, number_of_reviews, reviews_per_month, availability_365,
       estimated_occupancy_l365d, estimated_revenue_l365d
FROM conf"""

TRACT_ASSIGNMENT_SQL = "WITH " + ASSIGNED_CTE + """
SELECT city, snapshot_date, listing_id, longitude, latitude, tract_geoid FROM assigned"""

QUARANTINE_BAD_COORDINATES_SQL = "WITH " + CURRENT_ROWS_CTE + f""",
typed AS (SELECT *, {_decimal_sql('latitude')} AS lat, {_decimal_sql('longitude')} AS lon FROM cur)
SELECT city, snapshot_date, shard, id, latitude AS latitude_text, longitude AS longitude_text,
  CASE WHEN lat IS NULL THEN 'latitude_unparsed'
       WHEN lon IS NULL THEN 'longitude_unparsed'
       WHEN isnan(lat) OR NOT lat BETWEEN -90 AND 90 THEN 'latitude_out_of_range'
       ELSE 'longitude_out_of_range' END AS reason
FROM typed
WHERE lat IS NULL OR lon IS NULL OR isnan(lat) OR NOT lat BETWEEN -90 AND 90
   OR isnan(lon) OR NOT lon BETWEEN -180 AND 180"""

CITY_BOUNDING_BOXES_SQL = "WITH " + VALID_ROWS_CTE + """
SELECT city, min(longitude) AS minx, min(latitude) AS miny, max(longitude) AS maxx, max(latitude) AS maxy
FROM valid GROUP BY city"""

# A record meets a city's closed box when one of its vertices lies in the box,
# one of its edges intersects a side of the box (closed segments), or a corner
# of the box lies inside it (even-odd).
PRUNE_TRACTS_TO_CITY_SQL = "WITH " + VALID_ROWS_CTE + """,
boxes AS (SELECT city, min(longitude) AS minx, min(latitude) AS miny, max(longitude) AS maxx,
                 max(latitude) AS maxy FROM valid GROUP BY city),
city_layers AS (SELECT DISTINCT city, tract_layer, tract_vintage FROM snapshot_manifest),
recs AS (SELECT DISTINCT layer, vintage, record_no, GEOID, rings FROM tract_shapes WHERE rings IS NOT NULL),
cand AS (SELECT b.*, r.layer, r.record_no, r.GEOID, r.rings FROM boxes b JOIN city_layers c ON b.city = c.city
         JOIN recs r ON r.layer = c.tract_layer AND r.vintage = c.tract_vintage),
vert_hit AS (SELECT DISTINCT city, layer, record_no FROM (
  SELECT city, layer, record_no, minx, miny, maxx, maxy, unnest(flatten(rings)) AS p FROM cand)
  WHERE p.x BETWEEN minx AND maxx AND p.y BETWEEN miny AND maxy),
ring_rows AS (SELECT city, layer, record_no, minx, miny, maxx, maxy, unnest(rings) AS ring FROM cand),
edge_idx AS (SELECT *, unnest(range(1, len(ring) + 1)) AS i FROM ring_rows WHERE len(ring) > 0),
edges AS (SELECT city, layer, record_no, minx, miny, maxx, maxy,
                 ring[i].x AS x1, ring[i].y AS y1, ring[i % len(ring) + 1].x AS x2, ring[i % len(ring) + 1].y AS y2
          FROM edge_idx),
sides AS (
  SELECT city, minx AS sx1, miny AS sy1, maxx AS sx2, miny AS sy2 FROM boxes UNION ALL
  SELECT city, maxx, miny, maxx, maxy FROM boxes UNION ALL
  SELECT city, maxx, maxy, minx, maxy FROM boxes UNION ALL
  SELECT city, minx, maxy, minx, miny FROM boxes),
edge_hit AS (SELECT DISTINCT e.city, e.layer, e.record_no FROM edges e JOIN sides s ON e.city = s.city
  WHERE sign((e.x2 - e.x1) * (s.sy1 - e.y1) - (s.sx1 - e.x1) * (e.y2 - e.y1))
      * sign((e.x2 - e.x1) * (s.sy2 - e.y1) - (s.sx2 - e.x1) * (e.y2 - e.y1)) <= 0
    AND sign((s.sx2 - s.sx1) * (e.y1 - s.sy1) - (e.x1 - s.sx1) * (s.sy2 - s.sy1))
      * sign((s.sx2 - s.sx1) * (e.y2 - s.sy1) - (e.x2 - s.sx1) * (s.sy2 - s.sy1)) <= 0
    AND greatest(e.x1, e.x2) >= least(s.sx1, s.sx2) AND least(e.x1, e.x2) <= greatest(s.sx1, s.sx2)
    AND greatest(e.y1, e.y2) >= least(s.sy1, s.sy2) AND least(e.y1, e.y2) <= greatest(s.sy1, s.sy2)),
corner_in AS (SELECT city, layer, record_no FROM edges
  WHERE NOT (x1 = x2 AND y1 = y2)
  GROUP BY city, layer, record_no
  HAVING sum(CASE WHEN ((y1 > miny) <> (y2 > miny))
                   AND ((((x2 - x1) * (miny - y1) - (minx - x1) * (y2 - y1)) > 0) = (y2 > y1))
                  THEN 1 ELSE 0 END) % 2 = 1),
hits AS (SELECT * FROM vert_hit UNION SELECT * FROM edge_hit UNION SELECT * FROM corner_in)
SELECT c.city, c.layer, c.record_no, c.GEOID AS tract_geoid FROM cand c
JOIN hits h ON c.city = h.city AND c.layer = h.layer AND c.record_no = h.record_no"""
