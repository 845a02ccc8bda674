"""Planar spatial operators on longitude/latitude, built from Spark SQL.

Polygons are ``array<array<struct<x, y>>>`` rings (x longitude, y latitude).
Containment is even-odd over all rings and strict: a point on an edge or a
vertex is outside.  The tests use the sign of a cross product, so they need
no division and stay exact for points lying exactly on an edge.

The point-in-polygon join is an equi-join on a grid cell with the exact test
as a residual join condition:

1. every ring's envelope is covered by square cells of ``cell_size`` degrees;
   a polygon gets one row per covered cell, carrying only the edges that can
   matter to points of that cell (edges that reach the cell's row and do not
   lie wholly to its left -- the test casts a ray towards +x);
2. every point falls in exactly one cell (``floor``), so no pair is emitted
   twice and no de-duplication is needed;
3. a cell that no edge reaches lies wholly inside or outside the polygon; it
   is tested once, and kept without edges if inside, so its points need no
   test;
4. points are left-joined on (layer, cell) with the containment test inside
   the join condition, so unmatched points keep one row with a NULL tract.

Using per-ring envelopes keeps a tract with a small far-off part from
covering the whole space between its parts.  The cell table grows with the
boundaries, not with the listings, so it is broadcast once its size is
checked; otherwise the join shuffles on the cell key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lodgelens.operators.joins import DEFAULT_BROADCAST_ROWS, size_checked

# Cell side in degrees: a power of two, so x / size is exact and cell
# boundaries agree with the edge-to-cell assignment bit for bit.
DEFAULT_CELL_SIZE = 1.0 / 64.0


def ring_edges_expr(rings: str) -> str:
    """SQL for all edges of all rings, closing open rings, without zero-length edges."""
    return f"""
    filter(
      flatten(transform(filter({rings}, r -> r IS NOT NULL AND size(r) > 0), r ->
        transform(sequence(0, size(r) - 1), i -> named_struct(
          'x1', r[i].x, 'y1', r[i].y,
          'x2', r[(i + 1) % size(r)].x, 'y2', r[(i + 1) % size(r)].y)))),
      e -> NOT (e.x1 = e.x2 AND e.y1 = e.y2))
    """


def envelope_columns(rings: str = "rings") -> list[Column]:
    """Minimum and maximum x and y over every point of every ring."""
    pts = f"flatten({rings})"
    return [
        F.expr(f"array_min(transform({pts}, p -> p.x))").alias("xmin"),
        F.expr(f"array_min(transform({pts}, p -> p.y))").alias("ymin"),
        F.expr(f"array_max(transform({pts}, p -> p.x))").alias("xmax"),
        F.expr(f"array_max(transform({pts}, p -> p.y))").alias("ymax"),
    ]


def strictly_inside_expr(edges: str, px: str, py: str) -> str:
    """SQL predicate: point (px, py) strictly inside the polygon of ``edges``.

    On an edge means a zero cross product with the point inside the edge's
    bounding box.  Otherwise the point is inside when a ray towards +x
    crosses an odd number of edges; half-open y ranges count a vertex once.
    """
    cross = f"((e.x2 - e.x1) * ({py} - e.y1) - ({px} - e.x1) * (e.y2 - e.y1))"
    on_edge = (
        f"exists({edges}, e -> {py} BETWEEN least(e.y1, e.y2) AND greatest(e.y1, e.y2)"
        f" AND {px} BETWEEN least(e.x1, e.x2) AND greatest(e.x1, e.x2) AND {cross} = 0)"
    )
    crossings = (
        f"aggregate({edges}, 0, (acc, e) -> acc + CASE WHEN"
        f" ((e.y1 > {py}) <> (e.y2 > {py})) AND (({cross} > 0) = (e.y2 > e.y1))"
        f" THEN 1 ELSE 0 END)"
    )
    # Most points tested are outside, which the crossings show first.
    return f"({crossings} % 2 = 1 AND NOT {on_edge})"


def polygon_edges(polygons: DataFrame, rings: str = "rings") -> DataFrame:
    """Add ``edges`` (all ring edges) to a polygon table."""
    return polygons.withColumn("edges", F.expr(ring_edges_expr(rings)))


def tract_cells(polygons: DataFrame, cell_size: float = DEFAULT_CELL_SIZE,
                key_cols: tuple[str, ...] = ("layer",), id_col: str = "tract_geoid") -> DataFrame:
    """One row per (polygon, covered grid cell) with the edges relevant to that cell.

    ``polygons`` needs ``rings``, ``id_col`` and ``key_cols``.  Output columns:
    ``key_cols``, ``cell_x``, ``cell_y``, ``id_col`` and ``cell_edges``, which
    is NULL for a cell wholly inside the polygon.

    Built in two levels so that a large polygon with many edges stays cheap:
    first one row per grid row with the edges crossing that row, then one
    row per cell with the row's edges not wholly left of the cell.  The work
    is about edges x (rows + columns) per polygon, not edges x cells.
    """
    s = repr(float(cell_size))

    def cell(expr: str) -> str:
        return f"CAST(floor({expr} / {s}) AS BIGINT)"

    boxes = F.expr(f"""
        transform(filter(rings, r -> r IS NOT NULL AND size(r) > 0), r -> named_struct(
          'cx0', {cell('array_min(transform(r, p -> p.x))')}, 'cx1', {cell('array_max(transform(r, p -> p.x))')},
          'cy0', {cell('array_min(transform(r, p -> p.y))')}, 'cy1', {cell('array_max(transform(r, p -> p.y))')}))""")
    edges = F.expr(f"""
        transform({ring_edges_expr("rings")}, e -> named_struct(
          'x1', e.x1, 'y1', e.y1, 'x2', e.x2, 'y2', e.y2,
          'cy0', {cell('least(e.y1, e.y2)')}, 'cy1', {cell('greatest(e.y1, e.y2)')},
          'cx0', {cell('least(e.x1, e.x2)')}, 'cx1', {cell('greatest(e.x1, e.x2)')}))""")
    shaped = polygons.select(*key_cols, id_col, boxes.alias("boxes"), edges.alias("edges"))
    # Level 1: grid rows covered by any ring's envelope, with the edges crossing each row.
    rows = shaped.select(
        *key_cols, id_col, "boxes", "edges",
        F.explode(F.expr("array_distinct(flatten(transform(boxes, b -> sequence(b.cy0, b.cy1))))"))
        .alias("cell_y"))
    rows = rows.select(
        *key_cols, id_col, "cell_y",
        F.expr("filter(edges, e -> e.cy0 <= cell_y AND e.cy1 >= cell_y)").alias("row_edges"),
        F.expr("array_distinct(flatten(transform(filter(boxes, b -> b.cy0 <= cell_y AND b.cy1 >= cell_y),"
               " b -> sequence(b.cx0, b.cx1))))").alias("columns"))
    # Level 2: cells of each row, with the row's edges that reach the cell or lie to its right.
    cells = rows.filter(F.size("row_edges") > 0).select(
        *key_cols, id_col, "cell_y", "row_edges", F.explode("columns").alias("cell_x"))
    cells = cells.select(
        *key_cols, "cell_x", "cell_y", id_col,
        F.expr("exists(row_edges, e -> e.cx0 <= cell_x AND e.cx1 >= cell_x)").alias("crossed"),
        F.expr("transform(filter(row_edges, e -> e.cx1 >= cell_x),"
               " e -> named_struct('x1', e.x1, 'y1', e.y1, 'x2', e.x2, 'y2', e.y2))").alias("cell_edges"),
    ).filter(F.size("cell_edges") > 0)
    centre = strictly_inside_expr("cell_edges", f"((cell_x + 0.5D) * {s})", f"((cell_y + 0.5D) * {s})")
    return cells.filter(F.col("crossed") | F.expr(centre)).withColumn(
        "cell_edges", F.when(F.col("crossed"), F.col("cell_edges"))).drop("crossed")


def prepare_cells(cells: DataFrame, cell_keys: tuple[str, ...] = ("layer",),
                  id_col: str = "tract_geoid") -> DataFrame:
    """The build side of :func:`point_in_polygon_join`: renamed cell rows,
    hinted for broadcast when their rows and estimated bytes are proven small."""
    return prepare_cells_checked(cells, cell_keys, id_col)[0]


def prepare_cells_checked(cells: DataFrame, cell_keys: tuple[str, ...] = ("layer",),
                          id_col: str = "tract_geoid",
                          max_rows: int = DEFAULT_BROADCAST_ROWS) -> tuple[DataFrame, bool]:
    """:func:`prepare_cells`, also telling whether the cells were proven small."""
    renamed = cells.select(
        *[F.col(k).alias(f"_pip_k{i}") for i, k in enumerate(cell_keys)],
        F.col("cell_x").alias("_pip_cx"),
        F.col("cell_y").alias("_pip_cy"),
        F.col(id_col).alias("_pip_id"),
        F.col("cell_edges").alias("_pip_edges"),
        # A point beside all edges, or right of them, is not inside.
        F.expr("array_min(transform(cell_edges, e -> least(e.y1, e.y2)))").alias("_pip_low"),
        F.expr("array_max(transform(cell_edges, e -> greatest(e.y1, e.y2)))").alias("_pip_high"),
        F.expr("array_max(transform(cell_edges, e -> greatest(e.x1, e.x2)))").alias("_pip_right"),
    )
    # Size of a cell row: keys, id and extent plus four doubles per edge.
    row_bytes = F.lit(120) + F.coalesce(F.size("_pip_edges"), F.lit(0)) * F.lit(40)
    return size_checked(renamed, max_rows, row_bytes=row_bytes)


def point_in_polygon_join(points: DataFrame, cells: DataFrame, *,
                          x: str = "longitude", y: str = "latitude",
                          point_keys: tuple[str, ...] = ("tract_layer",),
                          cell_keys: tuple[str, ...] = ("layer",),
                          id_col: str = "tract_geoid",
                          cell_size: float = DEFAULT_CELL_SIZE,
                          how: str = "left") -> DataFrame:
    """Give every point the polygon(s) that strictly contain it.

    ``cells`` comes from :func:`tract_cells` with the same ``cell_size``
    (or from :func:`prepare_cells` when the caller prepared it already).
    With ``how="left"`` a point in no polygon keeps one row with NULL
    ``id_col``; a point in k overlapping polygons gets k rows.  The cell
    table is broadcast when its rows and estimated bytes are proven small;
    otherwise both sides shuffle on (keys, cell) and adaptive execution
    splits dense cells.
    """
    s = float(cell_size)
    right = cells if "_pip_edges" in cells.columns else prepare_cells(cells, cell_keys, id_col)
    left = points.withColumn("_pt_cx", F.floor(F.col(x) / F.lit(s))).withColumn(
        "_pt_cy", F.floor(F.col(y) / F.lit(s)))
    cond = (F.col("_pt_cx") == F.col("_pip_cx")) & (F.col("_pt_cy") == F.col("_pip_cy"))
    for i, k in enumerate(point_keys):
        cond = cond & (F.col(k) == F.col(f"_pip_k{i}"))
    # Plain comparisons first: they spare most of a cell's polygons the walk along their edges.
    near = f"`{y}` BETWEEN _pip_low AND _pip_high AND `{x}` <= _pip_right"
    inside = strictly_inside_expr("_pip_edges", f"`{x}`", f"`{y}`")
    cond = cond & F.expr(f"(_pip_edges IS NULL OR ({near} AND {inside}))")
    joined = left.join(right, cond, how)
    out = joined.withColumnRenamed("_pip_id", id_col) if id_col not in points.columns else \
        joined.withColumn(id_col, F.col("_pip_id")).drop("_pip_id")
    return out.drop("_pt_cx", "_pt_cy", "_pip_cx", "_pip_cy", "_pip_edges", "_pip_low", "_pip_high", "_pip_right",
                    *[f"_pip_k{i}" for i in range(len(cell_keys))])


def bounding_boxes(points: DataFrame, by: str = "city", x: str = "longitude",
                   y: str = "latitude") -> DataFrame:
    """Minimum and maximum x and y per group, as a (tiny) DataFrame."""
    return points.groupBy(by).agg(
        F.min(x).alias("minx"), F.min(y).alias("miny"),
        F.max(x).alias("maxx"), F.max(y).alias("maxy"),
    )


def polygon_meets_box_expr(edges: str, minx: str, miny: str, maxx: str, maxy: str) -> str:
    """SQL predicate: the polygon (area or boundary) shares a point with the closed box.

    True when some edge meets the box (bounding boxes overlap and the box's
    corners are not all strictly on one side of the edge's line), or when a
    box corner lies strictly inside the polygon (the box is then inside it).
    """
    def side(cx: str, cy: str) -> str:
        return f"sign((e.x2 - e.x1) * ({cy} - e.y1) - ({cx} - e.x1) * (e.y2 - e.y1))"

    corners = [side(minx, miny), side(maxx, miny), side(maxx, maxy), side(minx, maxy)]
    edge_meets = (
        f"exists({edges}, e -> greatest(e.x1, e.x2) >= {minx} AND least(e.x1, e.x2) <= {maxx}"
        f" AND greatest(e.y1, e.y2) >= {miny} AND least(e.y1, e.y2) <= {maxy}"
        f" AND NOT (({' > 0 AND '.join(corners)} > 0) OR ({' < 0 AND '.join(corners)} < 0)))"
    )
    return f"({edge_meets} OR {strictly_inside_expr(edges, minx, miny)})"
