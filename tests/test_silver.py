import math

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lodgelens.functions.parsing import (extract_tract_geoid, neighbourhood_key, parse_decimal, scrub_number,
                                         valid_latitude, valid_longitude)
from lodgelens.operators.spatial import (point_in_polygon_join, polygon_meets_box_expr,
                                         prepare_cells, ring_edges_expr, tract_cells)
from lodgelens.plans import pipeline, silver
from lodgelens.sources import income, shapes
from lodgelens.sources.tables import Inputs
from tests.support import assert_same_rows

CASES = [
    (silver.run_conform_listings, silver.CONFORM_LISTINGS_SQL),
    (pipeline.run_quarantine_bad_coordinates, silver.QUARANTINE_BAD_COORDINATES_SQL),
    (silver.run_tract_assignment, silver.TRACT_ASSIGNMENT_SQL),
    (pipeline.run_listings_enriched, silver.LISTINGS_ENRICHED_SQL),
    (silver.run_city_bounding_boxes, silver.CITY_BOUNDING_BOXES_SQL),
    (silver.run_prune_tracts_to_city, silver.PRUNE_TRACTS_TO_CITY_SQL),
    (income.run_parse_tract_income, income.PARSE_TRACT_INCOME_SQL),
    (shapes.run_decode_tract_shapes, shapes.DECODE_TRACT_SHAPES_SQL),
    (shapes.run_tract_shape_validation, shapes.TRACT_SHAPE_VALIDATION_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference(spark, sf001, job, sql):
    assert_same_rows(job(spark, sf001), sf001, sql)


@pytest.mark.parametrize("job,sql", CASES[:4], ids=[c[0].__name__ for c in CASES[:4]])
def test_matches_reference_on_odd_rows(spark, odd, job, sql):
    assert_same_rows(job(spark, odd), odd, sql)


def test_quarantine_is_complement_of_silver(spark, sf001):
    from lodgelens.sources.tables import current_rows
    i = Inputs(spark, sf001)
    rows = current_rows(i.snapshots, i.manifest)
    bad = silver.quarantine_bad_coordinates(rows).count()
    good = silver.valid_listing_rows(rows).count()
    assert bad + good == rows.count()


def test_parse_decimal_is_strict(spark):
    texts = ["90", "-90", "1e1", "90.01", "NaN", "Infinity", "-Infinity", "n/a", "", None,
             "1,200", "37,5", "3.0", " 3", "1d", ".5", "5."]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = {r.t: r.v for r in df.select("t", parse_decimal("t").alias("v")).collect()}
    assert got["90"] == 90.0 and got["-90"] == -90.0 and got["1e1"] == 10.0
    assert got["3.0"] == 3.0 and got[".5"] == 0.5 and got["5."] == 5.0
    assert got["Infinity"] == float("inf") and got["-Infinity"] == float("-inf")
    assert got["NaN"] != got["NaN"]
    for junk in ["n/a", "", "1,200", "37,5", " 3", "1d"]:
        assert got[junk] is None, junk


def test_income_text(spark):
    rows = [("1400000US06037101110", "250,000+"), ("Geography", "2,500-"), ("0500000US06037", "-"),
            ("1400000US123", "1234.5"), ("1400000US06037101111", "-"), ("1400000US06037101112", "1234.5")]
    df = spark.createDataFrame(rows, "GEO_ID string, B19013_001E string").withColumn("city", F.lit("c"))
    got = sorted(income.parse_tract_income(df).collect())
    assert [(r.tract_geoid, r.median_income) for r in got] == [
        ("06037101110", 250000.0), ("06037101111", None), ("06037101112", 12345.0)]
    one = spark.range(1).select(extract_tract_geoid(F.lit("x")).alias("g"),
                                scrub_number(F.lit("2,500-")).alias("n")).first()
    assert one.g == "" and one.n == 2500.0


def test_neighbourhood_key(spark):
    df = spark.createDataFrame([(" Ärzte Row ", None), (None, "\tOld Town "), (None, None)],
                               "a string, b string")
    got = [r.k for r in df.select(neighbourhood_key("a", "b").alias("k")).collect()]
    assert got == ["ärzte row", "\told town", None]


POINT = T.StructType([T.StructField("x", T.DoubleType()), T.StructField("y", T.DoubleType())])
RINGS = T.ArrayType(T.ArrayType(POINT))


def _square(x0, y0, x1, y1, clockwise=True):
    pts = [(x0, y0), (x0, y1), (x1, y1), (x1, y0), (x0, y0)]
    return pts if clockwise else list(reversed(pts))


def _polygons(spark, rows):
    schema = T.StructType([T.StructField("layer", T.StringType()),
                           T.StructField("tract_geoid", T.StringType()),
                           T.StructField("rings", RINGS)])
    return spark.createDataFrame([(layer, g, [[{"x": float(x), "y": float(y)} for x, y in r] for r in rings])
                                  for layer, g, rings in rows], schema)


def _join(spark, polygons, points, cell_size):
    cells = tract_cells(polygons, cell_size)
    pts = spark.createDataFrame(points, "id int, tract_layer string, longitude double, latitude double")
    out = point_in_polygon_join(pts, cells, cell_size=cell_size)
    return sorted((r.id, r.tract_geoid) for r in out.select("id", "tract_geoid").collect())


@pytest.mark.parametrize("cell_size", [0.5, 1.0 / 64, 4.0, 64.0])
def test_containment_is_strict_with_holes(spark, cell_size):
    polys = _polygons(spark, [("L", "A", [_square(0, 0, 10, 10), _square(4, 4, 6, 6, clockwise=False)])])
    pts = [(1, "L", 2.0, 2.0), (2, "L", 2.0, 4.0), (3, "L", 5.0, 5.0), (4, "L", 0.0, 5.0),
           (5, "L", 10.0, 10.0), (6, "L", 4.0, 5.0), (7, "L", 11.0, 5.0), (8, "M", 2.0, 2.0)]
    assert _join(spark, polys, pts, cell_size) == [
        (1, "A"), (2, "A"), (3, None), (4, None), (5, None), (6, None), (7, None), (8, None)]


def test_multipart_and_overlap(spark):
    polys = _polygons(spark, [
        ("L", "A", [_square(0, 0, 1, 1), _square(50, 50, 51, 51)]),
        ("L", "B", [_square(0.5, 0.5, 2, 2)]),
    ])
    pts = [(1, "L", 50.5, 50.5), (2, "L", 0.75, 0.75), (3, "L", 25.0, 25.0)]
    assert _join(spark, polys, pts, 1.0 / 64) == [(1, "A"), (2, "A"), (2, "B"), (3, None)]


def test_open_ring_is_closed_implicitly(spark):
    polys = _polygons(spark, [("L", "A", [[(0, 0), (0, 4), (4, 4), (4, 0)]])])
    assert _join(spark, polys, [(1, "L", 1.0, 1.0)], 1.0) == [(1, "A")]


def test_agrees_with_exact_arithmetic(spark):
    """Random points against a star polygon agree with a rational even-odd test."""
    import random
    from fractions import Fraction

    rnd = random.Random(7)
    star = [(0.0, 3.0), (0.75, 0.75), (3.0, 0.5), (1.0, -0.5), (2.0, -3.0), (0.0, -1.25),
            (-2.0, -3.0), (-1.0, -0.5), (-3.0, 0.5), (-0.75, 0.75), (0.0, 3.0)]
    pts = [(i, "L", rnd.uniform(-3.5, 3.5), rnd.uniform(-3.5, 3.5)) for i in range(400)]
    pts += [(400 + i, "L", x, y) for i, (x, y) in enumerate(star[:-1])]

    def inside(px, py):
        px, py = Fraction(px), Fraction(py)
        odd = False
        for (x1, y1), (x2, y2) in zip(star, star[1:]):
            x1, y1, x2, y2 = map(Fraction, (x1, y1, x2, y2))
            cross = (x2 - x1) * (py - y1) - (px - x1) * (y2 - y1)
            if cross == 0 and min(x1, x2) <= px <= max(x1, x2) and min(y1, y2) <= py <= max(y1, y2):
                return False
            if (y1 > py) != (y2 > py) and (cross > 0) == (y2 > y1):
                odd = not odd
        return odd

    polys = _polygons(spark, [("L", "S", [star])])
    got = dict(_join(spark, polys, pts, 0.25))
    for i, _, x, y in pts:
        assert (got[i] == "S") == inside(x, y), (i, x, y)


def test_polygon_meets_box(spark):
    tri = [[(0.0, 0.0), (10.0, 0.0), (0.0, 10.0), (0.0, 0.0)]]
    boxes = [(8.0, 8.0, 9.0, 9.0, False), (5.0, 5.0, 6.0, 6.0, True), (1.0, 1.0, 2.0, 2.0, True),
             (-5.0, -5.0, 20.0, 20.0, True), (-2.0, 3.0, -1.0, 4.0, False)]
    df = spark.createDataFrame([([[{"x": x, "y": y} for x, y in r] for r in tri], *b) for b in boxes],
                               T.StructType([T.StructField("rings", RINGS)] + [
                                   T.StructField(n, T.DoubleType()) for n in ("minx", "miny", "maxx", "maxy")]
                                   + [T.StructField("want", T.BooleanType())]))
    got = df.select("want", F.expr(polygon_meets_box_expr(ring_edges_expr("rings"), "minx", "miny",
                                                          "maxx", "maxy")).alias("got")).collect()
    assert all(r.want == r.got for r in got), got


def test_join_plan_has_no_nested_loop(spark, sf001):
    plan = silver.run_tract_assignment(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "NestedLoop" not in plan and "Cartesian" not in plan
    assert "BroadcastHashJoin" in plan


def test_union_by_name_aligns_drifting_headers(spark):
    from lodgelens.sources.tables import union_by_name
    a = spark.createDataFrame([("1", "n", "v")], "id string, name string, v string")
    b = spark.createDataFrame([("2", "w", "e")], "id string, v string, extra string")
    got = sorted(union_by_name([a, b]).collect(), key=repr)
    assert [tuple(r) for r in got] == [("1", "n", "v", None), ("2", None, "w", "e")]


def test_make_point(spark):
    from lodgelens.functions.parsing import make_point
    p = spark.range(1).select(make_point(F.lit(-122.5), F.lit(45.5)).alias("p")).first().p
    assert (p.x, p.y) == (-122.5, 45.5)


@pytest.mark.parametrize("cell_size", [1.0 / 8, 1.0 / 256])
def test_assignment_does_not_depend_on_cell_size(spark, sf0001, cell_size):
    i = Inputs(spark, sf0001)
    base = silver.tract_assignment(i.snapshots, i.manifest, i.shapes)
    other = silver.tract_assignment(i.snapshots, i.manifest, i.shapes, cell_size=cell_size)
    assert sorted(base.collect(), key=repr) == sorted(other.collect(), key=repr)


def test_silver_plan_runs_no_python(spark, sf001):
    i = Inputs(spark, sf001)
    plan = silver.listings_enriched(i.snapshots, i.manifest, i.shapes, i.income)._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "ArrowEval" not in plan and "MapInPandas" not in plan


def _exact_inside(rings, px, py):
    from fractions import Fraction
    px, py = Fraction(px), Fraction(py)
    odd = False
    for ring in rings:
        for (x1, y1), (x2, y2) in zip(ring, ring[1:]):
            x1, y1, x2, y2 = map(Fraction, (x1, y1, x2, y2))
            if (x1, y1) == (x2, y2):
                continue
            cross = (x2 - x1) * (py - y1) - (px - x1) * (y2 - y1)
            if cross == 0 and min(x1, x2) <= px <= max(x1, x2) and min(y1, y2) <= py <= max(y1, y2):
                return False
            if (y1 > py) != (y2 > py) and (cross > 0) == (y2 > y1):
                odd = not odd
    return odd


def test_containment_property_against_exact_arithmetic(spark):
    import math as m

    from hypothesis import given, settings
    from hypothesis import strategies as st

    star = st.tuples(st.integers(-40, 40), st.integers(-40, 40), st.integers(5, 12),
                     st.lists(st.integers(8, 48), min_size=12, max_size=12), st.booleans())

    @settings(max_examples=6, deadline=None)
    @given(st.lists(star, min_size=3, max_size=6), st.integers(0, 10_000))
    def check(stars, seed):
        import random
        rnd = random.Random(seed)
        polys, pts = [], []
        for k, (cx, cy, n, radii, hole) in enumerate(stars):
            # Vertices on a 1/8 grid so that every coordinate is exact in binary.
            ring = [(cx + round(radii[i] * m.cos(2 * m.pi * i / n)) / 8,
                     cy + round(radii[i] * m.sin(2 * m.pi * i / n)) / 8) for i in range(n)]
            ring.append(ring[0])
            rings = [ring]
            if hole:
                rings.append([(cx - 0.25, cy - 0.25), (cx + 0.25, cy - 0.25), (cx + 0.25, cy + 0.25),
                              (cx - 0.25, cy + 0.25), (cx - 0.25, cy - 0.25)])
            polys.append(("L", f"T{k}", rings))
            for (x1, y1), (x2, y2) in zip(ring, ring[1:]):
                pts += [(x1, y1), ((x1 + x2) / 2, (y1 + y2) / 2)]
            pts += [(cx + rnd.uniform(-7, 7), cy + rnd.uniform(-7, 7)) for _ in range(30)]
        points = [(i, "L", float(x), float(y)) for i, (x, y) in enumerate(pts)]
        got = defaultdict_set(_join(spark, _polygons(spark, polys), points, 1.0 / 4))
        for i, _, x, y in points:
            want = {g for _, g, rings in polys if _exact_inside(rings, x, y)}
            assert got[i] == want, (x, y, got[i], want)

    check()


def defaultdict_set(pairs):
    from collections import defaultdict
    out = defaultdict(set)
    for i, g in pairs:
        members = out[i]
        if g is not None:
            members.add(g)
    return out


def test_broadcast_only_below_the_bound(spark):
    from lodgelens.operators.joins import broadcast_if_small
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        big = spark.range(1000).withColumnRenamed("id", "k")
        small = spark.range(5).withColumnRenamed("id", "k")
        hinted = big.join(broadcast_if_small(small, max_rows=10), "k")
        plain = big.join(broadcast_if_small(small, max_rows=2), "k")
        assert "BroadcastHashJoin" in hinted._jdf.queryExecution().executedPlan().toString()
        assert "BroadcastHashJoin" not in plain._jdf.queryExecution().executedPlan().toString()
        assert sorted(r.k for r in hinted.collect()) == sorted(r.k for r in plain.collect()) == list(range(5))
        wide = broadcast_if_small(small.withColumn("pad", F.lit("x" * 100)), row_bytes=F.lit(1000), max_bytes=100)
        assert "BroadcastHashJoin" not in big.join(wide, "k")._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_silver_prunes_cells_when_too_large_to_broadcast(spark, sf001):
    i = Inputs(spark, sf001)
    # A bound of 1000 cell rows forces the pruned rebuild; a bound of 1 forces the shuffled join.
    for bound in (1000, 1):
        out = silver.listings_enriched(i.snapshots, i.manifest, i.shapes, i.income, cell_broadcast_rows=bound)
        assert_same_rows(out, sf001, silver.LISTINGS_ENRICHED_SQL)


def test_tract_assignment_prunes_cells_when_too_large(spark, sf001):
    i = Inputs(spark, sf001)
    out = silver.tract_assignment(i.snapshots, i.manifest, i.shapes, cell_broadcast_rows=1000)
    assert_same_rows(out, sf001, silver.TRACT_ASSIGNMENT_SQL)


def test_coordinate_bounds_name_the_value_once(spark):
    """A filter repeats the parsing behind a column for every mention of it."""
    lat, lon = valid_latitude("degrees"), valid_longitude("degrees")
    values = [None, math.nan, math.inf, -math.inf, -90.0, 90.0, 90.5, -180.0, 180.0, 180.5, 0.0]
    df = spark.createDataFrame([(v,) for v in values], "degrees double")
    assert [tuple(r) for r in df.select(lat, lon).collect()] == [
        (v is not None and abs(v) <= 90, v is not None and abs(v) <= 180) for v in values]
    assert str(lat).count("degrees") == str(lon).count("degrees") == 1


def test_polygons_away_from_a_point_keep_their_edges_unread(spark):
    """The join compares a point with a polygon's extent before it walks along the edges."""
    square = [[(0.001, 0.001), (0.004, 0.001), (0.004, 0.004), (0.001, 0.004)]]
    cells = tract_cells(spark.createDataFrame(
        [("l", "a", square)], "layer string, tract_geoid string, rings array<array<struct<x:double,y:double>>>"))
    cell = prepare_cells(cells).first()
    assert (cell._pip_low, cell._pip_high, cell._pip_right) == (0.001, 0.004, 0.004)
    points = [(x / 1000, y / 1000) for x in range(6) for y in range(6)]
    rows = spark.createDataFrame([("l", *p) for p in points], "tract_layer string, longitude double, latitude double")
    found = point_in_polygon_join(rows, cells).collect()
    assert len(found) == len(points)
    assert {(r.longitude, r.latitude) for r in found if r.tract_geoid} == {(x / 1000, y / 1000) for x in (2, 3) for y in (2, 3)}
