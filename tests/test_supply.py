"""Clean neighbourhood names, relisted properties, hot spots and drift, on small tables worked out by hand."""

import math
from datetime import date
from random import Random
from statistics import median

import pytest

from lodgelens.operators import nearest
from lodgelens.operators.spatial import tract_cells
from lodgelens.plans import drift, supply

DAYS = [date(2025, 1, 1), date(2025, 4, 1), date(2025, 7, 1), date(2025, 10, 1)]


def test_neighbourhood_names(spark):
    rows = [("a", "t1", "Old Town"), ("b", "t1", "Old Town"), ("c", "t1", "old town "), ("d", "t1", None),
            ("e", "t2", "ÉCLAT"), ("f", "t2", "Éclat"), ("g", "t2", "  "), ("h", None, None), ("i", "t3", ""),
            ("j", None, "OLD TOWN"), ("d", "t1", None)]
    silver = spark.createDataFrame([("c", DAYS[0], *r) for r in rows] + [("other", DAYS[0], "k", "t1", "old town")],
                                   "city string, snapshot_date date, listing_id string, tract_geoid string, "
                                   "neighbourhood_cleansed string")
    found = supply.repair_neighbourhoods(silver).collect()
    assert sorted((r.listing_id, r.neighbourhood_name, r.source) for r in found if r.city == "c") == sorted([
        ("a", "Old Town", "given"), ("b", "Old Town", "given"), ("c", "Old Town", "respelled"),
        ("d", "Old Town", "tract"), ("d", "Old Town", "tract"), ("e", "ÉCLAT", "given"), ("f", "ÉCLAT", "respelled"),
        ("g", "ÉCLAT", "tract"), ("h", None, "none"), ("i", None, "none"), ("j", "Old Town", "respelled")], key=str)
    assert [r.neighbourhood_name for r in found if r.city == "other"] == ["old town"]


SILVER = ("city string, listing_id string, snapshot_date date, host_id string, room_type string, "
          "latitude double, longitude double")


def metres(a, b):
    (lat1, lon1), (lat2, lon2) = [map(math.radians, p) for p in (a, b)]
    h = math.sin((lat2 - lat1) / 2) ** 2 + math.cos(lat1) * math.cos(lat2) * math.sin((lon2 - lon1) / 2) ** 2
    return round(2 * 6_371_000 * math.asin(math.sqrt(h)))


@pytest.mark.parametrize("centre", [(40.0, -75.0), (0.0, 180.0), (89.9995, 10.0), (-33.0, 0.0)])
def test_relisted_against_all_pairs(spark, centre):
    lives = []
    for n in range(60):
        lat = min(centre[0] + (n * 7 % 11 - 5) * 0.0004, 90.0)
        lon = (centre[1] + (n * 5 % 13 - 6) * 0.0004 + 180) % 360 - 180
        start = n % 4
        lives.append((f"l{n:02}", start, min(3, start + n % 3), "h" if n % 10 else None,
                      ["Private room", " private ROOM"][n % 2] if n % 7 else None, lat, lon))
    rows = [("c", listing, DAYS[i], host, room, lat, lon) for listing, start, end, host, room, lat, lon in lives
            for i in {start, end}]
    # Repeated rows count once, with the smallest details.
    rows += rows[:20] + [("c", "l01", DAYS[1], "z", "z", 0.0, 0.0)]
    found = {r.listing_id: (r.previous_listing_id, r.ended, r.started, r.distance_m)
             for r in supply.relisted_properties(spark.createDataFrame(rows, SILVER)).collect()}
    want = {}
    for later in lives:
        fits = [(-e[2], metres(e[5:], later[5:]), e[0]) for e in lives
                if e[2] < later[1] and e[3] and later[3] and e[4] and later[4]]
        fits = [f for f in fits if f[1] <= 150]
        if fits:
            end, distance, previous = min(fits)
            want[later[0]] = (previous, DAYS[-end], DAYS[later[1]], distance)
    assert found == want and len(want) > 5


def square(x, y):
    return [[(float(x + i), float(y + j)) for i, j in ((0, 0), (0, 1), (1, 1), (1, 0), (0, 0))]]


def test_hotspots(spark):
    # A row of five tracts, each touching the next, and one apart.
    places = {f"t{x}": (x, 0) for x in range(5)} | {"far": (50, 50)}
    shapes = spark.createDataFrame([("l", n, square(*at)) for n, at in enumerate(places.values())] * 2,
                                   "layer string, record_no long, rings array<array<struct<x: double, y: double>>>")
    tracts = spark.createDataFrame([("c", "l", n, t) for n, t in enumerate(places)],
                                   "city string, layer string, record_no long, tract_geoid string")
    manifest = spark.createDataFrame([("c", d) for d in DAYS[:2]], "city string, snapshot_date date")
    counts = {"t0": 9, "t1": 8, "t4": 1}
    silver = spark.createDataFrame([("c", DAYS[0], t, f"{t}-{i}") for t, n in counts.items() for i in range(n)] * 2,
                                   "city string, snapshot_date date, tract_geoid string, listing_id string")
    rows = supply.listing_hotspots(silver, tracts, shapes, manifest).collect()
    assert len(rows) == 12 and all(r.z_score is None and r.hotspot == "none" for r in rows if r.snapshot_date == DAYS[1])
    found = {r.tract_geoid: r for r in rows if r.snapshot_date == DAYS[0]}
    values = [counts.get(t, 0) for t in places]
    mean = sum(values) / 6
    spread = math.sqrt(sum((v - mean) ** 2 for v in values) / 6)
    for t, near in {"t0": ["t0", "t1"], "t1": ["t0", "t1", "t2"], "t4": ["t3", "t4"], "far": ["far"]}.items():
        k = len(near)
        z = (sum(counts.get(n, 0) for n in near) - k * mean) / (spread * math.sqrt((6 * k - k * k) / 5))
        assert (found[t].listings, found[t].neighbours) == (counts.get(t, 0), k)
        assert found[t].z_score == pytest.approx(z, abs=1e-6)
        assert found[t].hotspot == ("hot" if z >= 1.96 else "none")
    assert found["t0"].hotspot == "hot"


def test_drift(spark):
    texts = {DAYS[0]: ["12", "7", "n/a", None], DAYS[2]: ["12", "12", "1.5"]}
    rows = spark.createDataFrame([("c", d, 0, t, "same") for d, ts in texts.items() for t in ts],
                                 "city string, snapshot_date date, shard int, price string, kind string")
    found = {(r.column_name, r.snapshot_date): tuple(r)[3:] for r in drift.snapshot_drift(rows).collect()}
    assert found == {
        ("price", DAYS[0]): (4, 0.25, 3, None, None),
        # Formats 0, a/a, NULL and 0.0: 2/4, 1/4, 1/4 and 0 before, then 2/3, 0, 0 and 1/3.
        ("price", DAYS[2]): (3, 0.0, 2, DAYS[0], 0.5),
        ("kind", DAYS[0]): (4, 0.0, 1, None, None), ("kind", DAYS[2]): (3, 0.0, 1, DAYS[0], 0.0)}


def test_cells_within_a_polygon_carry_no_edges(spark):
    # A square of side 10 with a hole of side 4: cells of side 1, edges on cell borders.
    ring = lambda a, b: [(a, a), (a, b), (b, b), (b, a), (a, a)]
    polygon = spark.createDataFrame([("l", "t", [ring(0.5, 10.5), ring(3.5, 7.5)])],
                                    "layer string, tract_geoid string, rings array<array<struct<x: double, y: double>>>")
    cells = {(r.cell_x, r.cell_y): r.cell_edges for r in tract_cells(polygon, 1.0).collect()}
    border = {(x, y) for x in range(11) for y in range(11) if x in (0, 10) or y in (0, 10)}
    around_hole = {(x, y) for x in range(3, 8) for y in range(3, 8)}
    in_hole = {(x, y) for x in range(4, 7) for y in range(4, 7)}
    assert {c for c, edges in cells.items() if edges} == border | (around_hole - in_hole)
    assert {c for c, edges in cells.items() if edges is None} == {
        (x, y) for x in range(1, 10) for y in range(1, 10)} - around_hole


def test_comparables_against_all_pairs(spark):
    """A dense quarter, many listings at one point, lone ones far away, and kinds with too few to choose from."""
    random = Random(5)
    places = ([(40 + random.gauss(0, 0.002), -75 + random.gauss(0, 0.002)) for _ in range(150)] + [(40.01, -75.01)] * 40
              + [(40.3 + random.random(), -74 + random.random()) for _ in range(12)] + [(0.0, 180.0), (0.0, -179.9999), (-89.0, 5.0)])
    rows = [("c", DAYS[0], f"l{i}", "Entire home" if i % 2 else " entire HOME", 2.0, lat, lon,
             (None, math.nan, math.inf, 0.0)[i % 4] if i % 7 == 0 else float(i % 50)) for i, (lat, lon) in enumerate(places)]
    rows += [("c", DAYS[0], f"few{i}", None, None, 40.0, -75.0 + i, 100.0 * i) for i in range(3)]
    rows += [("c", DAYS[1], "alone", "Entire home", 2.0, 40.0, -75.0, 9.0), ("c", DAYS[0], "l1", "Z", 9.0, 1.0, 1.0, 1.0)]
    silver = spark.createDataFrame(rows, "city string, snapshot_date date, listing_id string, room_type string, accommodates "
                                         "double, latitude double, longitude double, estimated_revenue_l365d double")
    found = {(r.snapshot_date, r.listing_id): r for r in supply.comparable_listings(silver).collect()}
    assert len(found) == len(rows) - 1
    for _, day, name, room, size, lat, lon, revenue in rows[:-1]:
        others = sorted((metres((lat, lon), r[5:7]), r[2], r[7]) for r in rows[:-1]
                        if r[1] == day and r[2] != name and r[4] == size and r[7] is not None and math.isfinite(r[7]))[:10]
        row = found[day, name]
        assert row.comparables == [o[1] for o in others]
        assert row.farthest_m == (others[-1][0] if others else None)
        middle = median(o[2] for o in others) if others else None
        assert row.comparable_revenue == middle
        if revenue is None or not middle:
            assert row.revenue_ratio is None
        elif math.isfinite(revenue):
            assert row.revenue_ratio == pytest.approx(revenue / middle)


def test_comparables_of_no_listings(spark):
    silver = spark.createDataFrame([], "city string, snapshot_date date, listing_id string, room_type string, accommodates "
                                       "double, latitude double, longitude double, estimated_revenue_l365d double")
    assert supply.comparable_listings(silver).collect() == []


def test_nearest_across_blocks(spark, monkeypatch):
    """Many small blocks, one dense quarter and lone places around: each point looks in few blocks and finds all."""
    random = Random(7)
    spots = ([(40 + random.gauss(0, 0.01), -75 + random.gauss(0, 0.01)) for _ in range(600)]
             + [(40 + random.gauss(0, 0.0003), -75.03) for _ in range(300)]
             + [(40 + random.random() * 3, -75 + random.random() * 3) for _ in range(20)] + [(-40.0, 105.0)])
    rows = [(1 + (i % 10 == 0), lat, lon, f"l{i}", float(i)) for i, (lat, lon) in enumerate(spots)]
    candidates = spark.createDataFrame(rows, "kind long, latitude double, longitude double, listing_id string, revenue double")
    asked, search = [], nearest._search
    monkeypatch.setattr(nearest, "_search", lambda asks, *rest: asked.append(asks.count()) or search(asks, *rest))
    found = nearest.nearest_candidates(candidates, candidates, 5, crowd=100).collect()
    assert len(found) == len(spots)
    for row in found:
        expected = sorted((metres((row.latitude, row.longitude), r[1:3]), r[3], r[4]) for r in rows if r[0] == row.kind)[:5]
        assert [tuple(n) for n in row.near] == expected
    assert sum(asked) < 4 * len(spots)
