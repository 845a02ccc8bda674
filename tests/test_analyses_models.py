import math
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from lodgelens.operators.graph import component_sizes, connected_components
from lodgelens.plans import analytics, silver
from lodgelens.plans.gold import FACT_NEIGHBORHOOD_MONTH_SQL, LISTING_FACT_DEF, with_facts
from lodgelens.plans.silver_source import gold_of, silver_of
from lodgelens.sources.tables import Inputs, current_rows
from tests.support import assert_same_rows, duckdb_rows

ANALYSES = [n[4:] for n in dir(analytics) if n.startswith("run_") and hasattr(analytics, n[4:].upper() + "_SQL")]


@pytest.mark.parametrize("name", sorted(ANALYSES))
def test_analysis_matches_reference(spark, sf001, name):
    assert_same_rows(getattr(analytics, "run_" + name)(spark, sf001), sf001,
                     getattr(analytics, name.upper() + "_SQL"), ordered=(name == "preview_facts"))


@pytest.mark.parametrize("name", ["listing_churn", "listing_history_scd2", "host_transfer_components",
                                  "tract_coverage_report", "redelivery_resolution"])
def test_analysis_matches_reference_on_odd_rows(spark, odd, name):
    assert_same_rows(getattr(analytics, "run_" + name)(spark, odd), odd,
                     getattr(analytics, name.upper() + "_SQL"))


def test_approx_distinct_within_bounds(spark, sf001):
    got = {(r.city, r.neighbourhood_cleansed, r.year, r.month): r.approx_listings
           for r in analytics.run_approx_distinct_listings(spark, sf001).collect()}
    names, rows = duckdb_rows(sf001, FACT_NEIGHBORHOOD_MONTH_SQL)
    exact = {tuple(r[:4]): r[4] for r in rows}
    assert set(got) == set(exact)
    errors = [abs(got[k] - exact[k]) / exact[k] for k in exact if exact[k]]
    assert max(errors) <= 0.10
    assert sum(e <= 0.06 for e in errors) >= 0.99 * len(errors)


def test_approx_median_rank_bound(spark, sf001):
    got = {tuple(r[:5]): r.approx_median for r in analytics.run_approx_median_revenue(spark, sf001).collect()}
    names, rows = duckdb_rows(sf001, with_facts(LISTING_FACT_DEF) + """
        SELECT city, neighbourhood_cleansed, year, month, room_type, list(estimated_revenue_l365d)
        FROM fls WHERE estimated_revenue_l365d IS NOT NULL GROUP BY ALL""")
    assert len(got) == len(rows)
    for r in rows:
        values = sorted(r[5])
        n = len(values)
        tol = max(1, math.floor(0.01 * n))
        m = got[tuple(r[:5])]
        assert m in values
        lo, hi = values.index(m), n - 1 - values[::-1].index(m)
        middle = (n - 1) / 2
        assert lo - tol <= middle + 0.5 and hi + tol >= middle - 0.5


def test_heavy_hosts_bounds(spark, sf001):
    i = Inputs(spark, sf001)
    rows = current_rows(i.snapshots, i.manifest)
    n = rows.count()
    exact = {r.host_id: r["count"] for r in rows.filter(F.col("host_id").isNotNull())
             .groupBy("host_id").count().collect()}
    got = {r.host_id: r.approx_rows for r in analytics.approx_heavy_hosts(rows).collect()}
    assert {h for h, c in exact.items() if c >= 0.01 * n} <= set(got)
    assert all(exact[h] >= 0.005 * n and exact[h] <= got[h] <= exact[h] + 0.005 * n for h in got)


def test_connected_components_brute_force(spark):
    edges = [("a", "b"), ("b", "c"), ("d", "e"), ("f", "f"), ("c", "a"), ("x", "y"), ("y", "z"), ("z", "w")]
    df = spark.createDataFrame(edges, "src string, dst string")
    got = {r.vertex: (r.component, r.size)
           for r in component_sizes(connected_components(df)).collect()}
    adj = defaultdict(set)
    for a, b in edges:
        adj[a].add(b)
        adj[b].add(a)
    for v in adj:
        seen, stack = {v}, [v]
        while stack:
            for w in adj[stack.pop()] - seen:
                seen.add(w)
                stack.append(w)
        assert got[v] == (min(seen), len(seen))


def test_pruned_tracts_cover_every_match(spark, sf001):
    pruned = {(r.city, r.tract_geoid) for r in silver.run_prune_tracts_to_city(spark, sf001).collect()}
    matched = {(r.city, r.tract_geoid) for r in silver.run_tract_assignment(spark, sf001)
               .filter(F.col("tract_geoid").isNotNull()).select("city", "tract_geoid").distinct().collect()}
    assert matched <= pruned
    boxes = {r.city: r for r in silver.run_city_bounding_boxes(spark, sf001).collect()}
    shapes = {(r.layer, r.record_no): r for r in spark.read.parquet(f"{sf001}/tract_shapes.parquet")
              .filter(F.col("rings").isNotNull()).collect()}
    for r in silver.run_prune_tracts_to_city(spark, sf001).collect():
        b = boxes[r.city]
        pts = [p for ring in shapes[(r.layer, r.record_no)].rings for p in ring]
        assert min(p.x for p in pts) <= b.maxx and max(p.x for p in pts) >= b.minx
        assert min(p.y for p in pts) <= b.maxy and max(p.y for p in pts) >= b.miny


def test_history_merge_closes_superseded_rows(spark):
    import datetime as dt

    from lodgelens.plans.analytics import merge_history, scd2_history
    d = [dt.date(2025, m, 1) for m in (3, 6, 9, 12)]
    schema = "city string, listing_id string, snapshot_date date, host_id string, room_type string, " \
             "neighbourhood_cleansed string"
    first = spark.createDataFrame([("c", "1", d[0], "h1", "r", "n"), ("c", "1", d[1], "h1", "r", "n"),
                                   ("c", "2", d[0], None, "r", "n")], schema)
    later = spark.createDataFrame([("c", "1", d[2], "h2", "r", "n"), ("c", "1", d[3], "h1", "r", "n"),
                                   ("c", "2", d[3], None, "r", "n")], schema)
    both = first.unionByName(later)
    merged = merge_history(scd2_history(first), both, later)
    rows = sorted(merged.collect(), key=repr)
    assert rows == sorted(scd2_history(both).collect(), key=repr)
    one = [(r.host_id, r.valid_from, r.valid_to, r.is_current) for r in rows if r.listing_id == "1"]
    assert sorted(one, key=repr) == sorted([("h1", d[0], d[2], False), ("h2", d[2], d[3], False),
                                            ("h1", d[3], None, True)], key=repr)
    assert [(r.valid_from, r.valid_to) for r in rows if r.listing_id == "2"] == [(d[0], None)]
    assert sorted(merge_history(merged, both, later).collect(), key=repr) == rows

    # Correcting a snapshot in the middle: the later one, with the old host, is current again.
    old = spark.createDataFrame([("c", "3", x, "h1", "r", "n") for x in d[:3]], schema)
    fix = spark.createDataFrame([("c", "3", d[1], "h2", "r", "n")], schema)
    states = old.filter(old.snapshot_date != d[1]).unionByName(fix)
    fixed = merge_history(scd2_history(old), states, fix).orderBy("valid_from").collect()
    assert [(r.host_id, r.valid_from, r.valid_to) for r in fixed] == [
        ("h1", d[0], d[1]), ("h2", d[1], d[2]), ("h1", d[2], None)]
