"""The nearest of many places on the globe, for many points at once.

Space is cut into cubes, halved until each holds a bounded number of
candidates.  A point first looks in its own block; the distance found there
says which other blocks can hold anything nearer.  So a point and a candidate
each travel about once, and no task holds more than a block.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lodgelens.operators.joins import broadcast_if_small
from lodgelens.session import checkpoint_root, ship_package

EARTH_RADIUS_M = 6_371_000.0
CROWD = 1_000  # candidates beyond which a block is halved

_CUBE_M = 16.0  # side of the smallest cubes; each level doubles it
_TOP_LEVEL = 21  # one cube this large holds the globe
_LEVELS_AT_ONCE = 5
_POINTS_TOGETHER = 20_000  # more points than this share a block's work between tasks
_MARGIN_M = 2.0  # distances are rounded to metres, and straight lines a little inexact
_AXES = ("i", "j", "k")
_NEAR = "array<struct<metres:long,listing_id:string,revenue:double>>"


def stored(df: DataFrame) -> DataFrame:
    """``df`` computed once and written to the session's shared checkpoint folder."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint()


# ----------------------------------------------------------------------------
# Blocks of bounded size
# ----------------------------------------------------------------------------

def _position(lat: str, lon: str) -> list[Column]:
    """Metres along three axes through the globe, all positive."""
    lat, lon = F.radians(lat), F.radians(lon)
    return [EARTH_RADIUS_M * (axis + 2) for axis in (F.cos(lat) * F.cos(lon), F.cos(lat) * F.sin(lon), F.sin(lat))]


def _in_smallest_cubes(rows: DataFrame) -> DataFrame:
    return rows.withColumns({a: F.floor(p / _CUBE_M) for a, p in zip(_AXES, _position("latitude", "longitude"))})


def _at_levels(rows: DataFrame, levels: list[int]) -> DataFrame:
    """Each row once for each level, with the cube there that holds its smallest one."""
    leveled = rows.withColumn("level", F.explode(F.array(*map(F.lit, levels)).cast("array<int>")))
    return leveled.withColumns({a: F.call_function("shiftright", F.col(a), F.col("level")) for a in _AXES})


def _crowded_cubes(candidates: DataFrame, most: int) -> DataFrame:
    """Cubes with more than ``most`` candidates, from the largest down; only rows in one are counted in smaller ones."""
    cubes, found, inside = candidates.select("kind", *_AXES), None, candidates.select("kind", *_AXES)
    for top in range(_TOP_LEVEL, -1, -_LEVELS_AT_ONCE):
        levels = list(range(max(top - _LEVELS_AT_ONCE + 1, 0), top + 1))
        crowded = broadcast_if_small(_at_levels(inside, levels).groupBy("kind", "level", *_AXES)
                                     .agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") > most).drop("n"))
        found = crowded if found is None else found.unionByName(crowded)
        lowest = crowded.filter(F.col("level") == levels[0]).drop("level")
        if lowest.isEmpty():
            break
        shifted = [F.shiftright(cubes[a], levels[0]) == lowest[a] for a in _AXES]
        inside = cubes.join(F.broadcast(lowest), [cubes["kind"] == lowest["kind"], *shifted], "left_semi")
    return found


def _blocks(candidates: DataFrame, most: int) -> DataFrame:
    """Numbered cubes that together hold every place once, none with more than ``most`` candidates if it can be halved."""
    cube = ["kind", "level", *_AXES]
    crowded = broadcast_if_small(_crowded_cubes(candidates, most))
    halves = crowded.filter(F.col("level") > 0).withColumn("level", F.col("level") - 1)
    for a in _AXES:
        halves = halves.withColumn(a, F.explode(F.array(2 * F.col(a), 2 * F.col(a) + 1)))
    whole = candidates.select("kind").distinct().select(
        "kind", F.lit(_TOP_LEVEL).alias("level"), *[F.lit(0).cast("long").alias(a) for a in _AXES])
    blocks = (whole.unionByName(halves).join(crowded, cube, "left_anti")
              .unionByName(crowded.filter(F.col("level") == 0)))
    return broadcast_if_small(blocks.withColumn("block", F.monotonically_increasing_id()))


# ----------------------------------------------------------------------------
# Search within a block
# ----------------------------------------------------------------------------

def _radians(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    return tuple(np.radians(table[c].to_numpy()) for c in ("latitude", "longitude"))


def _straight_distances(points: pa.Table, candidates: pa.Table) -> Iterator[tuple[int, np.ndarray]]:
    """Metres through the globe from some points at a time to all candidates, with the first point's index."""
    def places(table: pa.Table) -> np.ndarray:
        lat, lon = _radians(table)
        return EARTH_RADIUS_M * np.stack([np.cos(lat) * np.cos(lon), np.cos(lat) * np.sin(lon), np.sin(lat)], axis=1)

    there = places(candidates)
    middle = there.mean(axis=0)  # small numbers keep the squares exact
    there, here = there - middle, places(points) - middle
    squares, step = (there ** 2).sum(axis=1), max(1, 2_000_000 // len(there))
    for start in range(0, len(here), step):
        some = here[start:start + step]
        yield start, np.sqrt(np.maximum((some ** 2).sum(axis=1)[:, None] + squares - 2 * some @ there.T, 0))


def _reach_in_block(k: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """Adds ``reach``, the distance of the k-th nearest candidate; NULL if there are fewer."""
    def search(points: pa.Table, candidates: pa.Table) -> pa.Table:
        reach = np.full(len(points), np.nan)
        if len(candidates) >= k:
            for start, metres in _straight_distances(points, candidates):
                reach[start:start + len(metres)] = np.partition(metres, k - 1, axis=1)[:, k - 1]
        return points.drop_columns(["part"]).append_column("reach", pa.array(reach, from_pandas=True))

    return search


def _nearest_in_block(k: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """Adds ``near``, the k nearest candidates by whole metres on the ground and then by id."""
    def search(points: pa.Table, candidates: pa.Table) -> pa.Table:
        candidates = candidates.take(pc.sort_indices(candidates["listing_id"])).combine_chunks()
        rows, columns = [np.empty(0, int)], [np.empty(0, int)]
        for start, metres in _straight_distances(points, candidates) if len(candidates) else ():
            if len(candidates) > k:
                close = metres <= np.partition(metres, k - 1, axis=1)[:, k - 1:k] + _MARGIN_M
            else:
                close = np.ones(metres.shape, bool)
            row, column = np.nonzero(close)
            rows.append(row + start)
            columns.append(column)
        row, column = np.concatenate(rows), np.concatenate(columns)
        (lat1, lon1), (lat2, lon2) = ([x[at] for x in _radians(t)] for t, at in ((points, row), (candidates, column)))
        h = np.sin((lat2 - lat1) / 2) ** 2 + np.cos(lat1) * np.cos(lat2) * np.sin((lon2 - lon1) / 2) ** 2
        metres = np.floor(2 * EARTH_RADIUS_M * np.arcsin(np.minimum(np.sqrt(h), 1)) + 0.5).astype(np.int64)
        order = np.lexsort((column, metres, row))
        row, column, metres = row[order], column[order], metres[order]
        first = np.searchsorted(row, np.arange(len(points) + 1))
        kept = np.arange(len(row)) - first[row] < k
        found = candidates.take(pa.array(column[kept])).combine_chunks()
        values = [found[c].combine_chunks() for c in ("listing_id", "revenue")]
        near = pa.StructArray.from_arrays([pa.array(metres[kept]), *values], ["metres", "listing_id", "revenue"])
        ends = np.minimum(np.diff(first), k).cumsum()
        offsets = pa.array(np.concatenate([[0], ends]).astype(np.int32))
        return (points.select(["kind", "latitude", "longitude"])
                .append_column("near", pa.ListArray.from_arrays(offsets, near)))

    return search


def _search(asks: DataFrame, candidates: DataFrame, search: Callable, schema: str) -> DataFrame:
    """``search`` run on the points that ask in a block and the block's candidates."""
    ship_package(asks.sparkSession)
    shares = broadcast_if_small(asks.groupBy("block").agg(F.ceil(F.count(F.lit(1)) / _POINTS_TOGETHER).alias("parts")))
    points = (asks.join(shares, "block")
              .withColumn("part", F.pmod(F.xxhash64("latitude", "longitude"), "parts")).drop("parts"))
    there = (candidates.join(shares, "block")
             .withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1))))
    # Both may come from one table, and Spark has to tell their columns apart.
    there = there.select(*[F.col(c).alias(c) for c in (*candidates.columns, "part")])
    return points.groupBy("block", "part").cogroup(there.groupBy("block", "part")).applyInArrow(search, schema)


# ----------------------------------------------------------------------------
# All points
# ----------------------------------------------------------------------------

def _gap(low: Column, high: Column, other_low: Column, other_high: Column) -> Column:
    return F.greatest(F.lit(0.0), other_low - high, low - other_high)


def nearest_candidates(points: DataFrame, candidates: DataFrame, k: int, crowd: int = CROWD) -> DataFrame:
    """The ``k`` candidates nearest to each distinct point, as structs ``near`` sorted by distance and id.

    Both have ``kind`` (a long), ``latitude`` and ``longitude``; candidates
    also ``listing_id`` and ``revenue``.  Only equal kinds are compared, and a
    point of a kind without candidates is left out.  ``crowd`` is the number
    of candidates beyond which a block is halved.
    """
    place = ["kind", "latitude", "longitude"]
    candidates = _in_smallest_cubes(candidates)
    blocks = _blocks(candidates, max(crowd, k))
    levels = [row.level for row in blocks.select("level").distinct().collect()]  # at most one row for each level

    def placed(rows: DataFrame) -> DataFrame:
        return _at_levels(rows, levels or [_TOP_LEVEL]).join(blocks, ["kind", "level", *_AXES]).drop(*_AXES)

    candidates = stored(placed(candidates).select("block", "latitude", "longitude", "listing_id", "revenue"))
    asking = stored(placed(_in_smallest_cubes(points.select(*place).distinct())).select(*place, "level", "block"))
    # A kind in one block needs no other. Else the cube twice as large as a block holds k candidates.
    alone = F.col("level") == _TOP_LEVEL
    size = _CUBE_M * F.pow(F.lit(2.0), "level")
    first = _search(asking.filter(~alone), candidates.select("block", "latitude", "longitude"), _reach_in_block(k),
                    "kind long, latitude double, longitude double, level int, block long, reach double")
    reached = stored(first.select(*place, "block", (F.coalesce("reach", 2 * math.sqrt(3) * size) + _MARGIN_M).alias("reach")))

    sides = {f"{a}_low": F.col(a) * size for a in _AXES} | {f"{a}_high": (F.col(a) + 1) * size for a in _AXES}
    boxes = blocks.filter(~alone).select("kind", "block", *[c.alias(name) for name, c in sides.items()])
    own = boxes.join(reached.groupBy("block").agg(F.max("reach").alias("widest")), "block")
    held = boxes.join(candidates.select("block").distinct(), "block").withColumnsRenamed(
        {c: f"other_{c}" for c in ("block", *sides)})
    apart = sum(F.pow(_gap(*[F.col(f"{o}{a}_{s}") for o in ("", "other_") for s in ("low", "high")]), F.lit(2)) for a in _AXES)
    beside = broadcast_if_small(own.join(held, "kind").filter(apart <= F.pow("widest", F.lit(2)))
                                .select("block", "other_block", *[f"other_{c}" for c in sides]))
    away = sum(F.pow(_gap(p, p, F.col(f"other_{a}_low"), F.col(f"other_{a}_high")), F.lit(2))
               for a, p in zip(_AXES, _position("latitude", "longitude")))
    asks = (reached.join(beside, "block").filter(away <= F.pow("reach", F.lit(2)))
            .select(*place, F.col("other_block").alias("block"))
            .unionByName(asking.filter(alone).select(*place, "block")))
    found = _search(asks, candidates, _nearest_in_block(k), f"kind long, latitude double, longitude double, near {_NEAR}")
    return found.groupBy(*place).agg(F.slice(F.array_sort(F.flatten(F.collect_list("near"))), 1, k).alias("near"))
