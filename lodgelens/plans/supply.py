"""Where listings concentrate, which are put up again, and what their neighbourhoods are called."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lodgelens.operators.joins import broadcast_if_small
from lodgelens.operators.nearest import EARTH_RADIUS_M, nearest_candidates, stored
from lodgelens.plans.gold import NB
from lodgelens.plans.silver import prune_tracts_to_city
from lodgelens.plans.silver_source import silver_of
from lodgelens.sources.tables import Inputs

SIGNIFICANT = 1.96  # standard deviations beyond which a tract is a hot or a cold spot


# ----------------------------------------------------------------------------
# One clean name for each neighbourhood
# ----------------------------------------------------------------------------

def _most_frequent(rows: DataFrame, keys: list[str], value: str, count: Column, name: str) -> DataFrame:
    """Of each key the ``value`` with the highest count; of several the first by code point."""
    return (rows.groupBy(*keys, value).agg(count.alias("_n")).groupBy(*keys)
            .agg(F.min(F.struct(-F.col("_n"), F.col(value).alias("_value"))).alias("_first"))
            .select(*keys, F.col("_first._value").alias(name)))


def repair_neighbourhoods(silver: DataFrame) -> DataFrame:
    """Every silver row with one clean neighbourhood name.

    Spellings that differ only in case or outer spaces get the most frequent
    one of them in their city.  A row without a name gets the one most
    frequent in its tract.  ``source`` says what happened: ``given`` (as it
    was), ``respelled``, ``tract`` (filled in) or ``none`` (still without).
    """
    spelling = F.trim(NB)
    rows = (silver.select("city", "snapshot_date", "listing_id", "tract_geoid", NB)
            .withColumn("_spelling", F.when(spelling != "", spelling)).withColumn("_key", F.lower("_spelling")))
    # One small row for each spelling and tract; everything else comes from these.
    counts = (rows.filter(F.col("_key").isNotNull()).groupBy("city", "tract_geoid", "_key", "_spelling")
              .agg(F.count(F.lit(1)).alias("n")))
    names = broadcast_if_small(_most_frequent(counts, ["city", "_key"], "_spelling", F.sum("n"), "_name"))
    by_tract = broadcast_if_small(_most_frequent(
        counts.filter(F.col("tract_geoid").isNotNull()).join(names, ["city", "_key"]),
        ["city", "tract_geoid"], "_name", F.sum("n"), "_tract_name"))
    named = rows.join(names, ["city", "_key"], "left").join(by_tract, ["city", "tract_geoid"], "left")
    source = (F.when(F.col("_name").isNull(), F.when(F.col("_tract_name").isNull(), "none").otherwise("tract"))
              .when(F.col("_name") == F.col(NB), "given").otherwise("respelled"))
    return named.select("city", "snapshot_date", "listing_id", "tract_geoid", NB,
                        F.coalesce("_name", "_tract_name").alias("neighbourhood_name"), source.alias("source"))


# ----------------------------------------------------------------------------
# Listings put up again under a new id
# ----------------------------------------------------------------------------

def distance_m(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Great-circle distance in whole metres between points in degrees."""
    lat1, lon1, lat2, lon2 = map(F.radians, (lat1, lon1, lat2, lon2))
    h = F.pow(F.sin((lat2 - lat1) / 2), 2) + F.cos(lat1) * F.cos(lat2) * F.pow(F.sin((lon2 - lon1) / 2), 2)
    return F.round(2 * EARTH_RADIUS_M * F.asin(F.least(F.sqrt(h), F.lit(1.0)))).cast("long")


def _cubes(lat: str, lon: str, size: float | Column, reach: float | Column = 0.0) -> Column:
    """Cubes of side ``size`` metres, on a grid through the globe, that lie within ``reach`` of a point.

    Unlike cells of degrees they are equally large everywhere, and have no seam.
    The grid starts outside the globe, so one cube of four radii holds it whole.
    """
    lat, lon = F.radians(lat), F.radians(lon)
    axes = F.cos(lat) * F.cos(lon), F.cos(lat) * F.sin(lon), F.sin(lat)
    x, y, z = (F.sequence(*(F.floor((EARTH_RADIUS_M * (axis + 2) + side) / size) for side in (-reach, reach))) for axis in axes)
    return F.flatten(F.transform(x, lambda i: F.flatten(F.transform(y, lambda j: F.transform(
        z, lambda k: F.struct(i.alias("i"), j.alias("j"), k.alias("k")))))))


def relisted_properties(silver: DataFrame, max_distance_m: int = 150) -> DataFrame:
    """Listings that start after another of the same host and room type ended at the same place.

    A listing lasts from its first to its last snapshot in its city.  Of
    several predecessors the one that ended last counts, then the nearest,
    then the first id.  Listings at one point are matched as one, and points
    meet only within cubes a few times as large as the distance, so a host
    with very many listings makes no group of all pairs.
    """
    day = F.unix_date("snapshot_date")
    details = ["host_id", "room_type", "latitude", "longitude"]
    lives = silver.groupBy("city", "listing_id").agg(
        F.min(F.struct(day.alias("day"), *details)).alias("first"),
        F.min(F.struct((-day).alias("day"), *details)).alias("last"))

    def places(end: str, sign: int, date: str) -> DataFrame:
        at = lives.select("city", "listing_id", F.date_from_unix_date(sign * F.col(f"{end}.day")).alias(date), f"{end}.*")
        return (at.withColumn("room", F.lower(F.trim("room_type"))).drop("day", "room_type")
                .filter(F.col("host_id").isNotNull() & F.col("room").isNotNull()))

    point = ["city", "host_id", "room", "latitude", "longitude"]
    size, reach = 4.0 * max_distance_m, max_distance_m + 1.0  # distances are rounded
    ended = (places("last", -1, "ended").groupBy(*point, "ended").agg(F.min("listing_id").alias("previous_listing_id"))
             .withColumnsRenamed({"latitude": "_lat", "longitude": "_lon"})
             .withColumn("cube", F.explode(_cubes("_lat", "_lon", size, reach))))
    later = places("first", 1, "started")
    started = later.select(*point, "started").distinct().withColumn("cube", F.explode(_cubes("latitude", "longitude", size)))
    metres = distance_m(F.col("_lat"), F.col("_lon"), F.col("latitude"), F.col("longitude"))
    matches = (started.join(ended, ["city", "host_id", "room", "cube"])
               .filter(F.col("ended") < F.col("started")).withColumn("distance_m", metres)
               .filter(F.col("distance_m") <= max_distance_m))
    best = matches.groupBy(*point, "started").agg(F.min(F.struct(
        (-F.unix_date("ended")).alias("age"), "distance_m", "previous_listing_id", "ended")).alias("best"))
    return later.join(best, [*point, "started"]).select(
        "city", "listing_id", "best.previous_listing_id", "host_id", "best.ended", "started", "best.distance_m")


# ----------------------------------------------------------------------------
# Nearest comparable listings
# ----------------------------------------------------------------------------

NEAREST = 10


def comparable_listings(silver: DataFrame, nearest: int = NEAREST) -> DataFrame:
    """Each listing's revenue beside that of the nearest listings of the same size and room type.

    A listing with several rows in a snapshot counts with the smallest of
    them.  Comparable are other listings with a finite revenue, in the same
    snapshot; ``comparables`` has fewer than ``nearest`` only if there are no
    more.  Unknown sizes and room types are alike.
    """
    details = ["room_type", "accommodates", "latitude", "longitude", "estimated_revenue_l365d"]
    group = F.to_json(F.struct("city", "snapshot_date", "accommodates", F.lower(F.trim("room_type")).alias("room"))).alias("_group")
    # Groups are numbered, since every step of the search carries them with each listing.
    kinds = broadcast_if_small(silver.select(group).distinct().withColumn("kind", F.monotonically_increasing_id()))
    rows = (silver.groupBy("city", "snapshot_date", "listing_id").agg(F.min(F.struct(*details)).alias("first"))
            .select("city", "snapshot_date", "listing_id", "first.*").withColumn("_group", group).join(kinds, "_group"))
    rows = stored(rows.select("city", "snapshot_date", "listing_id", F.col("estimated_revenue_l365d").alias("revenue"),
                              "kind", "latitude", "longitude"))
    finite = F.col("revenue").isNotNull() & ~F.isnan("revenue") & (F.abs("revenue") < float("inf"))
    # One more than asked for, since a listing may be among the nearest to its own place.
    wanted = nearest + 1
    # No point needs more than the first of those at another one.
    by_id = Window.partitionBy("kind", "latitude", "longitude").orderBy("listing_id")
    candidates = (rows.filter(finite).select("kind", "latitude", "longitude", "listing_id", "revenue")
                  .withColumn("_n", F.row_number().over(by_id)).filter(F.col("_n") <= wanted).drop("_n"))
    near = nearest_candidates(rows, stored(candidates), wanted)
    others = F.slice(F.filter("near", lambda x: x["listing_id"] != F.col("listing_id")), 1, nearest)
    found = (rows.join(near, ["kind", "latitude", "longitude"], "left")
             .withColumn("others", F.coalesce(others, F.array().cast("array<struct<metres:long,listing_id:string,revenue:double>>"))))
    values = F.array_sort(F.transform("others", lambda x: x["revenue"]))
    middle = lambda shift: F.get(values, F.floor((F.size(values) + shift) / 2).cast("int"))
    median = (middle(-1) + middle(0)) / 2
    return found.withColumn("comparable_revenue", median).select(
        "city", "snapshot_date", "listing_id", "revenue", F.transform("others", lambda x: x["listing_id"]).alias("comparables"),
        F.get("others", F.size("others") - 1)["metres"].alias("farthest_m"), "comparable_revenue",
        F.try_divide("revenue", "comparable_revenue").alias("revenue_ratio"))


# ----------------------------------------------------------------------------
# Tracts amid many or few listings
# ----------------------------------------------------------------------------

def touching_tracts(tracts: DataFrame, shapes: DataFrame) -> DataFrame:
    """Pairs ``tract_geoid, neighbour`` of a city's tracts that share a vertex; each tract is its own neighbour.

    ``tracts`` lists boundary records as ``city, layer, record_no, tract_geoid``.
    """
    rings = shapes.dropDuplicates(["layer", "record_no"]).select("layer", "record_no", "rings")
    corners = (tracts.join(rings, ["layer", "record_no"])
               .select("city", "tract_geoid", F.explode(F.flatten("rings")).alias("p"))
               .select("city", "tract_geoid", "p.x", "p.y").distinct())
    others = corners.withColumnRenamed("tract_geoid", "neighbour")
    own = tracts.select("city", "tract_geoid", F.col("tract_geoid").alias("neighbour"))
    return corners.join(others, ["city", "x", "y"]).select("city", "tract_geoid", "neighbour").unionByName(own).distinct()


def listing_hotspots(silver: DataFrame, tracts: DataFrame, shapes: DataFrame, manifest: DataFrame) -> DataFrame:
    """Getis-Ord Gi* of listings per tract and snapshot: is the surrounding supply unusually high or low?

    ``z_score`` compares the listings of a tract and its neighbours with what
    so many tracts of the city would hold on average.  It is NULL where all
    tracts are alike or neighbours of each other.
    """
    listings = silver.groupBy("city", "snapshot_date", "tract_geoid").agg(F.count_distinct("listing_id").alias("listings"))
    grid = tracts.select("city", "tract_geoid").distinct().join(manifest.select("city", "snapshot_date").distinct(), "city")
    counts = (grid.join(listings, ["city", "snapshot_date", "tract_geoid"], "left")
              .withColumn("listings", F.coalesce("listings", F.lit(0))))
    city = counts.groupBy("city", "snapshot_date").agg(
        F.count(F.lit(1)).alias("n"), F.avg("listings").alias("m"), F.stddev_pop("listings").alias("s"),
        (F.min("listings") == F.max("listings")).alias("alike"))
    around = (touching_tracts(tracts, shapes)
              .join(counts.withColumnRenamed("tract_geoid", "neighbour"), ["city", "neighbour"])
              .groupBy("city", "snapshot_date", "tract_geoid")
              .agg(F.sum("listings").alias("sum"), F.count(F.lit(1)).alias("neighbours")))
    n, k = F.col("n"), F.col("neighbours")
    z = (F.col("sum") - k * F.col("m")) / (F.col("s") * F.sqrt((n * k - k * k) / (n - 1)))
    scored = (counts.join(around, ["city", "snapshot_date", "tract_geoid"]).join(city, ["city", "snapshot_date"])
              .withColumn("z_score", F.when(~F.col("alike") & (k < n), F.round(z, 6))))
    spot = F.when(F.col("z_score") >= SIGNIFICANT, "hot").when(F.col("z_score") <= -SIGNIFICANT, "cold").otherwise("none")
    return scored.select("city", "snapshot_date", "tract_geoid", "listings", "neighbours", "z_score", spot.alias("hotspot"))


# ----------------------------------------------------------------------------
# Jobs over an input root
# ----------------------------------------------------------------------------

def run_neighbourhood_repair(spark: SparkSession, root: str) -> DataFrame:
    return repair_neighbourhoods(silver_of(spark, root))


def run_relisted_properties(spark: SparkSession, root: str) -> DataFrame:
    return relisted_properties(silver_of(spark, root))


def run_comparable_listings(spark: SparkSession, root: str) -> DataFrame:
    return comparable_listings(silver_of(spark, root))


def run_listing_hotspots(spark: SparkSession, root: str) -> DataFrame:
    i = Inputs(spark, root)
    # Bounded by geography; stored, since several steps start from it.
    tracts = broadcast_if_small(prune_tracts_to_city(i.snapshots, i.manifest, i.shapes))
    return listing_hotspots(silver_of(spark, root), tracts, i.shapes, i.manifest)
