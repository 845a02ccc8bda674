"""Market analyses over the silver rows: supply churn, host structure, coverage.

All of these are aggregates, joins and windows over silver (or over the
current raw rows).  Windows only ever run over per-listing or per-city
aggregated rows, never over a key that could hold a large share of all
records; hot keys are handled by partial aggregation before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lodgelens.functions.bands import safe_ratio
from lodgelens.functions.parsing import parse_price
from lodgelens.operators.graph import component_sizes, connected_components
from lodgelens.operators.joins import broadcast_if_small
from lodgelens.operators.quantiles import exact_percentiles
from lodgelens.operators.spatial import DEFAULT_CELL_SIZE
from lodgelens.plans.gold import (LISTING_FACT_DEF, NB, NEIGHBORHOOD_FACT_DEF, preview, with_date_parts,
                                  with_facts)
from lodgelens.plans.silver import (ASSIGNED_CTE, CURRENT_ROWS_CTE, assign_tracts,
                                    valid_listing_rows)
from lodgelens.plans.silver_source import gold_of, silver_of
from lodgelens.session import checkpoint_root, table_folder
from lodgelens.sinks.writers import sink_full_overwrite
from lodgelens.sources.tables import FILE_KEY, Inputs, current_rows

# Standard room types reported in their own column, with the column names.
STANDARD_ROOM_TYPES = (
    ("entire_home", "Entire home/apt"),
    ("private_room", "Private room"),
    ("shared_room", "Shared room"),
    ("hotel_room", "Hotel room"),
)


# ----------------------------------------------------------------------------
# Supply over time
# ----------------------------------------------------------------------------

def listing_presence(silver: DataFrame) -> DataFrame:
    """One row per listing and snapshot it appears in, with its neighbourhood there
    (the smallest non-NULL name among its rows)."""
    return silver.groupBy("city", "snapshot_date", "listing_id").agg(F.min(NB).alias(NB))


def snapshot_sequence(manifest: DataFrame) -> DataFrame:
    """Each manifest snapshot of a city with the city's preceding manifest snapshot."""
    snaps = manifest.select("city", "snapshot_date").distinct()
    w = Window.partitionBy("city").orderBy("snapshot_date")
    return snaps.withColumn("prev_date", F.lag("snapshot_date").over(w))


def listing_churn(silver: DataFrame, manifest: DataFrame) -> DataFrame:
    """New, continuing and departed listings per city, snapshot and neighbourhood.

    A listing's presence in the previous manifest snapshot is moved forward
    onto the following snapshot and full-outer-joined with the current
    presence on (city, snapshot, listing).  Present, new and continuing
    listings count under their current neighbourhood, departed ones under
    their previous one.
    """
    seq = broadcast_if_small(snapshot_sequence(manifest))
    presence = listing_presence(silver)
    keys = ["city", "snapshot_date", "listing_id"]
    now = (presence.join(seq.select("city", "snapshot_date"), ["city", "snapshot_date"], "left_semi")
           .select(*keys, F.col(NB).alias("now_nb"), F.lit(True).alias("_now")))
    prev = (presence.withColumnRenamed("snapshot_date", "prev_date")
            .join(seq.filter(F.col("prev_date").isNotNull()), ["city", "prev_date"])
            .select(*keys, F.col(NB).alias("prev_nb"), F.lit(True).alias("_prev")))
    both = now.join(prev, keys, "full_outer")
    present_rows = both.filter(F.col("_now")).select(
        "city", "snapshot_date", F.col("now_nb").alias(NB),
        F.lit(1).alias("present"),
        F.when(F.col("_prev").isNull(), 1).otherwise(0).alias("new_listings"),
        F.when(F.col("_prev").isNull(), 0).otherwise(1).alias("continuing"),
        F.lit(0).alias("departed"))
    prev_rows = both.filter(F.col("_prev")).select(
        "city", "snapshot_date", F.col("prev_nb").alias(NB),
        F.lit(0).alias("present"), F.lit(0).alias("new_listings"), F.lit(0).alias("continuing"),
        F.when(F.col("_now").isNull(), 1).otherwise(0).alias("departed"))
    counts = ("present", "new_listings", "continuing", "departed")
    return (present_rows.unionByName(prev_rows)
            .groupBy("city", "snapshot_date", NB)
            .agg(*[F.sum(c).cast("bigint").alias(c) for c in counts]))


def listing_states(silver: DataFrame) -> DataFrame:
    """Per (city, listing, snapshot): the smallest (host, room type, neighbourhood) tuple."""
    state = F.min(F.struct("host_id", "room_type", NB)).alias("s")
    return (silver.groupBy("city", "listing_id", "snapshot_date").agg(state)
            .select("city", "listing_id", "snapshot_date", "s.host_id", "s.room_type", f"s.{NB}"))


def scd2_history(states: DataFrame) -> DataFrame:
    """Type-2 history: one row per run of consecutive own snapshots with equal state.

    ``valid_to`` is the first snapshot of the next different state (NULL for
    the current run).  Absence from a snapshot does not end a run.
    """
    w = Window.partitionBy("city", "listing_id").orderBy("snapshot_date")
    cols = ["host_id", "room_type", NB]
    changed = F.lit(False)
    for c in cols:
        changed = changed | ~F.col(c).eqNullSafe(F.lag(c).over(w))
    first = F.lag("snapshot_date").over(w).isNull()
    starts = (states.withColumn("_start", first | changed).filter(F.col("_start"))
              .select("city", "listing_id", *cols, F.col("snapshot_date").alias("valid_from")))
    w2 = Window.partitionBy("city", "listing_id").orderBy("valid_from")
    return (starts.withColumn("valid_to", F.lead("valid_from").over(w2))
            .withColumn("is_current", F.col("valid_to").isNull())
            .select("city", "listing_id", *cols, "valid_from", "valid_to", "is_current"))


def merge_history(history: DataFrame, states: DataFrame, changed: DataFrame) -> DataFrame:
    """Bring an existing type-2 history up to date with new or corrected snapshots.

    ``changed`` names the listings (``city``, ``listing_id``) that a delivery
    added, altered or removed; ``states`` holds the present states of all
    snapshots.  The rows of those listings are rebuilt from all their states,
    which closes superseded rows and undoes what a correction made wrong; the
    history of all other listings stays as it is.
    """
    touched = changed.select(F.col("city").alias("_city"), F.col("listing_id").alias("_listing")).distinct()
    same = F.col("city").eqNullSafe(F.col("_city")) & F.col("listing_id").eqNullSafe(F.col("_listing"))
    rebuilt = scd2_history(states.join(touched, same, "left_semi"))
    return history.join(touched, same, "left_anti").unionByName(rebuilt)


def room_type_mix(silver: DataFrame) -> DataFrame:
    """Distinct listings per standard room type, per city and snapshot."""
    per_listing = (silver.groupBy("city", "snapshot_date", "listing_id")
                   .agg(F.min("room_type").alias("room_type")))
    standard = [v for _, v in STANDARD_ROOM_TYPES]
    aggs = [F.count_if(F.col("room_type") == v).alias(name) for name, v in STANDARD_ROOM_TYPES]
    other = F.count_if(F.col("room_type").isNull() | ~F.col("room_type").isin(*standard)).alias("other")
    return per_listing.groupBy("city", "snapshot_date").agg(
        *aggs, other, F.count(F.lit(1)).alias("total"))


def city_snapshot_summary(silver: DataFrame) -> DataFrame:
    """Headline supply numbers per city and snapshot.

    Each distinct count reads its own column and counts values that are
    distinct already, so no row is multiplied.
    """
    key = ["city", "snapshot_date"]
    summary = silver.groupBy(*key).agg(F.avg("availability_365").alias("mean_availability"),
                                       F.sum("estimated_revenue_l365d").alias("total_revenue"))
    counted = {"listings": "listing_id", "hosts": "host_id", "neighbourhoods": NB}
    for name, column in counted.items():
        summary = summary.join(silver.select(*key, column).distinct().groupBy(*key).agg(F.count(column).alias(name)), key)
    return summary.select(*key, *counted, "mean_availability", "total_revenue")


# ----------------------------------------------------------------------------
# Hosts
# ----------------------------------------------------------------------------

def host_portfolio_size(silver: DataFrame) -> DataFrame:
    """Distinct listings, cities and first/last snapshot of every host."""
    hosted = silver.filter(F.col("host_id").isNotNull())
    listings = (hosted.groupBy("host_id", "listing_id")
                .agg(F.min("snapshot_date").alias("first"), F.max("snapshot_date").alias("last"))
                .groupBy("host_id").agg(F.count("listing_id").alias("listings"), F.min("first").alias("first_snapshot"),
                                        F.max("last").alias("last_snapshot")))
    cities = hosted.select("host_id", "city").distinct().groupBy("host_id").agg(F.count("city").alias("cities"))
    return listings.join(cities, "host_id").select("host_id", "listings", "cities", "first_snapshot", "last_snapshot")


def host_multi_city(silver: DataFrame) -> DataFrame:
    """Hosts with silver rows in two or more cities."""
    return (silver.filter(F.col("host_id").isNotNull()).groupBy("host_id").agg(
        F.sort_array(F.collect_set("city")).alias("cities"),
        F.count_distinct("listing_id").alias("listings"),
        F.count(F.lit(1)).alias("rows"))
        .filter(F.size("cities") >= 2))


def top_hosts_per_city(silver: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` hosts with most distinct listings in each city, and their share.

    Ranked with ``row_number() <= k``, which Spark turns into a per-partition
    top-k before the shuffle, so only ``k`` rows per city cross it.
    """
    per_host = (silver.filter(F.col("host_id").isNotNull())
                .groupBy("city", "host_id").agg(F.count_distinct("listing_id").alias("listings")))
    w = Window.partitionBy("city").orderBy(F.col("listings").desc(), F.col("host_id").asc())
    top = per_host.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k)
    city_totals = silver.groupBy("city").agg(F.count_distinct("listing_id").alias("_city_listings"))
    return (top.join(city_totals, "city")
            .select("city", "rank", "host_id", "listings",
                    safe_ratio(F.col("listings"), F.col("_city_listings")).alias("share")))


def host_share_by_snapshot(silver: DataFrame, k: int = 10) -> DataFrame:
    """Market consolidation over time: per city and snapshot, the share of distinct
    listings held by the largest host and by the ``k`` largest hosts.

    Host sizes are distinct listings per (city, snapshot, host); the top ``k``
    per snapshot is a window top-k, limited before its shuffle.
    """
    sizes = (silver.filter(F.col("host_id").isNotNull())
             .groupBy("city", "snapshot_date", "host_id")
             .agg(F.count_distinct("listing_id").alias("listings")))
    w = Window.partitionBy("city", "snapshot_date").orderBy(F.col("listings").desc(), F.col("host_id"))
    top = (sizes.withColumn("_rank", F.row_number().over(w)).filter(F.col("_rank") <= k)
           .groupBy("city", "snapshot_date")
           .agg(F.max("listings").alias("largest_host_listings"), F.sum("listings").alias("_top")))
    totals = silver.groupBy("city", "snapshot_date").agg(F.count_distinct("listing_id").alias("listings"))
    return (totals.join(top, ["city", "snapshot_date"], "left")
            .select("city", "snapshot_date", "listings",
                    F.coalesce("largest_host_listings", F.lit(0)).alias("largest_host_listings"),
                    safe_ratio(F.coalesce("largest_host_listings", F.lit(0)), F.col("listings"))
                    .alias("largest_host_share"),
                    safe_ratio(F.coalesce("_top", F.lit(0)), F.col("listings")).alias("top_hosts_share")))


def host_listing_transfers(silver: DataFrame) -> DataFrame:
    """Listings whose (smallest non-NULL) host changed between consecutive own snapshots."""
    hosts = silver.groupBy("city", "listing_id", "snapshot_date").agg(F.min("host_id").alias("host"))
    w = Window.partitionBy("city", "listing_id").orderBy("snapshot_date")
    return (hosts.withColumn("from_host", F.lag("host").over(w))
            .filter(F.col("from_host").isNotNull() & F.col("host").isNotNull()
                    & (F.col("from_host") != F.col("host")))
            .select("city", "listing_id", "snapshot_date", "from_host", F.col("host").alias("to_host")))


def host_transfer_components(transfers: DataFrame) -> DataFrame:
    """Groups of hosts linked by handing listings to each other.

    Every host in at least one transfer gets the smallest host id of its
    connected component (undirected) and the component's size.
    """
    comps = connected_components(transfers, "from_host", "to_host")
    return component_sizes(comps).select(F.col("vertex").alias("host_id"), "component", "size")


# ----------------------------------------------------------------------------
# Geography and income coverage
# ----------------------------------------------------------------------------

def income_coverage_report(silver: DataFrame) -> DataFrame:
    """Per city: tract-matched rows, those with income, tracts used and tracts lacking income."""
    matched = silver.filter(F.col("tract_geoid").isNotNull())
    rows = matched.groupBy("city").agg(
        F.count(F.lit(1)).alias("rows_with_tract"),
        F.count("median_income").alias("rows_with_income"))
    tracts = (matched.groupBy("city", "tract_geoid")
              .agg(F.count("median_income").alias("_with_income"))
              .groupBy("city").agg(F.count(F.lit(1)).alias("tracts_used"),
                                   F.count_if(F.col("_with_income") == 0).alias("tracts_without_income")))
    cities = silver.select("city").distinct()
    out = cities.join(rows, "city", "left").join(tracts, "city", "left")
    return out.select("city", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in
                                ("rows_with_tract", "rows_with_income", "tracts_used",
                                 "tracts_without_income")])


def neighbourhood_tract_crosswalk(silver: DataFrame) -> DataFrame:
    """Tracts of each neighbourhood's listings and each tract's share of its listings."""
    per_tract = silver.groupBy("city", NB, "tract_geoid").agg(
        F.count_distinct("listing_id").alias("listings"))
    per_nb = silver.groupBy("city", NB).agg(F.count_distinct("listing_id").alias("_nb_listings"))
    joined = per_tract.join(per_nb, (per_tract.city == per_nb.city) & per_tract[NB].eqNullSafe(per_nb[NB]))
    return joined.select(per_tract.city, per_tract[NB], "tract_geoid", "listings",
                         safe_ratio(F.col("listings"), F.col("_nb_listings")).alias("share"))


def tract_land_area(shapes: DataFrame, manifest: DataFrame) -> DataFrame:
    """Largest ALAND of each GEOID in each city's manifest layer(s)."""
    layers = manifest.select("city", F.col("tract_layer").alias("layer"),
                             F.col("tract_vintage").alias("vintage")).distinct()
    return (shapes.join(broadcast_if_small(layers), ["layer", "vintage"])
            .groupBy("city", F.col("GEOID").alias("tract_geoid")).agg(F.max("ALAND").alias("aland")))


def listing_density_by_tract(silver: DataFrame, shapes: DataFrame, manifest: DataFrame) -> DataFrame:
    """Distinct listings per square kilometre of land, per tract and month."""
    per_tract = (with_date_parts(silver.filter(F.col("tract_geoid").isNotNull()))
                 .groupBy("city", "tract_geoid", "year", "month")
                 .agg(F.count_distinct("listing_id").alias("listings")))
    land = broadcast_if_small(tract_land_area(shapes, manifest))
    joined = per_tract.join(land, ["city", "tract_geoid"], "left")
    km2 = F.col("aland").cast("double") / F.lit(1_000_000.0)
    return joined.select("city", "tract_geoid", "year", "month", "listings", km2.alias("land_km2"),
                         F.when(F.col("aland") > 0, F.col("listings") / km2).alias("density"))


def tract_coverage_report(rows: DataFrame, shapes: DataFrame, manifest: DataFrame,
                          cell_size: float = DEFAULT_CELL_SIZE) -> DataFrame:
    """Per city and snapshot: valid rows, rows matched, unmatched and in several tracts.

    Valid rows are first collapsed to distinct points with a multiplicity
    (copies of a point always get the same tracts), so the spatial join
    runs once per point and needs no synthetic row id.
    """
    valid = valid_listing_rows(rows.select("city", "snapshot_date", "id", "latitude", "longitude"))
    points = valid.groupBy("city", "snapshot_date", "longitude", "latitude").agg(
        F.count(F.lit(1)).alias("_copies"))
    placed = assign_tracts(points, shapes, manifest, cell_size)
    per_point = placed.groupBy("city", "snapshot_date", "longitude", "latitude", "_copies").agg(
        F.count("tract_geoid").alias("_tracts"))
    counts = per_point.groupBy("city", "snapshot_date").agg(
        F.sum("_copies").alias("valid_rows"),
        F.sum(F.when(F.col("_tracts") >= 1, F.col("_copies")).otherwise(0)).alias("matched_rows"),
        F.sum(F.when(F.col("_tracts") == 0, F.col("_copies")).otherwise(0)).alias("unmatched_rows"),
        F.sum(F.when(F.col("_tracts") >= 2, F.col("_copies")).otherwise(0)).alias("multi_rows"))
    tracts = placed.filter(F.col("tract_geoid").isNotNull()).groupBy("city", "snapshot_date").agg(
        F.count_distinct("tract_geoid").alias("distinct_tracts"))
    return (counts.join(tracts, ["city", "snapshot_date"], "left")
            .select("city", "snapshot_date", *[F.col(c).cast("bigint").alias(c) for c in
                    ("valid_rows", "matched_rows", "unmatched_rows", "multi_rows")],
                    F.coalesce("distinct_tracts", F.lit(0)).cast("bigint").alias("distinct_tracts")))


def revenue_quartiles(lfact: DataFrame) -> DataFrame:
    """Exact revenue quartiles (linear interpolation) per city, room type and month."""
    return exact_percentiles(lfact, ["city", "room_type", "year", "month"], "estimated_revenue_l365d",
                             [0.25, 0.5, 0.75], ["p25", "p50", "p75"])


# Licence status classes, in report order: a licence number, an exemption,
# a pending application, or nothing.
LICENSE_CLASSES = ("licensed", "exempt", "pending", "missing")


def license_status(license_text: F.Column) -> F.Column:
    """Class of a licence field: ``Exempt``/``pending`` (any case, outer spaces
    ignored), missing when NULL or blank, otherwise a licence number."""
    t = F.lower(F.trim(license_text))
    return (F.when(license_text.isNull() | (t == ""), "missing")
            .when(t == "exempt", "exempt").when(t == "pending", "pending").otherwise("licensed"))


def license_status_by_city(silver: DataFrame) -> DataFrame:
    """Distinct listings per licence class, per city and snapshot, and the licensed share.

    A listing counts once per snapshot, with the smallest licence text of its rows.
    """
    per_listing = (silver.groupBy("city", "snapshot_date", "listing_id")
                   .agg(F.min("license").alias("license"))
                   .withColumn("status", license_status(F.col("license"))))
    counts = per_listing.groupBy("city", "snapshot_date").agg(
        *[F.count_if(F.col("status") == c).alias(c) for c in LICENSE_CLASSES],
        F.count(F.lit(1)).alias("listings"))
    return counts.withColumn("licensed_share", safe_ratio(F.col("licensed"), F.col("listings")))


def nightly_price_by_neighbourhood(silver: DataFrame) -> DataFrame:
    """Listing rows with a parseable nightly price, and its exact median and mean,
    per city, neighbourhood, room type and month."""
    keys = ["city", NB, "room_type", "year", "month"]
    priced = with_date_parts(silver).withColumn("nightly_price", parse_price("price")) \
        .filter(F.col("nightly_price").isNotNull() & ~F.isnan("nightly_price"))
    means = priced.groupBy(*keys).agg(F.avg("nightly_price").alias("avg_price"))
    medians = exact_percentiles(priced, keys, "nightly_price", [0.5], ["median_price"])
    same = [means[k].eqNullSafe(medians[k]) for k in keys]
    return means.join(medians, same).select(
        *[means[k] for k in keys], F.col("n").alias("priced_rows"), "median_price", "avg_price")


# ----------------------------------------------------------------------------
# Raw-row reports
# ----------------------------------------------------------------------------

def neighbourhood_key_variants(rows: DataFrame) -> DataFrame:
    """Neighbourhood spellings that collapse to one normalised key."""
    raw = F.coalesce(F.col(NB), F.col("neighbourhood"))
    keyed = rows.select("city", raw.alias("raw"), F.trim(F.lower(raw)).alias("key")).filter(
        F.col("key").isNotNull())
    return (keyed.groupBy("city", "key").agg(F.sort_array(F.collect_set("raw")).alias("variants"),
                                             F.count(F.lit(1)).alias("rows"))
            .filter(F.size("variants") >= 2))


def duplicate_listing_rows(rows: DataFrame) -> DataFrame:
    """Groups of identical current rows (NULLs equal) with more than one copy.

    Copies share their (file, id) key, so keys seen more than once are found
    first with a narrow aggregate; only the rows of those keys are then
    compared on every column, instead of shuffling every wide record.
    """
    key = [*FILE_KEY, "id"]
    repeated = (rows.groupBy(*key).agg(F.count(F.lit(1)).alias("_n"))
                .filter(F.col("_n") > 1).select(*key))
    candidates = rows.join(repeated, key, "left_semi")
    grouped = candidates.groupBy(*rows.columns).agg(F.count(F.lit(1)).alias("copies"))
    return grouped.filter(F.col("copies") > 1).select("city", "snapshot_date", "shard", "id", "copies")


def scan_manifest_snapshots(snapshots: DataFrame, manifest: DataFrame) -> DataFrame:
    """Rows of every manifest snapshot over all deliveries, current rows and files."""
    listed = manifest.select("city", "snapshot_date").distinct()
    per_delivery = (snapshots.join(broadcast_if_small(listed), ["city", "snapshot_date"], "left_semi")
                    .groupBy(*FILE_KEY, "delivered_at").agg(F.count(F.lit(1)).alias("_rows")))
    w = Window.partitionBy(*FILE_KEY)
    flagged = per_delivery.withColumn("_current", F.col("delivered_at") == F.max("delivered_at").over(w))
    per_snapshot = flagged.groupBy("city", "snapshot_date").agg(
        F.sum("_rows").alias("raw_rows"),
        F.sum(F.when(F.col("_current"), F.col("_rows")).otherwise(0)).alias("current_rows"),
        F.count_distinct("shard").alias("files"))
    out = listed.join(per_snapshot, ["city", "snapshot_date"], "left")
    return out.select("city", "snapshot_date",
                      *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c)
                        for c in ("raw_rows", "current_rows", "files")])


def redelivery_resolution(snapshots: DataFrame) -> DataFrame:
    """Per re-delivered file: deliveries, the current one, rows replaced and ids dropped."""
    per_delivery = snapshots.groupBy(*FILE_KEY, "delivered_at").agg(F.count(F.lit(1)).alias("_rows"))
    w = Window.partitionBy(*FILE_KEY)
    d = (per_delivery.withColumn("_latest", F.max("delivered_at").over(w))
         .withColumn("_first", F.min("delivered_at").over(w))
         .withColumn("_n", F.count(F.lit(1)).over(w))
         .filter(F.col("_n") > 1))
    files = d.groupBy(*FILE_KEY).agg(
        F.count(F.lit(1)).alias("deliveries"),
        F.max("delivered_at").alias("current_delivered_at"),
        F.sum(F.when(F.col("delivered_at") < F.col("_latest"), F.col("_rows")).otherwise(0))
        .alias("superseded_rows"),
        F.sum(F.when(F.col("delivered_at") == F.col("_latest"), F.col("_rows")).otherwise(0))
        .alias("current_rows"),
        F.min("_first").alias("_first"))
    latest = files.select(*FILE_KEY, F.col("current_delivered_at").alias("delivered_at"))
    redelivered = broadcast_if_small(files.select(*FILE_KEY))
    ids = (snapshots.join(redelivered, list(FILE_KEY), "left_semi")
           .select(*FILE_KEY, "delivered_at", "id"))
    latest_ids = ids.join(broadcast_if_small(latest), [*FILE_KEY, "delivered_at"], "left_semi") \
        .select(*FILE_KEY, "id").distinct()
    earlier_ids = (ids.join(broadcast_if_small(latest), [*FILE_KEY, "delivered_at"], "left_anti")
                   .select(*FILE_KEY, "id").distinct())
    missing = (earlier_ids.join(latest_ids, [*FILE_KEY, "id"], "left_anti")
               .groupBy(*FILE_KEY).agg(F.count(F.lit(1)).alias("missing_ids")))
    micros = F.unix_micros("current_delivered_at") - F.unix_micros("_first")
    return (files.join(missing, list(FILE_KEY), "left")
            .select(*FILE_KEY, F.col("deliveries").cast("bigint").alias("deliveries"),
                    "current_delivered_at",
                    F.col("superseded_rows").cast("bigint").alias("superseded_rows"),
                    F.col("current_rows").cast("bigint").alias("current_rows"),
                    F.coalesce("missing_ids", F.lit(0)).cast("bigint").alias("missing_ids"),
                    F.floor(micros / 86_400_000_000).cast("int").alias("lag_days")))


# ----------------------------------------------------------------------------
# Approximate aggregates for large histories
# ----------------------------------------------------------------------------

def approx_distinct_listings(silver: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct listings per neighbourhood-month."""
    return (with_date_parts(silver).groupBy("city", NB, "year", "month")
            .agg(F.approx_count_distinct("listing_id", rsd).alias("approx_listings")))


def approx_median_revenue(lfact: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Greenwald-Khanna style approximate median of revenue, one of the group's values."""
    return (lfact.filter(F.col("estimated_revenue_l365d").isNotNull())
            .groupBy("city", NB, "year", "month", "room_type")
            .agg(F.percentile_approx("estimated_revenue_l365d", 0.5, accuracy).alias("approx_median")))


def approx_heavy_hosts(rows: DataFrame, support: float = 0.01) -> DataFrame:
    """Hosts holding at least ``support`` of all current rows.

    The rows are read once: counts per host (the NULL host included) come
    from one partially aggregated pass, so a host with a large share of rows
    costs one counter per task, and the total is summed from those counts.
    Counts are exact, which meets the approximate guarantee (never below the
    true count, never more than 0.005 N above it).
    """
    per_host = rows.groupBy("host_id").agg(F.count(F.lit(1)).alias("approx_rows"))
    checkpoint_root(rows.sparkSession)
    per_host = per_host.checkpoint()
    total = per_host.agg(F.sum("approx_rows")).first()[0] or 0
    return per_host.filter(F.col("host_id").isNotNull()
                           & (F.col("approx_rows") >= F.lit(support * total)))


# ----------------------------------------------------------------------------
# Jobs over an input root
# ----------------------------------------------------------------------------

def _current(spark: SparkSession, root: str) -> DataFrame:
    i = Inputs(spark, root)
    return current_rows(i.snapshots, i.manifest)


def run_listing_churn(spark: SparkSession, root: str) -> DataFrame:
    return listing_churn(silver_of(spark, root), Inputs(spark, root).manifest)


def run_listing_history_scd2(spark: SparkSession, root: str) -> DataFrame:
    """History as a refresh keeps it: the stored history of all earlier snapshots,
    with each city's newest snapshot merged in."""
    states = listing_states(silver_of(spark, root))
    newest = broadcast_if_small(states.groupBy("city").agg(F.max("snapshot_date").alias("_newest")))
    dated = states.join(newest, "city")
    earlier = dated.filter(F.col("snapshot_date") < F.col("_newest")).drop("_newest")
    latest = dated.filter(F.col("snapshot_date") == F.col("_newest")).drop("_newest")
    path = table_folder(spark, root, "listing_history")
    sink_full_overwrite(scd2_history(earlier), path)
    # The merged rows are stored before they replace the table they were read from.
    checkpoint_root(spark)
    sink_full_overwrite(merge_history(spark.read.parquet(path), states, latest).checkpoint(), path)
    return spark.read.parquet(path)


def run_room_type_mix(spark: SparkSession, root: str) -> DataFrame:
    return room_type_mix(silver_of(spark, root))


def run_city_snapshot_summary(spark: SparkSession, root: str) -> DataFrame:
    return city_snapshot_summary(silver_of(spark, root))


def run_host_portfolio_size(spark: SparkSession, root: str) -> DataFrame:
    return host_portfolio_size(silver_of(spark, root))


def run_host_multi_city(spark: SparkSession, root: str) -> DataFrame:
    return host_multi_city(silver_of(spark, root))


def run_top_hosts_per_city(spark: SparkSession, root: str) -> DataFrame:
    return top_hosts_per_city(silver_of(spark, root))


def run_host_share_by_snapshot(spark: SparkSession, root: str) -> DataFrame:
    return host_share_by_snapshot(silver_of(spark, root))


def run_host_listing_transfers(spark: SparkSession, root: str) -> DataFrame:
    return host_listing_transfers(silver_of(spark, root))


def run_host_transfer_components(spark: SparkSession, root: str) -> DataFrame:
    return host_transfer_components(host_listing_transfers(silver_of(spark, root)))


def run_license_status_by_city(spark: SparkSession, root: str) -> DataFrame:
    return license_status_by_city(silver_of(spark, root))


def run_nightly_price_by_neighbourhood(spark: SparkSession, root: str) -> DataFrame:
    return nightly_price_by_neighbourhood(silver_of(spark, root))


def run_income_coverage_report(spark: SparkSession, root: str) -> DataFrame:
    return income_coverage_report(silver_of(spark, root))


def run_neighbourhood_tract_crosswalk(spark: SparkSession, root: str) -> DataFrame:
    return neighbourhood_tract_crosswalk(silver_of(spark, root))


def run_listing_density_by_tract(spark: SparkSession, root: str) -> DataFrame:
    i = Inputs(spark, root)
    return listing_density_by_tract(silver_of(spark, root), i.shapes, i.manifest)


def run_tract_coverage_report(spark: SparkSession, root: str) -> DataFrame:
    i = Inputs(spark, root)
    return tract_coverage_report(current_rows(i.snapshots, i.manifest), i.shapes, i.manifest)


def run_revenue_quartiles(spark: SparkSession, root: str) -> DataFrame:
    return revenue_quartiles(gold_of(spark, root)["fact_listing_summary"])


def run_neighbourhood_key_variants(spark: SparkSession, root: str) -> DataFrame:
    return neighbourhood_key_variants(_current(spark, root))


def run_duplicate_listing_rows(spark: SparkSession, root: str) -> DataFrame:
    return duplicate_listing_rows(_current(spark, root))


def run_scan_manifest_snapshots(spark: SparkSession, root: str) -> DataFrame:
    i = Inputs(spark, root)
    return scan_manifest_snapshots(i.snapshots, i.manifest)


def run_redelivery_resolution(spark: SparkSession, root: str) -> DataFrame:
    return redelivery_resolution(Inputs(spark, root).snapshots)


def run_approx_distinct_listings(spark: SparkSession, root: str) -> DataFrame:
    return approx_distinct_listings(silver_of(spark, root))


def run_approx_median_revenue(spark: SparkSession, root: str) -> DataFrame:
    return approx_median_revenue(gold_of(spark, root)["fact_listing_summary"])


def run_approx_heavy_hosts(spark: SparkSession, root: str) -> DataFrame:
    return approx_heavy_hosts(_current(spark, root))


def run_preview_facts(spark: SparkSession, root: str) -> DataFrame:
    return preview(gold_of(spark, root)["fact_neighborhood_month"], ["city", NB, "year", "month"])


# ----------------------------------------------------------------------------
# Reference SQL (DuckDB)
# ----------------------------------------------------------------------------

LISTING_CHURN_SQL = with_facts() + """,
seq AS (SELECT city, snapshot_date, lag(snapshot_date) OVER (PARTITION BY city ORDER BY snapshot_date) AS prev_date
        FROM (SELECT DISTINCT city, snapshot_date FROM snapshot_manifest)),
pres AS (SELECT city, snapshot_date, listing_id, min(neighbourhood_cleansed) AS nb FROM silver GROUP BY ALL),
nowp AS (SELECT p.* FROM pres p JOIN seq s USING (city, snapshot_date)),
prevp AS (SELECT s.city, s.snapshot_date, p.listing_id, p.nb FROM pres p
          JOIN seq s ON p.city = s.city AND p.snapshot_date = s.prev_date),
roles AS (
  SELECT n.city, n.snapshot_date, n.nb, 1 AS present,
         CASE WHEN p.listing_id IS NULL THEN 1 ELSE 0 END AS new_listings,
         CASE WHEN p.listing_id IS NULL THEN 0 ELSE 1 END AS continuing, 0 AS departed
  FROM nowp n LEFT JOIN prevp p USING (city, snapshot_date, listing_id)
  UNION ALL
  SELECT p.city, p.snapshot_date, p.nb, 0, 0, 0, CASE WHEN n.listing_id IS NULL THEN 1 ELSE 0 END
  FROM prevp p LEFT JOIN nowp n USING (city, snapshot_date, listing_id))
SELECT city, snapshot_date, nb AS neighbourhood_cleansed,
       CAST(sum(present) AS BIGINT) AS present, CAST(sum(new_listings) AS BIGINT) AS new_listings,
       CAST(sum(continuing) AS BIGINT) AS continuing, CAST(sum(departed) AS BIGINT) AS departed
FROM roles GROUP BY ALL"""

LISTING_HISTORY_SCD2_SQL = with_facts() + """,
st AS (SELECT city, listing_id, snapshot_date,
              first(struct_pack(host_id := host_id, room_type := room_type, neighbourhood_cleansed := neighbourhood_cleansed)
                    ORDER BY host_id NULLS FIRST, room_type NULLS FIRST, neighbourhood_cleansed NULLS FIRST) AS s
       FROM silver GROUP BY ALL),
st2 AS (SELECT city, listing_id, snapshot_date, s.host_id AS host_id, s.room_type AS room_type,
               s.neighbourhood_cleansed AS neighbourhood_cleansed,
               lag(s) OVER (PARTITION BY city, listing_id ORDER BY snapshot_date) AS prev_s FROM st),
starts AS (SELECT * FROM st2 WHERE prev_s IS NULL
           OR prev_s IS DISTINCT FROM struct_pack(host_id := host_id, room_type := room_type, neighbourhood_cleansed := neighbourhood_cleansed))
SELECT city, listing_id, host_id, room_type, neighbourhood_cleansed, snapshot_date AS valid_from,
       lead(snapshot_date) OVER (PARTITION BY city, listing_id ORDER BY snapshot_date) AS valid_to,
       lead(snapshot_date) OVER (PARTITION BY city, listing_id ORDER BY snapshot_date) IS NULL AS is_current
FROM starts"""

ROOM_TYPE_MIX_SQL = with_facts() + """,
pl AS (SELECT city, snapshot_date, listing_id, min(room_type) AS rt FROM silver GROUP BY ALL)
SELECT city, snapshot_date,
  count(*) FILTER (WHERE rt = 'Entire home/apt') AS entire_home,
  count(*) FILTER (WHERE rt = 'Private room') AS private_room,
  count(*) FILTER (WHERE rt = 'Shared room') AS shared_room,
  count(*) FILTER (WHERE rt = 'Hotel room') AS hotel_room,
  count(*) FILTER (WHERE rt IS NULL OR rt NOT IN ('Entire home/apt', 'Private room', 'Shared room', 'Hotel room')) AS other,
  count(*) AS total
FROM pl GROUP BY ALL"""

CITY_SNAPSHOT_SUMMARY_SQL = with_facts() + """
SELECT city, snapshot_date, count(DISTINCT listing_id) AS listings, count(DISTINCT host_id) AS hosts,
       count(DISTINCT neighbourhood_cleansed) AS neighbourhoods, avg(availability_365) AS mean_availability,
       sum(estimated_revenue_l365d) AS total_revenue
FROM silver GROUP BY ALL"""

HOST_PORTFOLIO_SIZE_SQL = with_facts() + """
SELECT host_id, count(DISTINCT listing_id) AS listings, count(DISTINCT city) AS cities,
       min(snapshot_date) AS first_snapshot, max(snapshot_date) AS last_snapshot
FROM silver WHERE host_id IS NOT NULL GROUP BY host_id"""

HOST_MULTI_CITY_SQL = with_facts() + """
SELECT host_id, list_sort(list_distinct(list(city))) AS cities, count(DISTINCT listing_id) AS listings,
       count(*) AS rows
FROM silver WHERE host_id IS NOT NULL GROUP BY host_id HAVING count(DISTINCT city) >= 2"""

TOP_HOSTS_PER_CITY_SQL = with_facts() + """,
ph AS (SELECT city, host_id, count(DISTINCT listing_id) AS listings FROM silver
       WHERE host_id IS NOT NULL GROUP BY ALL),
ct AS (SELECT city, count(DISTINCT listing_id) AS n FROM silver GROUP BY city),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY city ORDER BY listings DESC, host_id) AS INTEGER) AS rank FROM ph)
SELECT r.city, r.rank, r.host_id, r.listings, CAST(r.listings AS DOUBLE) / ct.n AS share
FROM r JOIN ct USING (city) WHERE r.rank <= 10"""

HOST_LISTING_TRANSFERS_SQL = with_facts() + """,
h AS (SELECT city, listing_id, snapshot_date, min(host_id) AS host FROM silver GROUP BY ALL),
l AS (SELECT *, lag(host) OVER (PARTITION BY city, listing_id ORDER BY snapshot_date) AS from_host FROM h)
SELECT city, listing_id, snapshot_date, from_host, host AS to_host FROM l
WHERE from_host IS NOT NULL AND host IS NOT NULL AND from_host <> host"""

INCOME_COVERAGE_REPORT_SQL = with_facts() + """,
t AS (SELECT city, tract_geoid, count(median_income) AS wi FROM silver WHERE tract_geoid IS NOT NULL GROUP BY ALL)
SELECT c.city,
  (SELECT count(*) FROM silver s WHERE s.city = c.city AND s.tract_geoid IS NOT NULL) AS rows_with_tract,
  (SELECT count(*) FROM silver s WHERE s.city = c.city AND s.tract_geoid IS NOT NULL AND s.median_income IS NOT NULL) AS rows_with_income,
  (SELECT count(*) FROM t WHERE t.city = c.city) AS tracts_used,
  (SELECT count(*) FROM t WHERE t.city = c.city AND t.wi = 0) AS tracts_without_income
FROM (SELECT DISTINCT city FROM silver) c"""

NEIGHBOURHOOD_TRACT_CROSSWALK_SQL = with_facts() + """,
pt AS (SELECT city, neighbourhood_cleansed, tract_geoid, count(DISTINCT listing_id) AS listings FROM silver GROUP BY ALL),
pn AS (SELECT city, neighbourhood_cleansed, count(DISTINCT listing_id) AS n FROM silver GROUP BY ALL)
SELECT pt.city, pt.neighbourhood_cleansed, pt.tract_geoid, pt.listings, CAST(pt.listings AS DOUBLE) / pn.n AS share
FROM pt JOIN pn ON pt.city = pn.city AND pt.neighbourhood_cleansed IS NOT DISTINCT FROM pn.neighbourhood_cleansed"""

LISTING_DENSITY_BY_TRACT_SQL = with_facts() + """,
pt AS (SELECT city, tract_geoid, CAST(year(snapshot_date) AS INTEGER) AS year, CAST(month(snapshot_date) AS INTEGER) AS month,
              count(DISTINCT listing_id) AS listings FROM silver WHERE tract_geoid IS NOT NULL GROUP BY ALL),
land AS (SELECT m.city, s.GEOID AS tract_geoid, max(s.ALAND) AS aland FROM tract_shapes s
         JOIN (SELECT DISTINCT city, tract_layer, tract_vintage FROM snapshot_manifest) m
           ON s.layer = m.tract_layer AND s.vintage = m.tract_vintage GROUP BY ALL)
SELECT pt.city, pt.tract_geoid, pt.year, pt.month, pt.listings, land.aland / 1000000.0 AS land_km2,
       CASE WHEN land.aland > 0 THEN pt.listings / (land.aland / 1000000.0) END AS density
FROM pt LEFT JOIN land USING (city, tract_geoid)"""

REVENUE_QUARTILES_SQL = with_facts(LISTING_FACT_DEF) + """
SELECT city, room_type, year, month, count(*) AS n,
       quantile_cont(estimated_revenue_l365d, 0.25) AS p25, quantile_cont(estimated_revenue_l365d, 0.5) AS p50,
       quantile_cont(estimated_revenue_l365d, 0.75) AS p75
FROM fls WHERE estimated_revenue_l365d IS NOT NULL GROUP BY ALL"""

TRACT_COVERAGE_REPORT_SQL = "WITH " + ASSIGNED_CTE + """,
per_row AS (SELECT rid, any_value(city) AS city, any_value(snapshot_date) AS snapshot_date,
                   count(tract_geoid) AS k FROM assigned GROUP BY rid)
SELECT r.city, r.snapshot_date, count(*) AS valid_rows, count(*) FILTER (WHERE k >= 1) AS matched_rows,
       count(*) FILTER (WHERE k = 0) AS unmatched_rows, count(*) FILTER (WHERE k >= 2) AS multi_rows,
       (SELECT count(DISTINCT a.tract_geoid) FROM assigned a WHERE a.city = r.city AND a.snapshot_date = r.snapshot_date) AS distinct_tracts
FROM per_row r GROUP BY ALL"""

NEIGHBOURHOOD_KEY_VARIANTS_SQL = "WITH " + CURRENT_ROWS_CTE + """,
k AS (SELECT city, coalesce(neighbourhood_cleansed, neighbourhood) AS raw,
             trim(lower(coalesce(neighbourhood_cleansed, neighbourhood)), ' ') AS key FROM cur)
SELECT city, key, list_sort(list_distinct(list(raw))) AS variants, count(*) AS rows
FROM k WHERE key IS NOT NULL GROUP BY ALL HAVING count(DISTINCT raw) >= 2"""

DUPLICATE_LISTING_ROWS_SQL = "WITH " + CURRENT_ROWS_CTE + """
SELECT city, snapshot_date, shard, id, copies FROM (
  SELECT *, count(*) AS copies FROM cur GROUP BY ALL) WHERE copies > 1"""

SCAN_MANIFEST_SNAPSHOTS_SQL = "WITH " + CURRENT_ROWS_CTE + """
SELECT l.city, l.snapshot_date,
  (SELECT count(*) FROM listing_snapshots s WHERE s.city = l.city AND s.snapshot_date = l.snapshot_date) AS raw_rows,
  (SELECT count(*) FROM cur c WHERE c.city = l.city AND c.snapshot_date = l.snapshot_date) AS current_rows,
  (SELECT count(DISTINCT shard) FROM listing_snapshots s WHERE s.city = l.city AND s.snapshot_date = l.snapshot_date) AS files
FROM listed l"""

REDELIVERY_RESOLUTION_SQL = """
WITH d AS (SELECT city, snapshot_date, shard, delivered_at, count(*) AS n FROM listing_snapshots GROUP BY ALL),
f AS (SELECT city, snapshot_date, shard, count(*) AS deliveries, max(delivered_at) AS cur, min(delivered_at) AS first
      FROM d GROUP BY ALL HAVING count(*) > 1),
ids AS (SELECT DISTINCT s.city, s.snapshot_date, s.shard, s.id, s.delivered_at = f.cur AS is_cur
        FROM listing_snapshots s JOIN f USING (city, snapshot_date, shard))
SELECT f.city, f.snapshot_date, f.shard, f.deliveries, f.cur AS current_delivered_at,
  CAST((SELECT sum(n) FROM d WHERE d.city = f.city AND d.snapshot_date = f.snapshot_date AND d.shard = f.shard AND d.delivered_at < f.cur) AS BIGINT) AS superseded_rows,
  CAST((SELECT sum(n) FROM d WHERE d.city = f.city AND d.snapshot_date = f.snapshot_date AND d.shard = f.shard AND d.delivered_at = f.cur) AS BIGINT) AS current_rows,
  (SELECT count(DISTINCT id) FROM ids e WHERE e.city = f.city AND e.snapshot_date = f.snapshot_date AND e.shard = f.shard AND NOT e.is_cur
     AND e.id NOT IN (SELECT id FROM ids c WHERE c.city = f.city AND c.snapshot_date = f.snapshot_date AND c.shard = f.shard AND c.is_cur)) AS missing_ids,
  CAST(floor((epoch(f.cur) - epoch(f.first)) / 86400) AS INTEGER) AS lag_days
FROM f"""

HOST_TRANSFER_COMPONENTS_SQL = with_facts() + """,
h AS (SELECT city, listing_id, snapshot_date, min(host_id) AS host FROM silver GROUP BY ALL),
l AS (SELECT *, lag(host) OVER (PARTITION BY city, listing_id ORDER BY snapshot_date) AS from_host FROM h),
t AS (SELECT from_host, host AS to_host FROM l
      WHERE from_host IS NOT NULL AND host IS NOT NULL AND from_host <> host),
links AS (SELECT from_host AS a, to_host AS b FROM t UNION SELECT to_host, from_host FROM t),
reach AS (SELECT * FROM (WITH RECURSIVE r(v, w) AS (
            SELECT a, a FROM links UNION SELECT r.v, links.b FROM r JOIN links ON r.w = links.a)
          SELECT v, min(w) AS component FROM r GROUP BY v))
SELECT v AS host_id, component, count(*) OVER (PARTITION BY component) AS size FROM reach"""

PREVIEW_FACTS_SQL = with_facts(NEIGHBORHOOD_FACT_DEF) + """
SELECT * FROM fnm ORDER BY city NULLS LAST, neighbourhood_cleansed NULLS LAST, year NULLS LAST, month NULLS LAST LIMIT 5"""

LICENSE_STATUS_BY_CITY_SQL = with_facts() + """,
pl AS (SELECT city, snapshot_date, listing_id, min(license) AS lic FROM silver GROUP BY ALL),
st AS (SELECT *, CASE WHEN lic IS NULL OR trim(lic, ' ') = '' THEN 'missing'
                      WHEN lower(trim(lic, ' ')) = 'exempt' THEN 'exempt'
                      WHEN lower(trim(lic, ' ')) = 'pending' THEN 'pending' ELSE 'licensed' END AS status FROM pl)
SELECT city, snapshot_date,
  count(*) FILTER (WHERE status = 'licensed') AS licensed, count(*) FILTER (WHERE status = 'exempt') AS exempt,
  count(*) FILTER (WHERE status = 'pending') AS pending, count(*) FILTER (WHERE status = 'missing') AS missing,
  count(*) AS listings, CAST(count(*) FILTER (WHERE status = 'licensed') AS DOUBLE) / count(*) AS licensed_share
FROM st GROUP BY ALL"""

NIGHTLY_PRICE_BY_NEIGHBOURHOOD_SQL = with_facts() + """,
p AS (SELECT city, neighbourhood_cleansed, room_type, CAST(year(snapshot_date) AS INTEGER) AS year,
             CAST(month(snapshot_date) AS INTEGER) AS month,
             CASE WHEN regexp_full_match(regexp_replace(price, '^[$]|,', '', 'g'), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')
                  THEN TRY_CAST(regexp_replace(price, '^[$]|,', '', 'g') AS DOUBLE) END AS nightly_price
      FROM silver)
SELECT city, neighbourhood_cleansed, room_type, year, month, count(*) AS priced_rows,
       median(nightly_price) AS median_price, avg(nightly_price) AS avg_price
FROM p WHERE nightly_price IS NOT NULL GROUP BY ALL"""

HOST_SHARE_BY_SNAPSHOT_SQL = with_facts() + """,
sizes AS (SELECT city, snapshot_date, host_id, count(DISTINCT listing_id) AS n FROM silver
          WHERE host_id IS NOT NULL GROUP BY ALL),
ranked AS (SELECT *, row_number() OVER (PARTITION BY city, snapshot_date ORDER BY n DESC, host_id) AS r FROM sizes),
top AS (SELECT city, snapshot_date, max(n) AS largest, sum(n) AS topn FROM ranked WHERE r <= 10 GROUP BY ALL),
totals AS (SELECT city, snapshot_date, count(DISTINCT listing_id) AS listings FROM silver GROUP BY ALL)
SELECT t.city, t.snapshot_date, t.listings, coalesce(top.largest, 0) AS largest_host_listings,
       CAST(coalesce(top.largest, 0) AS DOUBLE) / t.listings AS largest_host_share,
       CAST(coalesce(top.topn, 0) AS DOUBLE) / t.listings AS top_hosts_share
FROM totals t LEFT JOIN top ON t.city = top.city AND t.snapshot_date = top.snapshot_date"""
