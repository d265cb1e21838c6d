"""Operators that name latest readings and summarise them per store."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tankwatch.config import STALE_AFTER_MINUTES
from tankwatch.functions.meters import fill_ratio, max_capacity, occupied_volume
from tankwatch.functions.names import normalize_name
from tankwatch.functions.times import clock_text, date_text
from tankwatch.schemas import TANK_KEY

READING_FIELDS = [
    "site_id",
    "storage_id",
    "storage_type_id",
    "gross_volume",
    "ullage",
    "gross_water_volume",
    "water_level",
    "last_updated",
]

# Order of tanks within a store.
TANK_ORDER = ["storage_type_id", "storage_id", "site_id"]


def attach_storage(readings: DataFrame, storage: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Add tank and product names by the full three-column tank key (inner join).

    A manifold and a tank sharing a storage id are different units. Readings of
    units missing from the storage table are dropped. ``keep`` names further columns to pass on.
    """
    units = storage.select(*TANK_KEY, F.col("name").alias("tank_name"), "product_name")
    return readings.join(units, TANK_KEY, "inner").select(*READING_FIELDS, *keep, "tank_name", "product_name")


def attach_sites(named: DataFrame, sites: DataFrame) -> DataFrame:
    """Add store names with a right join to the sites, keeping sites without readings.

    A site without readings gives one row whose columns are all NULL except the
    store name; the reading-side ``site_id`` is kept, so it is NULL there too.
    """
    names = sites.select(F.col("site_id").alias("_site"), F.col("name").alias("store_name"))
    joined = named.join(names, named["site_id"] == names["_site"], "right")
    return joined.select(*[named[c] for c in named.columns], "store_name")


def attach_sites_to_many(named: DataFrame, sites: DataFrame) -> DataFrame:
    """The rows of ``attach_sites`` for readings that are not reduced to one per tank.

    A right join can't split a site that holds a large share of the readings. Here they
    meet the sites in an inner join, which can, and the sites without readings are added.
    """
    names = sites.select(F.col("site_id").alias("_site"), F.col("name").alias("store_name"))
    joined = named.join(names, named["site_id"] == names["_site"]).drop("_site")
    heard = named.select(F.col("site_id").alias("_site")).distinct()
    silent = names.join(heard, "_site", "left_anti").drop("_site")
    return joined.unionByName(silent, allowMissingColumns=True)


def sort_by_site(snapshot: DataFrame) -> DataFrame:
    """Sort by the reading-side site id, name-only rows first."""
    return snapshot.orderBy(F.col("site_id").asc_nulls_first())


def project_tanks(snapshot: DataFrame) -> DataFrame:
    """Display fields of each tank: normalised names, volumes truncated toward zero."""
    return tank_display(snapshot.where(F.col("site_id").isNotNull()))


def tank_display(snapshot: DataFrame) -> DataFrame:
    """``project_tanks`` over every snapshot row, keeping name-only rows of silent sites."""
    return snapshot.select(
        *TANK_KEY,
        "store_name",
        normalize_name("tank_name").alias("tank_name"),
        normalize_name("product_name").alias("product_name"),
        F.col("gross_volume").try_cast("bigint").alias("gross_volume"),
        F.col("ullage").try_cast("bigint").alias("ullage"),
        "last_updated",
    )


def site_freshness(snapshot: DataFrame) -> DataFrame:
    """Each store's update time: the oldest of its tanks' latest readings."""
    return snapshot.groupBy("store_name").agg(F.min("last_updated").alias("last_update"))


def stale_flags(last_update: Column, as_of: Column, max_age_minutes: int = STALE_AFTER_MINUTES):
    """(date_expired, time_expired); a NULL update time sets both."""
    age = F.make_dt_interval(F.lit(0), F.lit(0), F.lit(max_age_minutes))
    date_expired = F.coalesce(F.to_date(last_update) != F.to_date(as_of), F.lit(True))
    time_expired = F.coalesce(last_update + age < as_of, F.lit(True))
    return date_expired, time_expired


def flag_stale_sites(freshness: DataFrame, as_of: Column, max_age_minutes: int = STALE_AFTER_MINUTES) -> DataFrame:
    """Mark stores whose oldest latest reading is not from today, or is too old."""
    date_expired, time_expired = stale_flags(F.col("last_update"), as_of, max_age_minutes)
    return freshness.select(
        "store_name",
        "last_update",
        date_expired.alias("date_expired"),
        time_expired.alias("time_expired"),
    )


def format_update_times(freshness: DataFrame) -> DataFrame:
    """Display strings for each store's update time."""
    return freshness.select(
        "store_name",
        "last_update",
        clock_text("last_update").alias("last_update_time"),
        date_text("last_update").alias("last_update_date"),
    )


def ordered_list(present: Column, item: Column, order: list[str] = TANK_ORDER) -> Column:
    """Aggregate: the items of rows where ``present`` holds, sorted by ``order``.

    Sorting a struct whose leading fields are the order keys, then dropping
    them, orders the list without a comparator lambda.
    """
    keyed_item = F.struct(*[F.col(c).alias(f"_k{i}") for i, c in enumerate(order)], item.alias("_v"))
    collected = F.sort_array(F.collect_list(F.when(present, keyed_item)))
    return F.transform(collected, lambda x: x["_v"])


TANK_STRUCT_FIELDS = [
    "site_id",
    "storage_id",
    "storage_type_id",
    "tank_name",
    "product_name",
    "gross_volume",
    "ullage",
    "last_updated",
    "tank_low",
]


def nest_tanks(flagged: DataFrame) -> DataFrame:
    """One row per store (exact name; NULL is one group) holding its tanks in order.

    The list per store is bounded by the store's tank count; the snapshot has
    already reduced the log to one row per tank (plus exact ties).
    """
    tank = F.struct(*[F.col(c) for c in TANK_STRUCT_FIELDS])
    return flagged.groupBy("store_name").agg(ordered_list(F.lit(True), tank).alias("tanks"))


def fill_ratios(snapshot: DataFrame) -> DataFrame:
    """Each latest reading's full capacity, occupied volume and fill ratio."""
    return snapshot.where(F.col("site_id").isNotNull()).select(
        *TANK_KEY,
        "last_updated",
        max_capacity().alias("max_capacity"),
        occupied_volume().alias("occupied"),
        fill_ratio().alias("fill_ratio"),
    )
