"""The inventory snapshot and the per-store status dashboard built on it."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tankwatch.config import BUCKET_MINUTES, MANIFOLD_EXEMPTIONS, STALE_AFTER_MINUTES
from tankwatch.functions.meters import fill_ratio, max_capacity
from tankwatch.functions.names import normalize_name
from tankwatch.functions.times import bucket_start, clock_text, date_text, seconds_between
from tankwatch.operators.ordering import natural_order
from tankwatch.operators.readings import filter_storage_types, keyed, latest_readings
from tankwatch.operators.snapshot import (
    TANK_STRUCT_FIELDS,
    attach_sites,
    attach_sites_to_many,
    attach_storage,
    ordered_list,
    project_tanks,
    stale_flags,
    tank_display,
)
from tankwatch.operators.thresholds import exempt_manifold_members, flag_low_tanks, lookup_thresholds
from tankwatch.schemas import MANIFOLD, TANK, TANK_KEY


def inventory_snapshot(log: DataFrame, storage: DataFrame, sites: DataFrame) -> DataFrame:
    """Latest named reading of every visible tank, plus a name-only row per silent site.

    One scan of the log: hidden units are filtered at the scan, the newest
    readings per tank are found with a map-side group limit, and the names
    come from joins on the already reduced rows.
    """
    latest = latest_readings(filter_storage_types(log))
    return attach_sites(attach_storage(latest, storage), sites)


def flag_tanks(
    tanks: DataFrame, thresholds: DataFrame, exemptions: Mapping[str, Sequence[str]] = MANIFOLD_EXEMPTIONS
) -> DataFrame:
    """Threshold lookup, manifold exemption and low flag over projected tanks."""
    return flag_low_tanks(exempt_manifold_members(lookup_thresholds(tanks, thresholds), exemptions))


def low_tanks_by_store(
    snapshot: DataFrame, thresholds: DataFrame, exemptions: Mapping[str, Sequence[str]] = MANIFOLD_EXEMPTIONS
) -> DataFrame:
    """The low tanks, by store in natural order, then type and storage id."""
    flagged = flag_tanks(project_tanks(snapshot), thresholds, exemptions)
    return (
        flagged.where("tank_low")
        .select(
            "store_name", *TANK_KEY, "tank_name", "product_name", "gross_volume", "warning_level"
        )
        .orderBy(*natural_order("store_name", "storage_type_id", "storage_id", "site_id"))
    )


def store_status(
    snapshot_rows: DataFrame,
    thresholds: DataFrame,
    as_of: Column,
    exemptions: Mapping[str, Sequence[str]] = MANIFOLD_EXEMPTIONS,
    max_age_minutes: int = STALE_AFTER_MINUTES,
) -> DataFrame:
    """Per-store dashboard rows from snapshot rows (the log's or a published document's).

    One aggregate per store computes both the oldest update and the ordered
    tank list; a store whose rows are all name-only gets an empty list, NULL
    times and both stale flags.
    """
    flagged = flag_tanks(tank_display(snapshot_rows), thresholds, exemptions)
    tank = F.struct(*[F.col(c) for c in TANK_STRUCT_FIELDS])
    per_store = flagged.groupBy("store_name").agg(
        F.min("last_updated").alias("last_update"),
        ordered_list(F.col("site_id").isNotNull(), tank).alias("tanks"),
    )
    date_expired, time_expired = stale_flags(F.col("last_update"), as_of, max_age_minutes)
    return per_store.select(
        "store_name",
        "last_update",
        clock_text("last_update").alias("last_update_time"),
        date_text("last_update").alias("last_update_date"),
        date_expired.alias("date_expired"),
        time_expired.alias("time_expired"),
        "tanks",
    )


def site_status(
    log: DataFrame,
    storage: DataFrame,
    sites: DataFrame,
    thresholds: DataFrame,
    as_of: Column,
    exemptions: Mapping[str, Sequence[str]] = MANIFOLD_EXEMPTIONS,
    max_age_minutes: int = STALE_AFTER_MINUTES,
) -> DataFrame:
    """The status dashboard computed from the reading log."""
    snapshot = inventory_snapshot(log, storage, sites)
    return store_status(snapshot, thresholds, as_of, exemptions, max_age_minutes)


def with_alarm_indicator(status: DataFrame, report: DataFrame) -> DataFrame:
    """Add ``any_alarm`` to every dashboard row, as one scalar subquery over the alarm report."""
    any_alarm = report.select((F.count(F.lit(1)) > 0).alias("any_alarm")).scalar()
    return status.withColumn("any_alarm", any_alarm)


def silent_tanks(
    log: DataFrame,
    storage: DataFrame,
    sites: DataFrame,
    as_of: Column,
    max_age_minutes: int = STALE_AFTER_MINUTES,
) -> DataFrame:
    """Visible units that never reported or whose newest reading is older than the limit."""
    units = filter_storage_types(storage, include=[TANK, MANIFOLD], exclude=None)
    names = sites.select("site_id", F.col("name").alias("store_name"))
    units = units.join(names, "site_id", "inner").select(
        *TANK_KEY, "store_name", F.col("name").alias("tank_name")
    )
    newest = keyed(log, TANK_KEY, None).groupBy(*TANK_KEY).agg(F.max("last_updated").alias("last_updated"))
    age = F.make_dt_interval(F.lit(0), F.lit(0), F.lit(max_age_minutes))
    joined = units.join(newest, TANK_KEY, "left")
    t = F.col("last_updated")
    return joined.where(t.isNull() | (t + age < as_of)).select(
        *TANK_KEY,
        "store_name",
        "tank_name",
        "last_updated",
        F.floor(seconds_between(t, as_of)).alias("silent_seconds"),
    )


FILL_STRUCT = ["tank_name", "product_name", "water_vol", "max_capacity", "fill_ratio", "last_updated"]


def fill_report(snapshot: DataFrame) -> DataFrame:
    """Per store: each tank's water volume, full capacity and fill ratio, and the oldest update."""
    tank = F.struct(
        normalize_name("tank_name").alias("tank_name"),
        normalize_name("product_name").alias("product_name"),
        F.col("gross_water_volume").alias("water_vol"),
        max_capacity().alias("max_capacity"),
        fill_ratio().alias("fill_ratio"),
        F.col("last_updated"),
    )
    per_store = snapshot.groupBy("store_name").agg(
        F.min("last_updated").alias("_oldest"),
        ordered_list(F.col("site_id").isNotNull(), tank).alias("tanks"),
    )
    return per_store.select("store_name", clock_text("_oldest").alias("last_update_time"), "tanks")


def bucket_snapshot(
    log: DataFrame,
    storage: DataFrame,
    sites: DataFrame,
    as_of: Column,
    minutes: int = BUCKET_MINUTES,
) -> DataFrame:
    """Named readings of the current bucket, or of the previous one when the current is empty.

    Which bucket to use is decided on the named candidate readings, before the
    join to the sites (whose name-only rows would otherwise make every bucket
    look non-empty). The choice is one scalar subquery; the readings filter
    on the stored time reaches the Parquet scan.
    """
    current = bucket_start(as_of, minutes)
    step = F.make_dt_interval(F.lit(0), F.lit(0), F.lit(minutes))
    previous = current - step
    t = F.col("last_updated")
    candidates = attach_storage(keyed(filter_storage_types(log)), storage)
    window_rows = candidates.where((t >= previous) & (t < current + step))
    chosen = window_rows.select(
        F.coalesce(F.max(F.when(t >= current, current).otherwise(previous)), previous).alias("b")
    ).scalar()
    in_bucket = window_rows.where((t >= chosen) & (t < chosen + step))
    return attach_sites_to_many(in_bucket, sites).withColumn("bucket_start", chosen)
