"""Runnable jobs: each reads the fleet tables from a folder and returns its result.

Every job takes ``(spark, tables_dir)`` plus keyword parameters with the
dashboard's defaults, reads the Parquet tables it needs with their declared
schemas, and returns a lazy DataFrame. Jobs that publish files write them
under ``out_path`` (by default a fresh folder under the session's shared
checkpoint folder) before returning.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tankwatch.config import (
    BUCKET_MINUTES,
    DEFAULT_AS_OF,
    IGNORED_ALARM_CODES,
    MANIFOLD_EXEMPTIONS,
    SNAPSHOT_TITLE,
    STALE_AFTER_MINUTES,
    fresh_path,
    ntz,
    work_root,
)
from tankwatch.functions.names import normalize_name
from tankwatch.operators import alarm_history, history, low_periods, similar_names, usage
from tankwatch.operators import alarms as alarm_ops
from tankwatch.operators import master as master_ops
from tankwatch.operators import matching
from tankwatch.operators import ordering
from tankwatch.operators import readings as reading_ops
from tankwatch.operators import snapshot as snapshot_ops
from tankwatch.operators import thresholds as threshold_ops
from tankwatch.plans import alarms as alarm_plans
from tankwatch.plans import levels as level_plans
from tankwatch.plans import master as master_plans
from tankwatch.plans import status as status_plans
from tankwatch.schemas import SNAPSHOT_FIELDS, TANK, TANK_KEY
from tankwatch.sources import (
    alarm_table,
    documents,
    inventory_store,
    level_files,
    master_files,
    setup_exports,
    snapshot_files,
    snapshot_table,
    usage_store,
)
from tankwatch.sources.tables import Fleet

AsOf = str | dt.datetime

# Parameters of the setup-export resequencing: positions removed, then rows
# moved from the front to the end.
SETUP_DROP_POSITIONS = (36,)
SETUP_ROTATION = 4

# Alarm versions stored from here on are the update that a refresh merges.
DEFAULT_REFRESH_FROM = "2026-03-14 00:00:00"

# The week whose full hours the stock chart shows, both ends included.
DEFAULT_FIRST_HOUR = "2026-03-08 01:00:00"
DEFAULT_LAST_HOUR = "2026-03-15 00:00:00"

# Ranges of days whose daily use is compared: a week, its working days, and the last day.
DEFAULT_USAGE_RANGES = (
    (dt.date(2026, 3, 8), dt.date(2026, 3, 14)),
    (dt.date(2026, 3, 9), dt.date(2026, 3, 13)),
    (dt.date(2026, 3, 14), dt.date(2026, 3, 14)),
)


# ---------------------------------------------------------------- readings


def filter_storage_types(spark: SparkSession, tables_dir: str, exclude: Sequence[int] = (102,)) -> DataFrame:
    """Readings with hidden (type 102) and untyped units removed."""
    return reading_ops.filter_storage_types(Fleet(spark, tables_dir).inventory_log, exclude=exclude)


def readings_between(
    spark: SparkSession,
    tables_dir: str,
    start: AsOf = "2026-03-14 00:00:00",
    end: AsOf = "2026-03-15 00:00:00",
    closed: bool = False,
) -> DataFrame:
    """Readings stored in a time range: half-open for a day, closed for a bucket."""
    return reading_ops.readings_between(Fleet(spark, tables_dir).inventory_log, ntz(start), ntz(end), closed)


def latest_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every tank's latest reading(s) by stored time, ties kept."""
    return reading_ops.latest_readings(Fleet(spark, tables_dir).inventory_log)


def last_seen(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Newest stored reading time of every tank."""
    return reading_ops.last_seen(Fleet(spark, tables_dir).inventory_log)


def last_seen_by_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Newest time each visible tank was seen in each distinct volume state."""
    return reading_ops.last_seen_by_state(Fleet(spark, tables_dir).inventory_log)


def assign_buckets(spark: SparkSession, tables_dir: str, minutes: int = BUCKET_MINUTES) -> DataFrame:
    """Each reading's bucket bounds and neighbouring buckets."""
    return reading_ops.assign_buckets(Fleet(spark, tables_dir).inventory_log, minutes)


def bucket_latest_readings(spark: SparkSession, tables_dir: str, minutes: int = BUCKET_MINUTES) -> DataFrame:
    """Each tank's newest reading in every bucket (the batch twin of the bucket stream)."""
    return reading_ops.bucket_latest_readings(Fleet(spark, tables_dir).inventory_log, minutes)


def load_inventory_log(
    spark: SparkSession, tables_dir: str, out_path: str | None = None
) -> DataFrame:
    """Load readings into a date-partitioned table, quarantining rows that cannot be keyed."""
    fleet = Fleet(spark, tables_dir)
    out = out_path or fresh_path(spark, "inventory_table")
    return inventory_store.load_inventory_log(
        spark, fleet.path("inventory_log"), f"{out}/readings", f"{out}/quarantine"
    )


# ---------------------------------------------------------------- snapshot


def _snapshot(fleet: Fleet) -> DataFrame:
    return status_plans.inventory_snapshot(fleet.inventory_log, fleet.storage_units, fleet.sites)


def inventory_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest named reading of every visible tank plus name-only rows, by site id."""
    return snapshot_ops.sort_by_site(_snapshot(Fleet(spark, tables_dir)))


def update_snapshot(
    spark: SparkSession, tables_dir: str, log_folder: str | None = None, table_path: str | None = None
) -> DataFrame:
    """Refresh the snapshot kept at ``table_path`` from the log files that are new in ``log_folder``.

    By default the table is new and the files are those of the reading log.

    Returns the rows of ``inventory_snapshot`` over all files so far, with ``applied_in``, the run
    that brought each reading. Names come from the tables in ``tables_dir`` as they are now.
    """
    fleet = Fleet(spark, tables_dir)
    latest = snapshot_table.apply_new_files(
        spark, table_path or fresh_path(spark, "snapshot"), log_folder or fleet.path("inventory_log")
    )
    named = snapshot_ops.attach_storage(latest, fleet.storage_units, keep=["applied_in"])
    rows = snapshot_ops.attach_sites(named, fleet.sites)
    return rows.select(*[c for c in rows.columns if c != "applied_in"], "applied_in")


def attach_storage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest visible readings with their tank and product names."""
    fleet = Fleet(spark, tables_dir)
    latest = reading_ops.latest_readings(reading_ops.filter_storage_types(fleet.inventory_log))
    return snapshot_ops.attach_storage(latest, fleet.storage_units)


def attach_sites(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Named latest readings with store names, every site kept."""
    return _snapshot(Fleet(spark, tables_dir))


def order_by_site(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The snapshot with its position in site-id order, name-only rows first."""
    return ordering.order_by_site(_snapshot(Fleet(spark, tables_dir)))


def project_tanks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-tank display fields of the latest snapshot."""
    return snapshot_ops.project_tanks(_snapshot(Fleet(spark, tables_dir)))


def site_freshness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each store's oldest latest reading."""
    return snapshot_ops.site_freshness(_snapshot(Fleet(spark, tables_dir)))


def flag_stale_sites(
    spark: SparkSession, tables_dir: str, as_of: AsOf = DEFAULT_AS_OF, max_age_minutes: int = STALE_AFTER_MINUTES
) -> DataFrame:
    """Stores that stopped reporting today or lag by more than the age limit."""
    freshness = snapshot_ops.site_freshness(_snapshot(Fleet(spark, tables_dir)))
    return snapshot_ops.flag_stale_sites(freshness, ntz(as_of), max_age_minutes)


def format_update_times(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Display strings of each store's update time."""
    freshness = snapshot_ops.site_freshness(_snapshot(Fleet(spark, tables_dir)))
    return snapshot_ops.format_update_times(freshness)


def fill_ratio(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Capacity, occupied volume and fill ratio of each latest reading."""
    return snapshot_ops.fill_ratios(_snapshot(Fleet(spark, tables_dir)))


def fill_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per store: water volume, capacity and fill ratio of each tank, and the oldest update."""
    return status_plans.fill_report(_snapshot(Fleet(spark, tables_dir)))


def silent_tanks(
    spark: SparkSession, tables_dir: str, as_of: AsOf = DEFAULT_AS_OF, max_age_minutes: int = STALE_AFTER_MINUTES
) -> DataFrame:
    """Visible units that never reported or have been silent longer than the limit."""
    fleet = Fleet(spark, tables_dir)
    return status_plans.silent_tanks(
        fleet.inventory_log, fleet.storage_units, fleet.sites, ntz(as_of), max_age_minutes
    )


def bucket_snapshot(
    spark: SparkSession, tables_dir: str, as_of: AsOf = DEFAULT_AS_OF, minutes: int = BUCKET_MINUTES
) -> DataFrame:
    """Named readings of the current bucket, or the previous one when it is empty."""
    fleet = Fleet(spark, tables_dir)
    return status_plans.bucket_snapshot(
        fleet.inventory_log, fleet.storage_units, fleet.sites, ntz(as_of), minutes
    )


# ---------------------------------------------------------------- history


def _daily_balance(fleet: Fleet, as_of: AsOf) -> DataFrame:
    log = fleet.inventory_log.where(F.col("last_updated") <= ntz(as_of))
    units = reading_ops.filter_storage_types(fleet.storage_units)
    return history.daily_balance(history.plausible_readings(log, units))


def daily_tank_ledger(spark: SparkSession, tables_dir: str, as_of: AsOf = DEFAULT_AS_OF) -> DataFrame:
    """Each tank's opening stock, deliveries, closing stock and fuel used, by day."""
    return _daily_balance(Fleet(spark, tables_dir), as_of).select(*history.LEDGER_COLUMNS)


def runout_forecast(
    spark: SparkSession,
    tables_dir: str,
    as_of: AsOf = DEFAULT_AS_OF,
    exemptions: Mapping[str, Sequence[str]] = MANIFOLD_EXEMPTIONS,
) -> DataFrame:
    """When each tank falls to its warning level at its average use, soonest first."""
    fleet = Fleet(spark, tables_dir)
    return history.runout_forecast(
        _daily_balance(fleet, as_of), fleet.storage_units, fleet.sites, fleet.warning_thresholds, exemptions
    )


def site_outages(
    spark: SparkSession, tables_dir: str, as_of: AsOf = DEFAULT_AS_OF, max_age_minutes: int = STALE_AFTER_MINUTES
) -> DataFrame:
    """Every period in which at least one tank of a site had stopped reporting."""
    log = Fleet(spark, tables_dir).inventory_log
    return history.site_outages(history.tank_silences(log, ntz(as_of), max_age_minutes))


def hourly_fleet_inventory(
    spark: SparkSession, tables_dir: str, first_hour: AsOf = DEFAULT_FIRST_HOUR, last_hour: AsOf = DEFAULT_LAST_HOUR
) -> DataFrame:
    """Gallons of each product in the fleet's tanks at every full hour; manifolds would count twice."""
    fleet = Fleet(spark, tables_dir)
    tanks = reading_ops.filter_storage_types(fleet.storage_units, include=[TANK])
    tanks = tanks.join(fleet.sites, "site_id", "left_semi")
    readings = history.plausible_readings(fleet.inventory_log, tanks)
    return history.hourly_inventory(readings, tanks, ntz(first_hour), ntz(last_hour))


def usage_percentiles(
    spark: SparkSession,
    tables_dir: str,
    ranges: Sequence[tuple[dt.date, dt.date]] = DEFAULT_USAGE_RANGES,
    as_of: AsOf = DEFAULT_AS_OF,
    out_path: str | None = None,
) -> DataFrame:
    """Typical and heavy daily use of each product's tanks, from summaries stored at ``out_path``.

    The log is read once, to store a summary per product and day. Manifolds are left out, since
    they would count their members twice.
    """
    fleet = Fleet(spark, tables_dir)
    tanks = reading_ops.filter_storage_types(fleet.storage_units, include=[TANK])
    log = fleet.inventory_log.where(F.col("last_updated") <= ntz(as_of))
    balance = history.daily_balance(history.plausible_readings(log, tanks))
    stored = usage_store.write_usage(usage.summarise_use(balance, tanks), out_path or fresh_path(spark, "daily_use"))
    return usage.usage_percentiles(stored, ranges)


def low_tank_periods(
    spark: SparkSession,
    tables_dir: str,
    as_of: AsOf = DEFAULT_AS_OF,
    exemptions: Mapping[str, Sequence[str]] = MANIFOLD_EXEMPTIONS,
) -> DataFrame:
    """When each tank was low, by the warning level valid at the time."""
    fleet = Fleet(spark, tables_dir)
    units = reading_ops.filter_storage_types(fleet.storage_units).join(
        fleet.sites.select("site_id", F.col("name").alias("store_name")), "site_id"
    )
    named = units.select(
        *TANK_KEY,
        "store_name",
        normalize_name("name").alias("tank_name"),
        normalize_name("product_name").alias("product_name"),
    )
    levels = threshold_ops.exempt_manifold_members(
        threshold_ops.lookup_thresholds(named, fleet.warning_thresholds), exemptions
    )
    log = fleet.inventory_log.where(F.col("last_updated") <= ntz(as_of))
    edits = threshold_ops.valid_edits(fleet.threshold_edits).where(F.col("edited_at") <= ntz(as_of))
    return low_periods.low_tank_periods(history.plausible_readings(log, units), levels, edits)


# ---------------------------------------------------------------- thresholds and status


def suggest_threshold_names(
    spark: SparkSession, tables_dir: str, max_edits: int = similar_names.MAX_EDITS
) -> DataFrame:
    """For each product without a warning level, the unmatched level most likely meant for it."""
    return similar_names.suggest_threshold_names(_settled(threshold_audit(spark, tables_dir)), max_edits)


def threshold_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tanks without a warning level, and warning levels that fit no tank."""
    fleet = Fleet(spark, tables_dir)
    return threshold_ops.threshold_audit(fleet.storage_units, fleet.sites, fleet.warning_thresholds)


def lookup_thresholds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Projected tanks with their store-and-product warning level (0 when missing)."""
    fleet = Fleet(spark, tables_dir)
    return threshold_ops.lookup_thresholds(
        snapshot_ops.project_tanks(_snapshot(fleet)), fleet.warning_thresholds
    )


def exempt_manifold_members(
    spark: SparkSession, tables_dir: str, exemptions: Mapping[str, Sequence[str]] = MANIFOLD_EXEMPTIONS
) -> DataFrame:
    """Looked-up levels with manifold members of exempt stores set to 0."""
    return threshold_ops.exempt_manifold_members(lookup_thresholds(spark, tables_dir), exemptions)


def flag_low_tanks(
    spark: SparkSession, tables_dir: str, exemptions: Mapping[str, Sequence[str]] = MANIFOLD_EXEMPTIONS
) -> DataFrame:
    """Projected tanks with their level and low flag."""
    fleet = Fleet(spark, tables_dir)
    return status_plans.flag_tanks(
        snapshot_ops.project_tanks(_snapshot(fleet)), fleet.warning_thresholds, exemptions
    )


def low_tanks_by_store(
    spark: SparkSession, tables_dir: str, exemptions: Mapping[str, Sequence[str]] = MANIFOLD_EXEMPTIONS
) -> DataFrame:
    """Which tanks are low right now, by store."""
    fleet = Fleet(spark, tables_dir)
    return status_plans.low_tanks_by_store(_snapshot(fleet), fleet.warning_thresholds, exemptions)


def nest_tanks(
    spark: SparkSession, tables_dir: str, exemptions: Mapping[str, Sequence[str]] = MANIFOLD_EXEMPTIONS
) -> DataFrame:
    """One row per store with its ordered list of flagged tanks."""
    return snapshot_ops.nest_tanks(flag_low_tanks(spark, tables_dir, exemptions))


def site_status(
    spark: SparkSession,
    tables_dir: str,
    as_of: AsOf = DEFAULT_AS_OF,
    exemptions: Mapping[str, Sequence[str]] = MANIFOLD_EXEMPTIONS,
    max_age_minutes: int = STALE_AFTER_MINUTES,
) -> DataFrame:
    """The per-store status dashboard, in natural store order."""
    fleet = Fleet(spark, tables_dir)
    status = status_plans.site_status(
        fleet.inventory_log,
        fleet.storage_units,
        fleet.sites,
        fleet.warning_thresholds,
        ntz(as_of),
        exemptions,
        max_age_minutes,
    )
    return status.orderBy(*ordering.natural_order("store_name"))


def status_page(
    spark: SparkSession,
    tables_dir: str,
    as_of: AsOf = DEFAULT_AS_OF,
    exemptions: Mapping[str, Sequence[str]] = MANIFOLD_EXEMPTIONS,
    max_age_minutes: int = STALE_AFTER_MINUTES,
) -> DataFrame:
    """Everything the status page shows: dashboard rows plus the fleet alarm indicator."""
    fleet = Fleet(spark, tables_dir)
    status = status_plans.site_status(
        fleet.inventory_log,
        fleet.storage_units,
        fleet.sites,
        fleet.warning_thresholds,
        ntz(as_of),
        exemptions,
        max_age_minutes,
    )
    return status_plans.with_alarm_indicator(status, _alarm_rows(fleet, as_of)).orderBy(
        *ordering.natural_order("store_name")
    )


def status_from_documents(
    spark: SparkSession,
    tables_dir: str,
    title: str = SNAPSHOT_TITLE,
    as_of: AsOf = DEFAULT_AS_OF,
    exemptions: Mapping[str, Sequence[str]] = MANIFOLD_EXEMPTIONS,
    max_age_minutes: int = STALE_AFTER_MINUTES,
) -> DataFrame:
    """The dashboard computed from the newest published snapshot document of a title."""
    fleet = Fleet(spark, tables_dir)
    records = documents.extract_span_records(fleet.published_docs, title)
    rows = records.where(F.size("fields") == len(SNAPSHOT_FIELDS)).select(
        *snapshot_files.parse_snapshot_fields(F.col("fields"))
    )
    rows = rows.withColumn("water_level", F.lit(None).cast("double"))
    status = status_plans.store_status(rows, fleet.warning_thresholds, ntz(as_of), exemptions, max_age_minutes)
    return status.orderBy(*ordering.natural_order("store_name"))


def threshold_map(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One map of product to warning level per store."""
    return threshold_ops.threshold_map(Fleet(spark, tables_dir).warning_thresholds)


def _warning_levels(fleet: Fleet, exemptions: Mapping[str, Sequence[str]] | None = None) -> DataFrame:
    return level_plans.build_warning_levels(_snapshot(fleet), fleet.warning_thresholds, exemptions)


def _settled(rows: DataFrame) -> DataFrame:
    """Compute reduced rows once, so that a written file and the returned rows are the same."""
    work_root(rows.sparkSession)
    return rows.checkpoint()


def build_warning_levels(
    spark: SparkSession,
    tables_dir: str,
    out_path: str | None = None,
    exemptions: Mapping[str, Sequence[str]] | None = None,
) -> DataFrame:
    """Build the per-tank warning levels and overwrite the pipe-separated level file.

    The stored level file carries no manifold exemption; pass ``exemptions``
    to zero the levels of exempt manifold members as the dashboard does.
    """
    levels = _settled(_warning_levels(Fleet(spark, tables_dir), exemptions))
    level_files.write_warning_levels(levels, out_path or fresh_path(spark, "warning_levels"))
    return levels


def write_warning_levels(spark: SparkSession, tables_dir: str, out_path: str | None = None) -> DataFrame:
    """The lines of the written warning-level file."""
    path = out_path or fresh_path(spark, "warning_levels")
    level_files.write_warning_levels(_warning_levels(Fleet(spark, tables_dir)), path)
    return spark.read.text(path).withColumnRenamed("value", "line")


def read_warning_levels(spark: SparkSession, tables_dir: str, out_path: str | None = None) -> DataFrame:
    """Build the level file, then read it back with the declared schema."""
    path = out_path or fresh_path(spark, "warning_levels")
    level_files.write_warning_levels(_warning_levels(Fleet(spark, tables_dir)), path)
    return level_files.read_warning_levels(spark, path)


def apply_threshold_edits(spark: SparkSession, tables_dir: str, out_path: str | None = None) -> DataFrame:
    """Apply submitted edits to the warning levels and write the result as the level file.

    The file is output only: its format has no quoting, so names read back from it could differ.
    """
    fleet = Fleet(spark, tables_dir)
    edited = _settled(threshold_ops.apply_threshold_edits(_warning_levels(fleet), fleet.threshold_edits))
    level_files.write_warning_levels(edited, out_path or fresh_path(spark, "threshold_edits"))
    return edited


def label_tanks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Display label and edit id of each warning-level row."""
    return threshold_ops.label_tanks(_warning_levels(Fleet(spark, tables_dir)))


def nest_warning_levels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per store with its tanks' levels."""
    return threshold_ops.nest_warning_levels(_warning_levels(Fleet(spark, tables_dir)))


def warning_level_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The warning levels grouped by store as the edit page shows them."""
    return level_plans.warning_level_report(_warning_levels(Fleet(spark, tables_dir)))


# ---------------------------------------------------------------- snapshot files and documents


def export_snapshot(spark: SparkSession, tables_dir: str, out_path: str | None = None) -> DataFrame:
    """Compute the latest snapshot and publish it in the ten-field pipe layout."""
    snapshot = _snapshot(Fleet(spark, tables_dir)).select(*[n for n, _ in SNAPSHOT_FIELDS])
    snapshot = _settled(snapshot)
    snapshot_files.write_snapshot(snapshot, out_path or fresh_path(spark, "snapshot"))
    return snapshot


def write_snapshot(spark: SparkSession, tables_dir: str, out_path: str | None = None) -> DataFrame:
    """The lines of the published snapshot file."""
    path = out_path or fresh_path(spark, "snapshot")
    export_snapshot(spark, tables_dir, path)
    return spark.read.text(path).withColumnRenamed("value", "line")


def read_snapshot(spark: SparkSession, tables_dir: str, out_path: str | None = None) -> DataFrame:
    """Publish the snapshot, then read the file back with the declared schema."""
    path = out_path or fresh_path(spark, "snapshot")
    export_snapshot(spark, tables_dir, path)
    return snapshot_files.read_snapshot(spark, path)


def extract_span_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Span records of the newest document of every title."""
    return documents.extract_span_records(Fleet(spark, tables_dir).published_docs)


# ---------------------------------------------------------------- alarms


def _alarm_rows(fleet: Fleet, as_of: AsOf) -> DataFrame:
    return alarm_plans.alarm_rows(
        fleet.alarm_log,
        fleet.alarm_codes,
        fleet.alarm_categories,
        fleet.alarm_devices,
        fleet.alarm_statuses,
        fleet.sites,
        ntz(as_of),
    )


def active_alarms(
    spark: SparkSession, tables_dir: str, as_of: AsOf = DEFAULT_AS_OF, ignore_codes: Sequence[int] = IGNORED_ALARM_CODES
) -> DataFrame:
    """Current alarm versions that are active today."""
    recent = alarm_ops.versions_since_day_start(Fleet(spark, tables_dir).alarm_log, ntz(as_of))
    return alarm_ops.active_alarms(alarm_ops.current_alarm_versions(recent), ntz(as_of), ignore_codes)


def _decoded(fleet: Fleet) -> DataFrame:
    return alarm_ops.decode_alarms(
        fleet.alarm_log,
        fleet.alarm_codes,
        fleet.alarm_categories,
        fleet.alarm_devices,
        fleet.alarm_statuses,
        fleet.sites,
    )


def decode_alarms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every alarm version with its codes replaced by names."""
    return _decoded(Fleet(spark, tables_dir))


def label_devices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Device labels of the decoded alarm versions."""
    return alarm_ops.label_devices(_decoded(Fleet(spark, tables_dir)))


def alarm_report(spark: SparkSession, tables_dir: str, as_of: AsOf = DEFAULT_AS_OF) -> DataFrame:
    """Today's active alarms in words, in natural store order."""
    fleet = Fleet(spark, tables_dir)
    return _alarm_rows(fleet, as_of).orderBy(*ordering.natural_order("store_name", "alarm_id"))


def alarm_indicator(spark: SparkSession, tables_dir: str, as_of: AsOf = DEFAULT_AS_OF) -> DataFrame:
    """Whether any alarm is active today anywhere in the fleet, and how many."""
    return alarm_ops.alarm_indicator(_alarm_rows(Fleet(spark, tables_dir), as_of))


def merge_alarm_updates(spark: SparkSession, tables_dir: str, table_path: str | None = None) -> DataFrame:
    """Merge the alarm versions into the current-alarms table at ``table_path`` and return it.

    The table is empty at first. Merging again adds the new updates to what is there.
    """
    path = table_path or fresh_path(spark, "current_alarms")
    return alarm_table.merge_into_table(spark, path, Fleet(spark, tables_dir).alarm_log)


def refresh_current_alarms(
    spark: SparkSession, tables_dir: str, table_path: str | None = None, since: AsOf = DEFAULT_REFRESH_FROM
) -> DataFrame:
    """Merge the alarm updates stored from ``since`` on into the table of the earlier ones.

    Returns the whole table with ``change``: 'new', 'updated' or 'unchanged' by the merge.
    """
    path = table_path or fresh_path(spark, "current_alarms")
    log = Fleet(spark, tables_dir).alarm_log
    before = alarm_table.merge_into_table(spark, path, log.where(F.col("last_updated") < ntz(since)))
    after = alarm_table.merge_into_table(spark, path, log.where(F.col("last_updated") >= ntz(since)))
    return alarm_ops.with_change(before, after)


def _raised_alarms(fleet: Fleet) -> DataFrame:
    return alarm_history.raised_alarms(alarm_ops.current_alarm_versions(fleet.alarm_log))


def alarm_site_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What every tank of the site held when an alarm was raised."""
    fleet = Fleet(spark, tables_dir)
    return alarm_history.alarm_site_readings(_raised_alarms(fleet), fleet.inventory_log, fleet.storage_units)


def alarms_in_outages(
    spark: SparkSession, tables_dir: str, as_of: AsOf = DEFAULT_AS_OF, max_age_minutes: int = STALE_AFTER_MINUTES
) -> DataFrame:
    """Which alarms were open while their site was stale; outages without alarms stay."""
    outages = _settled(site_outages(spark, tables_dir, as_of, max_age_minutes))
    fleet = Fleet(spark, tables_dir)
    return alarm_history.alarms_in_outages(outages, _raised_alarms(fleet), fleet.alarm_codes, ntz(as_of))


# ---------------------------------------------------------------- ordering


def with_ordinal(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Storage units numbered 0..n-1 by site, type and storage id."""
    units = Fleet(spark, tables_dir).storage_units
    return ordering.with_ordinal(units, ["site_id", "storage_type_id", "storage_id"])


def natural_sort(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sites with their position in natural order of store name."""
    sites = Fleet(spark, tables_dir).sites.select("site_id", "name")
    return ordering.natural_sort(sites, "name", "site_id")


def normalize_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Storage units with normalised tank and product names."""
    units = Fleet(spark, tables_dir).storage_units
    return units.select(
        *TANK_KEY,
        normalize_name("name").alias("tank_name"),
        normalize_name("product_name").alias("product_name"),
    )


# ---------------------------------------------------------------- tank master


def read_tank_setup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Setup measures of every tank-setup export line."""
    return setup_exports.read_tank_setup(Fleet(spark, tables_dir).export_lines)


def read_alarm_levels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Water limits of every alarm-level sheet line."""
    return setup_exports.read_alarm_levels(Fleet(spark, tables_dir).export_lines)


def resequence_rows(
    spark: SparkSession,
    tables_dir: str,
    drop: Sequence[int] = SETUP_DROP_POSITIONS,
    rotate: int = SETUP_ROTATION,
) -> DataFrame:
    """Setup records renumbered after dropping positions and rotating the front to the end."""
    setup = setup_exports.read_tank_setup(Fleet(spark, tables_dir).export_lines)
    out = ordering.resequence_rows(setup, ["file_name", "line_no"], drop=drop, rotate=rotate)
    return out.select("file_name", "line_no", "ordinal")


def tank_roster(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Physical tanks of every site, in natural store order then storage id."""
    fleet = Fleet(spark, tables_dir)
    roster = master_ops.tank_roster(fleet.storage_units, fleet.sites)
    return roster.orderBy(*ordering.natural_order("store_name", "storage_id", "site_id"))


def align_by_position(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each site's n-th roster tank beside its n-th setup record."""
    fleet = Fleet(spark, tables_dir)
    roster, setup, _ = master_plans.numbered_inputs(fleet.storage_units, fleet.sites, fleet.export_lines)
    left = roster.select("site_id", "ordinal", "storage_id", "tank_name")
    right = setup.select("site_id", "ordinal", "line_no", "capacity")
    return ordering.align_by_position(left, right).select(
        "site_id", "ordinal", "storage_id", "tank_name", "line_no", "capacity"
    )


def match_setup_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each physical tank beside the setup record whose capacity fits it best within its site."""
    fleet = Fleet(spark, tables_dir)
    return matching.match_setup_records(fleet.storage_units, setup_exports.read_tank_setup(fleet.export_lines))


def _master(fleet: Fleet) -> DataFrame:
    return master_plans.build_tank_master(fleet.storage_units, fleet.sites, fleet.export_lines)


def build_tank_master(spark: SparkSession, tables_dir: str, out_path: str | None = None) -> DataFrame:
    """Build the tank master and write it as header-less CSV."""
    master = _master(Fleet(spark, tables_dir))
    master_files.write_tank_master(master, out_path or fresh_path(spark, "tank_master"))
    return master


def write_tank_master(spark: SparkSession, tables_dir: str, out_path: str | None = None) -> DataFrame:
    """The lines of the written tank master."""
    path = out_path or fresh_path(spark, "tank_master")
    master_files.write_tank_master(_master(Fleet(spark, tables_dir)), path)
    return spark.read.text(path).withColumnRenamed("value", "line")


def read_tank_master(spark: SparkSession, tables_dir: str, out_path: str | None = None) -> DataFrame:
    """Write the tank master, then read it back with limits and their fallbacks."""
    path = out_path or fresh_path(spark, "tank_master")
    master_files.write_tank_master(_master(Fleet(spark, tables_dir)), path)
    return master_files.read_tank_master(spark, path)


def coerce_limits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed limits of every master row with a key."""
    return master_ops.coerce_limits(_master(Fleet(spark, tables_dir)))


def reorder_bands(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Product meter edges per tank."""
    return master_ops.reorder_bands(coerce_limits(spark, tables_dir))


def water_bands(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Water meter edges per tank."""
    return master_ops.water_bands(coerce_limits(spark, tables_dir))


def attach_limits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest readings with the four tank limits (defaults where the master has none)."""
    fleet = Fleet(spark, tables_dir)
    limits = master_ops.coerce_limits(_master(fleet))
    return master_ops.attach_limits(_snapshot(fleet), limits)


def tank_meter_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Product and water meter colours of every physical tank's latest reading."""
    return master_ops.meter_status(attach_limits(spark, tables_dir))
