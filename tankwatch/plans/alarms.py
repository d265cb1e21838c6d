"""The alarm report: today's active alarms in words."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame

from tankwatch.config import IGNORED_ALARM_CODES
from tankwatch.functions.labels import device_label
from tankwatch.operators.alarms import (
    active_alarms,
    current_alarm_versions,
    decode_alarms,
    versions_since_day_start,
)
from tankwatch.operators.ordering import natural_order

REPORT_COLUMNS = [
    "alarm_id",
    "store_name",
    "category",
    "device",
    "device_name",
    "description",
    "status",
    "date_time",
    "last_updated",
]


def alarm_rows(
    alarm_log: DataFrame,
    codes: DataFrame,
    categories: DataFrame,
    devices: DataFrame,
    statuses: DataFrame,
    sites: DataFrame,
    as_of: Column,
    ignore_codes: Sequence[int] = IGNORED_ALARM_CODES,
) -> DataFrame:
    """Today's active alarms, decoded, unordered: current versions, filter, lookups, label."""
    current = current_alarm_versions(versions_since_day_start(alarm_log, as_of))
    decoded = decode_alarms(active_alarms(current, as_of, ignore_codes), codes, categories, devices, statuses, sites)
    return decoded.withColumn("device", device_label("device_type", "device")).select(*REPORT_COLUMNS)


def alarm_report(
    alarm_log: DataFrame,
    codes: DataFrame,
    categories: DataFrame,
    devices: DataFrame,
    statuses: DataFrame,
    sites: DataFrame,
    as_of: Column,
    ignore_codes: Sequence[int] = IGNORED_ALARM_CODES,
) -> DataFrame:
    """Today's active alarms in words, in natural store order."""
    rows = alarm_rows(alarm_log, codes, categories, devices, statuses, sites, as_of, ignore_codes)
    return rows.orderBy(*natural_order("store_name", "alarm_id"))
