"""Scans and sinks: the fleet tables, the exchanged text files, documents and the gauge database."""
from tankwatch.sources.documents import extract_span_records, newest_documents
from tankwatch.sources.inventory_store import load_inventory_log, split_keyable_readings
from tankwatch.sources.level_files import (
    read_warning_levels,
    warning_level_lines,
    write_warning_levels,
)
from tankwatch.sources.master_files import master_lines, read_tank_master, write_tank_master
from tankwatch.sources.setup_exports import read_alarm_levels, read_tank_setup
from tankwatch.sources.snapshot_files import (
    parse_snapshot_fields,
    read_snapshot,
    snapshot_lines,
    write_snapshot,
)
from tankwatch.sources.tables import Fleet, read_table

__all__ = [
    "Fleet",
    "extract_span_records",
    "load_inventory_log",
    "master_lines",
    "newest_documents",
    "parse_snapshot_fields",
    "read_alarm_levels",
    "read_snapshot",
    "read_table",
    "read_tank_master",
    "read_tank_setup",
    "read_warning_levels",
    "snapshot_lines",
    "split_keyable_readings",
    "warning_level_lines",
    "write_snapshot",
    "write_tank_master",
    "write_warning_levels",
]
