"""Declared schemas of the fleet tables and of the text files the jobs exchange.

Schemas are always declared, never inferred: a gauge export with a missing
column or a changed type should fail loudly at the scan, not drift silently.
"""

from __future__ import annotations

from pyspark.sql import types as T

TANK_KEY = ["site_id", "storage_id", "storage_type_id"]

# Storage type codes used by the gauge database.
TANK = 100
MANIFOLD = 101
HIDDEN = 102

SITES = T.StructType(
    [
        T.StructField("site_id", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("id_line_1", T.StringType()),
        T.StructField("enabled", T.BooleanType()),
        T.StructField("group_id", T.IntegerType()),
        T.StructField("time_zone_id", T.IntegerType()),
    ]
)

STORAGE_UNITS = T.StructType(
    [
        T.StructField("site_id", T.LongType()),
        T.StructField("storage_id", T.IntegerType()),
        T.StructField("storage_type_id", T.IntegerType()),
        T.StructField("name", T.StringType()),
        T.StructField("product_name", T.StringType()),
        T.StructField("manifold_id", T.IntegerType()),
        T.StructField("gross_storage_volume", T.DoubleType()),
    ]
)

INVENTORY_LOG = T.StructType(
    [
        T.StructField("site_id", T.LongType()),
        T.StructField("storage_id", T.IntegerType()),
        T.StructField("storage_type_id", T.IntegerType()),
        T.StructField("date_time", T.TimestampNTZType()),
        T.StructField("last_updated", T.TimestampNTZType()),
        T.StructField("gross_volume", T.DoubleType()),
        T.StructField("net_volume", T.DoubleType()),
        T.StructField("ullage", T.DoubleType()),
        T.StructField("gross_water_volume", T.DoubleType()),
        T.StructField("water_level", T.DoubleType()),
        T.StructField("product_level", T.DoubleType()),
        T.StructField("temperature", T.DoubleType()),
    ]
)

ALARM_LOG = T.StructType(
    [
        T.StructField("alarm_id", T.LongType()),
        T.StructField("site_id", T.LongType()),
        T.StructField("code", T.IntegerType()),
        T.StructField("device", T.IntegerType()),
        T.StructField("device_name", T.StringType()),
        T.StructField("status", T.IntegerType()),
        T.StructField("is_active", T.BooleanType()),
        T.StructField("date_time", T.TimestampNTZType()),
        T.StructField("last_updated", T.TimestampNTZType()),
    ]
)

ALARM_CODES = T.StructType(
    [
        T.StructField("code", T.IntegerType()),
        T.StructField("category", T.IntegerType()),
        T.StructField("device", T.IntegerType()),
        T.StructField("name", T.StringType()),
        T.StructField("type", T.IntegerType()),
    ]
)

CODE_NAMES = T.StructType(
    [
        T.StructField("code", T.IntegerType()),
        T.StructField("name", T.StringType()),
    ]
)

WARNING_THRESHOLDS = T.StructType(
    [
        T.StructField("store_name", T.StringType()),
        T.StructField("product_name", T.StringType()),
        T.StructField("warning_level", T.IntegerType()),
    ]
)

THRESHOLD_EDITS = T.StructType(
    [
        T.StructField("edit_id", T.LongType()),
        T.StructField("site_id", T.LongType()),
        T.StructField("storage_id", T.IntegerType()),
        T.StructField("storage_type_id", T.IntegerType()),
        T.StructField("warning_level", T.StringType()),
        T.StructField("edited_at", T.TimestampNTZType()),
    ]
)

PUBLISHED_DOCS = T.StructType(
    [
        T.StructField("doc_seq", T.LongType()),
        T.StructField("title", T.StringType()),
        T.StructField("html", T.StringType()),
    ]
)

EXPORT_LINES = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("line", T.StringType()),
    ]
)

TABLES = {
    "sites": SITES,
    "storage_units": STORAGE_UNITS,
    "inventory_log": INVENTORY_LOG,
    "alarm_log": ALARM_LOG,
    "alarm_codes": ALARM_CODES,
    "alarm_categories": CODE_NAMES,
    "alarm_devices": CODE_NAMES,
    "alarm_statuses": CODE_NAMES,
    "warning_thresholds": WARNING_THRESHOLDS,
    "threshold_edits": THRESHOLD_EDITS,
    "published_docs": PUBLISHED_DOCS,
    "export_lines": EXPORT_LINES,
}

# The published snapshot record: ten fields, in file order.
SNAPSHOT_FIELDS = [
    ("site_id", T.LongType()),
    ("storage_id", T.IntegerType()),
    ("storage_type_id", T.IntegerType()),
    ("gross_volume", T.DoubleType()),
    ("ullage", T.DoubleType()),
    ("gross_water_volume", T.DoubleType()),
    ("last_updated", T.TimestampNTZType()),
    ("tank_name", T.StringType()),
    ("product_name", T.StringType()),
    ("store_name", T.StringType()),
]

# The per-tank warning-level file: seven fields, in file order.
WARNING_LEVEL_FIELDS = [
    ("store_name", T.StringType()),
    ("site_id", T.LongType()),
    ("storage_id", T.IntegerType()),
    ("storage_type_id", T.IntegerType()),
    ("tank_name", T.StringType()),
    ("product_name", T.StringType()),
    ("warning_level", T.IntegerType()),
]

# The seven setup measures of a tank-setup export record (zero-based fields 25-31).
SETUP_MEASURES = [
    "capacity",
    "diameter",
    "max_product",
    "high",
    "low",
    "overfill",
    "delivery_limit",
]
SETUP_FIRST_FIELD = 25
MEASURE_TYPE = T.DecimalType(12, 2)

# The tank master file: fourteen fields, in file order (type comes before id).
MASTER_KEY_FIELDS = [
    ("site_id", T.LongType()),
    ("storage_type_id", T.IntegerType()),
    ("storage_id", T.IntegerType()),
    ("tank_name", T.StringType()),
    ("product_name", T.StringType()),
    ("store_name", T.StringType()),
]
MASTER_FIELDS = [name for name, _ in MASTER_KEY_FIELDS] + SETUP_MEASURES + ["water_level_limit"]
