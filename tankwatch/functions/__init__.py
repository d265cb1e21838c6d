"""Column expressions: built-in Spark functions only, so they run inside codegen."""

from tankwatch.functions.labels import device_label, edit_field_id, tank_label
from tankwatch.functions.meters import (
    fill_ratio,
    max_capacity,
    occupied_volume,
    product_band,
    reorder_base,
    water_band,
)
from tankwatch.functions.names import normalize_name
from tankwatch.functions.natural import natural_sort_key
from tankwatch.functions.times import (
    bucket_start,
    clock_text,
    date_text,
    utc_instant,
)

__all__ = [
    "bucket_start",
    "clock_text",
    "date_text",
    "device_label",
    "edit_field_id",
    "fill_ratio",
    "max_capacity",
    "natural_sort_key",
    "normalize_name",
    "occupied_volume",
    "product_band",
    "reorder_base",
    "tank_label",
    "utc_instant",
    "water_band",
]
