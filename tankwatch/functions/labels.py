"""Display labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def device_label(device_type: Column | str, device_number: Column | str) -> Column:
    """``<device type> <device number>``; a NULL part counts as empty text."""
    t = F.col(device_type) if isinstance(device_type, str) else device_type
    n = F.col(device_number) if isinstance(device_number, str) else device_number
    return F.concat(F.coalesce(t, F.lit("")), F.lit(" "), F.coalesce(n.cast("string"), F.lit("")))


def tank_label(tank_name: str = "tank_name", product_name: str = "product_name") -> Column:
    """``<tank> (<product>)``; NULL when either part is NULL."""
    return F.concat(F.col(tank_name), F.lit(" ("), F.col(product_name), F.lit(")"))


def edit_field_id(site_id: str = "site_id", storage_id: str = "storage_id") -> Column:
    """The edit form's field id ``id_<site>_<storage>``; NULL when either part is NULL.

    It omits the storage type, so a manifold and a tank can share one; it is for
    display only and edits are keyed on the full tank key.
    """
    return F.concat(
        F.lit("id_"), F.col(site_id).cast("string"), F.lit("_"), F.col(storage_id).cast("string")
    )
