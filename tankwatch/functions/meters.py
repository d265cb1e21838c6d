"""Fill ratio and the edges and colours of the product and water meters."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Meter edges as multiples of the reorder base and of the water limit.
RED_EDGE_FACTOR = 1.25
YELLOW_EDGE_FACTOR = 1.5
WATER_GREEN_FACTOR = 0.8
WATER_YELLOW_FACTOR = 0.9
# Below this delivery limit the low limit is the reorder base.
MIN_DELIVERY_LIMIT = 0.5


def max_capacity() -> Column:
    """Full capacity: product + empty room + water."""
    return F.col("gross_volume") + F.col("ullage") + F.col("gross_water_volume")


def occupied_volume() -> Column:
    """Occupied volume: product + water."""
    return F.col("gross_volume") + F.col("gross_water_volume")


def fill_ratio() -> Column:
    """Occupied / capacity; NULL instead of an error for a zero capacity."""
    return F.try_divide(occupied_volume(), max_capacity())


def reorder_base() -> Column:
    """The delivery limit, or the low limit when the delivery limit is under 0.5."""
    return (
        F.when(F.col("delivery_limit") < MIN_DELIVERY_LIMIT, F.col("low"))
        .otherwise(F.col("delivery_limit"))
    )


def product_band(occupied: Column, red_edge: Column, yellow_edge: Column) -> Column:
    """Red below the red edge, yellow up to and including the yellow edge, else green."""
    return (
        F.when(occupied.isNull() | red_edge.isNull() | yellow_edge.isNull(), F.lit(None))
        .when(occupied < red_edge, F.lit("red"))
        .when(occupied <= yellow_edge, F.lit("yellow"))
        .otherwise(F.lit("green"))
        .cast("string")
    )


def water_band(water_level: Column, water_limit: Column) -> Column:
    """Green up to 0.8 x limit, yellow up to 0.9 x limit, else red."""
    return (
        F.when(water_level.isNull() | water_limit.isNull(), F.lit(None))
        .when(water_level <= WATER_GREEN_FACTOR * water_limit, F.lit("green"))
        .when(water_level <= WATER_YELLOW_FACTOR * water_limit, F.lit("yellow"))
        .otherwise(F.lit("red"))
        .cast("string")
    )
