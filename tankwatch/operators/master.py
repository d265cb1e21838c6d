"""The tank roster, typed limits, and the meters that compare readings with limits."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tankwatch.config import LIMIT_DEFAULTS
from tankwatch.functions.meters import (
    RED_EDGE_FACTOR,
    WATER_GREEN_FACTOR,
    WATER_YELLOW_FACTOR,
    YELLOW_EDGE_FACTOR,
    occupied_volume,
    product_band,
    reorder_base,
    water_band,
)
from tankwatch.operators.readings import filter_storage_types
from tankwatch.schemas import TANK, TANK_KEY

LIMITS = ["high", "low", "delivery_limit", "water_level_limit"]


def tank_roster(storage: DataFrame, sites: DataFrame) -> DataFrame:
    """Physical tanks of every site; a site without tanks gives one name-only row.

    The type filter runs before the right join, so empty sites stay. Units of
    unknown sites are dropped.
    """
    tanks = filter_storage_types(storage, include=[TANK], exclude=None).select(
        "site_id", "storage_type_id", "storage_id", F.col("name").alias("tank_name"), "product_name"
    )
    names = sites.select(F.col("site_id").alias("_site"), F.col("name").alias("store_name"))
    joined = tanks.join(names, tanks["site_id"] == names["_site"], "right")
    return joined.select(*[tanks[c] for c in tanks.columns], "store_name")


def coerce_limits(master: DataFrame) -> DataFrame:
    """Typed limits per master row with a key: missing high, low, delivery 0.0; water 3.0."""
    return master.where(F.col("site_id").isNotNull() & F.col("storage_id").isNotNull()).select(
        "site_id",
        "storage_type_id",
        "storage_id",
        *[F.coalesce(F.col(c).cast("double"), F.lit(LIMIT_DEFAULTS[c])).alias(c) for c in LIMITS],
    )


def attach_limits(snapshot: DataFrame, limits: DataFrame) -> DataFrame:
    """Add the four limits to each latest reading by a keyed left join to the master.

    When several master rows share a key, the smallest (high, low, delivery,
    water) wins. Readings without a master row (manifolds, unknown tanks) get
    the defaults.
    """
    per_key = limits.groupBy(*TANK_KEY).agg(F.min(F.struct(*LIMITS)).alias("_l"))
    joined = snapshot.where(F.col("site_id").isNotNull()).join(per_key, TANK_KEY, "left")
    return joined.select(
        *snapshot.columns,
        *[F.coalesce(F.col(f"_l.{c}"), F.lit(LIMIT_DEFAULTS[c])).alias(c) for c in LIMITS],
    )


def reorder_bands(limits: DataFrame) -> DataFrame:
    """Product meter edges per tank: red at 1.25 x base, yellow at 1.5 x base, optimum above it."""
    base = reorder_base()
    return limits.select(
        "site_id",
        "storage_type_id",
        "storage_id",
        base.alias("base"),
        (F.lit(RED_EDGE_FACTOR) * base).alias("red_edge"),
        (F.lit(YELLOW_EDGE_FACTOR) * base).alias("yellow_edge"),
        (F.lit(YELLOW_EDGE_FACTOR) * base + 1).alias("optimum"),
    )


def water_bands(limits: DataFrame) -> DataFrame:
    """Water meter edges per tank from its water limit."""
    wl = F.col("water_level_limit")
    return limits.select(
        "site_id",
        "storage_type_id",
        "storage_id",
        "water_level_limit",
        (F.lit(WATER_GREEN_FACTOR) * wl).alias("green_max"),
        (F.lit(WATER_YELLOW_FACTOR) * wl).alias("yellow_max"),
        F.lit(0.25).alias("optimum"),
        (wl + 1).alias("scale_max"),
    )


def meter_status(with_limits: DataFrame) -> DataFrame:
    """Colour each physical tank's product and water meters."""
    occupied = occupied_volume()
    base = reorder_base()
    red = F.lit(RED_EDGE_FACTOR) * base
    yellow = F.lit(YELLOW_EDGE_FACTOR) * base
    rows = filter_storage_types(with_limits, include=[TANK], exclude=None)
    return rows.select(
        *TANK_KEY,
        "last_updated",
        occupied.alias("occupied"),
        red.alias("red_edge"),
        yellow.alias("yellow_edge"),
        product_band(occupied, red, yellow).alias("product_band"),
        "water_level",
        "water_level_limit",
        water_band(F.col("water_level"), F.col("water_level_limit")).alias("water_band"),
    )
