"""Low-stock thresholds: lookup, manifold exemptions, low flags and level edits."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tankwatch.config import MANIFOLD_EXEMPTIONS
from tankwatch.functions.labels import edit_field_id, tank_label
from tankwatch.functions.names import normalize_name
from tankwatch.operators.readings import filter_storage_types
from tankwatch.operators.snapshot import ordered_list
from tankwatch.schemas import TANK_KEY


def threshold_map(thresholds: DataFrame) -> DataFrame:
    """One row per store: a map of product name to warning level (the dashboard's lookup shape)."""
    entries = F.collect_list(F.struct("product_name", "warning_level"))
    return thresholds.groupBy("store_name").agg(F.map_from_entries(entries).alias("levels"))


def threshold_rows(levels_by_store: DataFrame) -> DataFrame:
    """Explode a ``store_name, levels map<product, level>`` table back into rows."""
    return levels_by_store.select(
        "store_name", F.explode("levels").alias("product_name", "warning_level")
    )


def threshold_table(spark: SparkSession, mapping: Mapping[str, Mapping[str, int]]) -> DataFrame:
    """Rows of a nested ``store -> product -> level`` mapping held in code."""
    nested = spark.createDataFrame(
        [(store, dict(levels)) for store, levels in mapping.items()],
        "store_name string, levels map<string,int>",
    )
    return threshold_rows(nested)


def lookup_thresholds(tanks: DataFrame, thresholds: DataFrame) -> DataFrame:
    """Add ``warning_level`` by exact store name and normalised product name; 0 when missing.

    The threshold table is one row per store and product, so Spark broadcasts
    it when its measured size is under the broadcast threshold and shuffles
    both sides otherwise.
    """
    levels = thresholds.select(
        F.col("store_name").alias("_store"),
        F.col("product_name").alias("_product"),
        F.col("warning_level").alias("_level"),
    )
    cond = (tanks["store_name"] == levels["_store"]) & (tanks["product_name"] == levels["_product"])
    joined = tanks.join(levels, cond, "left")
    return joined.select(
        *[tanks[c] for c in tanks.columns],
        F.coalesce(F.col("_level"), F.lit(0)).alias("warning_level"),
    )


def exemption_condition(exemptions: Mapping[str, Sequence[str]], tank_name: Column) -> Column:
    """True for tanks whose store is exempt and whose name holds one of that store's tokens."""
    cond = F.lit(False)
    for store, tokens in exemptions.items():
        has_token = F.lit(False)
        for token in tokens:
            has_token = has_token | tank_name.contains(token)
        cond = cond | ((F.col("store_name") == F.lit(store)) & has_token)
    return F.coalesce(cond, F.lit(False))


def exempt_manifold_members(
    tanks: DataFrame, exemptions: Mapping[str, Sequence[str]] = MANIFOLD_EXEMPTIONS
) -> DataFrame:
    """Set the level to 0 for manifold members that share their manifold's product name.

    The exemptions are a small parameter (store -> name tokens), compiled into
    one expression: a tank of an exempt store whose name contains a token.
    """
    exempt = exemption_condition(exemptions, F.col("tank_name"))
    return tanks.withColumn(
        "warning_level", F.when(exempt, F.lit(0)).otherwise(F.col("warning_level"))
    )


def flag_low_tanks(tanks: DataFrame) -> DataFrame:
    """``tank_low``: truncated volume at or below the level; a missing volume counts as low."""
    return tanks.withColumn(
        "tank_low", F.coalesce(F.col("gross_volume") <= F.col("warning_level"), F.lit(True))
    )


def threshold_audit(storage: DataFrame, sites: DataFrame, thresholds: DataFrame) -> DataFrame:
    """Stores and products whose tanks lack a level ('missing'), and levels that fit no tank.

    A level fits no tank when its store does not exist ('unknown store') or has no tank of that
    product ('unused'). Members of a manifold need no level of their own.
    """
    stores = sites.select("site_id", F.col("name").alias("store_name"))
    pairs = (
        filter_storage_types(storage)
        .join(stores, "site_id")
        .groupBy("store_name", normalize_name("product_name").alias("product_name"))
        .agg(F.count_if(F.col("manifold_id").isNull()).alias("units"))
    )
    levels = thresholds.select(
        F.col("store_name").alias("_store"), F.col("product_name").alias("_product"), "warning_level"
    )
    same = (F.col("store_name") == F.col("_store")) & (F.col("product_name") == F.col("_product"))
    known = stores.select(F.col("store_name").alias("_known")).distinct()
    unmatched = (
        pairs.join(levels, same, "full")
        .where((F.col("_store").isNull() & (F.col("units") > 0)) | F.col("units").isNull())
        .join(known, F.col("_store") == F.col("_known"), "left")
    )
    problem = (
        F.when(F.col("_store").isNull(), "missing").when(F.col("_known").isNull(), "unknown store").otherwise("unused")
    )
    return unmatched.select(
        F.coalesce("store_name", "_store").alias("store_name"),
        F.coalesce("product_name", "_product").alias("product_name"),
        problem.alias("problem"),
        F.coalesce("units", F.lit(0)).cast("bigint").alias("units"),
        "warning_level",
    )


# A valid edit is a run of ASCII digits, optionally surrounded by blanks.
VALID_EDIT = r"^ *([0-9]+) *\z"


def valid_edits(edits: DataFrame) -> DataFrame:
    """Edits whose text is a whole number that fits a 32-bit level; others are ignored."""
    digits = F.regexp_extract(F.col("warning_level"), VALID_EDIT, 1)
    value = F.when(F.col("warning_level").rlike(VALID_EDIT), digits).try_cast("int")
    return edits.select(*TANK_KEY, "edited_at", "edit_id", value.alias("new_level")).where(
        F.col("new_level").isNotNull()
    )


def latest_edits(edits: DataFrame) -> DataFrame:
    """The newest valid edit per tank key, by (edited_at, edit_id)."""
    return valid_edits(edits).groupBy(*TANK_KEY).agg(
        F.max_by("new_level", F.struct("edited_at", "edit_id")).alias("new_level")
    )


def apply_threshold_edits(levels: DataFrame, edits: DataFrame) -> DataFrame:
    """Replace warning levels with the newest valid edit on the full tank key.

    Edits of keys without a level row are ignored; with no valid edit the old
    level stays. One output row per level row.
    """
    newest = latest_edits(edits)
    joined = levels.join(newest, TANK_KEY, "left")
    return joined.select(
        *[F.coalesce("new_level", "warning_level").alias(c) if c == "warning_level" else F.col(c)
          for c in levels.columns]
    )


def label_tanks(levels: DataFrame) -> DataFrame:
    """Add the display label ``tank (product)`` and the edit field id."""
    return levels.select(
        *TANK_KEY, tank_label().alias("label"), edit_field_id().alias("edit_id")
    )


LEVEL_STRUCT_FIELDS = [
    "site_id",
    "storage_id",
    "storage_type_id",
    "tank_name",
    "product_name",
    "warning_level",
]


def nest_warning_levels(levels: DataFrame, with_labels: bool = False) -> DataFrame:
    """One row per store holding its tanks' ids, names and levels (and labels, if asked)."""
    fields = [F.col(c) for c in LEVEL_STRUCT_FIELDS]
    if with_labels:
        fields += [tank_label().alias("label"), edit_field_id().alias("edit_id")]
    return levels.groupBy("store_name").agg(ordered_list(F.lit(True), F.struct(*fields)).alias("tanks"))
