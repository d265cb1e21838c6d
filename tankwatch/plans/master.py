"""The tank master: roster, setup measures and water limit aligned by position."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tankwatch.operators.master import tank_roster
from tankwatch.operators.ordering import number_within
from tankwatch.schemas import MASTER_FIELDS, SETUP_MEASURES
from tankwatch.sources.setup_exports import read_alarm_levels, read_tank_setup


ROSTER_FIELDS = ["storage_type_id", "storage_id", "tank_name", "product_name", "store_name"]


def number_inputs(storage: DataFrame, sites: DataFrame, export_lines: DataFrame) -> DataFrame:
    """Roster, setup and sheet records, each numbered per site from 0, in one numbering pass.

    A row holds one record, in ``_roster``, ``_setup`` or ``_sheet``; ``_side`` says which.

    Roster tanks of known sites are numbered by storage id, setup records by
    line number, and alarm-sheet lines by file and line. The three inputs are
    tagged and numbered together within (input, site), so the rows are range
    partitioned and checkpointed once rather than three times.
    """
    roster = tank_roster(storage, sites).where(F.col("site_id").isNotNull())
    setup = read_tank_setup(export_lines).where(F.col("site_id").isNotNull())
    sheet = read_alarm_levels(export_lines).where(F.col("site_id").isNotNull())
    setup_cols = ["line_no", *SETUP_MEASURES]
    roster_item = F.struct(*[F.col(c) for c in ROSTER_FIELDS])
    setup_item = F.struct(*[F.col(c) for c in setup_cols])
    sheet_item = F.struct(F.col("water_level_limit"))

    items = {
        "roster": (roster, roster_item),
        "setup": (setup, setup_item),
        "sheet": (sheet, sheet_item),
    }
    item_types = {name: df.select(item.alias("i")).schema["i"].dataType for name, (df, item) in items.items()}

    def tagged(side: str, file_col, pos_col: str) -> DataFrame:
        df, item = items[side]
        return df.select(
            F.lit(side).alias("_side"),
            "site_id",
            file_col.alias("_file"),
            F.col(pos_col).alias("_pos"),
            *[
                (item if name == side else F.lit(None).cast(item_types[name])).alias(f"_{name}")
                for name in items
            ],
        )

    union = (
        tagged("roster", F.lit(""), "storage_id")
        .unionByName(tagged("setup", F.lit(""), "line_no"))
        .unionByName(tagged("sheet", F.col("file_name"), "line_no"))
    )
    return number_within(union, ["_side", "site_id"], ["_file", "_pos"])


def numbered_inputs(storage: DataFrame, sites: DataFrame, export_lines: DataFrame):
    """(roster, setup, sheet) as three tables, each numbered per site from 0."""
    numbered = number_inputs(storage, sites, export_lines)

    def side(name: str, cols: list[str]) -> DataFrame:
        rows = numbered.where(F.col("_side") == name)
        return rows.select("site_id", "ordinal", *[F.col(f"_{name}.{c}").alias(c) for c in cols])

    return (
        side("roster", ROSTER_FIELDS),
        side("setup", ["line_no", *SETUP_MEASURES]),
        side("sheet", ["water_level_limit"]),
    )


def build_tank_master(storage: DataFrame, sites: DataFrame, export_lines: DataFrame) -> DataFrame:
    """Each physical tank's roster fields, seven setup measures and water limit.

    The setup export has no key, so the n-th tank of a site (by storage id)
    pairs with the site's n-th setup record and n-th sheet line. One aggregate
    on (site, position) picks them, so a position present in only some inputs
    stays, and a site without tanks keeps its name-only roster row.
    """
    records = [F.first(c, ignorenulls=True).alias(c) for c in ("_roster", "_setup", "_sheet")]
    aligned = number_inputs(storage, sites, export_lines).groupBy("site_id", "ordinal").agg(*records)
    aligned = aligned.select(
        "site_id",
        *[F.col(f"_roster.{c}") for c in ROSTER_FIELDS],
        *[F.col(f"_setup.{c}") for c in SETUP_MEASURES],
        "_sheet.water_level_limit",
    )
    empty_sites = tank_roster(storage, sites).where(F.col("site_id").isNull())
    for name in SETUP_MEASURES:
        empty_sites = empty_sites.withColumn(name, F.lit(None).cast("decimal(12,2)"))
    empty_sites = empty_sites.withColumn("water_level_limit", F.lit(None).cast("double"))
    return aligned.select(*MASTER_FIELDS).unionByName(empty_sites.select(*MASTER_FIELDS))
