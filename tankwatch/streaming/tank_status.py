"""Each tank's latest reading and low flag, kept current as readings stream in."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tankwatch.config import MANIFOLD_EXEMPTIONS
from tankwatch.operators.readings import STATE_FIELDS, filter_storage_types, keyed, newest_state
from tankwatch.operators.snapshot import attach_storage, tank_display
from tankwatch.plans.status import flag_tanks
from tankwatch.schemas import INVENTORY_LOG, TANK_KEY
from tankwatch.streaming.upsert import COMPACT_EVERY, Compaction, batch_folder_writer, latest_per_key, read_upserts

STATE_SCHEMA = T.StructType(
    [f for f in INVENTORY_LOG.fields if f.name in TANK_KEY]
    + [f for f in INVENTORY_LOG.fields if f.name in STATE_FIELDS]
)

OUTPUT_COLUMNS = [
    *TANK_KEY,
    "store_name",
    "tank_name",
    "product_name",
    "gross_volume",
    "ullage",
    "last_updated",
    "warning_level",
    "tank_low",
]


def newest_reading_per_tank(readings: DataFrame) -> DataFrame:
    """Streaming aggregate: each visible tank's greatest reading state.

    The state holds one row per tank and never expires, so it is bounded by
    the number of tanks, not by the length of the log. An older reading
    arriving late compares lower and never replaces a newer one.
    """
    rows = filter_storage_types(keyed(readings))
    return rows.groupBy(*TANK_KEY).agg(newest_state().alias("s")).select(
        *TANK_KEY, *[F.col(f"s.{c}").alias(c) for c in STATE_FIELDS]
    )


def state_version() -> Column:
    """Order of a tank's states: the newest reading with its tie-breaks."""
    return F.struct(*[F.col(c) for c in STATE_FIELDS])


def start_tank_status(
    readings: DataFrame,
    sink_path: str,
    checkpoint: str,
    available_now: bool = True,
    trigger_seconds: int = 60,
    compact_every: int = COMPACT_EVERY,
) -> StreamingQuery:
    """Start the update-mode stream; changed tanks are upserted into ``sink_path``."""
    compaction = Compaction(STATE_SCHEMA, TANK_KEY, state_version, compact_every)
    writer = (
        newest_reading_per_tank(readings)
        .writeStream.outputMode("update")
        .foreachBatch(batch_folder_writer(sink_path, compaction=compaction))
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime=f"{trigger_seconds} seconds"
    )
    return writer.start()


def tank_status_view(
    spark: SparkSession,
    sink_path: str,
    storage: DataFrame,
    sites: DataFrame,
    thresholds: DataFrame,
    exemptions: Mapping[str, Sequence[str]] = MANIFOLD_EXEMPTIONS,
) -> DataFrame:
    """The current tank status: newest state per tank, named, projected and flagged."""
    rows = read_upserts(spark, sink_path, STATE_SCHEMA)
    newest = latest_per_key(
        rows.drop("batch_id"), TANK_KEY, state_version()
    )
    names = sites.select("site_id", F.col("name").alias("store_name"))
    with_store = attach_storage(newest, storage).join(names, "site_id", "inner")
    flagged = flag_tanks(tank_display(with_store), thresholds, exemptions)
    return flagged.select(*OUTPUT_COLUMNS)
