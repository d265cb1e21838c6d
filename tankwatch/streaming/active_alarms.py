"""Today's decoded active alarms, kept current from a stream of alarm versions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tankwatch.config import IGNORED_ALARM_CODES
from tankwatch.functions.labels import device_label
from tankwatch.operators.alarms import ALARM_COLUMNS, decode_alarms, version_rank
from tankwatch.operators.ordering import natural_order
from tankwatch.plans.alarms import REPORT_COLUMNS
from tankwatch.streaming.upsert import (
    BATCH_COLUMN,
    COMPACT_EVERY,
    Compaction,
    batch_folder_writer,
    latest_per_key,
    read_upserts,
)

SINK_SCHEMA = T.StructType(
    [
        T.StructField("alarm_id", T.LongType()),
        T.StructField("version_time", T.TimestampNTZType()),
        T.StructField("version_clears", T.IntegerType()),
        T.StructField("shown", T.BooleanType()),
        T.StructField("store_name", T.StringType()),
        T.StructField("category", T.StringType()),
        T.StructField("device", T.StringType()),
        T.StructField("device_name", T.StringType()),
        T.StructField("description", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("date_time", T.TimestampNTZType()),
        T.StructField("last_updated", T.TimestampNTZType()),
    ]
)


def current_version_stream(versions: DataFrame) -> DataFrame:
    """Update-mode aggregate: each alarm's current version (state: one row per alarm)."""
    rest = [c for c in ALARM_COLUMNS if c not in ("alarm_id", "last_updated")]
    grouped = versions.where(F.col("last_updated").isNotNull()).groupBy("alarm_id").agg(
        F.max(version_rank()).alias("_v")
    )
    return grouped.select(
        "alarm_id",
        F.col("_v._t").alias("last_updated"),
        F.col("_v._c").alias("version_clears"),
        *[F.col(f"_v.{c}").alias(c) for c in rest],
    )


def decode_batch(
    codes: DataFrame, categories: DataFrame, devices: DataFrame, statuses: DataFrame, sites: DataFrame,
    ignore_codes: Sequence[int] = IGNORED_ALARM_CODES,
):
    """Per micro-batch: decode each changed alarm's current version, or mark it not shown.

    An alarm whose new version clears it, or moves it to an ignored or unknown
    code, is written with ``shown`` false, which removes it from the view.
    """

    def prepare(batch: DataFrame) -> DataFrame:
        # One pass over the batch: left lookups keep every changed alarm, and
        # ``shown`` holds only where the version is active, not ignored, and fully decoded.
        showable = F.coalesce(F.col("is_active"), F.lit(False)) & F.col("code").isNotNull()
        if ignore_codes:
            showable = showable & ~F.col("code").isin(list(ignore_codes))
        # A site may have no name, so whether it is known is looked up apart from its name.
        known = sites.select("site_id", F.lit(True).alias("_site_known")).distinct()
        flagged = batch.withColumn("_showable", showable).join(known, "site_id", "left")
        decoded = decode_alarms(
            flagged, codes, categories, devices, statuses, sites, how="left", keep=["version_clears", "_showable", "_site_known"]
        )
        return decoded.select(
            "alarm_id",
            F.col("last_updated").alias("version_time"),
            F.col("version_clears").cast("int").alias("version_clears"),
            F.coalesce(
                F.col("_showable")
                & F.col("_site_known").isNotNull()
                & F.col("category").isNotNull()
                & F.col("device_type").isNotNull()
                & F.col("description").isNotNull()
                & F.col("status").isNotNull(),
                F.lit(False),
            ).alias("shown"),
            "store_name",
            "category",
            device_label("device_type", "device").alias("device"),
            "device_name",
            "description",
            "status",
            "date_time",
            "last_updated",
        )

    return prepare


def start_active_alarms(
    versions: DataFrame,
    sink_path: str,
    checkpoint: str,
    codes: DataFrame,
    categories: DataFrame,
    devices: DataFrame,
    statuses: DataFrame,
    sites: DataFrame,
    ignore_codes: Sequence[int] = IGNORED_ALARM_CODES,
    available_now: bool = True,
    compact_every: int = COMPACT_EVERY,
) -> StreamingQuery:
    """Start the stream; changed alarms are upserted (or withdrawn) in ``sink_path``."""
    prepare = decode_batch(codes, categories, devices, statuses, sites, ignore_codes)
    compaction = Compaction(SINK_SCHEMA, ["alarm_id"], written_version, compact_every)
    writer = (
        current_version_stream(versions)
        .writeStream.outputMode("update")
        .foreachBatch(batch_folder_writer(sink_path, prepare, compaction))
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def written_version() -> Column:
    """Order of an alarm's written rows: the state only moves on, so the last batch is right."""
    return F.col(BATCH_COLUMN)


def active_alarms_view(spark: SparkSession, sink_path: str, as_of: Column) -> DataFrame:
    """The alarms on show today: latest written version per alarm, shown, updated on the as-of date."""
    rows = read_upserts(spark, sink_path, SINK_SCHEMA)
    latest = latest_per_key(rows, ["alarm_id"], written_version())
    today = latest.where(F.col("shown") & (F.to_date("last_updated") == F.to_date(as_of)))
    return today.select(*REPORT_COLUMNS).orderBy(*natural_order("store_name", "alarm_id"))
