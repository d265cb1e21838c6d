"""Active alarms beside what their site's gauges report in the minutes after, as both arrive."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tankwatch.config import IGNORED_ALARM_CODES
from tankwatch.functions.times import utc_instant
from tankwatch.operators.readings import filter_storage_types, keyed
from tankwatch.streaming.bucket_readings import DEFAULT_LATENESS

FOLLOW_MINUTES = 15

ALARM_FIELDS = ["alarm_id", "site_id", "code", "alarm_time"]
SINK_SCHEMA = (
    "alarm_id long, site_id long, code int, alarm_time timestamp_ntz, storage_id int, storage_type_id int,"
    " reading_time timestamp_ntz, gross_volume double, water_level double"
)


def alarm_reading_stream(
    alarms: DataFrame, readings: DataFrame, as_of: Column, minutes: int = FOLLOW_MINUTES, lateness: str = DEFAULT_LATENESS
) -> DataFrame:
    """Append-mode join of both streams; an alarm without a reading follows once its time has passed.

    The rows of one site may be very many, so both sides are joined per site and period of
    ``minutes``. An alarm waits in its own period and in the next one, and may find a
    reading in one and none in the other; ``followed_alarms`` settles that.
    """
    length = minutes * 60

    def period(time: Column) -> Column:
        return F.floor(F.unix_seconds(time) / length)

    shown = alarms.where(
        (F.col("last_updated") <= as_of)
        & F.col("is_active")
        & F.col("code").isNotNull()
        & ~F.col("code").isin(list(IGNORED_ALARM_CODES))
    )
    shown = (
        shown.select("alarm_id", "site_id", "code", F.col("last_updated").alias("alarm_time"))
        .withColumn("_raised", utc_instant("alarm_time"))
        .withWatermark("_raised", lateness)
        .withColumn("_period", F.explode(F.array(period(F.col("_raised")), period(F.col("_raised")) + 1)))
    )
    seen = (
        filter_storage_types(keyed(readings)).where(F.col("last_updated") <= as_of)
        .select(
            F.col("site_id").alias("_site"),
            "storage_id",
            "storage_type_id",
            F.col("last_updated").alias("reading_time"),
            "gross_volume",
            "water_level",
        )
        .withColumn("_read", utc_instant("reading_time"))
        .withWatermark("_read", lateness)
        .withColumn("_read_period", period(F.col("_read")))
    )
    follows = (
        (F.col("site_id") == F.col("_site"))
        & (F.col("_period") == F.col("_read_period"))
        & (F.col("_read") >= F.col("_raised"))
        & (F.col("_read") <= F.col("_raised") + F.expr(f"INTERVAL {minutes} MINUTES"))
    )
    joined = shown.join(seen, follows, "left")
    return joined.select(*ALARM_FIELDS, "storage_id", "storage_type_id", "reading_time", "gross_volume", "water_level")


def start_alarm_readings(
    alarms: DataFrame,
    readings: DataFrame,
    sink_path: str,
    checkpoint: str,
    as_of: Column,
    minutes: int = FOLLOW_MINUTES,
    lateness: str = DEFAULT_LATENESS,
    available_now: bool = True,
) -> StreamingQuery:
    """Start the stream; its rows are appended to Parquet at ``sink_path`` exactly once."""
    writer = (
        alarm_reading_stream(alarms, readings, as_of, minutes, lateness)
        .writeStream.outputMode("append")
        .format("parquet")
        .option("path", sink_path)
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def followed_alarms(spark: SparkSession, sink_path: str) -> DataFrame:
    """Each alarm row with its readings; one that no reading followed has a single row without one."""
    rows = spark.read.schema(SINK_SCHEMA).parquet(sink_path).distinct()
    found = rows.where(F.col("reading_time").isNotNull())
    alone = rows.where(F.col("reading_time").isNull())
    return found.union(alone.join(found.select(*ALARM_FIELDS).distinct(), ALARM_FIELDS, "left_anti").select(*found.columns))
