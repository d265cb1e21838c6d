"""Bursts of alarms: a site's alarms that follow each other closely, as they stream in."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tankwatch.config import IGNORED_ALARM_CODES
from tankwatch.functions.times import utc_instant
from tankwatch.streaming.bucket_readings import DEFAULT_LATENESS

BURST_GAP = "15 minutes"

SINK_SCHEMA = "site_id long, burst_start timestamp_ntz, burst_end timestamp_ntz, alarms long, codes array<int>"


def alarm_burst_stream(alarms: DataFrame, as_of: Column, gap: str = BURST_GAP, lateness: str = DEFAULT_LATENESS) -> DataFrame:
    """Append-mode session windows over the times at which alarms were raised.

    A burst goes on while each alarm comes at most ``gap`` after the one before. It is reported
    once, when no late row can change it any more; a late row before that may join two.
    """
    raised = alarms.where(
        (F.col("date_time") <= as_of) & F.col("code").isNotNull() & ~F.col("code").isin(list(IGNORED_ALARM_CODES))
    )
    bursts = (
        raised.withColumn("_raised", utc_instant("date_time"))
        .withWatermark("_raised", lateness)
        .groupBy(F.session_window("_raised", gap), "site_id")
        .agg(
            F.min("date_time").alias("burst_start"),
            F.max("date_time").alias("burst_end"),
            F.collect_set("alarm_id").alias("_alarms"),
            F.collect_set("code").alias("_codes"),
        )
    )
    return bursts.select(
        "site_id",
        "burst_start",
        "burst_end",
        F.size("_alarms").cast("long").alias("alarms"),
        F.sort_array("_codes").alias("codes"),
    )


def start_alarm_bursts(
    alarms: DataFrame,
    sink_path: str,
    checkpoint: str,
    as_of: Column,
    gap: str = BURST_GAP,
    lateness: str = DEFAULT_LATENESS,
    available_now: bool = True,
) -> StreamingQuery:
    """Start the stream; finished bursts are appended to Parquet at ``sink_path`` exactly once."""
    writer = (
        alarm_burst_stream(alarms, as_of, gap, lateness)
        .writeStream.outputMode("append")
        .format("parquet")
        .option("path", sink_path)
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def finished_bursts(spark: SparkSession, sink_path: str) -> DataFrame:
    """The bursts that the stream has reported."""
    return spark.read.schema(SINK_SCHEMA).parquet(sink_path)
