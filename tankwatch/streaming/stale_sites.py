"""Stores that stopped reporting, from streaming readings, with per-site state and timeouts."""

from __future__ import annotations

import sys
from collections.abc import Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from tankwatch.config import FLEET_ZONE, STALE_AFTER_MINUTES, timestamp_text
from tankwatch.functions.times import from_micros, utc_micros
from tankwatch.operators.readings import filter_storage_types, keyed
from tankwatch.schemas import TANK_KEY
from tankwatch.streaming.upsert import (
    BATCH_COLUMN,
    COMPACT_EVERY,
    Compaction,
    batch_folder_writer,
    latest_per_key,
    read_upserts,
)

OUTPUT_SCHEMA = T.StructType(
    [
        T.StructField("site_id", T.LongType()),
        T.StructField("oldest_latest", T.TimestampNTZType()),
        T.StructField("stale", T.BooleanType()),
    ]
)

# Per site: the newest stored time of each of its tanks, as parallel arrays.
STATE_SCHEMA = T.StructType(
    [
        T.StructField("storage_ids", T.ArrayType(T.IntegerType())),
        T.StructField("type_ids", T.ArrayType(T.IntegerType())),
        T.StructField("newest_us", T.ArrayType(T.LongType())),
    ]
)

# What the state function returns: the time in microseconds since 1970, as pandas times end in 2262.
JUDGED_SCHEMA = "site_id long, oldest_us long, stale boolean"

_EPOCH = pd.Timestamp("1970-01-01")

# The state function runs in Python workers; shipping this module's code by
# value means executors need no installed copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def site_staleness(
    max_age_minutes: int = STALE_AFTER_MINUTES,
    clock: str | None = None,
    timeouts: bool = True,
    zone: str = FLEET_ZONE,
):
    """The per-site state function.

    State: each tank's newest stored time; it only moves forward, so arrival
    order and batch boundaries do not matter, and a site whose tanks all report
    again turns fresh. Staleness is judged against ``clock`` (a fixed
    wall-clock time) or, without one, the current wall-clock time in ``zone``. A processing-time
    timeout re-judges a site that has received nothing for ``max_age``, so a
    silent site is reported without new data of its own.
    """
    max_age_us = max_age_minutes * 60 * 1_000_000
    clock_us = None if clock is None else int(
        (pd.Timestamp(timestamp_text(clock)) - _EPOCH) // pd.Timedelta(microseconds=1)
    )

    def now_us() -> int:
        if clock_us is not None:
            return clock_us
        wall = pd.Timestamp.now(tz=zone).tz_localize(None)
        return int((wall - _EPOCH) // pd.Timedelta(microseconds=1))

    def update(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        newest: dict[tuple[int, int], int] = {}
        if state.exists:
            ids, types, times = state.get
            newest = {(int(s), int(t)): int(u) for s, t, u in zip(ids, types, times)}
        if not state.hasTimedOut:
            for pdf in batches:
                for (s, t), u in pdf.groupby(["storage_id", "storage_type_id"])["read_us"].max().items():
                    k = (int(s), int(t))
                    newest[k] = max(newest.get(k, u), int(u))
        if not newest:
            return
        keys = sorted(newest)
        state.update(([k[0] for k in keys], [k[1] for k in keys], [newest[k] for k in keys]))
        if timeouts:
            state.setTimeoutDuration(max_age_minutes * 60 * 1000)
        oldest = min(newest.values())
        yield pd.DataFrame(
            {
                "site_id": [key[0]],
                "oldest_us": [oldest],
                "stale": [oldest + max_age_us < now_us()],
            }
        )

    return update


READING_SCHEMA = T.StructType(
    [
        T.StructField("site_id", T.LongType()),
        T.StructField("storage_id", T.IntegerType()),
        T.StructField("storage_type_id", T.IntegerType()),
        T.StructField("read_us", T.LongType()),
    ]
)


def newest_per_tank_in_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Map-side combine: one row per tank of this input partition, its newest stored time.

    Runs before the shuffle by site, so a site that sends most of a batch's
    readings reaches its state function as a handful of rows per partition.
    """
    parts = [pdf.groupby(["site_id", "storage_id", "storage_type_id"], as_index=False)["read_us"].max()
             for pdf in batches]
    if not parts:
        return
    merged = pd.concat(parts, ignore_index=True)
    yield merged.groupby(["site_id", "storage_id", "storage_type_id"], as_index=False)["read_us"].max()


def stale_site_stream(
    readings: DataFrame,
    max_age_minutes: int = STALE_AFTER_MINUTES,
    clock: str | None = None,
    timeouts: bool = True,
    zone: str = FLEET_ZONE,
) -> DataFrame:
    """Update-mode stream of (site_id, oldest_latest, stale), one state per site.

    With ``timeouts``, a site silent for ``max_age`` of processing time is
    re-judged without new data. Processing-time timeouts make Spark schedule
    batches indefinitely, so a run that drains its input and stops
    (``availableNow``) is started without them.
    """
    rows = filter_storage_types(keyed(readings)).select(
        *TANK_KEY, utc_micros("last_updated").alias("read_us")
    )
    combined = rows.mapInPandas(newest_per_tank_in_partition, READING_SCHEMA)
    timeout = GroupStateTimeout.ProcessingTimeTimeout if timeouts else GroupStateTimeout.NoTimeout
    judged = combined.groupBy("site_id").applyInPandasWithState(
        site_staleness(max_age_minutes, clock, timeouts, zone),
        JUDGED_SCHEMA,
        STATE_SCHEMA,
        "update",
        timeout,
    )
    return judged.select("site_id", from_micros("oldest_us").alias("oldest_latest"), "stale")


def start_stale_sites(
    readings: DataFrame,
    sink_path: str,
    checkpoint: str,
    max_age_minutes: int = STALE_AFTER_MINUTES,
    clock: str | None = None,
    available_now: bool = True,
    compact_every: int = COMPACT_EVERY,
    zone: str = FLEET_ZONE,
) -> StreamingQuery:
    """Start the stream; each batch's changed sites are upserted into ``sink_path``."""
    compaction = Compaction(OUTPUT_SCHEMA, ["site_id"], lambda: F.col(BATCH_COLUMN), compact_every)
    writer = (
        stale_site_stream(readings, max_age_minutes, clock, timeouts=not available_now, zone=zone)
        .writeStream.outputMode("update")
        .foreachBatch(batch_folder_writer(sink_path, compaction=compaction))
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def stale_sites_view(
    spark: SparkSession, sink_path: str, as_of: Column | None = None, max_age_minutes: int = STALE_AFTER_MINUTES
) -> DataFrame:
    """Each site's staleness at the wall-clock time ``as_of``, or as last reported without one.

    Judging at ``as_of`` notices a site that has simply fallen silent since the stream last
    heard of it.
    """
    rows = read_upserts(spark, sink_path, OUTPUT_SCHEMA)
    latest = latest_per_key(rows, ["site_id"], F.col(BATCH_COLUMN))
    if as_of is not None:
        limit = F.col("oldest_latest") + F.make_dt_interval(mins=F.lit(max_age_minutes))
        latest = latest.withColumn("stale", limit < as_of)
    return latest.select("site_id", "oldest_latest", "stale")
