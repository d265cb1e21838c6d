"""Operators over the gauge reading log: type filters, ranges, latest readings, buckets."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tankwatch.config import BUCKET_MINUTES
from tankwatch.functions.times import bucket_start
from tankwatch.schemas import HIDDEN, TANK_KEY

# Fields of the reading kept as a tank's state, in tie-break order: the newest
# stored time wins, then the greatest volume, then the greatest ullage (NULL lowest).
STATE_FIELDS = ["last_updated", "gross_volume", "ullage", "gross_water_volume", "water_level"]


def keyed(df: DataFrame, keys: Sequence[str] = TANK_KEY, ts: str | None = "last_updated") -> DataFrame:
    """Rows whose key parts (and stored time, if given) are all present."""
    cond = F.lit(True)
    for k in keys:
        cond = cond & F.col(k).isNotNull()
    if ts is not None:
        cond = cond & F.col(ts).isNotNull()
    return df.where(cond)


def filter_storage_types(
    df: DataFrame, include: Sequence[int] | None = None, exclude: Sequence[int] | None = (HIDDEN,)
) -> DataFrame:
    """Keep rows whose storage type is in ``include`` and not in ``exclude``; NULL fails both."""
    cond = F.col("storage_type_id").isNotNull()
    if include is not None:
        cond = cond & F.col("storage_type_id").isin(list(include))
    if exclude:
        cond = cond & ~F.col("storage_type_id").isin(list(exclude))
    return df.where(cond)


def readings_between(log: DataFrame, start: Column, end: Column, closed: bool = False) -> DataFrame:
    """Readings stored in ``[start, end)`` (a day), or ``[start, end]`` with ``closed`` (a bucket)."""
    t = F.col("last_updated")
    upper = (t <= end) if closed else (t < end)
    return log.where((t >= start) & upper)


def latest_readings(log: DataFrame, keys: Sequence[str] = TANK_KEY, ts: str = "last_updated") -> DataFrame:
    """Every reading at its tank's newest stored time, ties and repeated rows kept.

    Rows with a NULL key part or time never count. Planned as ``rank() = 1``,
    which Spark executes with a partial WindowGroupLimit before the shuffle:
    each map task forwards only its local newest rows per tank, so a chattering
    tank costs no more shuffle than a quiet one. A filter on a key column (such
    as the storage type) passes through the window to the Parquet scan.
    """
    w = Window.partitionBy(*keys).orderBy(F.col(ts).desc())
    return (
        keyed(log, keys, ts)
        .withColumn("_rank", F.rank().over(w))
        .where(F.col("_rank") == 1)
        .drop("_rank")
    )


def last_seen(log: DataFrame, keys: Sequence[str] = TANK_KEY) -> DataFrame:
    """Newest stored time per tank (any type), NULL when all its times are NULL."""
    return keyed(log, keys, None).groupBy(*keys).agg(F.max("last_updated").alias("last_updated"))


def last_seen_by_state(log: DataFrame) -> DataFrame:
    """Newest stored time per tank and distinct (volume, ullage, water volume), hidden units excluded."""
    state = [*TANK_KEY, "gross_volume", "ullage", "gross_water_volume"]
    rows = filter_storage_types(keyed(log, TANK_KEY, None))
    return rows.groupBy(*state).agg(F.max("last_updated").alias("last_updated"))


def assign_buckets(log: DataFrame, minutes: int = BUCKET_MINUTES) -> DataFrame:
    """Each reading's bucket bounds and neighbours; NULL times give NULL buckets."""
    start = bucket_start("last_updated", minutes)
    step = F.make_dt_interval(F.lit(0), F.lit(0), F.lit(minutes))
    return log.select(
        *TANK_KEY,
        "last_updated",
        start.alias("bucket_start"),
        (start + step).alias("bucket_end"),
        (start - step).alias("prev_bucket_start"),
        (start + step).alias("next_bucket_start"),
    )


def newest_state(struct_fields: Sequence[str] = STATE_FIELDS) -> Column:
    """The greatest reading state of a group, as a struct."""
    return F.max(F.struct(*[F.col(c) for c in struct_fields]))


def bucket_latest_readings(log: DataFrame, minutes: int = BUCKET_MINUTES) -> DataFrame:
    """Each tank's newest reading in every bucket where it reported.

    A partial-then-final aggregate on (bucket, tank), so map-side combining
    collapses a chattering tank before the shuffle.
    """
    start = bucket_start("last_updated", minutes)
    step = F.make_dt_interval(F.lit(0), F.lit(0), F.lit(minutes))
    grouped = (
        keyed(log)
        .withColumn("bucket_start", start)
        .groupBy("bucket_start", *TANK_KEY)
        .agg(newest_state().alias("s"))
    )
    return grouped.select(
        "bucket_start",
        (F.col("bucket_start") + step).alias("bucket_end"),
        *TANK_KEY,
        *[F.col(f"s.{c}").alias(c) for c in STATE_FIELDS],
    )
