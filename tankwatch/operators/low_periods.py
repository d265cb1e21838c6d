"""When each tank was low, judged by the warning level that was valid at the time.

A tank's state changes with a reading and with an edit of its level. One gauge may send a large
share of all readings, so they are compared within one tank and day; what a day takes over from
earlier ones comes from one row per tank and day. Only changes between low and not low, and each
day's first state, are compared across days.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tankwatch.schemas import TANK_KEY


def _runs(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Merge a key's successive rows (low_from, low, lowest_volume) with the same ``low``."""
    in_order = Window.partitionBy(*keys).orderBy("low_from")
    changed = ~F.col("low").eqNullSafe(F.lag("low").over(in_order))
    return (
        rows.withColumn("_changed", changed.cast("int"))
        .withColumn("_run", F.sum("_changed").over(in_order))
        .groupBy(*keys, "_run")
        .agg(
            F.min("low_from").alias("low_from"),
            F.first("low").alias("low"),
            F.min("lowest_volume").alias("lowest_volume"),
        )
    )


def low_tank_periods(readings: DataFrame, levels: DataFrame, edits: DataFrame) -> DataFrame:
    """One row per tank and period in which its last reading was at or below its level.

    ``readings`` holds the counted readings (last_updated, gross_volume), ``levels`` each tank's
    first ``warning_level`` and ``edits`` the later ones (edited_at, edit_id, new_level); readings
    and edits of tanks without a row in ``levels`` don't count. Of readings at the same time the
    greatest volume counts, of edits the greatest id. A tank is never low before its first
    reading. ``low_until`` is NULL for a tank that is low still.
    """
    events = readings.select(
        *TANK_KEY,
        F.col("last_updated").alias("low_from"),
        F.col("gross_volume").alias("volume"),
        F.lit(None).cast("int").alias("level"),
        F.lit(None).cast("bigint").alias("edit_id"),
    ).unionByName(
        edits.select(
            *TANK_KEY,
            F.col("edited_at").alias("low_from"),
            F.lit(None).cast("double").alias("volume"),
            F.col("new_level").alias("level"),
            "edit_id",
        )
    )
    day = [*TANK_KEY, "_day"]
    events = events.withColumn("_day", F.to_date("low_from"))

    def newest(value: str) -> Column:
        rank = F.struct("low_from", "volume", "edit_id")
        return F.max_by(value, F.when(F.col(value).isNotNull(), rank))

    # What each tank's day starts with: the state that earlier days left behind.
    earlier = Window.partitionBy(*TANK_KEY).orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    left_behind = events.groupBy(*day).agg(newest("volume").alias("_volume"), newest("level").alias("_level"))
    starts = left_behind.join(levels.select(*TANK_KEY, "warning_level"), TANK_KEY).select(
        *day,
        F.last("_volume", ignorenulls=True).over(earlier).alias("_volume"),
        F.coalesce(F.last("_level", ignorenulls=True).over(earlier), "warning_level").alias("_level"),
    )

    # Edits come before readings of the same time, so an instant's last row holds its whole state.
    within_day = Window.partitionBy(*day).orderBy("low_from", F.asc_nulls_first("volume"), "edit_id")
    so_far = within_day.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    following = F.lead("low_from").over(within_day)
    states = (
        events.join(starts, day)
        .select(
            *day,
            "low_from",
            F.coalesce(F.last("volume", ignorenulls=True).over(so_far), "_volume").alias("lowest_volume"),
            F.coalesce(F.last("level", ignorenulls=True).over(so_far), "_level").alias("_level"),
            following.alias("_following"),
        )
        .where(F.col("_following").isNull() | (F.col("_following") != F.col("low_from")))
        .withColumn("low", F.coalesce(F.floor("lowest_volume") <= F.col("_level"), F.lit(False)))
    )
    periods = _runs(_runs(states, day), TANK_KEY)
    until = F.lead("low_from").over(Window.partitionBy(*TANK_KEY).orderBy("low_from"))
    return (
        periods.withColumn("low_until", until)
        .where("low")
        .select(*TANK_KEY, "low_from", "low_until", "lowest_volume")
    )
