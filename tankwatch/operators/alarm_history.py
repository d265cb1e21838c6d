"""Alarms seen against the readings: what the tanks held, and which outages they fell into."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tankwatch.config import IGNORED_ALARM_CODES
from tankwatch.functions.times import bucket_start
from tankwatch.operators.readings import STATE_FIELDS, filter_storage_types, keyed
from tankwatch.schemas import TANK_KEY


def raised_alarms(current: DataFrame, ignore_codes: Sequence[int] = IGNORED_ALARM_CODES) -> DataFrame:
    """When each alarm was raised and, unless it is open still, cleared.

    Takes current versions. Alarms without a time or code and those of an ignored code are left out.
    """
    known = F.col("date_time").isNotNull() & F.col("code").isNotNull() & ~F.col("code").isin(list(ignore_codes))
    is_open = F.coalesce("is_active", F.lit(False))
    return current.where(known).select(
        "alarm_id",
        "site_id",
        "code",
        F.col("date_time").alias("raised_at"),
        F.when(~is_open, F.col("last_updated")).alias("cleared_at"),
    )


def readings_as_of(moments: DataFrame, at: str, log: DataFrame) -> DataFrame:
    """Add to each row of ``moments`` its tank's newest reading at or before its time ``at``.

    ``moments`` holds the tank key. The reading is the struct ``reading`` of ``STATE_FIELDS``, NULL
    if there is none or a key part is NULL. However many readings a tank sends, no task sorts
    more of them than one tank sends in an hour: earlier hours take part with their newest
    reading only, and hours without a moment take no part at all.
    """
    hour = [*TANK_KEY, "_hour"]
    states = keyed(log).select(*TANK_KEY, F.struct(*STATE_FIELDS).alias("_reading"))
    states = states.withColumn("_hour", bucket_start("_reading.last_updated", 60))
    asked = moments.withColumn("_hour", bucket_start(at, 60))
    no_reading = F.lit(None).cast(states.schema["_reading"].dataType)
    hours = (
        states.select(*hour, "_reading", F.lit(False).alias("_asked"))
        .union(asked.select(*hour, no_reading, F.lit(True)))
        .groupBy(*hour)
        .agg(F.max("_reading").alias("_newest"), F.bool_or("_asked").alias("_asked"))
    )
    earlier = Window.partitionBy(*TANK_KEY).orderBy("_hour").rowsBetween(Window.unboundedPreceding, -1)
    wanted = hours.withColumn("_before", F.last("_newest", ignorenulls=True).over(earlier)).where("_asked")

    # One line of events per tank and hour: the reading it starts with, new readings, moments.
    payload = F.struct(*moments.columns)
    no_moment = F.lit(None).cast(asked.select(payload.alias("m")).schema["m"].dataType)
    within = states.join(wanted.select(*hour), hour, "left_semi")
    events = (
        wanted.where(F.col("_before").isNotNull()).select(*hour, F.col("_before").alias("_reading"), no_moment.alias("_moment"))
        .union(within.select(*hour, "_reading", no_moment))
        .union(asked.select(*hour, no_reading, payload))
        .withColumn("_time", F.coalesce("_reading.last_updated", F.col(f"_moment.{at}")))
    )
    line = Window.partitionBy(*hour).orderBy("_time", F.col("_moment").isNotNull(), "_reading")
    known = line.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    found = events.withColumn("reading", F.last("_reading", ignorenulls=True).over(known))
    return found.where(F.col("_moment").isNotNull()).select("_moment.*", "reading")


def alarm_site_readings(alarms: DataFrame, log: DataFrame, storage: DataFrame) -> DataFrame:
    """What every visible tank of an alarm's site held when the alarm was raised.

    Takes ``raised_alarms``. An alarm whose site has no tank keeps one row.
    """
    tanks = filter_storage_types(storage).select(*TANK_KEY)
    asked = alarms.drop("cleared_at").join(tanks, "site_id", "left")
    found = readings_as_of(asked, "raised_at", log)
    return found.select(
        "alarm_id",
        "site_id",
        "code",
        "raised_at",
        "storage_id",
        "storage_type_id",
        *[F.col(f"reading.{c}").alias(c) for c in STATE_FIELDS],
    )


def _days(first: Column, last: Column) -> Column:
    """The dates from one time to another; none if the second is earlier."""
    first, last = F.to_date(first), F.to_date(last)
    return F.explode(F.when(first <= last, F.sequence(first, last)).otherwise(F.array().cast("array<date>"))).alias("_day")


def alarms_in_outages(outages: DataFrame, alarms: DataFrame, codes: DataFrame, as_of: Column) -> DataFrame:
    """Which alarms were open during which outage of their site; each outage has a row at least.

    Takes ``site_outages`` and ``raised_alarms``. Either an alarm was raised during the outage, or
    the outage started while the alarm was open. Both say that a moment lies in a period, so the
    periods are cut into days and joined on site and day. As the moment has one day, no pair
    is found twice.
    """
    periods = outages.select("site_id", "stale_from", "stale_until")
    alarms = alarms.withColumnRenamed("site_id", "_site")
    end = F.coalesce("stale_until", as_of)
    not_cleared = F.col("cleared_at").isNull() | (F.col("cleared_at") > F.col("stale_from"))
    same = (F.col("site_id") == F.col("_site")) & (F.col("_day") == F.col("_at")) & not_cleared

    during = periods.select("*", _days(F.col("stale_from"), end)).join(
        alarms.withColumn("_at", F.to_date("raised_at")),
        same & (F.col("raised_at") >= F.col("stale_from")) & (F.col("raised_at") < end),
    )
    # An alarm may be open for years; only its days since the site's first outage matter.
    first = periods.groupBy(F.col("site_id").alias("_site")).agg(F.min("stale_from").alias("_first"))
    opened = alarms.join(first, "_site")
    days = _days(F.greatest("raised_at", "_first"), F.least(F.coalesce("cleared_at", as_of), as_of))
    at_start = periods.withColumn("_at", F.to_date("stale_from")).join(
        opened.select(*alarms.columns, days), same & (F.col("raised_at") < F.col("stale_from"))
    )
    columns = [*periods.columns, "alarm_id", "code", "raised_at", "cleared_at"]
    found = during.select(*columns).union(at_start.select(*columns))
    explained = found.select("site_id", "stale_from").distinct()
    quiet = periods.join(explained, ["site_id", "stale_from"], "left_anti")
    names = codes.select(F.col("code").alias("_code"), F.col("name").alias("description"))
    named = found.unionByName(quiet, allowMissingColumns=True).join(names, F.col("code") == F.col("_code"), "left")
    return named.select(*periods.columns, "alarm_id", "code", "description", "raised_at", "cleared_at")
