"""Daily balances, outages and hourly stock on small tables (all rows are made up for the tests)."""

from __future__ import annotations

import datetime as dt

from tankwatch.config import ntz
from tankwatch.functions.times import seconds_between
from tankwatch.schemas import INVENTORY_LOG, STORAGE_UNITS


def log(spark, rows):
    """Readings from (site, tank, time, volume)."""
    times = [(s, i, dt.datetime.fromisoformat(t) if t else None, v) for s, i, t, v in rows]
    return spark.createDataFrame(
        [(s, i, 100, t, t, v, v, 0.0, 0.0, 0.0, 0.0, 60.0) for s, i, t, v in times], INVENTORY_LOG
    )


def units(spark, *tanks, capacity=10_000.0):
    return spark.createDataFrame(
        [(s, i, 100, f"Tank {i}", "REGULAR", None, capacity) for s, i in tanks], STORAGE_UNITS
    )


def test_wall_clock_seconds_ignore_the_session_zone(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")  # skips an hour on 2026-03-08
    try:
        gap = seconds_between(ntz("2026-03-08 01:30:00"), ntz("2026-03-09 03:30:00.5"))
        assert spark.range(1).select(gap).first()[0] == 26 * 3600 + 0.5
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
