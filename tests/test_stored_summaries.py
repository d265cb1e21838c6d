"""The snapshot and the daily use that are kept as tables (all rows are made up for the tests)."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from tankwatch import jobs
from tankwatch.functions.names import normalize_name
from tankwatch.operators.usage import summarise_use, usage_percentiles
from tankwatch.schemas import INVENTORY_LOG, STORAGE_UNITS, TANK_KEY
from tankwatch.sources.snapshot_table import apply_new_files
from tankwatch.sources.tables import Fleet
from tankwatch.sources.usage_store import write_usage
from tests.conftest import data_dir


def add_log(spark, folder, *readings):
    """One more log file with readings of tank 1 of site 1: (minute, volume)."""
    start = dt.datetime(2026, 3, 14)
    rows = [(1, 1, 100, None, start + dt.timedelta(minutes=m), v, v, 0.0, 0.0, 0.0, 0.0, 60.0) for m, v in readings]
    spark.createDataFrame(rows, INVENTORY_LOG).coalesce(1).write.mode("append").parquet(folder)


def latest(rows):
    return sorted((r.last_updated.minute, r.gross_volume, r.applied_in) for r in rows.collect())


def test_late_files_never_replace_newer_readings(spark, scratch_dir):
    folder, table = f"{scratch_dir}/log", f"{scratch_dir}/snapshot"
    assert latest(apply_new_files(spark, table, folder)) == []
    add_log(spark, folder, (5, 50.0), (9, 90.0), (9, 90.0))
    assert latest(apply_new_files(spark, table, folder)) == [(9, 90.0, 1), (9, 90.0, 1)]
    add_log(spark, folder, (7, 70.0), (9, 91.0))
    assert latest(apply_new_files(spark, table, folder)) == [(9, 90.0, 1), (9, 90.0, 1), (9, 91.0, 2)]
    add_log(spark, folder, (10, 5.0))
    assert latest(apply_new_files(spark, table, folder)) == [(10, 5.0, 3)]


def test_a_refresh_without_new_files_reads_and_writes_nothing(spark, scratch_dir):
    folder, table = f"{scratch_dir}/log", f"{scratch_dir}/snapshot"
    add_log(spark, folder, (5, 50.0))
    apply_new_files(spark, table, folder)
    again = apply_new_files(spark, table, folder)
    assert os.listdir(table) == ["version=1"]
    assert all("/snapshot/version=1/" in f for f in again.inputFiles())


def test_a_run_that_failed_is_repeated(spark, scratch_dir):
    folder, table = f"{scratch_dir}/log", f"{scratch_dir}/snapshot"
    add_log(spark, folder, (5, 50.0))
    os.makedirs(f"{table}/version=1/readings")  # as left by a run that was cut off
    assert latest(apply_new_files(spark, table, folder)) == [(5, 50.0, 2)]


def test_a_new_table_holds_the_snapshot_of_the_whole_log(spark):
    tables = os.path.join(data_dir(), "odd")
    found = jobs.update_snapshot(spark, tables)
    assert {r.applied_in for r in found.where("site_id IS NOT NULL").collect()} == {1}
    whole = jobs.inventory_snapshot(spark, tables)
    assert sorted(map(repr, found.drop("applied_in").collect())) == sorted(map(repr, whole.collect()))


def exact(values, percent):
    return values[max(0, math.ceil(percent * len(values) / 100) - 1)]


def check_percentiles(found, values):
    assert found.tank_days == len(values)
    for q, p in ((50, found.p50), (90, found.p90), (99, found.p99)):
        assert exact(values, q - 1) <= p <= exact(values, q + 1), (q, p, len(values))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_percentiles_are_near_the_exact_ones(spark, folder):
    tables = os.path.join(data_dir(), folder)
    products = Fleet(spark, tables).storage_units.where("storage_type_id = 100").distinct()
    products = products.select(*TANK_KEY, normalize_name("product_name").alias("product"))
    use = jobs.daily_tank_ledger(spark, tables).join(products, TANK_KEY).select("product", "reading_date", "used").collect()
    groups = defaultdict(list)
    for first, last in jobs.DEFAULT_USAGE_RANGES:
        for r in use:
            if first <= r.reading_date <= last:
                groups[first, last, r.product].append(r.used)
    found = {(r.first_day, r.last_day, r.product_name): r for r in jobs.usage_percentiles(spark, tables).collect()}
    assert found.keys() == groups.keys()
    for key, values in groups.items():
        check_percentiles(found[key], sorted(values))


def test_sketches_of_many_tanks_merge(spark, scratch_dir):
    tanks = spark.range(60_000).select(
        F.lit(1).cast("long").alias("site_id"), F.col("id").cast("int").alias("storage_id"), F.lit(100).alias("storage_type_id"),
        F.lit("T").alias("name"), F.lit("DIESEL").alias("product_name"), F.lit(None).cast("int").alias("manifold_id"), F.lit(1.0).alias("gross_storage_volume"),
    )
    assert tanks.columns == STORAGE_UNITS.names
    days = [dt.date(2026, 3, d) for d in (1, 2, 3)]
    use = F.pmod(F.col("storage_id") * 7919, F.lit(60_000)).cast("double")
    balance = tanks.select(*TANK_KEY, F.explode(F.array(*map(F.lit, days))).alias("reading_date"), use.alias("used"))
    stored = write_usage(summarise_use(balance, tanks), f"{scratch_dir}/use")
    [row] = usage_percentiles(stored, [(days[0], days[2])]).collect()
    check_percentiles(row, sorted([float(i) for i in range(60_000)] * 3))
    write_usage(summarise_use(balance.where(F.col("reading_date") == days[1]).limit(1), tanks), f"{scratch_dir}/use")
    again = usage_percentiles(spark.read.schema(stored.schema).parquet(f"{scratch_dir}/use"), [(d, d) for d in days])
    assert [r.tank_days for r in again.orderBy("first_day").collect()] == [60_000, 1, 60_000]
