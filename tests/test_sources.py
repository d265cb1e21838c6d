"""Round trips and parsing of the exchanged files, and the database range split."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from tankwatch import jobs
from tankwatch.sources.level_files import read_warning_levels, write_warning_levels
from tankwatch.sources.master_files import master_lines
from tankwatch.sources.snapshot_files import read_snapshot, snapshot_lines, write_snapshot
from tankwatch.sources.setup_exports import read_tank_setup
from tests.conftest import data_dir

TABLES = os.path.join(data_dir(), "sf0.01")


def test_snapshot_file_round_trip(spark, scratch_dir):
    # Made-up snapshot rows: a name with a comma and blanks, a NULL volume, sub-second time.
    rows = spark.createDataFrame(
        [(1, 2, 100, 812.5, 4187.5, None, dt.datetime(2024, 1, 30, 23, 45), "TANK, 1 ", "REGULAR XL", "Site 7"),
         (None, None, None, None, None, None, None, None, None, "Site 8"),
         (3, 1, 101, -3.0, 0.0, 1.25, dt.datetime(2024, 1, 30, 1, 2, 3, 450000), "M", "A, B", "S")],
        "site_id long, storage_id int, storage_type_id int, gross_volume double, ullage double, "
        "gross_water_volume double, last_updated timestamp_ntz, tank_name string, product_name string, "
        "store_name string",
    )
    lines = sorted(r.line for r in snapshot_lines(rows).collect())
    assert "1|2|100|812.50|4187.50|None|2024-01-30 23:45:00|TANK, 1 |REGULAR XL|Site 7" in lines
    assert "3|1|101|-3.00|0.00|1.25|2024-01-30 01:02:03.450000|M|A, B|S" in lines
    path = os.path.join(scratch_dir, "snap")
    write_snapshot(rows, path)
    write_snapshot(rows, path)  # replaces, never appends
    key = lambda r: tuple(str(v) for v in r)
    assert sorted(read_snapshot(spark, path).collect(), key=key) == sorted(rows.collect(), key=key)


def test_writer_refuses_to_overwrite_its_own_input(spark, scratch_dir):
    path = os.path.join(scratch_dir, "levels")
    levels = jobs.build_warning_levels(spark, TABLES, path)
    stored = read_warning_levels(spark, path)
    try:
        write_warning_levels(stored, path)
    except ValueError:
        pass
    else:
        raise AssertionError("overwrote the file being read")
    assert read_warning_levels(spark, path).count() == levels.count()


def test_master_lines_quote_only_when_needed(spark):
    rows = spark.createDataFrame(
        [(7, 100, 1, 'Tank "A", west', "REG", "Site 7", None, None, None, None, None, None, None, 2.0)],
        "site_id long, storage_type_id int, storage_id int, tank_name string, product_name string, "
        "store_name string, capacity decimal(12,2), diameter decimal(12,2), max_product decimal(12,2), "
        "high decimal(12,2), low decimal(12,2), overfill decimal(12,2), delivery_limit decimal(12,2), "
        "water_level_limit double",
    )
    assert master_lines(rows).collect()[0].line == '7,100,1,"Tank ""A"", west",REG,Site 7,,,,,,,,2.0'


def test_setup_measures_parse_quotes_commas_and_blanks(spark):
    fields = ['"x"'] * 25 + ['"12,000.00"', '"64.00"', '" "', '"abc"', '"1,200.00"', '"0"', '"2,400.50"', '"0.0007"']
    lines = spark.createDataFrame(
        [("tank_setup/site_1001.tsv", 1, "\t".join(fields)), ("tank_setup/site_1001.tsv", 2, '"short"')],
        "file_name string, line_no int, line string",
    )
    rows = {r.line_no: r for r in read_tank_setup(lines).collect()}
    assert rows[1].site_id == 1001 and str(rows[1].capacity) == "12000.00"
    assert rows[1].max_product is None and rows[1].high is None and str(rows[1].delivery_limit) == "2400.50"
    assert rows[2].capacity is None and rows[2].site_id == 1001


def test_reloading_readings_replaces_instead_of_duplicating(spark, scratch_dir):
    from tankwatch.schemas import INVENTORY_LOG
    from tankwatch.sources.inventory_store import load_inventory_log
    from tankwatch.sources.tables import table_path

    tables = os.path.join(data_dir(), "odd")
    source = table_path(tables, "inventory_log")
    out = os.path.join(scratch_dir, "loaded")
    first = load_inventory_log(spark, source, f"{out}/readings", f"{out}/quarantine").count()
    again = load_inventory_log(spark, source, f"{out}/readings", f"{out}/quarantine")
    quarantined = spark.read.schema(INVENTORY_LOG).parquet(f"{out}/quarantine")
    total = spark.read.schema(INVENTORY_LOG).parquet(source).count()
    assert again.count() == first
    assert first + quarantined.count() == total
    assert quarantined.where("last_updated IS NOT NULL AND site_id IS NOT NULL AND storage_id IS NOT NULL "
                             "AND storage_type_id IS NOT NULL").count() == 0


def test_outputs_replace_only_what_the_library_wrote(spark, scratch_dir):
    from tankwatch.sources._text import write_lines
    from tankwatch.sources.outputs import claim_output

    lines = spark.createDataFrame([("a|1",), ("b|2",)], "line string")
    target = os.path.join(scratch_dir, "published")
    write_lines(lines, target)
    write_lines(lines.limit(1), target)  # a rerun replaces its own earlier output
    assert spark.read.text(target).count() == 1
    # A folder of someone else's files is never replaced.
    foreign = os.path.join(scratch_dir, "foreign")
    os.makedirs(foreign)
    with open(os.path.join(foreign, "notes.txt"), "w") as f:
        f.write("kept\n")
    with pytest.raises(ValueError, match="did not write"):
        write_lines(lines, foreign)
    assert os.listdir(foreign) == ["notes.txt"]
    # An empty folder, such as a fresh scratch folder, may be written.
    empty = os.path.join(scratch_dir, "empty")
    os.makedirs(empty)
    claim_output(spark, empty)


def test_short_setup_lines_have_no_measures(spark):
    from tankwatch.sources.setup_exports import read_tank_setup

    line = "\t".join(f'"{i}.00"' for i in range(28))
    lines = spark.createDataFrame([("tank_setup/site_7.tsv", 1, line)], "file_name string, line_no int, line string")
    row = read_tank_setup(lines).first()
    assert row.site_id == 7 and row.capacity is None and row.max_product is None


def test_sheet_numbers_are_digits_and_leading_tabs_are_blank(spark):
    from tankwatch.sources.setup_exports import read_alarm_levels

    rows = [("alarm_levels/district_1.txt", i, f"{lead}12 Diesel 5 6 {last}")
            for i, (lead, last) in enumerate([("", "nan"), ("", "5d"), ("\t", "2.5")])]
    found = read_alarm_levels(spark.createDataFrame(rows, "file_name string, line_no int, line string"))
    assert [(r.site_id, r.water_level_limit) for r in found.orderBy("line_no").collect()] == [
        (12, None), (12, None), (12, 2.5)]


def test_reload_drops_dates_that_have_gone_and_keeps_late_rows(spark, scratch_dir):
    from tankwatch.schemas import INVENTORY_LOG
    from tankwatch.sources.inventory_store import load_inventory_log

    def log(name, rows):
        path = os.path.join(scratch_dir, name)
        full = [(site, 1, 100, when, when, *[1.0] * 7) for site, when in rows]
        spark.createDataFrame(full, INVENTORY_LOG).write.parquet(path)
        return path

    first, late, later = dt.datetime(2026, 3, 8, 1), dt.datetime(2026, 3, 9, 1), dt.datetime(2026, 3, 9, 0)
    out = (f"{scratch_dir}/readings", f"{scratch_dir}/quarantine")
    load_inventory_log(spark, log("a", [(1, first), (1, late), (None, late)]), *out)
    again = load_inventory_log(spark, log("b", [(1, late), (2, later), (None, late)]), *out)
    assert sorted((r.site_id, r.last_updated) for r in again.collect()) == [(1, late), (2, later)]
    assert spark.read.parquet(out[1]).count() == 1


def test_merging_alarms_keeps_those_already_in_the_table(spark, scratch_dir):
    from tankwatch.jobs import merge_alarm_updates
    from tankwatch.schemas import ALARM_LOG

    def updates(name, alarm_id):
        when = dt.datetime(2026, 3, 14, 1)
        row = {"alarm_id": alarm_id, "site_id": 1, "is_active": True, "last_updated": when}
        full = [tuple(row.get(f.name) for f in ALARM_LOG)]
        spark.createDataFrame(full, ALARM_LOG).write.parquet(f"{scratch_dir}/{name}/alarm_log.parquet")
        return f"{scratch_dir}/{name}"

    one, two, table = updates("one", 1), updates("two", 2), f"{scratch_dir}/table"
    for source in (one, two, one, two):
        merged = merge_alarm_updates(spark, source, table)
    assert sorted(r.alarm_id for r in merged.collect()) == [1, 2]


def test_refresh_says_what_changed(spark):
    from tankwatch.jobs import alarm_ops, refresh_current_alarms
    from tankwatch.sources.tables import read_table

    tables = os.path.join(data_dir(), "sf0.001")
    found = refresh_current_alarms(spark, tables).collect()
    whole = alarm_ops.merge_alarm_updates(None, read_table(spark, tables, "alarm_log")).collect()
    assert sorted(str(r[:-1]) for r in found) == sorted(str(tuple(r)) for r in whole)
    cut = dt.datetime(2026, 3, 14)
    assert all((r.change == "unchanged") == (r.last_updated < cut) for r in found)


def test_times_do_not_depend_on_the_session_zone(spark, scratch_dir):
    from pyspark.sql import functions as F

    from tankwatch.functions.times import clock_text, date_text
    from tankwatch.sources.snapshot_files import _time_text

    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")  # has no 02:07 on that day
    try:
        t = F.lit("2026-03-08 02:07:00").cast("timestamp_ntz")
        row = spark.range(1).select(clock_text(t), date_text(t), _time_text(t)).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert tuple(row) == ("02:07 AM", "Mar 08, '26", "2026-03-08 02:07:00")
