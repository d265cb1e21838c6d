"""Edge cases of the dashboard rules, on small invented tables (all rows are made up for the tests)."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from tankwatch.config import ntz
from tankwatch.functions.names import normalize_name
from tankwatch.functions.times import bucket_start
from tankwatch.operators.master import coerce_limits, reorder_bands
from tankwatch.operators.ordering import align_by_position, natural_sort, resequence_rows
from tankwatch.operators.readings import latest_readings
from tankwatch.operators.snapshot import fill_ratios
from tankwatch.operators.thresholds import apply_threshold_edits, exempt_manifold_members, flag_low_tanks
from tankwatch.plans.status import bucket_snapshot, inventory_snapshot, store_status
from tankwatch.schemas import INVENTORY_LOG, SITES, STORAGE_UNITS, WARNING_THRESHOLDS
from tankwatch.sources.documents import extract_span_records
from tankwatch.sources.setup_exports import read_alarm_levels

T0 = dt.datetime(2026, 3, 14, 12, 0, 0)
AS_OF = "2026-03-14 23:59:59"


def reading(site, sid, typ, ts, vol=100.0, ullage=900.0):
    return (site, sid, typ, ts, ts, vol, vol, ullage, 0.0, 0.0, 10.0, 60.0)


def log_df(spark, rows):
    return spark.createDataFrame(rows, INVENTORY_LOG)


def units(spark, rows):
    return spark.createDataFrame(
        [(s, i, t, n, p, None, 1000.0) for s, i, t, n, p in rows], STORAGE_UNITS
    )


def sites_df(spark, rows):
    return spark.createDataFrame([(s, n, None, True, 1, 1) for s, n in rows], SITES)


def thresholds_df(spark, rows):
    return spark.createDataFrame(rows, WARNING_THRESHOLDS)


def test_ties_are_kept_and_null_keys_dropped(spark):
    later = T0 + dt.timedelta(minutes=5)
    rows = [
        reading(1, 1, 100, T0),
        reading(1, 1, 100, later, vol=1.0),
        reading(1, 1, 100, later, vol=2.0),
        reading(1, None, 100, later),
        reading(1, 2, 100, None),
    ]
    out = latest_readings(log_df(spark, rows)).collect()
    assert sorted(r.gross_volume for r in out) == [1.0, 2.0]


def test_silent_tank_unknown_unit_and_site_without_readings(spark):
    log = log_df(spark, [reading(1, 1, 100, T0), reading(1, 7, 100, T0)])
    storage = units(spark, [(1, 1, 100, "TANK 1", "REGULAR"), (1, 2, 100, "TANK 2", "REGULAR")])
    sites = sites_df(spark, [(1, "Store 1"), (2, "Store 2")])
    snap = inventory_snapshot(log, storage, sites).collect()
    assert sorted((r.site_id, r.storage_id, r.store_name) for r in snap if r.site_id) == [(1, 1, "Store 1")]
    assert [(r.site_id, r.storage_id, r.store_name) for r in snap if r.site_id is None] == [(None, None, "Store 2")]
    status = {r.store_name: r for r in store_status(
        inventory_snapshot(log, storage, sites), thresholds_df(spark, []), ntz(AS_OF)
    ).collect()}
    empty = status["Store 2"]
    assert empty.tanks == [] and empty.last_update is None
    assert empty.date_expired and empty.time_expired and empty.last_update_time is None


def test_low_flag_truncates_then_compares_inclusively(spark):
    tanks = spark.createDataFrame(
        [(1, 500, "A"), (2, 501, "B"), (3, None, "C"), (4, 0, "D")],
        "storage_id int, gross_volume bigint, tank_name string",
    ).withColumn("warning_level", F.when(F.col("storage_id") == 4, 0).otherwise(500))
    flags = {r.storage_id: r.tank_low for r in flag_low_tanks(tanks).collect()}
    assert flags == {1: True, 2: False, 3: True, 4: True}


def test_truncation_of_volumes(spark):
    log = log_df(spark, [reading(1, 1, 100, T0, vol=500.9), reading(1, 2, 100, T0, vol=-3.7)])
    storage = units(spark, [(1, 1, 100, "T1", "REGULAR"), (1, 2, 100, "T2", "REGULAR")])
    status = store_status(
        inventory_snapshot(log, storage, sites_df(spark, [(1, "S")])),
        thresholds_df(spark, [("S", "Regular", 500)]),
        ntz(AS_OF),
    ).collect()[0]
    tanks = {t.storage_id: t for t in status.tanks}
    assert tanks[1].gross_volume == 500 and tanks[1].tank_low
    assert tanks[2].gross_volume == -3


def test_manifold_exemption_is_a_substring_rule(spark):
    tanks = spark.createDataFrame(
        [("Northway 25", n, 900) for n in ["Tank 1", "Tank 10", "Tank 3", "Manifold", None]]
        + [("Elsewhere", "Tank 1", 900)],
        "store_name string, tank_name string, warning_level int",
    )
    out = {(r.store_name, r.tank_name): r.warning_level for r in exempt_manifold_members(tanks).collect()}
    assert out[("Northway 25", "Tank 1")] == 0 and out[("Northway 25", "Tank 10")] == 0
    assert out[("Northway 25", "Tank 3")] == 900 and out[("Northway 25", "Manifold")] == 900
    assert out[("Northway 25", None)] == 900 and out[("Elsewhere", "Tank 1")] == 900


def test_edits_use_the_full_key_and_the_newest_valid_value(spark):
    levels = spark.createDataFrame(
        [("S", 1, 1, 100, "Tank 1", "Regular", 500), ("S", 1, 1, 101, "Manifold", "Regular", 900),
         ("S", 1, 2, 100, "Tank 2", "Regular", 700)],
        "store_name string, site_id long, storage_id int, storage_type_id int, tank_name string, "
        "product_name string, warning_level int",
    )
    t = dt.datetime(2026, 3, 14, 8, 0)
    edits = spark.createDataFrame(
        [(1, 1, 1, 101, "950", t), (2, 1, 1, 101, " 1000 ", t + dt.timedelta(hours=1)),
         (3, 1, 2, 100, "12OO", t), (7, 1, 2, 100, "500\n", t), (4, 1, 2, 100, "-5", t), (5, 1, 2, 100, "99999999999", t),
         (6, 9, 9, 100, "1", t)],
        "edit_id long, site_id long, storage_id int, storage_type_id int, warning_level string, edited_at timestamp_ntz",
    )
    out = {(r.storage_id, r.storage_type_id): r.warning_level for r in apply_threshold_edits(levels, edits).collect()}
    assert out == {(1, 100): 500, (1, 101): 1000, (2, 100): 700}


def test_staleness_edges(spark):
    def flags(last, as_of):
        snap = spark.createDataFrame(
            [(1, 1, 100, 1.0, 1.0, 0.0, 0.0, last, "T", "P", "S")],
            "site_id long, storage_id int, storage_type_id int, gross_volume double, ullage double, "
            "gross_water_volume double, water_level double, last_updated timestamp_ntz, tank_name string, "
            "product_name string, store_name string",
        )
        r = store_status(snap, thresholds_df(spark, []), ntz(as_of)).collect()[0]
        return r.date_expired, r.time_expired

    assert flags(dt.datetime(2026, 3, 14, 23, 42, 59), AS_OF) == (False, False)
    assert flags(dt.datetime(2026, 3, 14, 23, 42, 58), AS_OF) == (False, True)
    assert flags(dt.datetime(2026, 3, 14, 23, 59), "2026-03-15 00:01:00") == (True, False)
    assert flags(dt.datetime(2026, 3, 15, 1, 0), AS_OF) == (True, False)


def test_normalize_names(spark):
    df = spark.createDataFrame(
        [("  REGULAR   XL ",), ("diesel lg",), ("MID-GRADE",), ("",), (None,), ("ÉTHANOL e10",)], "n string"
    )
    out = [r[0] for r in df.select(normalize_name("n")).collect()]
    assert out == ["Regular XL", "Diesel lg", "Mid-grade", "", None, "Éthanol E10"]
    again = [r[0] for r in df.select(normalize_name(normalize_name("n"))).collect()]
    assert again == out


def test_bucket_edges_and_fallback(spark):
    df = spark.createDataFrame(
        [(dt.datetime(2026, 3, 14, 12, 14, 59, 999500),), (dt.datetime(2026, 3, 14, 12, 15),), (None,)],
        "t timestamp_ntz",
    )
    out = [r[0] for r in df.select(bucket_start("t")).collect()]
    assert out == [dt.datetime(2026, 3, 14, 12, 0), dt.datetime(2026, 3, 14, 12, 15), None]
    log = log_df(spark, [reading(1, 1, 100, dt.datetime(2026, 3, 14, 23, 31)),
                         reading(1, 1, 100, dt.datetime(2026, 3, 14, 23, 20))])
    storage = units(spark, [(1, 1, 100, "T", "P")])
    rows = bucket_snapshot(log, storage, sites_df(spark, [(1, "S"), (2, "S2")]), ntz(AS_OF)).collect()
    assert {r.bucket_start for r in rows} == {dt.datetime(2026, 3, 14, 23, 30)}
    assert sorted((r.store_name, r.last_updated) for r in rows) == [
        ("S", dt.datetime(2026, 3, 14, 23, 31)), ("S2", None)]


def test_resequence_and_alignment(spark):
    df = spark.createDataFrame([(i,) for i in range(6)], "p int")
    out = resequence_rows(df, ["p"], drop=[2, 40], rotate=2).orderBy("ordinal").collect()
    assert [r.p for r in out] == [3, 4, 5, 0, 1]
    left = spark.createDataFrame([(1, i, f"T{i}") for i in range(3)], "site_id long, ordinal int, tank string")
    right = spark.createDataFrame([(1, i, 10 * i) for i in range(2)], "site_id long, ordinal int, line_no int")
    rows = sorted(align_by_position(left, right).collect(), key=lambda r: r.ordinal)
    assert [(r.tank, r.line_no) for r in rows] == [("T0", 0), ("T1", 10), ("T2", None)]


def test_span_records(spark):
    # A made-up published page: one bare span, one with attributes, one broken over lines.
    old = "<p><span>1|1|100|5.00|5.00|None|2026-03-14 01:00:00|T|P|Old</span></p>"
    new = ("<p><span>1|1|100|5.00|5.00|None|2026-03-14 01:00:00|TANK, A|P|S</span></p>\n"
           '<p><span class="x">2|1|100</span></p>\n<p><span>3|1\n|100</span></p>')
    docs = spark.createDataFrame([(1, "t", old), (2, "t", new), (3, "other", "<p>none</p>")],
                                 "doc_seq long, title string, html string")
    rows = extract_span_records(docs).collect()
    assert len(rows) == 1 and rows[0].doc_seq == 2 and rows[0].fields[7] == "TANK, A"
    assert rows[0].fields[5] == "None" and rows[0].ordinal == 0


def test_natural_order_and_shared_names(spark):
    sites = spark.createDataFrame(
        [(1, "Site 10"), (2, "Site 2"), (3, "Site 1"), (4, None), (5, "Site 02"), (6, "Site 2")],
        "site_id long, name string",
    )
    out = natural_sort(sites, "name", "site_id").orderBy("ordinal").collect()
    assert [r.site_id for r in out] == [3, 2, 6, 5, 1, 4]
    assert [r.ordinal for r in out] == list(range(6))


def test_limit_fallbacks_and_bands(spark):
    # A made-up alarm-level sheet with a header, a '-' water limit and double blanks.
    lines = spark.createDataFrame(
        [("alarm_levels/d.txt", 1, "STORE  product reorder low water_limit"),
         ("alarm_levels/d.txt", 2, "7  Regular_XL  250 300 -"),
         ("alarm_levels/d.txt", 3, "   "),
         ("alarm_levels/d.txt", 4, "8 Diesel 250 300 2.5")],
        "file_name string, line_no int, line string",
    )
    sheet = {r.site_id: (r.product, r.water_level_limit) for r in read_alarm_levels(lines).collect()}
    assert sheet == {7: ("Regular XL", 0.0), 8: ("Diesel", 2.5)}
    master = spark.createDataFrame(
        [(1, 100, 1, None, Decimal("100.00"), Decimal("0.49"), None),
         (1, 100, 2, Decimal("5.00"), None, None, 2.0)],
        "site_id long, storage_type_id int, storage_id int, high decimal(12,2), low decimal(12,2), "
        "delivery_limit decimal(12,2), water_level_limit double",
    )
    limits = {r.storage_id: r for r in coerce_limits(master).collect()}
    assert (limits[1].high, limits[1].water_level_limit) == (0.0, 3.0)
    assert (limits[2].low, limits[2].delivery_limit) == (0.0, 0.0)
    bands = {r.storage_id: r for r in reorder_bands(coerce_limits(master)).collect()}
    assert (bands[1].red_edge, bands[1].yellow_edge, bands[1].optimum) == (125.0, 150.0, 151.0)


def test_zero_capacity_gives_null_ratio(spark):
    snap = spark.createDataFrame(
        [(1, 1, 100, 0.0, 0.0, 0.0, T0), (1, 2, 100, 50.0, 50.0, 0.0, T0)],
        "site_id long, storage_id int, storage_type_id int, gross_volume double, ullage double, "
        "gross_water_volume double, last_updated timestamp_ntz",
    )
    out = {r.storage_id: r.fill_ratio for r in fill_ratios(snap).collect()}
    assert out == {1: None, 2: 0.5}


def test_edited_levels_keep_names_that_hold_the_separator(spark, tmp_path):
    from tankwatch import jobs
    from tankwatch.sources.tables import read_table, table_path
    from tests.conftest import data_dir

    source, tables = f"{data_dir()}/sf0.001", str(tmp_path)
    for name in ("inventory_log", "sites", "warning_thresholds", "threshold_edits"):
        read_table(spark, source, name).write.parquet(table_path(tables, name))
    units = read_table(spark, source, "storage_units").withColumn("name", F.when(F.col("storage_id") > 1, "A|b").otherwise(""))
    units.write.parquet(table_path(tables, "storage_units"))
    edited = jobs.apply_threshold_edits(spark, tables)
    assert {r.tank_name for r in edited.select("tank_name").distinct().collect()} == {"A|b", ""}


def test_setup_files_without_a_site_number_add_no_tanks(spark):
    from tankwatch.plans.master import build_tank_master
    from tankwatch.schemas import EXPORT_LINES, SITES, STORAGE_UNITS

    storage = spark.createDataFrame([(1, 1, 100, "TANK 1", "REGULAR", None, 1000.0)], STORAGE_UNITS)
    sites = spark.createDataFrame([(1, "Store 1", None, True, 1, 1)], SITES)
    line = "\t".join(['"1.00"'] * 36)
    lines = [("tank_setup/site_1.tsv", 1, line), ("tank_setup/site_old.tsv", 1, line)]
    master = build_tank_master(storage, sites, spark.createDataFrame(lines, EXPORT_LINES)).collect()
    assert [(r.storage_id, float(r.capacity)) for r in master] == [(1, 1.0)]
