"""Low periods and suggested names on small tables (all rows are made up for the tests)."""

from __future__ import annotations

import datetime as dt
import random

from tankwatch.operators.low_periods import low_tank_periods
from tankwatch.operators.similar_names import suggest_threshold_names

KEY = "site_id long, storage_id int, storage_type_id int"
START = dt.datetime(2026, 3, 10)


def at(hours):
    return START + dt.timedelta(hours=hours)


def periods(spark, readings, edits, level=100):
    tables = [
        spark.createDataFrame([(1, 1, 100, at(h), float(v)) for h, v in readings], f"{KEY}, last_updated timestamp_ntz, gross_volume double"),
        spark.createDataFrame([(1, 1, 100, level)], f"{KEY}, warning_level int"),
        spark.createDataFrame([(1, 1, 100, at(h), i, v) for i, (h, v) in enumerate(edits)], f"{KEY}, edited_at timestamp_ntz, edit_id long, new_level int"),
    ]
    rows = low_tank_periods(*tables).orderBy("low_from").collect()
    return [((r.low_from - START).total_seconds() / 3600, r.low_until and (r.low_until - START).total_seconds() / 3600, r.lowest_volume) for r in rows]


def test_a_period_spans_days_and_ends_with_a_reading(spark):
    readings = [(1, 500), (2, 100.9), (30, 40), (30, 40), (80, 60), (81, 101), (90, 20)]
    assert periods(spark, readings, []) == [(2, 81, 40), (90, None, 20)]


def test_an_edit_starts_and_ends_periods_between_readings(spark):
    readings = [(1, 500), (60, 450)]
    edits = [(0, 400), (30, 700), (50, 600), (50, 500), (55, 499), (70, 449), (70, 450)]
    assert periods(spark, readings, edits) == [(30, 55, 500), (60, None, 450)]


def test_no_tank_is_low_before_its_first_reading(spark):
    assert periods(spark, [(40, 5)], [(1, 700), (30, 4), (41, 5), (41, 3)]) == []
    assert periods(spark, [], [(1, 700)]) == []


def plain_periods(readings, edits, level):
    """Steps through all instants of one tank in order."""
    volume, low_from, lowest, out = None, None, None, []
    for hour in sorted({h for h, _ in readings + edits}):
        volume = max((v for h, v in readings if h == hour), default=volume)
        level = ([level] + [v for h, v in edits if h == hour])[-1]
        low = volume is not None and int(volume) <= level
        if low:
            low_from = hour if low_from is None else low_from
            lowest = volume if lowest is None else min(lowest, volume)
        elif low_from is not None:
            out.append((low_from, hour, lowest))
            low_from = lowest = None
    return out + ([(low_from, None, lowest)] if low_from is not None else [])


def test_periods_equal_a_walk_through_all_instants(spark):
    rng = random.Random(3)
    for _ in range(8):
        readings = [(rng.randrange(120), rng.randrange(6)) for _ in range(rng.randrange(40))]
        edits = [(rng.randrange(120), rng.randrange(6)) for _ in range(rng.randrange(12))]
        assert periods(spark, readings, edits, 2) == plain_periods(readings, edits, 2)


def suggestions(spark, missing, unmatched):
    rows = [(s, p, "missing", 1, None) for s, p in missing] + [(s, p, "unused", 0, n) for s, p, n in unmatched]
    audit = spark.createDataFrame(rows, "store_name string, product_name string, problem string, units long, warning_level int")
    return {(r[0], r[1]): tuple(r)[2:] for r in suggest_threshold_names(audit).collect()}


def test_the_nearest_name_of_the_same_store_number_is_suggested(spark):
    found = suggestions(
        spark,
        [("North 12", "Diesel"), ("North 13", "Diesel"), ("South", "E85"), (None, "Diesel"), ("", "")],
        [("NORTH12", "Deisel", 1), ("Nort 12", "Diesel", 2), ("North 21", "Diesel", 3), ("South", "Ethanol", 4), ("Nor th 12", "Diese", 5)],
    )
    nothing = (None, None, None, None)
    assert found == {
        ("North 12", "Diesel"): ("Nor th 12", "Diese", 5, 1),
        ("North 13", "Diesel"): nothing, ("South", "E85"): nothing, (None, "Diesel"): nothing, ("", ""): nothing,
    }


def edit_distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row, last = [i], row
        for j, y in enumerate(b, 1):
            row.append(min(last[j] + 1, row[-1] + 1, last[j - 1] + (x != y)))
    return row[-1]


def test_no_near_name_is_missed(spark):
    rng = random.Random(4)

    def name():
        return "".join(rng.choice("ab") for _ in range(rng.randrange(9)))

    missing = list({(name(), name()) for _ in range(60)})
    unmatched = list({(name(), name()) for _ in range(60)})
    found = suggestions(spark, missing, [(*u, 1) for u in unmatched])
    for m in missing:
        edits, *best = min((edit_distance(m[0], u[0]) + edit_distance(m[1], u[1]), *u) for u in unmatched)
        assert found[m] == ((*best, 1, edits) if edits <= 3 else (None,) * 4), m
