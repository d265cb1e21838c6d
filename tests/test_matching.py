"""Tanks and setup records paired by capacity, against all possible pairings."""

from __future__ import annotations

import random
from itertools import permutations

from pyspark.sql import functions as F

from tankwatch import jobs
from tankwatch.operators.matching import match_setup_records, pair_by_capacity
from tankwatch.schemas import SETUP_MEASURES, STORAGE_UNITS
from tankwatch.sources.setup_exports import read_tank_setup
from tankwatch.sources.tables import Fleet
from tests.conftest import data_dir


def best_of_all(tanks, records):
    n = max(len(tanks), len(records))

    def rank(order):
        pairs = [(t, records[j]) for t, j in zip(tanks, order) if j < len(records)]
        unknown = sum(None in p for p in pairs)
        return -len(pairs), unknown, sum(abs(a - b) for a, b in pairs if None not in (a, b)), [min(j, len(records)) for j in order[: len(tanks)]]

    best = min(permutations(range(n)), key=rank)
    return [j if j < len(records) else None for j in best[: len(tanks)]]


def test_pairs_are_the_best_of_all():
    rng = random.Random(5)
    for _ in range(400):
        sizes = rng.choice([[1, 2, 3], [10, 10, 12, None], range(100)])
        tanks, records = ([rng.choice(sizes) for _ in range(rng.randint(0, 5))] for _ in range(2))
        assert pair_by_capacity(tanks, records) == best_of_all(tanks, records), (tanks, records)


def test_a_large_site_is_paired():
    capacities = [((i * 7919) % 1000) * 5 for i in range(300)]
    found = pair_by_capacity(capacities, [c + 1 for c in reversed(capacities)])
    assert found == [299 - i for i in range(300)]


def test_left_over_tanks_and_records_stay(spark):
    units = [(1, 1, 100, "A", "X", None, 12_000.0), (1, 2, 100, "B", "X", None, 8000.004), (1, 3, 101, "M", "X", None, 1.0),
             (2, 1, 100, None, "X", None, None), (3, 1, 100, "C", "X", None, float("nan"))]
    storage = spark.createDataFrame(units, STORAGE_UNITS)
    rows = [(1, 5, 8000), (1, 6, 12_000), (1, 7, None), (3, 1, 9), (4, 1, 7), (None, 1, 7)]
    setup = spark.createDataFrame(rows, "site_id long, line_no int, size int")
    setup = setup.select("*", F.col("size").cast("decimal(12,2)").alias("capacity"), *[F.lit(None).cast("decimal(12,2)").alias(m) for m in SETUP_MEASURES if m != "capacity"])
    found = {(r.site_id, r.storage_id, r.line_no) for r in match_setup_records(storage, setup).collect()}
    assert found == {(1, 1, 6), (1, 2, 5), (1, None, 7), (2, 1, None), (3, 1, 1), (4, None, 1)}
    assert match_setup_records(storage.limit(0), setup.limit(0)).count() == 0


def test_a_shuffled_export_gives_the_same_pairs(spark):
    fleet = Fleet(spark, f"{data_dir()}/sf0.01")
    setup = read_tank_setup(fleet.export_lines)
    # Only sites whose capacities all differ: elsewhere the order of lines decides between equals.
    plain = setup.groupBy("site_id").agg(F.count("*").alias("n"), F.count_distinct("capacity").alias("k")).where("n = k")
    setup = setup.join(plain, "site_id", "left_semi")
    shuffled = setup.withColumn("line_no", (1000 - F.col("line_no")).cast("int"))

    def pairs(records):
        rows = match_setup_records(fleet.storage_units, records).where("storage_id IS NOT NULL AND line_no IS NOT NULL")
        return {(r.site_id, r.storage_id, r.capacity) for r in rows.collect()}

    assert pairs(setup) == pairs(shuffled) and len(pairs(setup)) > 10
    assert jobs.match_setup_records(spark, f"{data_dir()}/odd").count() > 0
