"""Pairs each site's tanks with its setup records by capacity, at the lowest total difference.

The setup export names no tanks, and one missing or stray line shifts all pairs behind it when
records are taken by position. Capacities say more: of all ways to pair a site's tanks with its
records, the one whose capacities differ least in sum is right.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tankwatch.operators.readings import filter_storage_types
from tankwatch.schemas import SETUP_MEASURES, TANK

# The matching runs in Python workers; its code is sent along with the job.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def assign(costs: np.ndarray) -> np.ndarray:
    """The column of each row in the cheapest assignment of a square matrix.

    Of equally cheap ones, the first row gets the smallest column that any of them gives it,
    then the next row, and so on.
    """
    n = len(costs)
    row_price, column_price = np.zeros(n, np.int64), np.zeros(n, np.int64)
    row_of = np.full(n, -1)
    for new in range(n):  # shortest augmenting paths: give one more row a column each time
        distance, previous = np.full(n, np.iinfo(np.int64).max), np.full(n, -1)
        done = np.zeros(n, bool)
        row, column, reached = new, -1, 0
        while True:
            through = reached + costs[row] - row_price[row] - column_price
            better = ~done & (through < distance)
            distance[better], previous[better] = through[better], column
            column = int(np.where(done, np.iinfo(np.int64).max, distance).argmin())
            reached, done[column] = distance[column], True
            if row_of[column] < 0:
                break
            row = row_of[column]
        row_price[new] += reached
        held = done & (row_of >= 0)
        row_price[row_of[held]] += reached - distance[held]
        column_price[done] -= reached - distance[done]
        while column >= 0:
            row_of[column] = row_of[previous[column]] if previous[column] >= 0 else new
            column = previous[column]
    # An assignment is as cheap exactly if it uses only pairs whose prices add up to their cost.
    return _first_of_equals(costs == row_price[:, None] + column_price, np.argsort(row_of))


def _first_of_equals(allowed: np.ndarray, column_of: np.ndarray) -> np.ndarray:
    """Give each row in turn the smallest allowed column that leaves the later rows one each."""
    column_of = column_of.copy()
    for row in range(len(column_of)):
        row_of = np.argsort(column_of)
        # Later rows that can give up their column, walking back from the one that this row frees.
        free = column_of[row]
        onward, frontier = {int(free): -1}, [int(free)]
        while frontier:
            target = frontier.pop()
            for other in np.flatnonzero(allowed[row + 1 :, target]) + row + 1:
                if int(column_of[other]) not in onward:
                    onward[int(column_of[other])] = target
                    frontier.append(int(column_of[other]))
        column = min(c for c in onward if allowed[row, c])
        moved = row
        while True:  # each row that loses its column takes the next one on the way back
            loser, column_of[moved] = row_of[column], column
            if column == free:
                break
            moved, column = loser, onward[column]
    return column_of


def pair_by_capacity(tanks: list[int | None], records: list[int | None]) -> list[int | None]:
    """Each tank's record, or None; capacities are whole numbers or None.

    The most pairs are made, of these ways the one with the fewest unknown capacities, then the one
    with the smallest sum of differences. Among equals, earlier tanks get earlier records.
    """
    n = max(len(tanks), len(records))
    known = [c for c in [*tanks, *records] if c is not None]
    unknown = 1 + n * (max(known) - min(known)) if known else 1
    costs = np.zeros((n, n), np.int64)
    for i, tank in enumerate(tanks):
        for j, record in enumerate(records):
            costs[i, j] = unknown if tank is None or record is None else abs(tank - record)
    return [int(j) if j < len(records) else None for j in assign(costs)[: len(tanks)]]


def match_setup_records(storage: DataFrame, setup: DataFrame) -> DataFrame:
    """Physical tanks beside their setup records, with the tanks and records left over.

    A site's tanks and records meet in one task: they are few, as they stand on one lot. Records
    without a site number are left out.
    """

    def cents(capacity: str) -> Column:
        return (F.round(F.col(capacity).cast("double"), 2) * 100).try_cast("decimal(18,0)").cast("long")

    tanks = filter_storage_types(storage, include=[TANK], exclude=None).where(F.col("site_id").isNotNull())
    tank = F.struct("storage_id", cents("gross_storage_volume").alias("cents"), F.col("name").alias("tank_name"), "gross_storage_volume")
    record = F.struct("line_no", cents("capacity").alias("cents"), *SETUP_MEASURES)
    left = tanks.groupBy("site_id").agg(F.sort_array(F.collect_list(tank)).alias("tanks"))
    right = setup.where(F.col("site_id").isNotNull()).groupBy("site_id").agg(F.sort_array(F.collect_list(record)).alias("records"))

    def pair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sides = [batch.column(c).to_pylist() for c in ("tank_cents", "record_cents")]
            found = [pair_by_capacity(tanks or [], records or []) for tanks, records in zip(*sides, strict=True)]
            names = ["site_id", "tanks", "records", "found"]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in names[:3]), pa.array(found, pa.list_(pa.int32()))], names
            )

    sites = left.join(right, "site_id", "full")
    kinds = dict(sites.dtypes)
    paired = sites.select(
        "*", F.col("tanks.cents").alias("tank_cents"), F.col("records.cents").alias("record_cents")
    ).mapInArrow(pair, f"site_id long, tanks {kinds['tanks']}, records {kinds['records']}, found array<int>")
    of_tanks = paired.select("site_id", "records", F.posexplode(F.arrays_zip("tanks", "found")).alias("_at", "pair")).select(
        "site_id", F.col("pair.tanks").alias("tank"), F.get("records", F.col("pair.found")).alias("record")
    )
    no_tank = F.lit(None).cast(of_tanks.schema["tank"].dataType)
    left_over = paired.select("site_id", F.coalesce("found", F.array().cast("array<int>")).alias("found"), F.posexplode("records").alias("_at", "record"))
    left_over = left_over.where(~F.array_contains("found", F.col("_at"))).select("site_id", no_tank.alias("tank"), "record")
    return of_tanks.union(left_over).select(
        "site_id",
        "tank.storage_id",
        "tank.tank_name",
        "tank.gross_storage_volume",
        "record.line_no",
        *[F.col(f"record.{m}") for m in SETUP_MEASURES],
    )
