"""Streams resumed from their checkpoints over split input agree with their batch twins."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F
from tankwatch.sql import query_sql
from tankwatch.streaming.upsert import COMPACT_EVERY, batches_after, newest_compaction
from tests.conftest import data_dir

TABLES = os.path.join(data_dir(), "sf0.001")
SQL = query_sql()


def split_into_parts(spark, table, schema, folder, parts=3):
    """Write the table as several files split by a row hash, so each file mixes old and new rows."""
    df = spark.read.schema(schema).parquet(os.path.join(TABLES, f"{table}.parquet"))
    bucket = F.pmod(F.xxhash64(*df.columns), F.lit(parts))
    ordered = df.withColumn("_part", bucket)
    paths = []
    for p in range(parts):
        path = os.path.join(folder, f"part{p}")
        ordered.where(F.col("_part") == p).drop("_part").coalesce(1).write.parquet(path)
        paths.append(path)
    return paths


def feed(spark, paths, landing, run):
    """Move parts into the landing folder one at a time, running the stream after each."""
    os.makedirs(landing, exist_ok=True)
    for i, path in enumerate(paths):
        for name in os.listdir(path):
            if name.endswith(".parquet"):
                os.link(os.path.join(path, name), os.path.join(landing, f"{i}-{name}"))
        run()


# Compacting after every batch exercises reads that mix a compaction with later batches.
COMPACTIONS = pytest.mark.parametrize("compact_every", [COMPACT_EVERY, 1])


def _land(spark, rows, schema, folder, name):
    """Write rows as one new Parquet file directly in the stream's folder."""
    staging = os.path.join(os.path.dirname(folder), "staging", name)
    spark.createDataFrame(rows, schema).coalesce(1).write.parquet(staging)
    os.makedirs(folder, exist_ok=True)
    for f in os.listdir(staging):
        if f.endswith(".parquet"):
            os.link(os.path.join(staging, f), os.path.join(folder, f"{name}-{f}"))


def test_compaction_stands_in_for_earlier_batches_and_unfinished_ones_are_ignored(spark, scratch_dir):
    from pyspark.sql import types as T

    from tankwatch.streaming.upsert import (
        Compaction,
        batch_folder_writer,
        compaction_root,
        latest_per_key,
        read_upserts,
    )

    schema = T.StructType([T.StructField("k", T.IntegerType()), T.StructField("v", T.IntegerType())])
    sink = os.path.join(scratch_dir, "sink")
    compaction = Compaction(schema, ["k"], lambda: F.col("v"), every=2)
    write = batch_folder_writer(sink, compaction=compaction)
    # Made-up versions: key 1 rises, key 2 appears once, key 3 arrives with a NULL version.
    batches = [[(1, 1), (2, 5)], [(1, 3), (3, None)], [(1, 2)], [(1, 4), (3, 7)]]
    for batch_id, rows in enumerate(batches):
        write(spark.createDataFrame(rows, schema), batch_id)
    assert newest_compaction(spark, sink) == 3

    def newest():
        rows = read_upserts(spark, sink, schema).drop("batch_id")
        return sorted(tuple(r) for r in latest_per_key(rows, ["k"], F.col("v")).collect())

    assert newest() == [(1, 4), (2, 5), (3, 7)]
    assert read_upserts(spark, sink, schema).count() == 3
    # A compaction folder without its success marker, as after a crash, is not read.
    spark.createDataFrame([(1, 99, 9)], "k int, v int, batch_id long").write.parquet(
        os.path.join(compaction_root(sink), "upto=9")
    )
    os.remove(os.path.join(compaction_root(sink), "upto=9", "_SUCCESS"))
    assert newest_compaction(spark, sink) == 3
    assert newest() == [(1, 4), (2, 5), (3, 7)]
    # Replaying batch 3 (as after a restart) keeps its finished compaction as it was.
    write(spark.createDataFrame(batches[3], schema), 3)
    assert newest_compaction(spark, sink) == 3
    assert newest() == [(1, 4), (2, 5), (3, 7)]
    # Batch folders up to the compaction are neither listed nor read.
    write(spark.createDataFrame([(2, 6)], schema), 4)
    assert batches_after(spark, sink, 3) == [f"{sink}/batch_id=4"]
    files = read_upserts(spark, sink, schema).inputFiles()
    assert {os.path.basename(os.path.dirname(f)) for f in files} == {"upto=3", "batch_id=4"}
    assert newest() == [(1, 4), (2, 6), (3, 7)]


def _reading(site, tank, time, volume):
    """A made-up reading of a physical tank."""
    return (site, tank, 100, time, time, volume, volume, 100.0, 0.0, 0.0, 1.0, 50.0)
