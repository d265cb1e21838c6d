"""Helpers shared by the operators: table access, Arrow maps, bounded samples, checkpoints."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tankwatch.config import fresh_path, work_root


def read(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One Parquet table of a folder."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def free_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores behind it until no column of ``df`` is called so."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def fold(doc_id: Column, folds: int) -> Column:
    """A document's fold: the CRC-32 of its id, written as text, modulo ``folds``.

    A NULL id counts as the empty text, so that every row has a fold.
    """
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit(""))) % folds


def add_columns(
    df: DataFrame,
    start: Callable[[], Callable[[pa.RecordBatch], list[pa.Array]]],
    fields: list[T.StructField],
    keep: list[str] | None = None,
    rows: int = 1000,
) -> DataFrame:
    """Append columns that Python computes from Arrow batches, one output row per input row.

    ``start`` runs once per task and returns the function that maps a batch of at
    most ``rows`` rows to the new columns. ``keep`` lists the input columns to pass
    on (default: all); one whose name equals a new column is replaced by it.
    """
    new = {f.name.lower() for f in fields}
    kept = [c for c in (df.columns if keep is None else keep) if c.lower() not in new]
    names = [*kept, *(f.name for f in fields)]

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compute = start()
        for batch in batches:
            for at in range(0, batch.num_rows, rows):
                part = batch.slice(at, rows)
                columns = [part.column(c) for c in kept] + compute(part)
                yield pa.RecordBatch.from_arrays(columns, names=names)

    return df.mapInArrow(run, T.StructType([*(df.schema[c] for c in kept), *fields]))


def once_per_worker(shared: Broadcast, name: str, build: Callable[[dict], object]) -> object:
    """A helper object that a Python worker builds once and its later tasks use again.

    It is kept in the broadcast dictionary it was built from, under ``name``.
    """
    held = shared.value
    if name not in held:
        held[name] = build(held)
    return held[name]


def sample_rows(df: DataFrame, key: str, limit: int) -> DataFrame:
    """At most about ``limit`` rows of ``df``, the same ones on every run.

    Rows are chosen by a hash of ``key``, so a sample says nothing about the order
    of the table and no row moves between tasks.
    """
    total = df.count()
    if total <= limit:
        return df
    share = int(limit / total * 2**31)
    return df.filter(F.pmod(F.xxhash64(F.col(key), F.lit("sample")), F.lit(2**31)) < share)


def settle(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and keep it in the session's shared checkpoint folder."""
    spark = df.sparkSession
    root = work_root(spark)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return df.checkpoint()


def keep_table(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once as Parquet to the session's shared folder and read it from there.

    Other than after ``settle``, the rows lie there compressed and Spark knows their size.
    """
    path = fresh_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def path_exists(spark: SparkSession, location: str) -> bool:
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(path)
