"""A keyed upsert sink for update-mode streams, on plain Parquet folders.

Every micro-batch writes its changed keys to its own folder,
``<path>/batch_id=<n>``, replacing that folder if the batch is replayed after a
failure, so a replay never applies a batch twice. Readers take, per key, the
row of the greatest version, which is the same answer however the updates
were split into batches.

Every ``compact_every`` batches the writer also compacts: it reduces the newest
complete compaction plus the batches after it to one row per key and writes
that to ``<path>_compacted/upto=<n>``. Readers take the newest compaction that
finished (it has a ``_SUCCESS`` marker) and only the batch folders after it, so
a read costs one row per key plus the recent batches, however long the stream
has run. Because the newest version per key is an associative maximum, the
answer is the same with or without compaction. Nothing is deleted: older
batch folders and compactions stay for whoever owns the sink to expire.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

from tankwatch.sources.outputs import claim_output

BATCH_COLUMN = "batch_id"
COMPACT_EVERY = 20


@dataclass(frozen=True)
class Compaction:
    """How to reduce a sink's rows: its row schema, key columns and version order."""

    schema: T.StructType
    keys: Sequence[str]
    version: Callable[[], Column]
    every: int = COMPACT_EVERY


def batch_folder_writer(
    path: str,
    prepare: Callable[[DataFrame], DataFrame] | None = None,
    compaction: Compaction | None = None,
):
    """A ``foreachBatch`` function writing each batch's rows to its own folder.

    With a ``compaction``, every ``compaction.every``-th batch is followed by a
    compaction up to and including that batch.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        rows = prepare(batch) if prepare else batch
        folder = f"{path}/{BATCH_COLUMN}={batch_id}"
        claim_output(batch.sparkSession, folder)
        rows.write.mode("overwrite").parquet(folder)
        if compaction is not None and (batch_id + 1) % compaction.every == 0:
            compact_upserts(batch.sparkSession, path, compaction, batch_id)

    return write


def compaction_root(path: str) -> str:
    """The folder holding a sink's compactions, beside the sink."""
    return path.rstrip("/") + "_compacted"


def _file_system(spark: SparkSession, location: str):
    """The Hadoop file system holding ``location`` and the path object for it."""
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(location)
    return hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hadoop_path


def newest_compaction(spark: SparkSession, path: str) -> int | None:
    """The last batch id up to which a compaction was written completely, or None."""
    fs, root = _file_system(spark, compaction_root(path))
    if not fs.exists(root):
        return None
    names = (status.getPath().getName() for status in fs.listStatus(root) if status.isDirectory())
    for upto in sorted((int(name[5:]) for name in names if name.startswith("upto=")), reverse=True):
        if fs.exists(_file_system(spark, f"{compaction_root(path)}/upto={upto}/_SUCCESS")[1]):
            return upto
    return None


def batches_after(spark: SparkSession, path: str, upto: int) -> list[str]:
    """The batch folders after ``upto``. Ids have no gaps, so none of the older folders is listed."""
    folders = []
    while True:
        folder = f"{path}/{BATCH_COLUMN}={upto + 1 + len(folders)}"
        fs, location = _file_system(spark, folder)
        if not fs.exists(location):
            return folders
        folders.append(folder)


def compact_upserts(spark: SparkSession, path: str, compaction: Compaction, upto: int) -> None:
    """Write the newest row per key over batches ``<= upto`` to a new compaction folder.

    An existing folder for ``upto`` is never replaced: a finished one already
    holds these rows, and an unfinished one (left by a crash) is ignored by
    readers, so the next compaction takes over from the newest finished one.
    """
    target = f"{compaction_root(path)}/upto={upto}"
    fs, target_path = _file_system(spark, target)
    if fs.exists(target_path):
        return
    rows = read_upserts(spark, path, compaction.schema).where(F.col(BATCH_COLUMN) <= upto)
    latest = latest_per_key(rows, compaction.keys, compaction.version())
    latest.write.mode("errorifexists").parquet(target)


def read_upserts(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Rows written by the sink, with their ``batch_id``; empty before the first batch.

    When a compaction has finished, its rows stand in for every batch up to
    it, and only later batch folders are opened.
    """
    full = T.StructType(schema.fields + [T.StructField(BATCH_COLUMN, T.LongType())])
    upto = newest_compaction(spark, path)
    if upto is None:
        try:
            return spark.read.schema(full).parquet(path)
        except AnalysisException:
            return spark.createDataFrame([], full)
    compacted = spark.read.schema(full).parquet(f"{compaction_root(path)}/upto={upto}")
    recent = batches_after(spark, path, upto)
    if not recent:
        return compacted
    return compacted.unionByName(spark.read.schema(full).option("basePath", path).parquet(*recent))


def latest_per_key(rows: DataFrame, keys: Sequence[str], version: Column) -> DataFrame:
    """Per key, the row with the greatest ``version`` (a hash aggregate over a struct)."""
    others = [c for c in rows.columns if c not in keys]
    best = F.max(F.struct(version.alias("_version"), *[F.col(c) for c in others])).alias("_best")
    return rows.groupBy(*keys).agg(best).select(*keys, *[F.col(f"_best.{c}").alias(c) for c in others])
