"""Every tank's latest readings, kept as a table that new log files are applied to.

Reading the whole log for each refresh costs more every day. The table remembers which files it
has seen, so a refresh reads only those that have arrived since, however late they are.

Each run writes one numbered version: the readings, then the names of all files applied so far. A
version counts once both are complete, so a run that fails changes nothing and the next one
applies its files again. All versions but the newest complete one may be deleted at any time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tankwatch.operators.readings import filter_storage_types, latest_readings
from tankwatch.operators.snapshot import READING_FIELDS
from tankwatch.schemas import INVENTORY_LOG

FILES = T.StructType([T.StructField("file", T.StringType())])
READINGS = T.StructType([*(INVENTORY_LOG[c] for c in READING_FIELDS), T.StructField("applied_in", T.IntegerType())])


def _file_system(spark: SparkSession, location: str):
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), path


def log_files(spark: SparkSession, folder: str) -> list[str]:
    """All data files under ``folder``; names that start with ``_`` or ``.`` are unfinished or no data."""
    fs, root = _file_system(spark, folder)
    files, folders = [], [root] if fs.exists(root) else []
    while folders:
        for status in fs.listStatus(folders.pop()):
            if status.getPath().getName().startswith(("_", ".")):
                continue
            if status.isDirectory():
                folders.append(status.getPath())
            else:
                files.append(status.getPath().toString())
    return sorted(files)


def _versions(spark: SparkSession, table_path: str) -> dict[int, bool]:
    """Each version's number and whether it is complete."""
    fs, root = _file_system(spark, table_path)
    found = {}
    for status in fs.listStatus(root) if fs.exists(root) else []:
        name = status.getPath().getName()
        if name.startswith("version="):
            done = _file_system(spark, f"{status.getPath().toString()}/files/_SUCCESS")[1]
            found[int(name.removeprefix("version="))] = fs.exists(done)
    return found


def apply_new_files(spark: SparkSession, table_path: str, log_folder: str) -> DataFrame:
    """Apply the log files not seen before and return every visible tank's latest readings.

    ``applied_in`` is the version whose run brought a reading. Readings tied for the newest time
    all stay, repeated rows too. Without new files no log file is read and nothing is written. A
    file must be complete when it appears under its name, and must not change later.
    """
    versions = _versions(spark, table_path)
    newest = max((n for n, complete in versions.items() if complete), default=None)
    stored, applied = spark.createDataFrame([], READINGS), set()
    if newest is not None:
        stored = spark.read.schema(READINGS).parquet(f"{table_path}/version={newest}/readings")
        applied = {r.file for r in spark.read.schema(FILES).parquet(f"{table_path}/version={newest}/files").toLocalIterator()}
    arrived = [f for f in log_files(spark, log_folder) if f not in applied]
    if not arrived:
        return stored
    run = max(versions, default=0) + 1
    log = spark.read.schema(INVENTORY_LOG).parquet(*arrived)
    brought = filter_storage_types(log).select(*READING_FIELDS, F.lit(run).alias("applied_in"))
    target = f"{table_path}/version={run}"
    latest_readings(stored.unionByName(brought)).write.parquet(f"{target}/readings")
    names = spark.createDataFrame([(f,) for f in sorted(applied.union(arrived))], FILES)
    names.coalesce(1).write.parquet(f"{target}/files")
    return spark.read.schema(READINGS).parquet(f"{target}/readings")
