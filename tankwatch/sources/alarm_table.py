"""The current-alarms table: each alarm's newest version, kept in numbered versions of the table.

A merge reads the newest finished version, adds the updates and writes the next one, so a
merge that fails leaves the table as it was. Nothing is deleted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tankwatch.operators.alarms import merge_alarm_updates
from tankwatch.schemas import ALARM_LOG


def _versions(spark: SparkSession, path: str) -> dict[int, bool]:
    """Each version's number and whether it was written completely."""
    hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs
    root = hadoop.Path(path)
    fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    found = {}
    for status in fs.listStatus(root) if fs.exists(root) else []:
        name = status.getPath().getName()
        if name.startswith("version="):
            found[int(name.split("=")[1])] = fs.exists(hadoop.Path(status.getPath(), "_SUCCESS"))
    return found


def read_table(spark: SparkSession, path: str) -> DataFrame | None:
    """The newest finished version of the table, or None before the first merge."""
    finished = [n for n, done in _versions(spark, path).items() if done]
    return spark.read.schema(ALARM_LOG).parquet(f"{path}/version={max(finished)}") if finished else None


def merge_into_table(spark: SparkSession, path: str, updates: DataFrame) -> DataFrame:
    """Merge alarm versions into the table at ``path`` and return its new version."""
    merged = merge_alarm_updates(read_table(spark, path), updates)
    target = f"{path}/version={max(_versions(spark, path), default=0) + 1}"
    merged.write.mode("errorifexists").parquet(target)
    return spark.read.schema(merged.schema).parquet(target)
