"""Replacing this library's own outputs, and nothing else.

Publishing jobs replace their earlier output at the same path, as a rerun
must. So that a mistaken path can never wipe data the library did not write,
an output location is claimed first: a hidden marker ``_tankwatch.<name>`` is
written beside it (Spark listings skip names starting with ``_``). A location
may be replaced only when it is absent or empty, or when its marker is there.
The marker is made before the write, so a write cut short by a failure is
still recognised, and replaced, by the rerun.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

MARKER_PREFIX = "_tankwatch."


def _hadoop(spark: SparkSession, location: str):
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), path


def marker_path(location: str) -> str:
    """Where the ownership marker of ``location`` lives: beside it, hidden."""
    parent, slash, name = location.rstrip("/").rpartition("/")
    return f"{parent}{slash}{MARKER_PREFIX}{name}"


def claim_output(spark: SparkSession, location: str) -> None:
    """Allow this library to replace ``location``, or refuse if it holds others' data."""
    fs, path = _hadoop(spark, location)
    marker_fs, marker = _hadoop(spark, marker_path(location))
    if marker_fs.exists(marker):
        return
    if fs.exists(path) and (fs.isFile(path) or len(fs.listStatus(path)) > 0):
        raise ValueError(f"refusing to replace {location}: it holds data this library did not write")
    if path.getParent() is not None:
        fs.mkdirs(path.getParent())
    marker_fs.create(marker, False).close()
