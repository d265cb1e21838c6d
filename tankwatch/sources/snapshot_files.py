"""The published snapshot file: header-less pipe-separated records of ten fields.

Pipes are used because names contain commas. NULL is written as ``None``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tankwatch.schemas import SNAPSHOT_FIELDS
from tankwatch.sources._text import field, write_lines

NULL_TEXT = "None"
VOLUME_FIELDS = ("gross_volume", "ullage", "gross_water_volume")


def _time_text(c: Column) -> Column:
    """``yyyy-MM-dd HH:mm:ss``, plus ``.ffffff`` when the microseconds are not zero."""
    micros = F.date_format(c, "SSSSSS")
    return F.concat(
        F.substring(c.cast("string"), 1, 19),
        F.when(micros != "000000", F.concat(F.lit("."), micros)).otherwise(F.lit("")),
    )


def snapshot_lines(snapshot: DataFrame) -> DataFrame:
    """One text line per snapshot row, in the ten-field layout."""
    parts = []
    for name, _ in SNAPSHOT_FIELDS:
        c = F.col(name)
        if name in VOLUME_FIELDS:
            text = F.when(c.isNotNull(), F.format_string("%.2f", c))
        elif name == "last_updated":
            text = _time_text(c)
        else:
            text = c.cast("string")
        parts.append(F.coalesce(text, F.lit(NULL_TEXT)))
    return snapshot.select(F.concat_ws("|", *parts).alias("line"))


def write_snapshot(snapshot: DataFrame, path: str) -> None:
    """Replace the published snapshot at ``path``."""
    write_lines(snapshot_lines(snapshot), path)


def parse_snapshot_fields(parts: Column) -> list[Column]:
    """Typed snapshot columns from an array of ten text fields; ``None`` is NULL."""
    out = []
    for i, (name, dtype) in enumerate(SNAPSHOT_FIELDS):
        raw = field(parts, i)
        raw = F.when(raw == NULL_TEXT, F.lit(None)).otherwise(raw)
        out.append(raw.try_cast(dtype).alias(name))
    return out


def read_snapshot(spark: SparkSession, path: str) -> DataFrame:
    """Read a snapshot file with the declared ten-field schema; blanks in names are kept."""
    lines = spark.read.text(path)
    return lines.select(*parse_snapshot_fields(F.split(F.col("value"), r"\|", -1)))
