"""The per-tank warning-level file: header-less pipe-separated lines of seven fields."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tankwatch.schemas import WARNING_LEVEL_FIELDS
from tankwatch.sources._text import field, null_if_empty, write_lines


def warning_level_lines(levels: DataFrame) -> DataFrame:
    """One line per tank; NULL is written as empty text."""
    parts = [F.coalesce(F.col(n).cast("string"), F.lit("")) for n, _ in WARNING_LEVEL_FIELDS]
    return levels.select(F.concat_ws("|", *parts).alias("line"))


def write_warning_levels(levels: DataFrame, path: str) -> None:
    """Overwrite the warning-level file at ``path``; never the file the plan reads."""
    write_lines(warning_level_lines(levels), path)


def read_warning_levels(spark: SparkSession, path: str) -> DataFrame:
    """Read the seven declared fields; values are not trimmed, unparsable ones become NULL."""
    parts = F.split(F.col("value"), r"\|", -1)
    cols = [
        null_if_empty(field(parts, i)).try_cast(dtype).alias(name)
        for i, (name, dtype) in enumerate(WARNING_LEVEL_FIELDS)
    ]
    return spark.read.text(path).select(*cols)
