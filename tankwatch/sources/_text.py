"""Helpers shared by the delimited-text readers and writers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tankwatch.sources.outputs import claim_output


def _bare(path: str) -> str:
    if "://" in path:
        path = path.split("://", 1)[1]
    elif path.startswith("file:"):
        path = path[len("file:"):]
    return path.strip("/")


def check_not_input(df: DataFrame, path: str) -> None:
    """Refuse to overwrite a location the lazy plan still reads from."""
    target = _bare(path)
    for f in df.inputFiles():
        bare = _bare(f)
        if bare == target or bare.startswith(target + "/"):
            raise ValueError(f"refusing to overwrite {path}: the job reads from it")


def write_lines(lines: DataFrame, path: str) -> None:
    """Replace the text file set at ``path`` with one line per row of column ``line``."""
    check_not_input(lines, path)
    claim_output(lines.sparkSession, path)
    lines.write.mode("overwrite").text(path)


def field(parts: Column, i: int) -> Column:
    """Zero-based field ``i`` of a split line; NULL when the line is shorter."""
    return F.try_element_at(parts, F.lit(i + 1))


def null_if_empty(c: Column) -> Column:
    return F.when(c == "", F.lit(None)).otherwise(c)


def plain_number(c: Column) -> Column:
    """A number written in digits; NULL for anything else, such as ``nan`` or ``5d``."""
    return F.trim(c).try_cast("decimal(38,12)").cast("double")
