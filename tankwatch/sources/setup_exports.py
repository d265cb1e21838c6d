"""Parsers for the exported tank-setup records and alarm-level sheets.

Both arrive as lines of text (``export_lines``: file name, 1-based line number,
line), so a whole export folder is parsed in parallel with built-in string
functions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tankwatch.schemas import MEASURE_TYPE, SETUP_FIRST_FIELD, SETUP_MEASURES
from tankwatch.sources._text import field, plain_number

SETUP_PREFIX = "tank_setup/site_"
SHEET_PREFIX = "alarm_levels/"


def parse_measure(raw):
    """A setup number like ``"12,000.00"``: quotes and thousands commas removed, blank is NULL."""
    text = F.trim(F.translate(raw, '",', ""))
    return F.when(text == "", F.lit(None)).otherwise(text).try_cast(MEASURE_TYPE)


def read_tank_setup(export_lines: DataFrame) -> DataFrame:
    """One row per setup-export line with its site and seven setup measures.

    The records are quoted, tab-separated, 36 fields, with no key; the measures
    are zero-based fields 25-31. Lines with fewer fields give NULL measures.
    """
    lines = export_lines.where(F.col("file_name").startswith(SETUP_PREFIX))
    parts = F.split(F.col("line"), "\t", -1)
    complete = F.size(parts) >= SETUP_FIRST_FIELD + len(SETUP_MEASURES)
    site = F.regexp_extract(F.col("file_name"), r"site_(.*)\.tsv$", 1)
    cols = [
        F.col("file_name"),
        F.col("line_no"),
        F.when(site == "", F.lit(None)).otherwise(site).try_cast("bigint").alias("site_id"),
    ]
    cols += [
        F.when(complete, parse_measure(field(parts, SETUP_FIRST_FIELD + i))).alias(name)
        for i, name in enumerate(SETUP_MEASURES)
    ]
    return lines.select(*cols)


def read_alarm_levels(export_lines: DataFrame) -> DataFrame:
    """One row per data line of the alarm-level sheets.

    Lines are split on runs of white space after trimming; the header (first
    token ``store``) and blank lines are skipped. The last token is the water
    limit, where ``-`` means 0.0 and any other unparsable token is NULL.
    """
    tokens = F.split(F.regexp_replace("line", r"^\s+|\s+$", ""), r"\s+", -1)
    first = F.lower(F.element_at(tokens, 1))
    last = F.element_at(tokens, -1)
    return (
        export_lines.where(F.col("file_name").startswith(SHEET_PREFIX))
        .where(F.regexp_replace(F.col("line"), r"\s", "") != "")
        .where(first != "store")
        .select(
            "file_name",
            "line_no",
            F.element_at(tokens, 1).try_cast("bigint").alias("site_id"),
            F.replace(F.try_element_at(tokens, F.lit(2)), F.lit("_"), F.lit(" ")).alias("product"),
            F.when(last == "-", F.lit(0.0)).otherwise(plain_number(last)).alias(
                "water_level_limit"
            ),
        )
    )
