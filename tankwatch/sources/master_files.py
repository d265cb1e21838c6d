"""The tank master file: header-less CSV of fourteen fields per physical tank."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tankwatch.config import LIMIT_DEFAULTS
from tankwatch.schemas import MASTER_FIELDS, MASTER_KEY_FIELDS, SETUP_MEASURES
from tankwatch.sources._text import plain_number, write_lines


def _csv_field(c: Column) -> Column:
    """Quote a field holding a comma, double quote or line break, doubling inner quotes."""
    needs_quotes = c.rlike('[,"\r\n]')
    quoted = F.concat(F.lit('"'), F.replace(c, F.lit('"'), F.lit('""')), F.lit('"'))
    return F.coalesce(F.when(needs_quotes, quoted).otherwise(c), F.lit(""))


def master_lines(master: DataFrame) -> DataFrame:
    """One CSV line per master row: measures with two decimals, NULL as an empty field."""
    parts = []
    for name in MASTER_FIELDS:
        c = F.col(name)
        if name in SETUP_MEASURES:
            text = c.cast("decimal(12,2)").cast("string")
        else:
            text = c.cast("string")
        parts.append(_csv_field(text))
    return master.select(F.concat_ws(",", *parts).alias("line"))


def write_tank_master(master: DataFrame, path: str) -> None:
    """Overwrite the tank master at ``path``, without header or index column."""
    write_lines(master_lines(master), path)


def _number_or(c: Column, default: float) -> Column:
    return F.coalesce(plain_number(c), F.lit(default))


def read_tank_master(spark: SparkSession, path: str) -> DataFrame:
    """Read the master's fields as text, type the key and keep the four limits.

    High, low and delivery limits default to 0.0 and the water limit to 3.0 when
    a field is empty, blank or unparsable.
    """
    schema = T.StructType([T.StructField(n, T.StringType()) for n in MASTER_FIELDS])
    raw = (
        spark.read.schema(schema)
        .option("header", False)
        .option("quote", '"')
        .option("escape", '"')
        .option("multiLine", True)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("mode", "PERMISSIVE")
        .csv(path)
    )
    cols = [F.col(n).try_cast(t).alias(n) for n, t in MASTER_KEY_FIELDS]
    cols += [
        _number_or(F.col(n), LIMIT_DEFAULTS[n]).alias(n)
        for n in ("high", "low", "delivery_limit", "water_level_limit")
    ]
    return raw.select(*cols)
