"""Loading gauge readings into a date-partitioned table, with a quarantine for unkeyable rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tankwatch.schemas import INVENTORY_LOG, TANK_KEY
from tankwatch.sources.outputs import claim_output

PARTITION_COLUMN = "reading_date"


def keyable() -> F.Column:
    """A reading can be keyed when its tank key and stored time are all present."""
    cond = F.col("last_updated").isNotNull()
    for k in TANK_KEY:
        cond = cond & F.col(k).isNotNull()
    return cond


def split_keyable_readings(readings: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(valid rows with ``reading_date``, quarantined rows unchanged).

    The two sides partition the input exactly: NULL-safe predicates make every
    row land on one side only.
    """
    ok = keyable()
    valid = readings.where(ok).withColumn(PARTITION_COLUMN, F.to_date("last_updated"))
    quarantine = readings.where(~ok)
    return valid, quarantine


def load_inventory_log(
    spark: SparkSession, source_path: str, table_path: str, quarantine_path: str
) -> DataFrame:
    """Load readings from Parquet at ``source_path`` into a table partitioned by reading date.

    Rows with a NULL key part or stored time go, unchanged, to
    ``quarantine_path``. A run is a full reload: the source holds the whole log, and
    both outputs are replaced by what it holds now, dates that have gone included.
    Rows are sorted by date within each task so each task writes one file per date
    it holds, with no shuffle.
    """
    readings = spark.read.schema(INVENTORY_LOG).parquet(source_path)
    valid, quarantine = split_keyable_readings(readings)
    claim_output(spark, table_path)
    claim_output(spark, quarantine_path)
    (
        valid.sortWithinPartitions(PARTITION_COLUMN)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "static")
        .partitionBy(PARTITION_COLUMN)
        .parquet(table_path)
    )
    quarantine.write.mode("overwrite").parquet(quarantine_path)
    return read_inventory_table(spark, table_path)


def read_inventory_table(spark: SparkSession, table_path: str) -> DataFrame:
    """Read the date-partitioned readings table; date filters prune whole folders."""
    schema = T.StructType(INVENTORY_LOG.fields + [T.StructField(PARTITION_COLUMN, T.DateType())])
    return spark.read.schema(schema).parquet(table_path)
