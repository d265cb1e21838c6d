"""The fleet tables, read from Parquet with their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tankwatch.schemas import TABLES


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Scan one fleet table with its declared schema (filters and pruning reach the scan)."""
    return spark.read.schema(TABLES[name]).parquet(table_path(tables_dir, name))


class Fleet:
    """Lazy access to the fleet tables of one folder: ``Fleet(spark, d).inventory_log``."""

    def __init__(self, spark: SparkSession, tables_dir: str):
        self.spark = spark
        self.tables_dir = tables_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name not in TABLES:
            raise AttributeError(name)
        return read_table(self.spark, self.tables_dir, name)

    def path(self, name: str) -> str:
        return table_path(self.tables_dir, name)
