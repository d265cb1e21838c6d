"""Stored summaries of daily use, one folder per day."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tankwatch.sources.outputs import claim_output


def write_usage(summaries: DataFrame, path: str) -> DataFrame:
    """Store the summaries at ``path`` and read them from there.

    Days that are already stored are replaced, all others stay, so that a later run may cover
    recent days only.
    """
    claim_output(summaries.sparkSession, path)
    (
        summaries.repartition("reading_date")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("reading_date")
        .parquet(path)
    )
    return summaries.sparkSession.read.schema(summaries.schema).parquet(path)
