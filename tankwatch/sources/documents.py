"""Snapshot records embedded in published HTML documents, one per bare ``<span>``."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A bare span (no attributes) whose text holds no line break.
SPAN_PATTERN = r"<span>([^\r\n]*?)</span>"


def newest_documents(docs: DataFrame, title: str | None = None) -> DataFrame:
    """The newest document (greatest ``doc_seq``) of each title, or of one title.

    The per-title maximum is a partial aggregate over two narrow columns; the
    page bodies are only read by the join back, never shuffled through the
    aggregate.
    """
    if title is not None:
        docs = docs.where(F.col("title") == F.lit(title))
    newest = docs.groupBy("title").agg(F.max("doc_seq").alias("doc_seq"))
    return docs.join(newest, ["title", "doc_seq"], "inner")


def extract_span_records(docs: DataFrame, title: str | None = None) -> DataFrame:
    """One row per span record of each title's newest document.

    Columns: title, doc_seq, ordinal (0-based position in the document),
    record (the span text) and fields (the record split on pipes, empty fields
    kept). Spans with attributes or broken over lines give nothing.
    """
    newest = newest_documents(docs, title)
    spans = F.regexp_extract_all(F.col("html"), F.lit(SPAN_PATTERN), 1)
    return newest.select("title", "doc_seq", F.posexplode(spans).alias("ordinal", "record")).select(
        "title",
        "doc_seq",
        F.col("ordinal").cast("int").alias("ordinal"),
        "record",
        F.split(F.col("record"), r"\|", -1).alias("fields"),
    )
