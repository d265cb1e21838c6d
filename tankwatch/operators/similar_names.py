"""Warning levels that were likely meant for a product but are spelled differently.

Names within a few edits of each other share a piece: cut one name into one piece more than the
edits allowed, and at least one of them is found unchanged in the other, shifted by no more than
the edits. Joining on such pieces finds every near pair without comparing all names.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MAX_EDITS = 3


def _compact(name: str) -> Column:
    """A name as it is compared: lower case, without white space."""
    return F.regexp_replace(F.lower(name), r"(?U)\s+", "")


def _digits(name: str) -> Column:
    return F.regexp_replace(name, "[^0-9]", "")


def _pieces(text: Column, count: int) -> Column:
    """``text`` cut into ``count`` pieces of about equal length: (number, text length, piece)."""
    n = F.length(text)

    def piece(i: Column) -> Column:
        start = F.floor(i * n / count).cast("int")
        end = F.floor((i + 1) * n / count).cast("int")
        return F.struct(i.alias("at"), n.alias("length"), F.substr(text, start + 1, end - start).alias("piece"))

    return F.transform(F.sequence(F.lit(0), F.lit(count - 1)), piece)


def _possible_pieces(text: Column, edits: int) -> Column:
    """What the pieces of any text within ``edits`` of this one may be."""
    count = edits + 1

    def of_length(n: Column) -> Column:
        def of_piece(i: Column) -> Column:
            start = F.floor(i * n / count).cast("int")
            end = F.floor((i + 1) * n / count).cast("int")
            first = F.greatest(start - edits, F.lit(0))
            last = F.greatest(F.least(start + edits, F.length(text) - (end - start)), first)
            return F.transform(
                F.sequence(first, last),
                lambda at: F.struct(i.alias("at"), n.alias("length"), F.substr(text, at + 1, end - start).alias("piece")),
            )

        return F.flatten(F.transform(F.sequence(F.lit(0), F.lit(count - 1)), of_piece))

    lengths = F.sequence(F.greatest(F.length(text) - edits, F.lit(0)), F.length(text) + edits)
    return F.array_distinct(F.flatten(F.transform(lengths, of_length)))


def suggest_threshold_names(audit: DataFrame, max_edits: int = MAX_EDITS) -> DataFrame:
    """The closest unmatched warning level for each store and product that lacks one.

    ``audit`` is what ``threshold_audit`` returns. A store is known by the digits of its name, so
    only levels whose store name has the same ones are compared. ``edits`` counts the characters
    to insert, delete or replace in both names together. Products without a level that is near
    enough, or with a NULL name, keep their row.
    """
    text = F.concat("_store", F.lit("\n"), "_product")
    missing = audit.where(F.col("problem") == "missing").select("store_name", "product_name")
    named = missing.dropna().select(
        "*", _digits("store_name").alias("digits"), _compact("store_name").alias("_store"), _compact("product_name").alias("_product")
    )
    unmatched = audit.where(F.col("problem") != "missing").select(
        F.col("store_name").alias("suggested_store"), F.col("product_name").alias("suggested_product"), "warning_level"
    )
    unmatched = unmatched.dropna(subset=["suggested_store", "suggested_product"]).select(
        "*",
        _digits("suggested_store").alias("digits"),
        _compact("suggested_store").alias("_store"),
        _compact("suggested_product").alias("_product"),
    )
    asked = named.select("*", F.inline(_possible_pieces(text, max_edits)))
    offered = unmatched.select("*", F.inline(_pieces(text, max_edits + 1)))
    offered = offered.withColumnsRenamed({"_store": "_their_store", "_product": "_their_product"})
    edits = F.levenshtein("_store", "_their_store") + F.levenshtein("_product", "_their_product")
    suggestion = F.struct(edits.alias("edits"), "suggested_store", "suggested_product", "warning_level")
    best = (
        asked.join(offered, ["digits", "at", "length", "piece"])
        .where(edits <= max_edits)
        .groupBy("store_name", "product_name")
        .agg(F.min(suggestion).alias("best"))
    )
    return missing.join(best, ["store_name", "product_name"], "left").select(
        "store_name",
        "product_name",
        "best.suggested_store",
        "best.suggested_product",
        "best.warning_level",
        "best.edits",
    )
