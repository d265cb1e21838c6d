"""Row positions as data: distributed ordinals, natural order, resequencing and alignment.

Spark has no row order, and a global ``row_number()`` would pull every row
into one task. Positions are instead computed from a range partitioning: each
partition numbers its own sorted rows, and a table with one row per
partition (its size is bounded by the partition count) supplies the offsets.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tankwatch.functions.natural import natural_sort_key

def with_ordinal(
    df: DataFrame,
    order: Sequence[Column | str],
    ordinal: str = "ordinal",
    total: str | None = None,
    num_partitions: int | None = None,
    group: Sequence[str] = (),
) -> DataFrame:
    """Number rows 0..n-1 in the given order, within each ``group`` if one is given.

    Rows are range-partitioned and sorted on (group, order), then each row takes
    its partition index and its position within the partition. The numbered
    rows are checkpointed to the shared checkpoint folder, so the counts and
    the rows they offset come from one evaluation even if the input is
    recomputed after an executor loss. A table of row counts per (partition,
    group) supplies each row's offset: the rows of its group in earlier
    partitions. A large group therefore spreads over many partitions instead
    of one task. ``total`` adds the row count of the row's group.
    """
    spark = df.sparkSession
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    keys = [*[F.col(g) for g in group], *order]
    numbered = (
        df.repartitionByRange(n, *keys)
        .sortWithinPartitions(*keys)
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_row", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    counts = numbered.groupBy("_part", *group).agg(
        F.count(F.lit(1)).alias("_n"), F.min("_row").alias("_first")
    )
    # Per group, one row per partition holding it: bounded by the partition count.
    before = Window.partitionBy(*group).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(
        "_part",
        *[F.col(g).alias(f"_g{i}") for i, g in enumerate(group)],
        F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"),
        F.sum("_n").over(Window.partitionBy(*group)).alias("_total"),
        "_first",
    )
    cond = numbered["_part"] == offsets["_part"]
    for i, g in enumerate(group):
        cond = cond & numbered[g].eqNullSafe(offsets[f"_g{i}"])
    if not group:
        offsets = F.broadcast(offsets)
    joined = numbered.join(offsets, cond, "inner")
    out = joined.select(
        *[numbered[c] for c in df.columns],
        (F.col("_offset") + F.col("_row") - F.col("_first")).cast("bigint").alias(ordinal),
        F.col("_total").cast("bigint").alias("_total"),
    )
    if total:
        out = out.withColumnRenamed("_total", total)
    else:
        out = out.drop("_total")
    return out


def order_by_site(snapshot: DataFrame) -> DataFrame:
    """The snapshot with its 0-based position when sorted by site id, NULL first."""
    return with_ordinal(snapshot, [F.col("site_id").asc_nulls_first()])


def natural_order(name: str, *tie_breakers: str) -> list[Column]:
    """Sort order: ``name`` in natural order (NULL last), then the tie-breakers."""
    return [natural_sort_key(name).asc_nulls_last(), *[F.col(c).asc_nulls_last() for c in tie_breakers]]


def natural_sort(df: DataFrame, name: str, *tie_breakers: str, ordinal: str = "ordinal") -> DataFrame:
    """Add the 0-based position in natural order of ``name``, then the tie-breakers."""
    keyed = df.withColumn("_natural", natural_sort_key(name))
    order = [F.col("_natural").asc_nulls_last(), *[F.col(c).asc_nulls_last() for c in tie_breakers]]
    return with_ordinal(keyed, order, ordinal=ordinal).drop("_natural")


def resequence_rows(
    df: DataFrame,
    order: Sequence[Column | str],
    drop: Sequence[int] = (),
    rotate: int = 0,
    ordinal: str = "ordinal",
) -> DataFrame:
    """Drop rows at the given positions, renumber, then move the first ``rotate`` rows to the end.

    Positions are taken in ``order``; positions beyond the row count are
    ignored. A kept row at old position p gets ``(p - rotate) mod m`` after
    renumbering, where m is the number of kept rows.
    """
    drops = sorted(set(int(d) for d in drop))
    numbered = with_ordinal(df, order, ordinal="_p", total="_n")
    p, n = F.col("_p"), F.col("_n")
    dropped_before = F.lit(0)
    dropped_total = F.lit(0)
    for d in drops:
        dropped_before = dropped_before + F.when(p > d, 1).otherwise(0)
        dropped_total = dropped_total + F.when(n > d, 1).otherwise(0)
    kept = numbered.where(~p.isin(drops)) if drops else numbered
    m = n - dropped_total
    renumbered = p - dropped_before
    return kept.withColumn(ordinal, F.pmod(renumbered - F.lit(rotate), m).cast("bigint")).drop("_p", "_n")


def number_within(df: DataFrame, group: Sequence[str], order: Sequence[Column | str], name: str = "ordinal") -> DataFrame:
    """0-based position within each group, by ``order`` (see ``with_ordinal``)."""
    out = with_ordinal(df, order, ordinal=name, group=group)
    return out.withColumn(name, F.col(name).cast("int"))


def align_by_position(left: DataFrame, right: DataFrame, on: Sequence[str] = ("site_id", "ordinal")) -> DataFrame:
    """Put the n-th rows of two numbered tables side by side; a missing side is NULL.

    A full outer join on (group, ordinal): every position present on either
    side appears once, and positions never shift to skip a gap.
    """
    return left.join(right, list(on), "full")
