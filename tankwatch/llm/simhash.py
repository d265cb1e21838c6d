"""Near-duplicate documents by SimHash fingerprints that differ in few bits.

Fingerprints are compared through deletion-variant signatures. A fingerprint is cut into
so few segments that two near ones differ by at most one bit in one of them. Every segment
is indexed once for each of its bits, with that bit masked out, and an equality join on
these variants brings near fingerprints together; the join condition verifies the distance.

Copies share a fingerprint, so only distinct fingerprints are joined. Where very many of
them share a variant, they are indexed again with every choice of ``distance`` bits masked:
then at most ``2 ** distance`` fingerprints can share a signature.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tankwatch.llm.components import smallest_reachable
from tankwatch.llm.frames import add_columns, read, settle

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
HASH_SEED = 42
BITS = 64

# A variant shared by more fingerprints than this is indexed again, more finely.
CROWDED = 1000


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """The SimHash of a text: a bit is set if it is set in over half the shingle hashes."""
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    joined = map(b" ".join, zip(*(words[i:] for i in range(shingle_words)), strict=False))
    hashes = [xxhash.xxh64_intdigest(s, HASH_SEED) for s in joined]
    hashes = hashes or [xxhash.xxh64_intdigest(b" ".join(words), HASH_SEED)]
    rows = np.array(hashes, ">u8").view(np.uint8).reshape(-1, 8)
    ones = np.zeros(BITS, np.int64)
    for at in range(0, len(rows), 4096):
        ones += np.unpackbits(rows[at : at + 4096], axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(rows)).tobytes(), "big")


def add_fingerprints(
    documents: DataFrame, shingle_words: int = SHINGLE_WORDS, keep: list[str] | None = None
) -> DataFrame:
    """Add ``simhash``, each whole ``text``'s fingerprint as a signed 64-bit number."""

    def start():
        def compute(batch: pa.RecordBatch) -> list[pa.Array]:
            prints = [fingerprint(t, shingle_words) for t in batch.column("text").to_pylist()]
            return [pa.array(np.array(prints, np.uint64).view(np.int64))]

        return compute

    return add_columns(documents, start, [T.StructField("simhash", T.LongType())], keep)


def signed(mask: int) -> int:
    return mask - (1 << BITS) if mask >> (BITS - 1) else mask


def near_links(prints: DataFrame, distance: int = MAX_DISTANCE) -> DataFrame:
    """Links (a, b) between the ids of distinct fingerprints (id, simhash) in reach."""
    count = distance // 2 + 1  # segments; one of them differs by at most one bit
    cuts = [BITS * i // count for i in range(count + 1)]
    segments = [range(a, b) for a, b in zip(cuts, cuts[1:], strict=False)]
    masks = [
        (s, bit, signed(sum(1 << i for i in segment) ^ (1 << bit)))
        for s, segment in enumerate(segments)
        for bit in segment
    ]
    table = F.array(*(F.struct(F.lit(b).alias("bit"), F.lit(m).alias("mask")) for _, b, m in masks))
    # A small table arrives in few pieces; its many variants are made by all tasks.
    tasks = int(prints.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    spread = prints.repartition(tasks, "simhash")
    variants = spread.select("id", "simhash", F.explode(table).alias("v")).select(
        "id", "simhash", "v.bit", F.col("simhash").bitwiseAND(F.col("v.mask")).alias("masked")
    )
    crowded = settle(variants.groupBy("bit", "masked").count().filter(F.col("count") > CROWDED))
    if crowded.isEmpty():
        return _join_variants(variants, segments, distance)
    keys = crowded.select("bit", "masked")
    calm = _join_variants(variants.join(keys, ["bit", "masked"], "left_anti"), segments, distance)
    packed = settle(variants.join(keys, ["bit", "masked"], "left_semi").select("id", "simhash").distinct())
    return calm.union(_link_packed(packed, distance))


def _join_variants(variants: DataFrame, segments: list[range], distance: int) -> DataFrame:
    """Equality join on the variants; the distance is verified within the join.

    A table of fingerprints can look small enough to broadcast, but its variants are many times
    as many rows, so they are always merged.
    """
    a, b = variants.alias("a"), variants.alias("b")
    different = F.col("a.simhash").bitwiseXOR(F.col("b.simhash"))
    return a.join(
        b.hint("merge"),
        (F.col("a.bit") == F.col("b.bit"))
        & (F.col("a.masked") == F.col("b.masked"))
        & (F.col("a.simhash") < F.col("b.simhash"))
        & (F.bit_count(different) <= distance)
        & _found_here(F.col("a.bit"), different, segments),
    ).select(F.col("a.id").alias("a"), F.col("b.id").alias("b"))


def _found_here(bit, different, segments: list[range]):
    """Of a pair's many common variants, keep one: the differing bit's, or a segment's first."""
    rule = F.lit(False)
    for segment in segments:
        inside = different.bitwiseAND(F.lit(signed(sum(1 << i for i in segment))))
        mine = (bit >= segment.start) & (bit < segment.stop)
        first = (bit == segment.start) & (inside == 0)
        only = (F.bit_count(inside) == 1) & (F.getbit(different, bit) == 1)
        rule = rule | (mine & (first | only))
    return rule


def _link_packed(prints: DataFrame, distance: int) -> DataFrame:
    """Links between crowded fingerprints: those that share a signature are all in reach."""
    masks = [signed(~sum(1 << i for i in bits) & (2**BITS - 1)) for bits in combinations(range(BITS), distance)]
    table = F.transform(F.lit(masks), lambda m: F.struct(m.alias("mask"), F.col("simhash").bitwiseAND(m).alias("left")))
    signatures = prints.select("id", F.explode(table).alias("s")).select("id", "s.*")
    heads = signatures.groupBy("mask", "left").agg(F.min("id").alias("a"), F.collect_set("id").alias("ids"))
    return heads.filter(F.size("ids") > 1).select("a", F.explode("ids").alias("b")).filter("a != b").distinct()


def near_duplicate_groups(
    documents: DataFrame, shingle_words: int = SHINGLE_WORDS, distance: int = MAX_DISTANCE
) -> DataFrame:
    """Per row of ``documents``: doc_id, ``simhash`` and ``component_id``.

    ``component_id`` is the smallest doc_id reachable through fingerprints that differ in
    at most ``distance`` bits, the row's own included. NULL, empty and blank texts have
    fingerprint zero and are linked like any other. Rows that share a doc_id count as one
    document; a group without any doc_id has a NULL component.
    """
    rows = settle(add_fingerprints(documents.select("doc_id", "text"), shingle_words, keep=["doc_id"]))
    prints = settle(rows.groupBy("simhash").agg(F.min("doc_id").alias("id")))
    shared_ids = rows.join(prints, "simhash").select(F.col("doc_id").alias("a"), F.col("id").alias("b"))
    repeated = rows.groupBy("doc_id").agg(F.min("simhash").alias("x"), F.max("simhash").alias("y")).filter("x != y")
    shared_ids = shared_ids.join(repeated.select(F.col("doc_id").alias("a")), "a", "left_semi")
    smallest = smallest_reachable(near_links(prints, distance).union(shared_ids.select("a", "b")))
    found = prints.join(smallest, "id", "left").select(
        "simhash", F.coalesce("smallest", "id").alias("component_id")
    )
    return rows.join(found, "simhash").select("doc_id", "simhash", "component_id")


def keep_one_of_each_group(
    documents: DataFrame, shingle_words: int = SHINGLE_WORDS, distance: int = MAX_DISTANCE
) -> DataFrame:
    """The documents whose doc_id is the smallest of their near-duplicate group.

    Documents without an id are told apart by their texts, and stay only where no document of
    their group has an id.
    """
    key = F.col("doc_id")
    if not documents.filter(key.isNull()).isEmpty():
        digest = F.when(key.isNull(), F.sha2(F.coalesce("text", F.lit("")), 256))
        key = F.struct(key.isNull().alias("missing"), key.alias("id"), digest.alias("digest"))
    keyed = documents.withColumn("_key", key)
    groups = near_duplicate_groups(keyed.select(F.col("_key").alias("doc_id"), "text"), shingle_words, distance)
    kept = groups.filter(F.col("doc_id") == F.col("component_id")).select(F.col("doc_id").alias("_key")).distinct()
    return keyed.join(kept, "_key", "left_semi").dropDuplicates(["_key"]).select(*documents.columns)


def group_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's fingerprint in hexadecimal and its near-duplicate group."""
    groups = near_duplicate_groups(read(spark, tables_dir, "documents"))
    digits = F.lower(F.lpad(F.hex("simhash"), 16, "0"))
    return groups.select("doc_id", digits.alias("fingerprint"), "component_id")
