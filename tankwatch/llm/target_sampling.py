"""Draws the documents that resemble a target collection, by importance resampling.

Texts are compared by the frequencies of their features: single words and pairs of
neighbours, hashed into a fixed number of buckets. A bucket's gain says how much likelier it is
in the target than in the corpus. A document weighs the mean gain of its features; with random
noise on top, the highest scores are a weighted draw without replacement.

Much of a corpus is repeated lines, so texts are cut at newlines. The features of each
distinct line are counted once and multiplied by its occurrences. Pairs of words that meet
across a newline belong to no line and are added separately.
"""

from __future__ import annotations

import hashlib
import math
import string
from collections.abc import Iterable, Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tankwatch.llm.frames import keep_table, read
from tankwatch.operators.ordering import with_ordinal

BUCKETS = 10_000
MIN_WORDS = 20
PERCENT = 25
SEED = 7

# Words are letters and digits, A-Z lower-cased; every character beyond ASCII is part of a word.
_OTHERS = bytes(set(range(128)) - set((string.ascii_letters + string.digits).encode()))
_PLAIN = bytes.maketrans(string.ascii_uppercase.encode() + _OTHERS, string.ascii_lowercase.encode() + b" " * len(_OTHERS))


def words_of(line: bytes) -> list[bytes]:
    return line.translate(_PLAIN).split()


def pair_bucket(first: bytes, second: bytes) -> int:
    return crc32(b" " + second, crc32(first)) % BUCKETS


def buckets_of(words: list[bytes]) -> np.ndarray:
    """The buckets of all words and of all pairs of neighbours."""
    single = list(map(crc32, words))
    pairs = map(crc32, [b" " + w for w in words[1:]], single)
    return (np.fromiter((*single, *pairs), np.uint32, max(0, 2 * len(words) - 1)) % BUCKETS).astype(np.uint16)


def line_digest(line: bytes) -> bytes:
    return hashlib.blake2b(line, digest_size=16).digest()


def _outline(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A text as the digests of its lines, and the buckets of the pairs between them."""
    for batch in batches:
        for at in range(0, batch.num_rows, 1000):
            part = batch.slice(at, 1000)
            digests, between, n_words = [], [], []
            for text in part.column("text").to_pylist():
                lines = [(line, words) for line in (text or "").encode().split(b"\n") if (words := words_of(line))]
                digests.append([line_digest(line) for line, _ in lines])
                pairs = [pair_bucket(a[-1], b[0]) for (_, a), (_, b) in zip(lines, lines[1:], strict=False)]
                between.append(np.array(pairs, np.uint16).tobytes())
                n_words.append(sum(len(words) for _, words in lines))
            yield pa.RecordBatch.from_arrays(
                [
                    part.column("doc_id"),
                    pa.array(n_words, pa.int64()),
                    pa.array(between, pa.binary()),
                    pa.array(digests, pa.list_(pa.binary())),
                ],
                ["doc_id", "n_words", "buckets", "lines"],
            )


def _line_features(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, batch.num_rows, 5000):
            part = batch.slice(at, 5000)
            lines = [line.encode() for line in part.column("line").to_pylist()]
            features = [buckets_of(words_of(line)).tobytes() for line in lines]
            yield pa.RecordBatch.from_arrays(
                [pa.array(map(line_digest, lines), pa.binary()), part.column("copies"), pa.array(features, pa.binary())],
                ["line", "copies", "buckets"],
            )


def _count_buckets(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One task's counts of the buckets, each row's features taken ``copies`` times."""
    total = np.zeros(BUCKETS, np.int64)
    for batch in batches:
        for features, copies in zip(batch.column("buckets").to_pylist(), batch.column("copies").to_pylist(), strict=True):
            found = np.frombuffer(features, np.uint16)
            if len(found) > BUCKETS:
                total += copies * np.bincount(found, minlength=BUCKETS)
            else:
                np.add.at(total, found, copies)
    used = np.flatnonzero(total)
    yield pa.RecordBatch.from_arrays([pa.array(used.astype(np.int32)), pa.array(total[used])], ["bucket", "n"])


class Features:
    """The features of a table of texts (``doc_id``, ``text``), kept in the shared folder.

    ``outlines`` has a row for each text: its lines' digests and the pairs between them.
    ``lines`` has a row for each distinct line, with its features and number of copies.
    """

    def __init__(self, texts: DataFrame):
        texts = texts.select("doc_id", "text")
        kind = dict(texts.dtypes)["doc_id"]
        outlines = texts.mapInArrow(_outline, f"doc_id {kind}, n_words long, buckets binary, lines array<binary>")
        self.outlines = keep_table(outlines.withColumn("row", F.monotonically_increasing_id()), "outlines")
        lines = texts.select(F.explode(F.split("text", "\n")).alias("line")).filter("line != ''")
        lines = lines.groupBy("line").agg(F.count(F.lit(1)).alias("copies"))
        self.lines = keep_table(lines.mapInArrow(_line_features, "line binary, copies long, buckets binary"), "lines")

    def counts(self) -> np.ndarray:
        """How often each bucket occurs in all texts."""
        between = self.outlines.select("buckets", F.lit(1).cast("long").alias("copies"))
        parts = self.lines.select("buckets", "copies").union(between)
        counted = parts.mapInArrow(_count_buckets, "bucket int, n long").groupBy("bucket").agg(F.sum("n").alias("n"))
        counts = np.zeros(BUCKETS, np.int64)
        for row in counted.collect():  # a row for each bucket at most
            counts[row.bucket] = row.n
        return counts


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> list[int]:
    """A thousand times the logarithm of how much likelier each bucket is in the target, floored.

    Every bucket counts once more than it occurs, so that none is impossible.
    """
    all_corpus, all_target = int(corpus.sum()) + BUCKETS, int(target.sum()) + BUCKETS
    return [
        math.floor(1000 * math.log((t + 1) * all_corpus / ((s + 1) * all_target)))
        for s, t in zip(corpus.tolist(), target.tolist(), strict=True)
    ]


def weigh(features: Features, gains: list[int]) -> DataFrame:
    """Each text's number of words and features, and its ``weight``: the floored mean gain.

    A text without features weighs 0.
    """
    table = np.array(gains, np.int64)

    def add_up(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sums = [int(table[np.frombuffer(b, np.uint16)].sum()) for b in batch.column("buckets").to_pylist()]
            rest = [batch.column(i) for i in range(1, batch.num_columns)]
            yield pa.RecordBatch.from_arrays([pa.array(sums, pa.int64()), *rest], ["gain", *batch.schema.names[1:]])

    lines = features.lines.select("buckets", "line").mapInArrow(add_up, "gain long, line binary")
    between = features.outlines.select("buckets", "row").mapInArrow(add_up, "gain long, row long")
    held = features.outlines.select("row", F.explode("lines").alias("line")).join(lines, "line")
    gain = held.select("gain", "row").union(between).groupBy("row").agg(F.sum("gain").alias("gain"))
    n = F.greatest(2 * F.col("n_words") - 1, F.lit(0))
    mean = F.when(n > 0, F.expr("(gain - pmod(gain, n_features)) div n_features")).otherwise(F.lit(0))
    weighed = features.outlines.select("row", "doc_id", "n_words", n.alias("n_features")).join(gain, "row")
    return weighed.select("doc_id", "n_words", "n_features", mean.alias("weight"))


def resample(
    documents: DataFrame, target: DataFrame, percent: int = PERCENT, min_words: int = MIN_WORDS, seed: int = SEED
) -> DataFrame:
    """Weigh all documents by their likeness to the target's texts and draw the best.

    ``documents`` has ``doc_id`` and ``text``, ``target`` has ``text``. Returns a row for each
    document: ``doc_id``, ``n_features``, ``weight``, ``score`` and ``rank``. Of the documents
    with at least ``min_words`` words, ``percent`` in a hundred are drawn, rounded down; they are
    ranked from 1 by falling score, then by doc_id, and the others have a NULL rank. The noise
    depends on ``seed`` and doc_id alone, so a draw can be repeated. NULL texts count as empty.
    Documents with a NULL doc_id share their noise and rank after others of their score.
    """
    features = Features(documents)
    goal = Features(target.select(F.lit(None).cast("long").alias("doc_id"), "text"))
    weighed = weigh(features, bucket_gains(features.counts(), goal.counts()))
    name = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit("")))
    chance = (F.conv(F.substring(F.sha2(name, 256), 1, 8), 16, 10).cast("double") + 0.5) / 2.0**32
    noise = F.floor(-1000 * F.log(-F.log(chance)))
    scored = weighed.withColumn("score", F.col("weight") + noise).withColumn("_long", F.col("n_words") >= min_words)
    # Long enough documents come first, so that their positions are their ranks.
    order = [F.col("_long").desc(), F.col("score").desc(), F.col("doc_id").asc_nulls_last()]
    placed = with_ordinal(scored, order, "_place")
    n_long = placed.agg(F.count_if("_long").alias("n")).first().n
    rank = F.when(F.col("_place") < percent * n_long // 100, F.col("_place") + 1)
    return placed.select("doc_id", "n_features", "weight", "score", rank.alias("rank"))


def draw_benchmark_like_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The documents drawn for their likeness to the benchmark's texts, and all others."""
    return resample(read(spark, tables_dir, "documents"), read(spark, tables_dir, "benchmark"))
