"""Finds benchmark items that occur inside documents.

An item is short and a document may be very long, so their similarity says nothing;
what counts is containment, the share of the item's five-word shingles that the document
holds. Items are partitioned by size. Each partition has its own number of MinHash
functions, and each function names one shingle of the item: a document holds that shingle
with a probability equal to the containment. One pass over a document's shingles looks all
of them up and finds the candidates, whose containment is then computed exactly.

Words are the runs between white space and ASCII punctuation, A-Z lower-cased.
"""

from __future__ import annotations

import string
from collections import Counter, defaultdict
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tankwatch.llm.frames import add_columns, free_name, read

SHINGLE_WORDS = 5
MIN_CONTAINMENT = 0.8

#: For items of up to so many shingles: MinHash functions, and how many of them must hit.
#: An item contained by 0.8 is missed with a probability below one in a million.
SIZE_PARTITIONS = [(32, 10, 1), (256, 24, 6), (float("inf"), 64, 28)]

_PLAIN = bytes.maketrans(
    (string.ascii_uppercase + string.punctuation).encode(),
    (string.ascii_lowercase + " " * len(string.punctuation)).encode(),
)

FOUND = T.ArrayType(
    T.StructType(
        [
            T.StructField("item_id", T.LongType()),
            T.StructField("containment", T.DoubleType()),
        ]
    )
)


def words_of(text: str | None) -> list[bytes]:
    return (text or "").encode("utf-8", "replace").translate(_PLAIN).split()


def shingles(words: list[bytes], size: int = SHINGLE_WORDS) -> set[tuple[bytes, ...]]:
    return set(zip(*(words[i:] for i in range(size)), strict=False))


def shingle_hashes(codes: np.ndarray, size: int = SHINGLE_WORDS) -> np.ndarray:
    """A 64-bit hash of each shingle, from the words' own; equal within one process only."""
    n = len(codes) - size + 1
    if n < 1:
        return np.empty(0, np.uint64)
    mixed = codes[:n] + np.uint64(size)
    for i in range(1, size):
        mixed *= np.uint64(0x9E3779B97F4A7C15)
        mixed ^= mixed >> np.uint64(29)
        mixed += codes[i : i + n]
    return mixed


def word_hashes(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64)


class ItemIndex:
    """The MinHash shingles of all items, looked up for a whole document at once."""

    def __init__(self, items: list[tuple[int, str]]):
        rng = np.random.default_rng(5)
        scale = rng.integers(1, 2**63, SIZE_PARTITIONS[-1][1], np.uint64) * np.uint64(2) + np.uint64(1)
        shift = rng.integers(0, 2**63, len(scale), np.uint64)
        self.items, self.needed, self.sizes = [], [], set()
        named = defaultdict(Counter)  # shingle hash -> how many functions of an item name it
        for item_id, text in items:
            words = words_of(text)
            if not words:
                continue
            size = min(SHINGLE_WORDS, len(words))
            hashes = np.unique(shingle_hashes(word_hashes(words), size))
            k, needed = next(p[1:] for p in SIZE_PARTITIONS if len(hashes) <= p[0])
            ranks = hashes[:, None] * scale[:k] + shift[:k]
            for h in hashes[ranks.argmin(axis=0)].tolist():
                named[h][len(self.items)] += 1
            self.items.append((item_id, shingles(words, size), size))
            self.sizes.add(size)
            self.needed.append(needed)
        self.named = dict(named)
        self.keys = np.array(sorted(named), np.uint64)
        self.coarse = np.zeros(1 << 20, bool)  # tells most shingles apart without a search
        self.coarse[self.keys & np.uint64((1 << 20) - 1)] = True

    def contained(self, text: str | None, at_least: float) -> list[tuple[int, float]]:
        words = words_of(text)
        codes = word_hashes(words)
        hashes = np.concatenate([np.empty(0, np.uint64), *(shingle_hashes(codes, size) for size in self.sizes)])
        hashes = hashes[self.coarse[hashes & np.uint64((1 << 20) - 1)]]
        hits = Counter()
        for h in set(hashes.tolist()):
            hits.update(self.named.get(h, {}))
        candidates = [i for i, n in hits.items() if n >= self.needed[i]]
        held = {size: shingles(words, size) for size in {self.items[i][2] for i in candidates}}
        shares = ((item_id, len(own & held[size]) / len(own)) for item_id, own, size in map(self.items.__getitem__, candidates))
        return sorted(s for s in shares if s[1] >= at_least)


def find_contained(
    documents: DataFrame,
    items: DataFrame,
    at_least: float = MIN_CONTAINMENT,
    keep: list[str] | None = None,
    block_bytes: int = 32_000_000,
    name: str = "contained",
) -> DataFrame:
    """Add the column ``name``: the items (id and containment) that each whole ``text`` holds.

    ``items`` has ``item_id`` and ``text``. It is taken in blocks of about ``block_bytes``
    of text. Each block makes a pass over the documents' words in tasks of its own, so what a
    task holds in memory is bounded whatever the number of items. An item with fewer than five
    words is a single shingle and is found where its words follow each other; an item without
    words is never found. NULL and empty texts hold nothing. Items that are alike are all
    reported. An input column called ``name`` is replaced.
    """
    sizes = items.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0)).alias("n")).first()
    blocks = 1 + int(sizes.n) // block_bytes
    kept = [c for c in (documents.columns if keep is None else keep) if c.lower() != name.lower()]

    def rows(block: int) -> list:
        part = items.filter(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block)
        return [(r.item_id, r.text) for r in part.select("item_id", "text").distinct().collect()]

    if blocks == 1:
        return _find_block(documents, rows(0), at_least, name, kept)
    # What a text holds depends on nothing else, so the blocks' findings meet by its digest.
    texts = documents.select("text")
    parts = [_find_block(texts, rows(b), at_least, "held", ["text"]).filter(F.size("held") > 0) for b in range(blocks)]
    pairs = reduce(DataFrame.union, [p.select(F.sha2("text", 256).alias("digest"), F.inline("held")) for p in parts])
    found = pairs.groupBy("digest").agg(F.sort_array(F.collect_set(F.struct("item_id", "containment"))).alias("found"))
    own = documents.select(F.struct(*kept).alias("own"), F.sha2("text", 256).alias("own_digest"))
    joined = own.join(found, F.col("own_digest") == F.col("digest"), "left")
    return joined.select("own.*", F.coalesce("found", F.array().cast(FOUND)).alias(name))


def _find_block(documents: DataFrame, rows: list, at_least: float, column: str, keep: list[str]) -> DataFrame:
    shared = documents.sparkSession.sparkContext.broadcast(rows)

    def start():
        index = ItemIndex(shared.value)

        def find(batch: pa.RecordBatch) -> list[pa.Array]:
            found = [index.contained(text, at_least) for text in batch.column("text").to_pylist()]
            named = [[{"item_id": i, "containment": c} for i, c in row] for row in found]
            kind = pa.list_(pa.struct([("item_id", pa.int64()), ("containment", pa.float64())]))
            return [pa.array(named, kind)]

        return find

    return add_columns(documents, start, [T.StructField(column, FOUND)], keep)


def drop_contaminated(documents: DataFrame, items: DataFrame) -> DataFrame:
    """The documents that hold no benchmark item, with their columns unchanged."""
    name = free_name(documents, "contained")
    found = find_contained(documents, items, name=name)
    return found.filter(F.size(name) == 0).select(*documents.columns)


def leaked_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents hold which benchmark items: doc_id, item_id, containment."""
    documents = read(spark, tables_dir, "documents").select("doc_id", "text")
    found = find_contained(documents, read(spark, tables_dir, "benchmark"), keep=["doc_id"])
    return found.select("doc_id", F.inline("contained"))
