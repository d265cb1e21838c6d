"""Importance resampling against a version that counts every text's features directly."""

from __future__ import annotations

import hashlib
import math
import re
import zlib
from collections import Counter

from tankwatch.llm.target_sampling import draw_benchmark_like_documents, resample

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
LINES = ["Fuel prices rise again", "the tank is Full", "", "  \t", "naïve Café № 5", "subscribe to our newsletter today"]


def features(text: str | None) -> list[int]:
    words = WORD.findall("".join(c.lower() if c.isascii() else c for c in text or ""))
    return [zlib.crc32(f.encode()) % 10_000 for f in [*words, *map(" ".join, zip(words, words[1:], strict=False))]]


def plain_draw(documents: list[tuple], targets: list[str | None]) -> list[tuple]:
    held = [(doc_id, features(text)) for doc_id, text, *_ in documents]
    corpus, goal = (Counter(b for f in all_features for b in f) for all_features in ([f for _, f in held], map(features, targets)))
    rows = []
    for doc_id, found in held:
        gains = [
            math.floor(
                1000
                * math.log((goal[b] + 1) * (corpus.total() + 10_000) / ((corpus[b] + 1) * (goal.total() + 10_000)))
            )
            for b in found
        ]
        weight = sum(gains) // len(gains) if gains else 0
        h = int(hashlib.sha256(f"7:{'' if doc_id is None else doc_id}".encode()).hexdigest()[:8], 16)
        rows.append((doc_id, len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32)))))
    long_enough = sorted((r for r in rows if r[1] >= 39), key=lambda r: (-r[3], r[0] is None, r[0]))
    rank = {id(r): i + 1 for i, r in enumerate(long_enough[: len(long_enough) // 4])}
    return sorted((*r, rank.get(id(r))) for r in rows if r[0] is not None)


def made_documents() -> list[tuple]:
    texts = ["\n".join(LINES[(i * k) % len(LINES)] for k in range(1 + i % 11)) for i in range(80)]
    texts += [None, "", "\n\n", "word", "Full " * 30_000, texts[7], texts[7]]
    return [(i, t, "own", "own") for i, t in enumerate(texts)]


def test_the_draw_equals_a_direct_count(spark, tmp_path):
    documents, targets = made_documents(), ["the tank is full", None, "fuel prices", "fuel prices"]
    made = spark.createDataFrame(documents, "doc_id long, text string, lines string, weight string")
    made.write.parquet(str(tmp_path / "documents.parquet"))
    goal = spark.createDataFrame([(i, t) for i, t in enumerate(targets)], "item_id long, text string")
    goal.write.parquet(str(tmp_path / "benchmark.parquet"))
    found = draw_benchmark_like_documents(spark, str(tmp_path)).collect()
    assert sorted(map(tuple, found)) == plain_draw(documents, targets)
    assert sum(r["rank"] is not None for r in found) > 5


def test_missing_ids_and_empty_tables(spark):
    goal = spark.createDataFrame([("tank",)], "text string")
    rows = [(None, "the tank is full " * 9), (None, "other words " * 20), (4, "the tank is full " * 9), (4, None)]
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    found = resample(documents, goal, percent=100).collect()
    assert len(found) == 4 and sorted(r["rank"] for r in found if r["rank"]) == [1, 2, 3]
    assert resample(documents.limit(0), goal).count() == 0
    assert resample(documents, goal.limit(0)).count() == 4
