"""Prediction by partial matching over the bytes of running text.

For every context of up to ``ORDER`` bytes it is known how often each byte followed it. A
byte is predicted from the longest context that knows it. Each longer context that does not
costs an escape, estimated as half a count for each different byte (method D), and the
bytes it does know are excluded further down, as they would have been predicted there.

Contexts reach across blanks into the words before, so the order of words counts. Only the
start of a text cuts them short.

The trie is a table, not an object: each level holds one row per context and byte, and is
computed from the next shorter level by a join. It may grow with the corpus without limit.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tankwatch.llm.frames import settle

ORDER = 5  # longest context in bytes

END = b"\n"  # the end of a text, a word of its own

_AT_ONCE = 1 << 22  # bytes of text whose grams are counted together

_LEVEL = ("n", "total", "kinds", "after")  # what a level tells the next longer one


def grams_of(words: list[bytes], order: int = ORDER) -> np.ndarray:
    """Each byte of a text, given as its words, with the context before it, packed into a number."""
    text = np.frombuffer(b" " * order + b" ".join(words), np.uint8).astype(np.int64)
    packed = np.zeros(len(text) - order, np.int64)
    for back in range(order, -1, -1):
        packed <<= 8
        packed |= text[order - back : len(text) - back]
    return packed


def summed(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The different keys in order and how often each occurs."""
    keys = np.sort(keys)
    first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])[: len(keys)])
    return keys[first], np.diff(np.append(first, len(keys)))


def count_grams(documents: DataFrame, words_of) -> DataFrame:
    """Every ``gram`` of the texts, how often it is ``used``, and ``n`` times in rows that teach.

    ``words_of`` splits a text into words. Each task adds up its counts before they are shuffled.
    """

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: dict[bool, list[np.ndarray]] = {True: [], False: []}
        held, size = pa.table({"gram": pa.array([], pa.int64()), "n": pa.array([], pa.int64()), "used": pa.array([], pa.int64())}), 0

        def add_up() -> pa.Table:
            parts = [held]
            for teaches, grams in waiting.items():
                if grams:
                    keys, used = summed(np.concatenate(grams))
                    parts.append(pa.table({"gram": keys, "n": used * teaches, "used": used}))
                    grams.clear()
            sums = pa.concat_tables(parts).group_by("gram").aggregate([("n", "sum"), ("used", "sum")])
            return sums.select(["gram", "n_sum", "used_sum"]).rename_columns(["gram", "n", "used"])

        for batch in batches:
            for text, teaches in zip(batch.column("text").to_pylist(), batch.column("teaches").to_pylist(), strict=True):
                grams = grams_of(words_of(text))
                waiting[bool(teaches)].append(grams)
                size += len(grams)
                if size >= _AT_ONCE:
                    held, size = add_up(), 0
                    if len(held) > 4_000_000:
                        yield from held.to_batches()
                        held = held.slice(0, 0)
        yield from add_up().combine_chunks().to_batches()

    parts = documents.select("text", "teaches").mapInArrow(count, "gram long, n long, used long")
    return parts.groupBy("gram").agg(F.sum("n").alias("n"), F.sum("used").alias("used"))


def last_bytes(count: int) -> Column:
    return F.col("gram").bitwiseAND(F.lit((1 << 8 * count) - 1))


def log_share(n: Column, total: Column, kinds: Column, after: Column, hidden_n: Column, hidden_kinds: Column) -> Column:
    """A byte's log10 probability from one level down, without the bytes excluded there."""
    left, new = total - hidden_n, kinds - hidden_kinds
    escape = F.when(new > 0, F.log10(0.5 * new) - F.log10(left)).otherwise(0.0)
    return F.when(n > 0, F.log10(n - 0.5) - F.log10(left)).otherwise(escape + after)


def score_grams(grams: DataFrame) -> DataFrame:
    """The log10 probability of each ``gram``; its ``n`` is zero if training has not met it."""
    context = Window.partitionBy(F.shiftright("gram", 8))  # at most 256 rows, one for each byte
    nothing = F.lit(0)
    level = None
    for k in range(ORDER + 1):
        shorter = level
        level = grams.groupBy(last_bytes(k + 1).alias("gram")).agg(F.sum("n").alias("n"))
        if shorter is None:
            level = level.withColumn("below_n", F.lit(0))
        else:
            shorter = shorter.select(F.col("gram").alias("suffix"), *(F.col(c).alias(f"below_{c}") for c in _LEVEL))
            if k <= 2:  # levels of at most 256 and 65,536 rows
                shorter = F.broadcast(shorter)
            level = level.withColumn("suffix", last_bytes(k)).join(shorter, "suffix")
        level = level.withColumns(
            {
                "total": F.sum("n").over(context),
                "kinds": F.sum((F.col("n") > 0).cast("long")).over(context),
                "covered": F.sum(F.when(F.col("n") > 0, F.col("below_n")).otherwise(0)).over(context),
            }
        )
        if shorter is None:  # bytes that no context knows are equally likely
            after = -F.log10(F.greatest(256 - F.col("kinds"), F.lit(1)))
        else:
            after = log_share(*(F.col(f"below_{c}") for c in _LEVEL), F.col("covered"), F.col("kinds"))
        level = level.select("gram", "n", "total", "kinds", after.alias("after"))
    return level.select("gram", log_share(*map(F.col, _LEVEL), nothing, nothing).alias("share"))


def gram_table(documents: DataFrame, words_of) -> DataFrame:
    """Every ``gram`` of the texts, how often it is ``used``, and its ``share``: its log10 probability."""
    grams = settle(count_grams(documents, words_of))
    return grams.select("gram", "used").join(score_grams(grams), "gram")
