"""Scores documents with a byte-level language model learned from the corpus.

The model gives a text the sum of its bytes' scores, each predicted from the bytes before it;
the word-frequency baseline beside it gives the sum of its words' scores. So each word, and
each byte with its context (a gram), is counted and scored once over the whole corpus, in
tables that grow with it. The most frequent ones, up to a fixed number, travel to every task
with their scores. The others are few per document; they are looked up by a join.

Words are the runs between ASCII white space, A-Z lower-cased; each text ends with an end
token, which counts as one.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tankwatch.llm.byte_trie import END, gram_table, grams_of
from tankwatch.llm.frames import add_columns, fold, read, settle

#: Words and grams sent to every task.
MAX_FREQUENT = 150_000
MAX_FREQUENT_GRAMS = 1_000_000

_FIELDS = [
    T.StructField("n_tokens", T.LongType()),
    T.StructField("n_known", T.LongType()),
    T.StructField("base_score", T.DoubleType()),
    T.StructField("score", T.DoubleType()),
    T.StructField("rare", T.ArrayType(T.BinaryType())),
    T.StructField("rare_grams", T.ArrayType(T.LongType())),
]


def words_of(text: str | None) -> list[bytes]:
    words = (text or "").encode("utf-8", "replace").lower().split()
    words.append(END)
    return words


def word_table(documents: DataFrame) -> DataFrame:
    """Every word once: how often it is ``used``, and ``n`` times in rows that teach."""

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        taught: Counter[bytes] = Counter()
        other: Counter[bytes] = Counter()

        def flush() -> pa.RecordBatch:
            words = list(taught.keys() | other.keys())
            n, rest = (np.fromiter(map(c.__getitem__, words), np.int64, len(words)) for c in (taught, other))
            taught.clear()
            other.clear()
            return pa.RecordBatch.from_arrays(
                [pa.array(words, pa.binary()), pa.array(n), pa.array(n + rest)], names=["word", "n", "used"]
            )

        for batch in batches:
            for text, teaches in zip(batch.column("text").to_pylist(), batch.column("teaches").to_pylist(), strict=True):
                (taught if teaches else other).update(words_of(text))
                if len(taught) + len(other) > 1_000_000:
                    yield flush()
        yield flush()

    parts = documents.select("text", "teaches").mapInArrow(count, "word binary, n long, used long")
    return parts.groupBy("word").agg(F.sum("n").alias("n"), F.sum("used").alias("used"))


def frequent_words(words: DataFrame, limit: int = MAX_FREQUENT) -> DataFrame:
    """The words, or grams, used more than others: as many as ``limit`` allows without splitting ties."""
    sizes = words.groupBy("used").agg(F.count("*").alias("words")).toArrow().sort_by([("used", "descending")])
    within = sizes["used"].to_numpy()[np.cumsum(sizes["words"].to_numpy()) <= limit]
    return words.filter(F.col("used") >= (int(within[-1]) if len(within) else 2**62))


def score_texts(documents: DataFrame, teaches: Column) -> DataFrame:
    """Score each whole ``text`` by what the texts of the rows where ``teaches`` holds teach.

    Adds n_tokens, n_known (tokens that occur in training), train_tokens, ``base_score`` (sum
    of smoothed log10 word frequencies) and ``score`` (log10 probability under the byte
    model). A NULL or empty text is just its end token. Without training texts every byte is
    equally likely. A NULL ``teaches`` does not hold. The text is not passed on; input columns
    named like new ones are replaced.
    """
    lessons = documents.select("text", teaches.alias("teaches"))
    counted = settle(word_table(lessons))
    size = counted.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("tokens"), F.count_if(F.col("n") > 0).alias("words")).first()
    scale = float(np.log10(size.tokens + 0.5 * (size.words + 1)))
    base = F.log10(F.col("n") + 0.5) - F.lit(scale)
    words = counted.select("word", "used", (F.col("n") > 0).alias("known"), base.alias("base"))
    frequent = frequent_words(words).toArrow()
    grams = settle(gram_table(lessons, words_of))
    frequent_grams = frequent_words(grams, MAX_FREQUENT_GRAMS).select("gram", "share").toArrow().sort_by("gram")
    shared = documents.sparkSession.sparkContext.broadcast(
        {
            "index": {word: i for i, word in enumerate(frequent["word"].to_pylist())},
            **{c: frequent[c].to_numpy() for c in ("known", "base")},
            **{c: frequent_grams[c].to_numpy() for c in ("gram", "share")},
        }
    )

    def start():
        held = shared.value
        index, known, base = held["index"].get, held["known"], held["base"]
        # One more entry, which no gram equals, for those beyond the last.
        grams, share = np.append(held["gram"], -1), np.append(held["share"], 0.0)

        def compute(batch: pa.RecordBatch) -> list[pa.Array]:
            rows = []
            for text in batch.column("text").to_pylist():
                found = words_of(text)
                at = np.fromiter(map(index, found, repeat(-1)), np.int64, len(found))
                met, rare = at[at >= 0], [found[i] for i in np.flatnonzero(at < 0)]
                wanted = np.sort(grams_of(found))  # neighbours are looked up faster
                place = np.searchsorted(grams[:-1], wanted)
                there = grams[place] == wanted
                score = share[place[there]].sum()
                rows.append((len(found), int(known[met].sum()), base[met].sum(), score, rare, wanted[~there]))
            kinds = [pa.int64(), pa.int64(), pa.float64(), pa.float64(), pa.list_(pa.binary()), pa.list_(pa.int64())]
            return [pa.array([row[i] for row in rows], kind) for i, kind in enumerate(kinds)]

        return compute

    kept = [c for c in documents.columns if c.lower() not in {"text", "train_tokens"}]
    scored = add_columns(documents, start, _FIELDS, kept)
    scored = settle(scored.withColumn("_row", F.monotonically_increasing_id()))
    rare = scored.select("_row", F.explode("rare").alias("word")).join(words, "word").groupBy("_row")
    rare = rare.agg(F.count_if("known").alias("_known"), F.sum("base").alias("_base"))
    rare_grams = scored.select("_row", F.explode("rare_grams").alias("gram")).join(grams, "gram").groupBy("_row")
    rare_grams = rare_grams.agg(F.sum("share").alias("_score"))
    added = {"n_known": "_known", "base_score": "_base", "score": "_score"}
    whole = scored.drop("rare", "rare_grams").join(rare, "_row", "left").join(rare_grams, "_row", "left").withColumns(
        {name: F.col(name) + F.coalesce(part, F.lit(0)) for name, part in added.items()}
    )
    return whole.withColumn("train_tokens", F.lit(int(size.tokens)).cast("long")).drop("_row", *added.values())


def score_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Model and baseline scores of every document, learned without the held-out fifth."""
    documents = read(spark, tables_dir, "documents").select("doc_id", "text")
    documents = documents.withColumn("held_out", fold(F.col("doc_id"), 5) == 1)
    return score_texts(documents, ~F.col("held_out"))
