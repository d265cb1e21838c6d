"""Token counts of documents through a cache of counts that outlives the job.

The cache is a Parquet table keyed by two digests, the tokenizer's and the content's. A
document joins its stored count by them. Only contents that have no count yet are encoded,
each once however many documents share it, and their counts are appended to the cache.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tankwatch.config import fresh_path
from tankwatch.llm.frames import add_columns, free_name, once_per_worker, path_exists, read, settle
from tankwatch.llm.word_bpe import WORD_BPE, tokenizer_file

TOKEN_LIMIT = 2048
CACHE_SCHEMA = "tokenizer string, content binary, n_tokens long"

# Counts of single words kept in a worker's memory before it starts afresh.
WORD_LIMIT = 600_000


class WordCounter(dict):
    """The tokenizer library's token count of each piece of text between blanks."""

    def __init__(self, definition: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()

    def count(self, texts: list[str]) -> np.ndarray:
        pieces = [text.replace("\n", " ").split(" ") for text in texts]
        if len(self) > WORD_LIMIT:
            self.clear()
        new = list(set().union(*pieces).difference(self))
        encoded = self.tokenizer.encode_batch_fast(new, add_special_tokens=False)
        self.update(zip(new, map(len, encoded), strict=True))
        return np.array([sum(map(self.__getitem__, p)) for p in pieces], np.int64)


def content_digest(text: Column) -> Column:
    """Digest of a text without its leading, trailing and repeated ASCII white space.

    The tokenizers meant here drop white space, so it cannot change a count. NULL counts
    as the empty text.
    """
    plain = F.regexp_replace(F.coalesce(text, F.lit("")), r"[\t-\r ]+", " ")
    return F.unhex(F.sha2(F.trim(plain), 256))


def count_tokens(documents: DataFrame, definition: str, cache: str) -> DataFrame:
    """Add ``n_tokens``, the number of tokens of each whole ``text``, to ``documents``.

    ``definition`` is the text of a tokenizer file whose rules drop white space; ``cache`` is
    the folder of the cache, made when absent. Nothing is truncated or padded and no special
    tokens are added; those written out in a text count as the library counts them. NULL and
    empty texts have no tokens. The text itself is not passed on. An input column named
    ``n_tokens`` is replaced.
    """
    spark = documents.sparkSession
    version = hashlib.sha256(definition.encode()).hexdigest()
    key = free_name(documents, "content")
    documents = documents.withColumn(key, content_digest(F.col("text")))
    texts = documents.select(F.col(key).alias("content"), "text")
    if path_exists(spark, cache):
        # Only digests are compared with the cache; the texts of known ones stay where they are.
        unknown = texts.select("content").distinct().join(_stored(spark, cache, version), "content", "left_anti")
        texts = texts.join(settle(unknown), "content", "left_semi")
    # Copies are combined before the shuffle, so a content that very many rows share stays small.
    missing = texts.groupBy("content").agg(F.first("text").alias("text"))
    shared = spark.sparkContext.broadcast({"definition": definition})

    def start():
        counter = once_per_worker(shared, "counter", lambda held: WordCounter(held["definition"]))

        def count(batch: pa.RecordBatch) -> list[pa.Array]:
            return [pa.array(counter.count([t or "" for t in batch.column("text").to_pylist()]))]

        return count

    counted = add_columns(missing, start, [T.StructField("n_tokens", T.LongType())], ["content"])
    counted.select(F.lit(version).alias("tokenizer"), "*").write.mode("append").parquet(cache)
    counts = _stored(spark, cache, version).withColumnRenamed("content", key)
    return documents.drop("text", "n_tokens").join(counts, key).drop(key)


def _stored(spark: SparkSession, cache: str, version: str) -> DataFrame:
    """The counts of one tokenizer; two jobs that ran at once may both have added a content.

    Grouping by the cache's whole key leaves the shuffle by content to the join that follows,
    which can then split a content that very many documents share.
    """
    stored = spark.read.schema(CACHE_SCHEMA).parquet(cache).filter(F.col("tokenizer") == version)
    return stored.groupBy("tokenizer", "content").agg(F.max("n_tokens").alias("n_tokens")).drop("tokenizer")


def count_document_tokens(spark: SparkSession, tables_dir: str, cache: str | None = None) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds the token limit.

    ``cache`` names a cache to use and extend; by default the job starts a new one in the
    session's shared checkpoint folder.
    """
    documents = read(spark, tables_dir, "documents").select(
        "doc_id", "text", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes")
    )
    cache = cache or fresh_path(spark, "token-counts")
    counted = count_tokens(documents, tokenizer_file(WORD_BPE), cache)
    return counted.select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > TOKEN_LIMIT).alias("over_limit"))
