"""Turns the raw ``documents`` table into tokenized training text.

Each stage takes the documents that the one before it kept. Stages are written as Parquet
and read again, so a lost executor costs at most one stage's work:

1. ``languages`` drops documents that have no recognisable language.
2. ``near_duplicates`` keeps one document of each group of near copies.
3. ``benchmarks`` drops documents that hold items of the ``benchmark`` table.
4. ``personal_data`` replaces personal data in the texts by its kind.
5. ``tokens`` encodes the texts and decodes the ids again for reading.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tankwatch.config import fresh_path
from tankwatch.llm.decontamination import drop_contaminated
from tankwatch.llm.frames import read
from tankwatch.llm.language_id import UNDETERMINED, fit_language_model, identify_language
from tankwatch.llm.personal_data import fit_span_model, redact_personal_data
from tankwatch.llm.simhash import keep_one_of_each_group
from tankwatch.llm.word_bpe import WORD_BPE, encode_texts, tokenizer_file

MIN_LANGUAGE_SCORE = 0.5


def languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents whose language is told with an even chance or better."""
    model = fit_language_model(docs)
    if not model.languages:  # nothing to learn from, so nothing to reject by
        return docs
    new = docs.withColumnsRenamed({"score": "own_score", "lang_pred": "own_lang_pred"})
    judged = identify_language(new, model)
    kept = judged.filter((F.col("lang_pred") != UNDETERMINED) & (F.col("score") >= MIN_LANGUAGE_SCORE))
    kept = kept.drop("lang_pred", "score")
    return kept.withColumnsRenamed({"own_score": "score", "own_lang_pred": "lang_pred"}).select(*docs.columns)


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near copies."""
    return keep_one_of_each_group(docs)


def benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    return drop_contaminated(docs, read(spark, sf_dir, "benchmark"))


def personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data in the texts; ``n_chars`` follows the new text."""
    clean = redact_personal_data(docs, fit_span_model(docs))
    if "n_chars" in docs.columns:
        kind = docs.schema["n_chars"].dataType
        clean = clean.withColumn("n_chars", F.length("text").cast(kind))
    return clean


def tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of each document, and the text that they decode to."""
    keep = [c for c in docs.columns if c not in ("text", "n_chars")]
    return encode_texts(docs, tokenizer_file(WORD_BPE), keep, decoded=True)


STAGES = [
    ("languages", languages),
    ("near_duplicates", near_duplicates),
    ("benchmarks", benchmarks),
    ("personal_data", personal_data),
    ("tokens", tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each result is written to the shared folder."""
    docs = read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = fresh_path(spark, f"corpus-{name}")
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
