"""Language identification by sparse multinomial logistic regression on character n-grams.

A text's letters, lower-cased and with everything else folded into single gaps, give
hashed two- and three-letter grams. Their TF-IDF weights feed one logistic model per
language, trained with follow-the-regularised-leader (FTRL-proximal) under L1 and L2
penalties, which leaves most weights at zero. A temperature fitted on texts kept out of
that training makes the reported probabilities honest.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tankwatch.llm.frames import add_columns, fold, read, sample_rows

UNDETERMINED = "und"
BUCKETS = 1 << 15
GAP = 32

FIELDS = [
    T.StructField("lang_pred", T.StringType()),
    T.StructField("score", T.DoubleType()),
]

_LETTERS = np.array([chr(c).isalpha() for c in range(0x3000)])


def gram_counts(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """The gram buckets of a text and how often each occurs; empty if it has no letter."""
    codes = np.frombuffer((text or "").lower().encode("utf-32-le", "replace"), np.uint32)
    # Above the table nearly every character belongs to a script of letters.
    letters = np.ones(len(codes), bool)
    low = codes < len(_LETTERS)
    letters[low] = _LETTERS[codes[low]]
    if not letters.any() or not (low & letters).any() and not any(map(str.isalpha, text)):
        return np.empty(0, np.int64), np.empty(0, np.int64)
    codes = np.where(letters, codes, GAP)
    codes = np.concatenate([[GAP], codes[letters | np.roll(letters, 1)], [GAP]]).astype(np.uint32)
    pairs = codes[:-1] * np.uint32(0x9E3779B1) + codes[1:] * np.uint32(0x85EBCA77)
    triples = pairs[:-1] * np.uint32(0xC2B2AE3D) + codes[2:] * np.uint32(0x27D4EB2F)
    hashed = np.concatenate([pairs, triples]) >> np.uint32(17)
    counts = np.bincount(hashed, minlength=BUCKETS)
    found = np.flatnonzero(counts)
    return found, counts[found]


@dataclass
class LanguageModel:
    languages: list[str]
    rarity: np.ndarray  # inverse document frequency of each bucket
    weights: np.ndarray  # bucket x language
    bias: np.ndarray
    temperature: float = 1.0

    def features(self, text: str | None) -> tuple[np.ndarray, np.ndarray]:
        found, counts = gram_counts(text)
        values = (1 + np.log(counts)) * self.rarity[found]
        return found, values / max(np.sqrt((values**2).sum()), 1e-12)

    def logits(self, found: np.ndarray, values: np.ndarray) -> np.ndarray:
        return values @ self.weights[found] + self.bias

    def predict(self, text: str | None) -> tuple[str, float]:
        found, values = self.features(text)
        if not len(found) or not self.languages:
            return UNDETERMINED, 0.0
        p = softmax(self.logits(found, values) / self.temperature)
        best = int(p.argmax())
        return self.languages[best], float(p[best])


def softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max())
    return e / e.sum()


def gram_rarity(documents: DataFrame) -> np.ndarray:
    """Inverse document frequency of every gram bucket over all rows of ``documents``."""

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen, total = np.zeros(BUCKETS, np.int64), 0
        for batch in batches:
            for text in batch.column("text").to_pylist():
                seen[gram_counts(text)[0]] += 1
                total += 1
        found = np.flatnonzero(seen)
        buckets, counts = np.append(found, -1), np.append(seen[found], total)
        yield pa.RecordBatch.from_arrays([pa.array(buckets), pa.array(counts)], names=["bucket", "n"])

    counted = documents.select("text").mapInArrow(count, "bucket long, n long")
    rows = counted.groupBy("bucket").agg(F.sum("n").alias("n")).toPandas()
    seen = np.zeros(BUCKETS + 1)  # bucket -1, the last, holds the number of documents
    seen[rows["bucket"].to_numpy(np.int64)] = rows["n"]
    return np.log((1 + seen[-1]) / (1 + seen[:-1])) + 1


def fit_language_model(
    documents: DataFrame,
    max_samples: int = 3000,
    rounds: int = 2,
    alpha: float = 0.5,
    beta: float = 1.0,
    l1: float = 0.02,
    l2: float = 0.001,
) -> LanguageModel:
    """Learn from the rows of ``documents`` (doc_id, text, lang) whose ``lang`` is known.

    Gram frequencies cover all rows. The classifier itself is fitted on about
    ``max_samples`` rows, one in five of which only sets the temperature. Without any
    labelled text the model has no language and leaves every text undetermined.
    """
    labelled = documents.filter(F.col("lang").isNotNull())
    rows = sample_rows(labelled.select("doc_id", "text", "lang"), "doc_id", max_samples)
    rows = sorted(rows.collect(), key=lambda r: (str(r.doc_id), r.lang))
    languages = sorted({r.lang for r in rows})
    if not languages:
        return LanguageModel([], np.ones(BUCKETS), np.zeros((BUCKETS, 0)), np.zeros(0))
    k = len(languages)
    model = LanguageModel(languages, gram_rarity(labelled), np.zeros((BUCKETS, k)), np.zeros(k))
    examples = [(*model.features(r.text), languages.index(r.lang)) for r in rows]
    examples = [e for e in examples if len(e[0])]
    order = np.random.default_rng(7).permutation(len(examples))
    kept_out, learned = order[::5], np.delete(order, np.s_[::5])

    z, n = np.zeros((BUCKETS, k)), np.zeros((BUCKETS, k))
    bias_n = np.full(k, 1e-6)
    for _ in range(rounds):
        for i in learned:
            found, values, language = examples[i]
            zi, ni = z[found], n[found]
            w = -(zi - np.sign(zi) * l1) / ((beta + np.sqrt(ni)) / alpha + l2)
            w[np.abs(zi) <= l1] = 0
            error = softmax(values @ w + model.bias)
            error[language] -= 1
            gradient = values[:, None] * error
            squared = ni + gradient**2
            z[found] = zi + gradient - (np.sqrt(squared) - np.sqrt(ni)) / alpha * w
            n[found] = squared
            bias_n += error**2
            model.bias -= 0.1 * error / np.sqrt(bias_n + 1)
    model.weights = np.where(
        np.abs(z) <= l1, 0, -(z - np.sign(z) * l1) / ((beta + np.sqrt(n)) / alpha + l2)
    )

    held = [(model.logits(f, v), language) for f, v, language in (examples[i] for i in kept_out)]

    def loss(t: float) -> float:
        return -sum(np.log(softmax(x / t)[language] + 1e-12) for x, language in held)

    model.temperature = float(min(np.geomspace(0.2, 5, 30), key=loss)) if held else 1.0
    return model


def identify_language(
    documents: DataFrame, model: LanguageModel, keep: list[str] | None = None
) -> DataFrame:
    """Add ``lang_pred`` and ``score``, its calibrated probability, for each whole ``text``.

    A text that is NULL, empty or without a letter gets ``und`` and score 0. Repeated rows
    are judged alike. An input column named like a new one is replaced.
    """
    shared = documents.sparkSession.sparkContext.broadcast(vars(model))

    def start():
        held = LanguageModel(**shared.value)

        def predict(batch: pa.RecordBatch) -> list[pa.Array]:
            found = [held.predict(text) for text in batch.column("text").to_pylist()]
            return [pa.array([f[0] for f in found], pa.string()), pa.array([f[1] for f in found], pa.float64())]

        return predict

    return add_columns(documents, start, FIELDS, keep)


def predict_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, by a model that never saw the held-out quarter."""
    documents = read(spark, tables_dir, "documents").select("doc_id", "text", "lang")
    documents = documents.withColumn("held_out", fold(F.col("doc_id"), 4) == 2)
    model = fit_language_model(documents.filter(~F.col("held_out")))
    return identify_language(documents, model, keep=["doc_id", "held_out"])
