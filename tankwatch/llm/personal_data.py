"""Finds and redacts personal data: e-mail and IP addresses, card and phone numbers.

Strict patterns with checks (Luhn sum, digit counts, octet range) find the usual forms.
High-recall generators then propose further spans, which may overlap: phone numbers without
a plus, cards with unusual separators, addresses written to evade patterns. Boosted trees
score these by format and context. They are trained on the strict patterns' own matches,
those that pass the checks against those that fail, with the telling plus left out. A
threshold per kind, calibrated for precision on the matches in all texts, selects the spans
that are added.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.linalg import Vectors
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tankwatch.llm.frames import add_columns, read, settle

KINDS = ("email", "ip", "card", "phone")

SPANS = T.ArrayType(
    T.StructType(
        [
            T.StructField("kind", T.StringType()),
            T.StructField("start", T.IntegerType()),
            T.StructField("end", T.IntegerType()),
            T.StructField("strict", T.BooleanType()),
        ]
    )
)
_SPANS = pa.list_(
    pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("strict", pa.bool_())])
)

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# Matches start and end with whole runs of digits, so the look-behind only saves time.
_IP = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

# An address from its "at" on. A full stop before a blank ends a sentence, unless a short label follows.
_AT_DOMAIN = (
    r"(?:[\[(]at[\])]|@|\bat\b) ?[\w-]{1,63}"
    r"(?:(?: ?(?:[\[(]dot[\])]|\bdot\b) ?| ?\.(?: (?=[a-z]{2,4}\b))?)[A-Za-z0-9-]{2,63})+"
)

#: Further spans: a text without the first pattern, which is part of every match, is not searched.
_GENERATORS = [
    ("email", re.compile(_AT_DOMAIN), re.compile(r"[\w.+-]{1,64} ?" + _AT_DOMAIN)),
    ("ip", re.compile(r"[0-9]\[?\.\]?[0-9]"), re.compile(r"(?<![0-9])[0-9]{1,3}(?:\[?\.\]?[0-9]{1,3}){3}(?![0-9])")),
    ("card", re.compile(r"[0-9]{4}[./_]"), re.compile(r"(?<![0-9])[0-9]{4}(?:[./_][0-9]{4}){3}(?![0-9])")),
    ("phone", re.compile(r"[0-9]{2}[) ./-]"), re.compile(
        r"(?<![0-9+.(/-])(?:(?:\([0-9]{2,4}\) ?|[0-9]{2,4}[ .-])[0-9]{3,4}[ .-][0-9]{3,4}"
        r"|0[1-9](?:[ .-][0-9]{2}){4}"  # French
        r"|(?:\(0[0-9]{1,4}\) ?|0[0-9]{1,4}(?: ?[/-] ?| ))[0-9]{3,8}(?: [0-9]{2,4}){0,2}"  # German
        r"|[6-9][0-9]{2}(?:[ .-][0-9]{2}){3}|9[0-9](?:[ .-][0-9]{3})(?:[ .-][0-9]{2}){2}"  # Spanish
        r")(?![0-9-]|\.[0-9])")),
]

_CUES = re.compile(r"mail|contact|write|phone|tel|call|fax|mobile|card|visa|pay|\bip\b|host|server|address", re.I)


# Prose around the word "at", which teaches what is no address; and signs of one that evades patterns.
_PROSE_AT = re.compile(r"\b\w{1,64} at \w+\b(?! ?\.\w| dot )")
_EVASION = re.compile(r"[\[( ](?:dot\b|at[\])])|@ | @")
_LOCAL_FORM = re.compile(r"\w*[0-9._+-]")


def luhn_valid(digits: str) -> bool:
    values = [int(d) for d in reversed(digits)]
    return sum(values[::2] + [d * 2 - 9 * (d > 4) for d in values[1::2]]) % 10 == 0


def digits_of(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def strict_matches(text: str) -> list[tuple[str, int, int, bool]]:
    """All pattern matches with whether they pass their kind's check."""
    found, done = [], 0
    at = text.find("@")
    while at >= 0:
        start = at
        while start > done and text[start - 1] in _LOCAL:
            start -= 1
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            done = domain.end()
            found.append(("email", start, done, True))
        at = text.find("@", max(at + 1, done))
    for m in _IP.finditer(text):
        parts = m[0].split(".")
        found.append(("ip", *m.span(), all(len(p.lstrip("0")) < 4 and int(p[-9:]) < 256 for p in parts)))
    for m in _CARD.finditer(text):
        digits = digits_of(m[0])
        found.append(("card", *m.span(), 14 <= len(digits) <= 19 and luhn_valid(digits)))
    for m in _PHONE.finditer(text):
        found.append(("phone", *m.span(), 10 <= len(digits_of(m[0])) <= 15))
    return found


def examples(text: str) -> list[tuple[str, int, int, bool]]:
    """What the trees learn from: the strict patterns' matches, and prose that is no address."""
    return strict_matches(text) + [("email", *m.span(), False) for m in _PROSE_AT.finditer(text)]


def features(text: str, kind: str, start: int, end: int) -> list[float]:
    """Format and context of a span, without the plus of phone numbers.

    Phone numbers without a plus count two more digits, for the country, in place of a zero.
    """
    span = text[start:end].lstrip("+")
    digits = digits_of(span)
    national = kind == "phone" and text[start] != "+"
    groups = re.findall(r"[0-9]+", span)
    before = text[max(0, start - 30) : start]
    return [
        KINDS.index(kind),
        len(digits) + (2 - digits.startswith("0")) * national,
        len(span) if kind != "email" else 0,
        len(groups),
        max(map(len, groups), default=0),
        max((int(g[-9:]) for g in groups), default=0) if kind == "ip" else 0,
        float("(" in span),
        float(luhn_valid(digits)) if kind == "card" else 0,
        float(bool(_CUES.search(before))),
        float(before[-1:].isalnum()),
        float(kind == "email" and bool(_LOCAL_FORM.match(span) or _EVASION.search(span))),
    ]


def _merged(spans: Iterable[tuple[int, int]]) -> list[tuple[int, int]]:
    """The parts of a text that spans cover, in order and apart from each other."""
    parts = []
    for start, end in sorted(spans):
        if parts and start < parts[-1][1]:
            parts[-1] = (parts[-1][0], max(end, parts[-1][1]))
        else:
            parts.append((start, end))
    return parts


@dataclass
class SpanModel:
    """Boosted trees as nested tuples (feature, threshold, left, right), and thresholds."""

    trees: list = field(default_factory=list)
    weights: list[float] = field(default_factory=list)
    thresholds: dict[str, float] = field(default_factory=dict)

    def probability(self, x: list[float]) -> float:
        total = 0.0
        for tree, weight in zip(self.trees, self.weights, strict=True):
            while isinstance(tree, tuple):
                tree = tree[2] if x[tree[0]] <= tree[1] else tree[3]
            total += weight * tree
        return 1 / (1 + np.exp(-2 * total))

    def find(self, text: str | None) -> list[tuple[str, int, int, bool]]:
        """Strict spans, and added ones that overlap no other, by start and kind."""
        text = text or ""
        spans = [(k, s, e, True) for k, s, e, valid in strict_matches(text) if valid]
        proposed = []
        for kind, hint, pattern in _GENERATORS:
            if kind in self.thresholds and hint.search(text):
                for m in pattern.finditer(text):
                    p = self.probability(features(text, kind, *m.span()))
                    if p >= self.thresholds[kind]:
                        proposed.append((-p, *m.span(), kind))
        taken = _merged((s, e) for _, s, e, _ in spans)
        for _, start, end, kind in sorted(proposed):
            at = bisect_left(taken, (end,))
            if at == 0 or taken[at - 1][1] <= start:
                taken.insert(at, (start, end))
                spans.append((kind, start, end, False))
        return sorted(spans, key=lambda s: (s[1], KINDS.index(s[0]), s[2]))


def fit_span_model(documents: DataFrame, max_examples: int = 2000, precision: float = 0.98) -> SpanModel:
    """Train on the examples in all texts: at most ``max_examples`` different ones of a kind and verdict.

    The thresholds are calibrated on the counts of all examples. A kind whose valid and failing
    ones can't be told apart with the given precision, or that has no valid one, gets no added
    spans.
    """

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: Counter[tuple[float, ...]] = Counter()
        for batch in batches:
            for text in batch.column("text").to_pylist():
                for kind, s, e, valid in examples(text or ""):
                    found[float(valid), *features(text, kind, s, e)] += 1
            if len(found) > 100_000:
                yield counted(found)
                found.clear()
        yield counted(found)

    def counted(found: Counter) -> pa.RecordBatch:
        rows = pa.array([list(x) for x in found], pa.list_(pa.float64()))
        return pa.RecordBatch.from_arrays([rows, pa.array(found.values(), pa.int64())], names=["x", "n"])

    parts = documents.select("text").mapInArrow(count, "x array<double>, n long")
    counts = settle(parts.groupBy("x").agg(F.sum("n").alias("n")))
    learned = []
    for kind in range(len(KINDS)):
        for valid in (0.0, 1.0):
            own = counts.filter((F.col("x")[0] == valid) & (F.col("x")[1] == kind))
            learned += own.orderBy(F.desc("n"), "x").limit(max_examples).collect()
    if len({r.x[0] for r in learned}) < 2:
        return SpanModel()
    # No kind or verdict outweighs the others by its mere frequency.
    totals = Counter()
    for r in learned:
        totals[r.x[0], r.x[1]] += r.n
    rows = [(r.x[0], Vectors.dense(r.x[1:]), r.n * min(1.0, max_examples / totals[r.x[0], r.x[1]])) for r in learned]
    frame = documents.sparkSession.createDataFrame(rows, ["label", "features", "weight"])
    booster = GBTClassifier(maxIter=8, maxDepth=3, stepSize=0.5, seed=3, weightCol="weight").fit(frame.coalesce(1))

    def unpack(node):
        if node.subtreeDepth() == 0:
            return node.prediction()
        split = node.split()
        return split.featureIndex(), split.threshold(), unpack(node.leftChild()), unpack(node.rightChild())

    model = SpanModel([unpack(t._java_obj.rootNode()) for t in booster.trees], list(booster.treeWeights))
    shared = documents.sparkSession.sparkContext.broadcast(vars(model))

    def start():
        held = SpanModel(**shared.value)
        return lambda batch: [pa.array([float(held.probability(x[1:])) for x in batch.column("x").to_pylist()])]

    # The trees have few leaves, so few different probabilities.
    scored = add_columns(counts, start, [T.StructField("p", T.DoubleType())])
    scored = scored.groupBy(F.col("x")[1].alias("kind"), "p").agg(
        F.sum("n").alias("n"), F.sum(F.col("n") * F.col("x")[0]).alias("valid")
    ).orderBy(F.desc("p")).collect()
    for i, name in enumerate(KINDS):
        own = [r for r in scored if r.kind == i]
        valid, n = np.cumsum([r.valid for r in own]), np.cumsum([r.n for r in own])
        good = [r.p for r, v, m in zip(own, valid, n, strict=True) if v >= precision * m]
        if good:  # where every example is precise enough, the even chance is the limit
            model.thresholds[name] = 0.5 if good[-1] == own[0].p else max(0.5, float(good[-1]))
    return model


def find_personal_data(documents: DataFrame, model: SpanModel, keep: list[str] | None = None) -> DataFrame:
    """Add ``spans``: kind, start, end (code points, end exclusive) and whether strict.

    NULL and empty texts have none. Repeated rows are searched alike. An input column named
    ``spans`` is replaced.
    """
    shared = documents.sparkSession.sparkContext.broadcast(vars(model))

    def start():
        held = SpanModel(**shared.value)

        def find(batch: pa.RecordBatch) -> list[pa.Array]:
            names = ("kind", "start", "end", "strict")
            found = [[dict(zip(names, s, strict=True)) for s in held.find(t)] for t in batch.column("text").to_pylist()]
            return [pa.array(found, _SPANS)]

        return find

    return add_columns(documents, start, [T.StructField("spans", SPANS)], keep)


def redact(text: str, spans: list[tuple[str, int, int, bool]]) -> str:
    """The text with each span, or run of overlapping spans, replaced by its kind."""
    out, done = [], 0
    for kind, start, end, _ in spans:
        if start >= done:
            out += [text[done:start], f"[{kind.upper()}]"]
        done = max(done, end)
    return "".join([*out, text[done:]])


def redact_personal_data(documents: DataFrame, model: SpanModel) -> DataFrame:
    """``documents`` with personal data replaced in ``text``; NULL stays NULL."""
    shared = documents.sparkSession.sparkContext.broadcast(vars(model))

    def start():
        held = SpanModel(**shared.value)

        def clean(batch: pa.RecordBatch) -> list[pa.Array]:
            texts = batch.column("text").to_pylist()
            return [pa.array([t and redact(t, held.find(t)) for t in texts], pa.string())]

        return clean

    return add_columns(documents, start, [T.StructField("text", T.StringType())]).select(*documents.columns)


def list_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data in every document: counts and digest of strict spans, and all spans."""
    documents = read(spark, tables_dir, "documents").select("doc_id", "text")
    found = find_personal_data(documents, fit_span_model(documents), keep=["doc_id"])
    strict = F.filter("spans", lambda s: s.strict)

    def joined(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")

    def count(kind):
        return F.size(F.filter(strict, lambda s: s.kind == kind)).cast("long").alias(f"n_{kind}")

    return found.select(
        "doc_id", *map(count, KINDS), F.sha2(joined(strict), 256).alias("base_sha256"), joined(F.col("spans")).alias("spans")
    )
