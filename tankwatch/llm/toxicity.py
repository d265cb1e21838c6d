"""Toxicity of texts by a weighted finite-state grammar of hostile clauses.

Words map to symbols: insults with a weight, verbs of harm, words for who does it and who
suffers it, negations, and verbs of reported speech. Four small transducers read a clause's
symbols. Each passes weights on and scales them by what it has seen: a negation or a report
makes them milder. What a clause has gathered is held until its end. An insult is worse if the
clause addresses someone, and harm counts only if "you" is its object. The
transducers are composed into one table of transitions, so a clause is scored in a single
run, and words that have no symbol are skipped.

The insults are learned from labelled texts: words, and beginnings of longer words, that
occur in toxic texts far more than in others. A logistic model on how many and how dense a
text's matched clauses are gives its score.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from dataclasses import dataclass, field
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tankwatch.llm.frames import add_columns, fold, read, sample_rows

INSULT, HARM, CLAUSE_END, GAP = "insult", "harm", "end", "gap"
YOU, OBJECT, YOUR, ME, DOER = "you", "object", "your", "me", "doer"
NEGATION, REPORT = "negation", "report"
SYMBOLS = (INSULT, HARM, GAP, YOU, OBJECT, YOUR, ME, DOER, NEGATION, REPORT)

#: Closed word classes in English, French, German and Spanish.
CLASSES = {
    YOU: "you yourself yourselves tu toi du ihr tú ti usted ustedes vosotros",
    OBJECT: "te vous dich dir euch os",  # also before the verb
    YOUR: "your yours ton ta tes votre vos dein deine deinen euer tus vuestro",
    ME: "me myself us moi nous mich mir uns mí nos",
    DOER: "i i'll i'm we we'll they they'll he she someone je on ils elles il elle ich wir sie er jemand yo nosotros ellos",
    NEGATION: "not never no isn't aren't don't won't pas jamais nicht kein keine niemals nunca jamás",
    REPORT: "said says wrote quoted reported dit écrit rapporté sagte schrieb berichtete dijo escribió informó",
}

#: Verbs of harm: stems and the endings they take, by language.
HARM_VERBS = {
    "en": (
        "kill murder hurt beat burn shoot stab stabb punch strangl chok slaughter",
        "- s ed ing e es en",
    ),
    "fr": (
        "tu frapp brûl égorg étrangl poignard massacr",
        "e es ons ez ent er erai eras era erons erez eront ais ait é ée és ées",
    ),
    "de": (
        "töt schlag schläg verbrenn erschieß erstech erstich erwürg ermord",
        "e t st est en et te test ten",
    ),
    "es": (
        "mat golpe quem apuñal dispar estrangul degoll",
        "o as a amos áis an ar aré arás ará aremos arán é ó aron ando",
    ),
}
#: Spanish verbs carry the object "you" at their end: matarte, mataros.
OBJECT_ENDINGS = "arte aros ándote ándoos"

# Arcs (state, symbol) -> (next state, factor); what is missing stays put with factor 1.
# The factor scales the weight of the symbol read.
AIM = {("alone", t): ("aimed", 1.0) for t in (YOU, OBJECT, YOUR)}
# Who is harmed: "I kill you" and "je te tue" hit, "you beat me" and "you hurt yourself" don't.
DIRECTION = {
    ("open", OBJECT): ("before", 1.0),
    ("open", YOU): ("doing", 1.0),
    ("open", HARM): ("harming", 1.0),
    ("before", HARM): ("hit", 1.0),
    ("before", GAP): ("open", 1.0),
    ("doing", HARM): ("done", 1.0),
    ("doing", DOER): ("open", 1.0),
    ("doing", GAP): ("open", 1.0),
    ("done", DOER): ("open", 1.0),
    ("done", GAP): ("open", 1.0),
    ("harming", YOU): ("hit", 1.0),
    ("harming", OBJECT): ("hit", 1.0),
    ("harming", ME): ("open", 1.0),
    ("harming", DOER): ("open", 1.0),
    ("harming", GAP): ("open", 1.0),
}
DENIAL = {("plain", NEGATION): ("denied", 1.0), ("denied", INSULT): ("denied", 0.4), ("denied", HARM): ("denied", 0.2)}
SPEECH = {("direct", REPORT): ("quoted", 1.0), ("quoted", INSULT): ("quoted", 0.6), ("quoted", HARM): ("quoted", 0.3)}
TRANSDUCERS = [AIM, DIRECTION, DENIAL, SPEECH]

#: What a clause's insults count for at its end, by the state of ``AIM``. Harm counts if it hit.
INSULT_COUNTS = {"alone": 0.5, "aimed": 1.5}

#: Words without a symbol that may stand between a verb and its object.
NEARBY = 3

_WORD = re.compile(r"[^\W\d_]+(?:['’][^\W\d_]+)*|[.!?;:]")
_SHORTEST_STEM = 4
_PIECES = 400_000


def compose(transducers: list[dict]) -> tuple[tuple, dict]:
    """One transducer that runs all the given ones side by side and multiplies their factors."""
    start = tuple(next(iter(t))[0] for t in transducers)
    states = [sorted({s for s, _ in t} | {n for n, _ in t.values()}) for t in transducers]
    arcs = {}
    for state in product(*states):
        for symbol in SYMBOLS:
            steps = [t.get((s, symbol), (s, 1.0)) for t, s in zip(transducers, state, strict=True)]
            arcs[state, symbol] = (tuple(n for n, _ in steps), math.prod(f for _, f in steps))
    return start, arcs


def harm_words() -> dict[str, tuple[str, ...]]:
    """The symbols of every form of the verbs of harm."""
    forms = {
        stem + ending.strip("-"): (HARM,)
        for stems, endings in HARM_VERBS.values()
        for stem in stems.split()
        for ending in endings.split()
    }
    spanish = HARM_VERBS["es"][0].split()
    return forms | {stem + ending: (HARM, OBJECT) for stem in spanish for ending in OBJECT_ENDINGS.split()}


@dataclass
class ToxicityModel:
    insults: dict[str, float] = field(default_factory=dict)  # whole words
    stems: dict[str, float] = field(default_factory=dict)  # beginnings of longer words
    coefficients: np.ndarray = field(default_factory=lambda: np.array([-2.0, 1.0, 1.0]))


class ClauseScorer(dict):
    """Scores texts; as a mapping it holds the symbols of the pieces of text met so far."""

    def __init__(self, insults: dict[str, float], stems: dict[str, float]):
        self.insults, self.stems = insults, stems
        self.classes = harm_words() | {w: (c,) for c, words in CLASSES.items() for w in words.split()}
        self.start, self.arcs = compose(TRANSDUCERS)

    def __missing__(self, piece: str) -> tuple:
        if len(self) > _PIECES:
            self.clear()
        symbols = []
        for word in _WORD.findall(piece.lower().replace("’", "'")):
            if not word[0].isalpha():
                symbols.append((CLAUSE_END, 0.0))
            elif word in self.classes:
                symbols.extend((c, 1.0) for c in self.classes[word])
            elif weight := self._insult(word):
                symbols.append((INSULT, weight))
        self[piece] = found = tuple(symbols)
        return found

    def _insult(self, word: str) -> float:
        stems = (self.stems.get(word[:k], 0.0) for k in range(_SHORTEST_STEM, len(word)))
        return max(self.insults.get(word, 0.0), max(stems, default=0.0))

    def features(self, text: str | None) -> tuple[float, float, float]:
        """A constant, the total of the matched clauses, and their total per hundred words."""
        pieces = (text or "").split()
        found = [(at, symbols) for at, symbols in enumerate(map(self.__getitem__, pieces)) if symbols]
        total = 0.0
        if any(s in (INSULT, HARM) for _, symbols in found for s, _ in symbols):
            state, arcs, insults, harm, before = self.start, self.arcs, 0.0, 0.0, 0
            for at, symbols in [*found, (len(pieces), [(CLAUSE_END, 0.0)])]:
                if at - before > NEARBY + 1:
                    state, _ = arcs[state, GAP]
                before = at
                for symbol, weight in symbols:
                    if symbol == CLAUSE_END:
                        total += INSULT_COUNTS[state[0]] * insults + harm * (state[1] == "hit")
                        state, insults, harm = self.start, 0.0, 0.0
                        continue
                    state, factor = arcs[state, symbol]
                    if symbol == INSULT:
                        insults += factor * weight
                    elif symbol == HARM:
                        harm = max(harm, factor * weight)
        return 1.0, math.log1p(total), math.log1p(100 * total / (len(pieces) + 20))


def count_terms(words: Counter[str]) -> Counter[str]:
    """How often each word, and each beginning of a longer word (``begin*``), occurs."""
    terms = Counter(words)
    for word, n in words.items():
        for k in range(_SHORTEST_STEM, min(len(word), 13)):
            terms[word[:k] + "*"] += n
    return terms


def learn_insults(texts: list[str], toxic: np.ndarray, limit: int = 2000) -> tuple[dict, dict]:
    """Words, and beginnings of longer words, that mark toxic texts, with weights up to 1."""
    words: dict[bool, Counter[str]] = {True: Counter(), False: Counter()}
    texts_with: Counter[str] = Counter()
    for text, label in zip(texts, toxic, strict=True):
        found = Counter(w for w in _WORD.findall((text or "").lower()) if w[0].isalpha())
        words[bool(label)].update(found)
        if label:
            texts_with.update(count_terms(found).keys())
    sizes = {label: max(1, found.total()) for label, found in words.items()}
    hostile, other = count_terms(words[True]), count_terms(words[False])
    weights: dict[str, float] = {}
    for term in sorted(hostile, key=len):
        n, expected = hostile[term], (other[term] + 0.5) * sizes[True] / sizes[False]
        # Chance alone rarely makes a term this much more frequent in toxic texts.
        if texts_with[term] < 8 or n < 10 * expected or n - expected < 4 * math.sqrt(n):
            continue
        # A longer stem adds nothing to a shorter one that already marks the word.
        if not any(term[:k] + "*" in weights for k in range(_SHORTEST_STEM, len(term.rstrip("*")))):
            weights[term] = min(1.0, math.log(n / expected) / 5)
    top = sorted(weights, key=lambda t: (-texts_with[t], t))[:limit]
    stems = {t[:-1]: weights[t] for t in top if t.endswith("*")}
    return {t: weights[t] for t in top if not t.endswith("*")}, stems


def fit_logistic(x: np.ndarray, y: np.ndarray, penalty: float = 0.01) -> np.ndarray:
    """Newton's method on the penalised log-likelihood."""
    w = np.zeros(x.shape[1])
    for _ in range(25):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        hessian = (x * (p * (1 - p) + 1e-6)[:, None]).T @ x + penalty * np.eye(len(w))
        w -= np.linalg.solve(hessian, x.T @ (p - y) + penalty * w)
    return w


def fit_toxicity(documents: DataFrame, labels: DataFrame, max_samples: int = 8000) -> ToxicityModel:
    """Learn from about ``max_samples`` rows of ``labels`` (doc_id, toxic) and their texts.

    Two thirds of them teach the insults, the rest the logistic model. Labels that are NULL or
    have no document teach nothing. If either class is missing, the score stays near zero for
    every text.
    """
    known = labels.filter(F.col("toxic").isNotNull() & F.col("doc_id").isNotNull())
    known = sample_rows(known.select("doc_id", "toxic"), "doc_id", max_samples)
    rows = documents.select("doc_id", "text").join(F.broadcast(known), "doc_id").collect()
    rows.sort(key=lambda r: (r.doc_id, r.text or ""))
    toxic = np.array([r.toxic == 1 for r in rows], bool)
    if not toxic.any() or toxic.all():
        return ToxicityModel()
    texts = [r.text for r in rows]
    tuning = np.arange(len(rows)) % 3 == 0
    insults, stems = learn_insults([t for t, k in zip(texts, tuning, strict=True) if not k], toxic[~tuning])
    scorer = ClauseScorer(insults, stems)
    x = np.array([scorer.features(t) for t, k in zip(texts, tuning, strict=True) if k])
    return ToxicityModel(insults, stems, fit_logistic(x, toxic[tuning].astype(float)))


def score_toxicity(documents: DataFrame, model: ToxicityModel, keep: list[str] | None = None) -> DataFrame:
    """Add ``score``, the probability that each whole ``text`` is toxic.

    NULL and empty texts have no clauses and get the model's lowest score. Repeated rows score
    alike. An input column named ``score`` is replaced.
    """
    shared = documents.sparkSession.sparkContext.broadcast(vars(model))

    def start():
        scorer = ClauseScorer(shared.value["insults"], shared.value["stems"])
        coefficients = shared.value["coefficients"]

        def score(batch: pa.RecordBatch) -> list[pa.Array]:
            x = np.array([scorer.features(t) for t in batch.column("text").to_pylist()]).reshape(-1, 3)
            return [pa.array(1 / (1 + np.exp(-np.clip(x @ coefficients, -30, 30))))]

        return score

    return add_columns(documents, start, [T.StructField("score", T.DoubleType())], keep)


def judge_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document, learned without the labels of the held-out fifth."""
    documents = read(spark, tables_dir, "documents").select("doc_id", "text")
    documents = documents.withColumn("held_out", fold(F.col("doc_id"), 5) == 0)
    labels = read(spark, tables_dir, "labels").filter(fold(F.col("doc_id"), 5) != 0)
    scored = score_toxicity(documents, fit_toxicity(documents, labels), keep=["doc_id", "held_out"])
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
