"""Groups the spelling variants of words: those that differ by a single letter.

The words are kept in a trie, stored as a table of edges. All words walk down it at once. A
row of the frontier says that a word has been read up to a position, that this led to a node,
and whether a letter had to be edited on the way. Joining the frontier with the edges gives
the next level's frontier. A row that has used its edit and has read its whole word ends at
a near word.

Two shortcuts keep the frontier small. Chains of nodes without a fork are one edge, labelled
with all their letters. And a walk begins in the middle of its word, at the node that the
word itself leads to, so that only letters behind it are edited; a second trie holds the words
read backwards and covers the other half.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tankwatch.llm.frames import keep_table, settle

#: Letters are those of ASCII and everything from U+00C0 to U+00FF.
LETTERS = "A-Za-zÀ-ÿ"
MIN_LETTERS = 5
MIN_COUNT = 3

#: A word is a variant of a near word that occurs at least so many times as often.
DOMINANCE = 2

# A task hands its counts on when it holds so many different words.
WORDS_IN_MEMORY = 200_000


def count_words(documents: DataFrame, min_letters: int = MIN_LETTERS, min_count: int = MIN_COUNT) -> DataFrame:
    """Words of the whole ``text`` column with their number of occurrences: ``word``, ``n``.

    A word is a run of letters, A-Z lower-cased. Shorter and rarer ones are left out. NULL and
    empty texts hold no words.
    """
    pattern = re.compile(f"[{LETTERS}]{{{min_letters},}}")

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = Counter()
        for batch in batches:
            for text in batch.column(0).to_pylist():
                words.update(pattern.findall((text or "").encode().lower().decode()))
                if len(words) > WORDS_IN_MEMORY:
                    yield pa.RecordBatch.from_arrays([pa.array(words.keys()), pa.array(words.values())], ["word", "n"])
                    words.clear()
        if words:
            yield pa.RecordBatch.from_arrays([pa.array(words.keys()), pa.array(words.values())], ["word", "n"])

    counted = documents.select("text").mapInArrow(count, "word string, n long")
    return counted.groupBy("word").agg(F.sum("n").alias("n")).filter(F.col("n") >= min_count)


def _trie_paths(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Every word read forwards and backwards, with the node after each of its letters.

    A node is named by a hash of the letters that lead to it. ``next`` is the letter that
    follows there, 0 at the word's end.
    """
    for batch in batches:
        for at in range(0, batch.num_rows, 1000):
            part = batch.slice(at, 1000)
            for side in (0, 1):
                texts = [w[::-1] if side else w for w in part.column("word").to_pylist()]
                nodes, following, ends = [], [], [0]
                for text in texts:
                    digest = xxhash.xxh64(seed=side)
                    nodes.append(digest.intdigest())
                    for letter in text:
                        digest.update(letter.encode())
                        nodes.append(digest.intdigest())
                    following.extend(map(ord, text))
                    following.append(0)
                    ends.append(len(nodes))
                places = np.arange(len(nodes)) - np.repeat(ends[:-1], np.diff(ends))
                steps = pa.StructArray.from_arrays(
                    [
                        pa.array(places.astype(np.int32)),
                        pa.array(np.array(nodes, np.uint64).view(np.int64)),
                        pa.array(np.array(following, np.int32)),
                    ],
                    ["place", "node", "next"],
                )
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array([side] * len(texts), pa.int32()),
                        pa.array(texts, pa.string()),
                        part.column("n"),
                        pa.ListArray.from_arrays(pa.array(ends, pa.int32()), steps),
                    ],
                    ["side", "text", "n", "steps"],
                )


def build_tries(words: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Both tries of the words (``word``, ``n``): each word's stops in them, and their edges.

    A stop is a node where words part, the root, or the word's own end. An edge leads from a
    stop (``node``) to the next one (``child``) over the letters of ``label``; ``end`` and
    ``end_n`` name the word that ends there, if any. ``onward`` has a bit for each letter that can
    follow at the child.
    """
    steps = "array<struct<place:int,node:long,next:int>>"
    paths = keep_table(
        words.select("word", "n").mapInArrow(_trie_paths, f"side int, text string, n long, steps {steps}"), "trie-paths"
    )
    paths = paths.withColumn("id", F.element_at("steps", -1)["node"])
    places = paths.select("id", F.inline("steps"))
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), F.col("next") % 64)
    letters = places.groupBy("node").agg(
        F.min("next").alias("least"), F.max("next").alias("greatest"), F.bit_or(bit).alias("onward")
    )
    forks = settle(letters.filter("least != greatest").drop("greatest"))
    # Of the words that pass a fork, those that go on with its least letter make the edge to it.
    stop = F.struct("place", "node", "onward", (F.col("next") == F.col("least")).alias("makes_edge"))
    inner = places.filter("place > 0").join(forks, "node").groupBy("id").agg(F.sort_array(F.collect_list(stop)).alias("inner"))

    def outer(at: int) -> Column:
        step, end = F.element_at("steps", at), F.lit(1).cast("long")
        return F.array(F.struct(step["place"].alias("place"), step["node"].alias("node"), end.alias("onward"), F.lit(True).alias("makes_edge")))

    inner_stops = F.coalesce("inner", F.filter(outer(1), lambda s: F.lit(False)))
    ends_at_fork = F.coalesce(F.get("inner", F.size("inner") - 1)["place"] == F.length("text"), F.lit(False))
    stops = F.when(ends_at_fork, F.concat(outer(1), inner_stops)).otherwise(F.concat(outer(1), inner_stops, outer(-1)))
    spelled = keep_table(paths.join(inner, "id", "left").select("side", "text", "n", stops.alias("stops")), "trie-stops")

    def edge(at: Column) -> Column:
        start, end = F.get("stops", at - 1), F.get("stops", at)
        last = at == F.size("stops") - 1
        return F.struct(
            start["node"].alias("node"),
            F.substring("text", start["place"] + 1, end["place"] - start["place"]).alias("label"),
            end["node"].alias("child"),
            end["onward"].alias("onward"),
            F.when(last, F.col("text")).alias("end"),
            F.when(last, F.col("n")).alias("end_n"),
        )

    made = F.filter(F.sequence(F.lit(1), F.size("stops") - 1), lambda at: F.get("stops", at)["makes_edge"])
    return spelled, settle(spelled.select(F.inline(F.transform(made, edge))).distinct())


def _step(frontier: DataFrame, edges: DataFrame) -> DataFrame:
    """Move the frontier's rows over all edges that they can take, in every way they can.

    A label may hold another letter or one letter more than the word. It never holds one less,
    since the longer word finds that pair. Where an edit is used up, the word's next letter must
    follow at the child.
    """
    length, position = F.length("label"), F.col("position")

    def read(letters: Column) -> Column:
        return F.substring("text", position + 1, letters)

    def goes_on(letters: Column) -> Column:
        following = F.ascii(F.substring("text", position + letters + 1, F.lit(1)))  # 0 at the end
        return F.getbit("onward", following % 64) == 1

    def edited(letters: Column) -> Column:
        near = (length == 1) | (F.levenshtein(read(letters), F.col("label"), 1) == 1)
        return (F.length("text") >= position + letters) & goes_on(letters) & near

    def move(letters: Column, edits: Column) -> Column:
        return F.struct((position + letters).alias("position"), edits.alias("edits"))

    # An edit is made at the first letter that differs, so a label that fits is read as it is.
    fits, unedited = read(length) == F.col("label"), F.col("edits") == 0
    plain = fits & (unedited | goes_on(length))
    other, more = (~fits & unedited & edited(length + extra) for extra in (0, -1))
    moves = F.array(
        F.when(plain, move(length, F.col("edits"))),
        F.when(other, move(length, F.lit(1))),
        F.when(more, move(length - 1, F.lit(1))),
    )
    moved = frontier.join(edges, "node").filter(plain | other | more)
    moved = moved.select("side", "text", "n", F.col("child").alias("node"), "end", "end_n", F.inline(moves))
    return moved.filter(position.isNotNull())


def near_words(words: DataFrame) -> DataFrame:
    """All ordered pairs of words that differ by one inserted, deleted or replaced letter.

    Takes distinct words (``word``, ``n``); returns ``word``, ``near`` and ``near_n``. An empty word
    is near to none.
    """
    spelled, edges = build_tries(words.filter("word != ''"))
    size = F.length("text")
    half = F.when(F.col("side") == 0, F.floor(size / 2)).otherwise(F.ceil(size / 2))
    start = F.element_at(F.filter("stops", lambda s: s["place"] <= half), -1)
    frontier = spelled.select(
        "side", "text", "n", start["place"].alias("position"), start["node"].alias("node"), F.lit(0).alias("edits")
    )
    levels = []
    while True:
        reached = settle(_step(frontier, edges))
        if reached.isEmpty():
            break
        done = (F.col("edits") == 1) & (F.col("position") == size)
        levels.append(reached.filter(done & F.col("end").isNotNull()))
        frontier = reached.filter(~done).drop("end", "end_n")
    if not levels:
        return words.select("word", F.col("word").alias("near"), F.col("n").alias("near_n")).limit(0)
    ends = reduce(DataFrame.union, levels).filter(F.levenshtein("text", "end", 1) == 1)
    text, end = (F.when(F.col("side") == 0, F.col(c)).otherwise(F.reverse(c)) for c in ("text", "end"))
    found = ends.select(text.alias("word"), end.alias("near"), F.col("end_n").alias("near_n"), "n")
    shorter = found.filter(F.length("near") > F.length("word"))
    shorter = shorter.select(F.col("near").alias("word"), F.col("word").alias("near"), F.col("n").alias("near_n"))
    return found.drop("n").union(shorter).distinct()


def group_spelling_variants(words: DataFrame, dominance: int = DOMINANCE) -> DataFrame:
    """Name the usual form of each word, and the root that its forms lead to.

    Takes distinct, non-NULL words (``word``, ``n``). ``form`` is the near word that occurs most
    often, if that is at least ``dominance`` times (two or more) as often as the word itself;
    the first in code-point order among equals. ``root`` follows the forms to the last one.
    ``n_near`` counts the near words and ``form_n`` is the form's ``n``.
    """
    words = settle(words.select("word", "n"))
    usual = F.min(F.struct((-F.col("near_n")).alias("n"), F.col("near").alias("word")))
    near = near_words(words).groupBy("word").agg(F.count(F.lit(1)).alias("n_near"), usual.alias("usual"))
    found = words.join(near, "word", "left")
    dominant = -F.col("usual.n") >= dominance * F.col("n")
    found = settle(
        found.select(
            "word",
            "n",
            F.coalesce("n_near", F.lit(0)).alias("n_near"),
            F.when(dominant, F.col("usual.word")).alias("form"),
            F.when(dominant, -F.col("usual.n")).alias("form_n"),
        )
    )
    roots = _follow(found.filter(F.col("form").isNotNull()).select("word", F.col("form").alias("root")))
    return found.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )


def _follow(links: DataFrame) -> DataFrame:
    """Follow links (word, root) to their ends, twice as far at each step.

    Counts at least double along a chain, so a chain is short and few steps are needed.
    """
    while True:
        links = settle(links)
        further = links.select(F.col("word").alias("root"), F.col("root").alias("further"))
        longer = links.join(further, "root", "left")
        if longer.filter(F.col("further").isNotNull()).isEmpty():
            return links
        links = longer.select("word", F.coalesce("further", "root").alias("root"))
