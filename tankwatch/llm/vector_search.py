"""Approximate nearest neighbours by inner product over balanced posting lists.

Vectors are grouped into lists around centroids fitted on a bounded sample. A vector near a
boundary is put into several lists, so that a query finds it from either side. The centroids
stay in memory, linked into a neighbour graph that a search walks greedily; of the lists it
meets, a query reads those whose distance is within a ratio of the nearest one's. How many
lists that may be, and the ratio, are widened until a sample of the queries finds enough of
the neighbours that a comparison with every vector gives.

Vectors of different lengths are given one more component that brings all of them to the
same length: the nearest neighbour is then the one with the largest inner product. Copies
of a vector are indexed once, with the smallest of their ids.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tankwatch.llm.frames import read, sample_rows, settle

#: Vectors per list aimed at, and the sample that the centroids are fitted on.
LIST_SIZE = 250
MAX_SAMPLE = 40_000

#: The share of true neighbours to be found, and the number of queries it is measured on.
RECALL = 0.95
TRIED_QUERIES = 100

#: The most vectors of a list, and about the most queries, that are compared in one group.
SLICE = 4000
QUERIES = 4000


class CentroidGraph:
    """Centroids, each linked to its nearest ones, and searched for many vectors at once."""

    def __init__(self, centroids: np.ndarray, degree: int = 24, entries: int = 32):
        self.centroids = centroids.astype(np.float32)
        self.squares = (self.centroids**2).sum(axis=1)
        n = len(centroids)
        near = np.empty((n, min(degree, n)), np.int64)
        for at in range(0, n, 1024):
            gaps = self.squares - 2 * self.centroids[at : at + 1024] @ self.centroids.T
            near[at : at + 1024] = np.argsort(gaps, axis=1)[:, : near.shape[1]]
        self.near = near
        self.entries = np.unique(np.linspace(0, n - 1, min(entries, n)).astype(int))

    def search(self, vectors: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
        """The ``width`` nearest centroids met from each vector and their squared distances.

        The links of as many centroids as are wanted get followed; if all are, none is missed.
        """
        vectors = vectors.astype(np.float32)
        q, n = len(vectors), len(self.centroids)
        width = min(width, n)
        rows = np.arange(q)[:, None]
        gaps = np.full((q, n), np.inf, np.float32)  # of the centroids met so far
        entries = self.entries if width < n else np.arange(n)
        gaps[:, entries] = self.squares[entries] - 2 * vectors @ self.centroids[entries].T
        opened = np.zeros((q, n), bool)
        for _ in range(max(12, -(-width // 4)) if width < n else 0):
            # Open each search's nearest centroids whose links have not been followed.
            ahead = np.where(opened, np.inf, gaps)
            best = np.argpartition(ahead, min(4, n - 1), axis=1)[:, :4]
            opened[rows, best] = True
            linked = self.near[best].reshape(q, -1)
            inner = np.einsum("qkd,qd->qk", self.centroids[linked], vectors)
            gaps[rows, linked] = self.squares[linked] - 2 * inner
        found = np.argpartition(gaps, width - 1, axis=1)[:, :width]
        distance = gaps[rows, found] + (vectors**2).sum(axis=1)[:, None]
        order = np.argsort(distance, axis=1)
        return np.take_along_axis(found, order, 1), np.maximum(np.take_along_axis(distance, order, 1), 0)


def balanced_centroids(sample: np.ndarray, count: int, rounds: int = 8) -> np.ndarray:
    """k-means whose crowded clusters push vectors away, so that lists become alike in size."""
    rng = np.random.default_rng(11)
    centroids = sample[rng.choice(len(sample), count, replace=False)].copy()
    burden = np.zeros(count)
    for _ in range(rounds):
        nearest = np.empty(len(sample), np.int64)
        for at in range(0, len(sample), 4096):
            part = sample[at : at + 4096]
            gaps = (centroids**2).sum(axis=1) - 2 * part @ centroids.T + burden
            nearest[at : at + 4096] = gaps.argmin(axis=1)
        sizes = np.bincount(nearest, minlength=count)
        sums = np.zeros_like(centroids)
        np.add.at(sums, nearest, sample)
        filled = sizes > 0
        centroids[filled] = sums[filled] / sizes[filled, None]
        centroids[~filled] = sample[rng.choice(len(sample), (~filled).sum())]
        burden += 0.02 * (sizes / sizes.mean() - 1)
    return centroids


def with_list(df: DataFrame) -> T.StructType:
    return T.StructType([*df.schema, T.StructField("list", T.LongType())])


def usable_vectors(vectors: DataFrame) -> DataFrame:
    """Rows (vec_id, embedding) with a vector that can be compared; exact copies of rows once.

    Left out are NULL and zero vectors, those with a NULL or non-finite component, and those
    without the table's most frequent number of components.
    """
    v = F.col("embedding")
    finite = F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = vectors.select("vec_id", v.cast("array<double>").alias("embedding")).filter(
        F.col("vec_id").isNotNull() & finite & F.exists(v, lambda x: x != 0)
    )
    sizes = rows.groupBy(F.size("embedding").alias("n")).count().orderBy(F.desc("count"), "n").first()
    return rows.filter(F.size("embedding") == (sizes.n if sizes else 0)).distinct()


def true_neighbours(vectors: DataFrame, asked: np.ndarray, k: int) -> list[Row]:
    """The ``k`` best rows (at, score, embedding) for each vector in ``asked``, itself left out.

    Every vector is compared; each task passes on its own best ones only.
    """
    shared = vectors.sparkSession.sparkContext.broadcast(asked)

    def run(batches):
        wanted = shared.value
        best = [pd.DataFrame({"at": [], "score": [], "embedding": []})] * len(wanted)
        for batch in batches:
            x = np.stack(batch["embedding"].to_numpy())
            scores = x @ wanted.T
            for at, vector in enumerate(wanted):
                top = np.argsort(-scores[:, at])[: k + 1]
                top = top[(x[top] != vector).any(axis=1)]
                found = pd.DataFrame({"at": at, "score": scores[top, at], "embedding": list(x[top])})
                best[at] = pd.concat([best[at], found]).nlargest(k, "score") if len(best[at]) else found
        yield pd.concat(best)

    found = vectors.select("embedding").mapInPandas(run, "at long, score double, embedding array<double>")
    order = F.row_number().over(Window.partitionBy("at").orderBy(F.desc("score")))
    return found.withColumn("rank", order).filter(F.col("rank") <= k).collect()


def best_in_list(queries: np.ndarray, vectors: np.ndarray, keys: np.ndarray, k: int) -> tuple[np.ndarray, ...]:
    """Each query's ``k`` best vectors: row numbers of queries, keys and exact scores.

    One matrix product finds the candidates. Its rounding depends on the shape of the matrices, so
    they are scored again one by one, and those that rounding may have put behind are kept.
    """
    found = []
    longest = np.sqrt((vectors**2).sum(axis=1).max())
    for at in range(0, len(queries), 500):
        part = queries[at : at + 500]
        scores = part @ vectors.T
        last = max(scores.shape[1] - k, 0)
        least = np.partition(scores, last, axis=1)[:, last] - 1e-12 * longest * np.linalg.norm(part, axis=1)
        row, column = np.nonzero(scores >= least[:, None])
        exact = (vectors[column] * part[row]).sum(axis=1)
        order = np.lexsort((keys[column], -exact, row))
        row, column, exact = row[order], column[order], exact[order]
        best = np.arange(len(row)) - np.searchsorted(row, row) < k
        found.append((row[best] + at, keys[column[best]], exact[best]))
    return tuple(map(np.concatenate, zip(*found, strict=True)))


def nearest_neighbours(
    vectors: DataFrame, queries: DataFrame, k: int = 20, lists: int = 48, ratio: float = 1.6, copies: int = 4
) -> DataFrame:
    """The ``k`` vectors with the largest inner product found for each query.

    Both tables have ``vec_id`` and ``embedding``. Returns query_id, rank (from 1), vec_id and
    score, the exact inner product in double precision; ties go to the smaller id and a query
    never finds its own id. ``lists`` is the most lists that a query reads and ``ratio`` how much
    farther than the nearest they may be; both grow until ``RECALL`` is reached on a sample of
    the queries. ``copies`` is the most lists a vector is put into.
    Queries and vectors that can't be compared take no part.
    """
    spark = vectors.sparkSession
    rows = usable_vectors(vectors)
    # One more than k, since a query may have to leave itself out.
    by_vector = Window.partitionBy("embedding").orderBy("vec_id")
    firsts = rows.withColumn("at", F.row_number().over(by_vector)).filter(F.col("at") <= k + 1)
    distinct = settle(firsts.groupBy("embedding").agg(F.collect_list("vec_id").alias("ids"), F.min("vec_id").alias("key")))
    length = F.aggregate("embedding", F.lit(0.0), lambda a, x: a + x * x)
    size = distinct.agg(F.count("*").alias("n"), F.max(length).alias("longest")).first()
    if not size.n:
        return rows.select(
            F.col("vec_id").alias("query_id"), F.lit(0).alias("rank"), "vec_id", F.lit(0.0).alias("score")
        ).limit(0)
    longest = size.longest

    def level(embeddings) -> np.ndarray:
        x = np.array([np.asarray(e, float) for e in embeddings])
        return np.column_stack([x, np.sqrt(np.maximum(longest - (x**2).sum(axis=1), 0))]) / np.sqrt(longest)

    sample = level(r.embedding for r in sample_rows(distinct, "key", MAX_SAMPLE).select("embedding").collect())
    count = max(1, min(size.n // LIST_SIZE, len(sample) // 8))
    centroids = CentroidGraph(balanced_centroids(sample, count))
    graph = spark.sparkContext.broadcast(vars(centroids))

    def near_lists(held: CentroidGraph, embeddings, width: int, reach: float, query: bool):
        """The lists met from each vector, and which of them are near enough."""
        x = level(embeddings)
        if query:  # a query's own length doesn't change its order of neighbours
            x[:, -1] = 0
            x /= np.maximum(np.linalg.norm(x, axis=1, keepdims=True), 1e-300)
        found, gaps = held.search(x, width)
        near = gaps <= reach**2 * np.maximum(gaps[:, :1], 1e-12)
        near[:, : 1 + 7 * query] = True
        return found, near

    def assign(width: int, reach: float, query: bool):
        def run(batches):
            held = CentroidGraph.__new__(CentroidGraph)
            vars(held).update(graph.value)
            for whole in batches:
                for at in range(0, len(whole), 1000):
                    part = whole.iloc[at : at + 1000]
                    found, near = near_lists(held, part["embedding"], width, reach, query)
                    row, column = np.nonzero(near)
                    kept = part[["query"]] if query else part
                    yield kept.iloc[row].assign(list=found[row, column])

        return run

    posted = settle(distinct.mapInPandas(assign(copies, 1.15, False), with_list(distinct)))
    slices = posted.groupBy("list").agg(F.ceil(F.count("*") / SLICE).alias("slices"))

    asked = usable_vectors(queries).groupBy("embedding").agg(F.min("vec_id").alias("query"))
    asked = settle(asked)
    tried = np.array([r.embedding for r in sample_rows(asked, "query", TRIED_QUERIES).collect()])
    true = true_neighbours(distinct, tried, k) if len(tried) and count > 8 else []
    if true:
        found, near = near_lists(centroids, [r.embedding for r in true], copies, 1.15, False)
        holding = [set(f[n]) for f, n in zip(found, near, strict=True)]

        def recall() -> float:
            found, near = near_lists(centroids, tried, lists, ratio, True)
            read = [set(f[n]) for f, n in zip(found, near, strict=True)]
            return np.mean([not held.isdisjoint(read[r.at]) for held, r in zip(holding, true, strict=True)])

        while recall() < RECALL:
            if lists >= count:
                ratio = float("inf")
                break
            lists, ratio = min(count, lists * 5 // 4 + 1), ratio * 1.1
    probes = settle(asked.mapInPandas(assign(lists, ratio, True), "query long, list long"))

    # A list's vectors and its queries are both split, and every slice meets every block once.
    blocks = probes.groupBy("list").agg(F.ceil(F.count("*") / QUERIES).alias("blocks"))
    parts = slices.join(blocks, "list")

    def each(count: str):
        return F.explode(F.sequence(F.lit(0).cast("long"), F.col(count) - 1))

    posted = posted.join(parts, "list").select(
        "list", F.pmod(F.xxhash64("key"), "slices").alias("slice"), each("blocks").alias("block"), "key", "embedding"
    )
    probes = probes.join(parts, "list").select(
        "list", each("slices").alias("slice"), F.pmod(F.xxhash64("query"), "blocks").alias("block"), "query"
    )
    probes = probes.join(asked, "query")

    def compare(wanted: pd.DataFrame, listed: pd.DataFrame) -> pd.DataFrame:
        if not len(wanted) or not len(listed):
            return pd.DataFrame({"query": [], "key": [], "score": []})
        asking, x = (np.stack(side["embedding"].to_numpy()) for side in (wanted, listed))
        row, key, score = best_in_list(asking, x, listed["key"].to_numpy(), k + 1)
        return pd.DataFrame({"query": wanted["query"].to_numpy()[row], "key": key, "score": score})

    pairs = (
        probes.groupBy("list", "slice", "block")
        .cogroup(posted.groupBy("list", "slice", "block"))
        .applyInPandas(compare, "query long, key long, score double")
        .groupBy("query", "key")
        .agg(F.max("score").alias("score"))
    )
    best = Window.partitionBy("query").orderBy(F.desc("score"), "key")
    pairs = pairs.withColumn("at", F.row_number().over(best)).filter(F.col("at") <= k + 1)
    # From distinct vectors back to ids: every copy of a query gets its answers, every copy of
    # a found vector counts.
    members = usable_vectors(queries).join(asked, "embedding").select("query", F.col("vec_id").alias("query_id"))
    found = pairs.join(distinct.select("key", "ids"), "key").select("query", "score", F.explode("ids").alias("vec_id"))
    ranked = Window.partitionBy("query").orderBy(F.desc("score"), "vec_id")
    found = found.withColumn("at", F.row_number().over(ranked)).filter(F.col("at") <= k + 1)
    answers = members.join(found, "query").filter(F.col("query_id") != F.col("vec_id"))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return answers.select("query_id", rank.alias("rank"), "vec_id", "score").filter(F.col("rank") <= k)


def search_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest neighbours of every twentieth embedding among all others."""
    vectors = read(spark, tables_dir, "embeddings").select("vec_id", "embedding")
    return nearest_neighbours(vectors, vectors.filter(F.col("vec_id") % 20 == 0))
