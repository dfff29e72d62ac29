"""Approximate nearest neighbours with a hierarchical k-means tree.

The tree is fitted to a bounded sample and every vector is filed under one of
its leaves. A query walks the tree best bin first: a priority queue always
continues at the nearest centre not yet visited, so it yields the leaves in
order of promise. How many of them a query visits is calibrated: for a sample
of queries the true neighbours are found by comparing with all rows, and visits
are widened until the leaves visited hold the wanted share of them.

Queries and rows meet leaf by leaf, large leaves in several slices, and each
meeting returns the nearest few rows of every query only.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from salesprep.llm.common import hash_sample, saved, table

SAMPLE = 16_000
BRANCHES = 8
LEAF = 64  # sampled vectors that are not divided further
NEAREST = 10
RECALL = 0.97  # aimed at, so that the queries not sampled reach 0.9 too
CALIBRATED = 200  # queries whose true neighbours are found
SLICE = 4096  # rows of a leaf that are searched together, and queries that search them
BLOCK = 256  # queries whose distances to a slice are held at once
SEED = 11


class Tree:
    """Centres of nested clusters; ``leaf`` numbers those that are not divided."""

    def __init__(self, vectors: np.ndarray):
        self.centres: list[np.ndarray] = []
        self.children: list[list[int]] = []
        self.leaf: list[int] = []
        self.leaves = 0
        self._grow(vectors, np.random.default_rng(SEED))

    def _grow(self, vectors: np.ndarray, draw: np.random.Generator) -> int:
        node = len(self.centres)
        self.centres.append(vectors.mean(axis=0))
        self.children.append([])
        self.leaf.append(-1)
        parts = self._divided(vectors, draw) if len(vectors) > LEAF else []
        if len(parts) > 1:
            self.children[node] = [self._grow(part, draw) for part in parts]
        else:
            self.leaf[node] = self.leaves
            self.leaves += 1
        return node

    @staticmethod
    def _divided(vectors: np.ndarray, draw: np.random.Generator) -> list[np.ndarray]:
        """K-means; fewer parts than asked for if vectors repeat."""
        different = np.unique(vectors, axis=0)
        centres = different[draw.permutation(len(different))[:BRANCHES]]
        for _ in range(8):
            nearest = np.argmin((centres**2).sum(axis=1) - 2 * vectors @ centres.T, axis=1)
            used = np.unique(nearest)
            centres = np.stack([vectors[nearest == i].mean(axis=0) for i in used])
        nearest = np.argmin((centres**2).sum(axis=1) - 2 * vectors @ centres.T, axis=1)
        return [vectors[nearest == i] for i in np.unique(nearest)]

    def leaves_of(self, vectors: np.ndarray) -> np.ndarray:
        """The leaf each vector is filed under: the nearest child at every level."""
        found = np.zeros(len(vectors), np.int32)
        waiting = [(0, np.arange(len(vectors)))]
        while waiting:
            node, rows = waiting.pop()
            if not self.children[node]:
                found[rows] = self.leaf[node]
                continue
            centres = np.stack([self.centres[c] for c in self.children[node]])
            nearest = np.argmin((centres**2).sum(axis=1) - 2 * vectors[rows] @ centres.T, axis=1)
            waiting += [(c, rows[nearest == i]) for i, c in enumerate(self.children[node])]
        return found

    def best_bins(self, query: np.ndarray) -> Iterator[int]:
        """All leaves, the most promising first."""
        queue = [(0.0, 0)]
        while queue:
            _, node = heapq.heappop(queue)
            if not self.children[node]:
                yield self.leaf[node]
                continue
            for child in self.children[node]:
                away = query - self.centres[child]
                heapq.heappush(queue, (float(away @ away), child))

    def visited(self, query: np.ndarray, visits: int, least: int, sizes: dict[int, int]) -> list[int]:
        """The first ``visits`` leaves, and more until they hold ``least`` rows."""
        leaves, held = [], 0
        for leaf in self.best_bins(query):
            leaves.append(leaf)
            held += sizes.get(leaf, 0)
            if len(leaves) >= visits and held >= least:
                break
        return leaves


def usable(vector: str) -> Column:
    """Whether a vector is neither NULL nor zero and all its numbers are finite."""
    odd = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.col(vector).isNotNull() & ~odd & F.exists(vector, lambda x: x != 0)


def _stacked(vectors: pd.Series) -> np.ndarray:
    return np.stack(vectors.to_numpy()).astype(np.float64)


def _nearest(queries: pd.DataFrame, rows: pd.DataFrame, k: int) -> pd.DataFrame:
    """The ``k`` nearest of ``rows`` to each query, itself left out; ties to smaller ids.

    One matrix product gives all distances of a block of queries up to rounding;
    those that may be among the nearest are then computed exactly.
    """
    if not len(queries) or not len(rows):
        return pd.DataFrame({"query": [], "id": [], "score": []})
    if rows["id"].duplicated().any():  # a row that stands twice is one neighbour
        rows = rows[~rows.assign(vector=rows["vector"].map(bytes)).duplicated(["id", "vector"])]
    vectors, ids = _stacked(rows["vector"]), rows["id"].to_numpy()
    asked, names = _stacked(queries["vector"]), queries["query"].to_numpy()
    squares, last = (vectors**2).sum(axis=1), min(k, len(ids)) - 1
    owners, near_ids, scores = [], [], []
    for start in range(0, len(asked), BLOCK):
        block = asked[start : start + BLOCK]
        rough = squares - 2 * block @ vectors.T
        rough[names[start : start + BLOCK, None] == ids] = np.inf
        rounding = 1e-9 * ((block**2).sum(axis=1) + squares.max())
        limits = np.partition(rough, last, axis=1)[:, last] + rounding
        for query, vector, some, limit in zip(names[start : start + BLOCK], block, rough, limits, strict=True):
            near = np.flatnonzero(~(some > limit) & (ids != query))
            away = np.sqrt(((vectors[near] - vector) ** 2).sum(axis=1))
            best = np.lexsort((ids[near], away))[:k]
            best = best[away[best] < np.inf]
            owners.append(np.full(len(best), query))
            near_ids.append(ids[near[best]])
            scores.append(away[best])
    return pd.DataFrame({"query": np.concatenate(owners), "id": np.concatenate(near_ids), "score": np.concatenate(scores)})


def _ranked(found: DataFrame, k: int) -> DataFrame:
    order = Window.partitionBy("query").orderBy("score", "id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def _visits(tree: Tree, rows: DataFrame, queries: DataFrame, k: int, recall: float) -> int:
    """Leaves to visit so that sampled queries find ``recall`` of their true neighbours."""
    sample = hash_sample(queries, "query", CALIBRATED).toPandas()
    if sample.empty:
        return 1

    def against_all(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            near = _nearest(sample, batch, k)
            leaves = dict(zip(batch["id"], batch["leaf"], strict=True))
            yield near.assign(leaf=near["id"].map(leaves))

    kind = f"query {dict(queries.dtypes)['query']}, id {dict(rows.dtypes)['id']}, score double, leaf int"
    true = _ranked(rows.mapInPandas(against_all, kind), k).toPandas()
    if true.empty:
        return 1
    places = {
        query: {leaf: place for place, leaf in enumerate(tree.best_bins(vector), 1)}
        for query, vector in zip(sample["query"], _stacked(sample["vector"]), strict=True)
    }
    needed = np.sort([places[q][leaf] for q, leaf in zip(true["query"], true["leaf"], strict=True)])
    return int(needed[int(np.ceil(recall * len(needed))) - 1])


def nearest_neighbours(
    vectors: DataFrame,
    is_query: Column,
    key: str = "vec_id",
    vector: str = "embedding",
    k: int = NEAREST,
    recall: float = RECALL,
) -> DataFrame:
    """The ``k`` nearest rows to every query row, by Euclidean distance.

    Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``, the
    distance in double precision. Vectors that are NULL, zero or hold a NULL
    or a number that is not finite take no part, nor do those of another length
    than most. Equal distances go to the smaller id. Equal rows count once, and a
    query id that stands more than once is searched once, by its smallest vector.
    An empty table, or one without queries, gives no rows.
    """
    good = vectors.where(usable(vector)).select(F.col(key).alias("id"), F.col(vector).alias("vector"), is_query.alias("asks"))
    sample = hash_sample(good.select("id", "vector"), "id", SAMPLE).toPandas()["vector"]
    length = int(sample.map(len).mode().iloc[0]) if len(sample) else 0
    tree = Tree(_stacked(sample[sample.map(len) == length]) if length else np.zeros((1, 1)))

    @F.pandas_udf("int")
    def leaf_of(rows: pd.Series) -> pd.Series:
        return pd.Series(tree.leaves_of(_stacked(rows))) if len(rows) else pd.Series([], dtype="int32")

    rows = saved(good.where(F.size("vector") == length).withColumn("leaf", leaf_of("vector")))
    queries = rows.where("asks").groupBy(F.col("id").alias("query")).agg(F.min("vector").alias("vector"))
    visits = _visits(tree, rows.select("id", "vector", "leaf"), queries, k, recall)

    # there are no more leaves than sampled vectors, so their sizes are a small table
    sizes = {r.leaf: r["count"] for r in rows.groupBy("leaf").count().collect()}

    @F.pandas_udf("array<int>")
    def bins(asked: pd.Series) -> pd.Series:
        return pd.Series([tree.visited(q, visits, k + 1, sizes) for q in _stacked(asked)])

    # every slice of a leaf's rows meets every slice of the queries that visit it
    routed = saved(queries.withColumn("bins", bins("vector")))
    asked = routed.select("query", "vector", F.explode("bins").alias("leaf"))
    n_slices = F.ceil(F.count(F.lit(1)) / SLICE).cast("int")
    slices = rows.groupBy("leaf").agg(n_slices.alias("slices"))
    slices = F.broadcast(slices.join(asked.groupBy("leaf").agg(n_slices.alias("turns")), "leaf"))

    def dealt(side: DataFrame, key: str, own: str, others: str) -> DataFrame:
        one = F.pmod(F.xxhash64(key), own).cast("int").alias(own)
        every = F.explode(F.sequence(F.lit(0), F.col(others) - 1)).alias(others)
        return side.join(slices, "leaf").select("leaf", one, every, key, "vector").toDF("leaf", own, others, key, "vector")

    kind = f"query {dict(queries.dtypes)['query']}, id {dict(rows.dtypes)['id']}, score double"
    group = ["leaf", "slices", "turns"]
    left, right = dealt(asked, "query", "turns", "slices"), dealt(rows, "id", "slices", "turns")
    met = left.groupBy(*group).cogroup(right.groupBy(*group))
    found = met.applyInPandas(lambda some, rows: _nearest(some, rows, k), kind)
    return _ranked(found, k).select(
        F.col("query").alias("query_id"), F.col("rank").cast("int").alias("rank"), F.col("id").alias("vec_id"), "score"
    )


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest embeddings to every hundredth one of the folder."""
    return nearest_neighbours(table(spark, folder, "embeddings"), F.col("vec_id") % 100 == 0)
