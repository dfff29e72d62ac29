"""Hard negatives: for each anchor and positive, the rows of other labels that score nearly as high.

Scores are whole-number inner products. Anchors are searched in blocks of bounded
size: a block goes to every task, and each task scores its rows against it and
keeps only what can still matter. A first pass finds every anchor's positives, a
second one the best rows of other labels below each positive.

What is left meets in a secondary-sort shuffle. Scores are packed into keys of
(anchor, descending score, positive before negative, id), dealt by anchor and
sorted within each partition. One pass over a partition then opens a window at
each positive and hands out negatives until it is full or the scores fall below
it, so no anchor's rows are ever gathered in memory.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.rdd import portable_hash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from salesprep.llm.common import saved, table

POSITIVES = 5
NEGATIVES = 5  # for each positive
LEAST_PERCENT = 80  # of the positive's score
SCALE = 256  # steps of a vector's component
ANCHOR_BYTES = 64_000_000  # of the anchors' vectors that go to every task at once
ROWS, ANCHORS = 512, 1024  # scored together
LOWEST = np.iinfo(np.int64).min


class Anchors(NamedTuple):
    """Some anchors, and once known their positives' scores, highest first (``LOWEST`` if missing)."""

    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray
    positives: np.ndarray


def in_steps(vectors: pa.Array, length: int) -> np.ndarray:
    """Vectors as a matrix of whole numbers."""
    flat = vectors.flatten().cast(pa.float64()).to_numpy(zero_copy_only=False)
    return np.floor(flat * SCALE).reshape(-1, length)


def products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact inner products of all rows; those beyond 64 bits become the highest or lowest number."""
    largest = np.abs(a).max(initial=0) * np.abs(b).max(initial=0) * a.shape[1]
    if largest < 2**53:
        return (a @ b.T).astype(np.int64)
    whole = np.vectorize(int, otypes=[object])
    return np.clip(whole(a) @ whole(b).T, LOWEST, -LOWEST - 1).astype(np.int64)


class Best:
    """The few highest-scored rows of many groups; ties go to smaller ids, equal rows count once."""

    def __init__(self, groups: int, k: int):
        self.k = k
        self.group, self.score, self.row = (np.zeros(0, np.int64) for _ in range(3))
        self.least = np.full(groups, LOWEST)  # a group's last score and id, once it is full
        self.last = np.full(groups, -LOWEST - 1)

    def wants(self, groups: np.ndarray, scores: np.ndarray, rows: np.ndarray) -> np.ndarray:
        """Which scores (group, row) would enter their group."""
        least, last = self.least[groups, None], self.last[groups, None]
        return (scores > least) | ((scores == least) & (rows < last))

    def add(self, group: np.ndarray, score: np.ndarray, row: np.ndarray) -> None:
        group, score, row = (np.concatenate(x) for x in ((self.group, group), (self.score, score), (self.row, row)))
        order = np.lexsort((row, ~score, group))
        group, score, row = group[order], score[order], row[order]
        new = np.ones(len(group), bool)
        new[1:] = (group[1:] != group[:-1]) | (score[1:] != score[:-1]) | (row[1:] != row[:-1])
        group, score, row = group[new], score[new], row[new]
        place = np.arange(len(group)) - np.searchsorted(group, group)
        kept = place < self.k
        self.group, self.score, self.row = group[kept], score[kept], row[kept]
        full = place == self.k - 1
        self.least[group[full]], self.last[group[full]] = score[full], row[full]


def _scored(rows: DataFrame, anchors: Anchors, length: int) -> DataFrame:
    """Rows worth shuffling: ``anchor``, ``score`` and ``id``.

    Without known positives these are the best rows of each anchor's label in a
    partition, else the best ones of other labels within each positive's window.
    """
    shared = rows.sparkSession.sparkContext.broadcast(anchors)

    def scan(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        anchors = shared.value
        windows = anchors.positives.shape[1]
        best = Best(len(anchors.ids) * max(windows, 1), NEGATIVES if windows else POSITIVES)
        for batch in batches:
            for first in range(0, batch.num_rows, ROWS):
                part = batch.slice(first, ROWS)
                ids, labels = (part.column(c).to_numpy() for c in ("id", "label"))
                vectors = in_steps(part.column("vector"), length)
                for start in range(0, len(anchors.ids), ANCHORS):
                    own = np.arange(start, min(start + ANCHORS, len(anchors.ids)))
                    scores = products(anchors.vectors[own], vectors)
                    same = anchors.labels[own, None] == labels
                    if windows:
                        sides = [(own * windows + i, ~same & _within(scores, anchors.positives[own, i])) for i in range(windows)]
                    else:
                        sides = [(own, same & (anchors.ids[own, None] != ids))]
                    for groups, fitting in sides:
                        at, row = np.nonzero(fitting & best.wants(groups, scores, ids))
                        if len(at):
                            best.add(groups[at], scores[at, row], ids[row])
        found = np.unique(np.stack((best.group // max(windows, 1), best.score, best.row)), axis=1)
        columns = [anchors.ids[found[0]], found[1], found[2]]
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names=["anchor", "score", "id"])

    return rows.select("id", "label", "vector").mapInArrow(scan, "anchor long, score long, id long")


def _within(scores: np.ndarray, positives: np.ndarray) -> np.ndarray:
    """Whether scores lie from ``LEAST_PERCENT`` of each anchor's positive up to the positive."""
    least = np.array([-(-LEAST_PERCENT * int(p) // 100) for p in positives], np.int64)
    return (positives[:, None] > LOWEST) & (scores >= least[:, None]) & (scores <= positives[:, None])


def _ranked(found: DataFrame) -> DataFrame:
    order = Window.partitionBy("anchor").orderBy(F.desc("score"), "id")
    best = found.distinct().withColumn("place", F.row_number().over(order) - 1)
    return best.where(F.col("place") < POSITIVES)


def negatives_in_windows(keys: Iterable[tuple[tuple, None]]) -> Iterator[tuple]:
    """Hand out negatives to the open windows of sorted (anchor, -score, is negative, id) keys."""
    anchor, before, windows = None, None, []
    for key, _ in keys:
        if key == before:  # a row that stands twice
            continue
        before = key
        if key[0] != anchor:
            anchor, windows = key[0], []
        score, is_negative, row = -key[1], key[2], key[3]
        if not is_negative:
            windows.append((row, score, []))
            continue
        windows = [w for w in windows if LEAST_PERCENT * w[1] <= 100 * score and len(w[2]) < NEGATIVES]
        for positive, highest, given in windows:
            given.append(row)
            yield anchor, positive, len(given), row, highest, score


MINED = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"


def hard_negatives(
    vectors: DataFrame, is_anchor: Column, key: str = "vec_id", vector: str = "embedding", label: Column | str = "label"
) -> DataFrame:
    """The hardest negatives of every anchor row, for each of its best positives.

    An anchor's positives are the five highest-scored other rows of its label. Each
    gets the five best rows of other labels that score at least 80% of it and no
    more than it. Returns ``anchor_id``, ``positive_id``, ``rank`` (from 1),
    ``negative_id``, ``positive_score`` and ``negative_score``.

    ``key`` and ``label`` are whole numbers. Rows without one of them take no part,
    nor do vectors that are NULL, hold a NULL or a number that is not finite, or
    have another length than most. Equal rows count once, and an anchor id that
    stands more than once is searched once, by its smallest vector. An empty table,
    or one without anchors, gives no rows.
    """
    finite = ~F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    own_label = F.col(label) if isinstance(label, str) else label
    columns = [F.col(key).cast("long").alias("id"), own_label.cast("long").alias("label"), F.col(vector).alias("vector")]
    good = vectors.where(F.col(vector).isNotNull() & finite).select(*columns, is_anchor.alias("asks")).dropna(subset=["id", "label"])
    lengths = good.groupBy(F.size("vector").alias("n")).agg(F.count(F.lit(1)).alias("rows"))
    length = (lengths.orderBy(F.desc("rows"), "n").first() or [0])[0]
    rows = good.where(F.size("vector") == length)
    asked = saved(rows.where("asks").groupBy("id").agg(F.min(F.struct("label", "vector")).alias("own")).select("id", "own.*"))

    spark = vectors.sparkSession
    pairs = spark.sparkContext.emptyRDD()
    blocks = -(-asked.count() * max(length, 1) * 8 // ANCHOR_BYTES)
    for block in range(blocks):
        chosen = asked.where(F.pmod(F.xxhash64("id"), F.lit(blocks)) == block).toArrow().combine_chunks()
        ids, labels = (chosen.column(c).to_numpy() for c in ("id", "label"))
        flat = chosen.column("vector").combine_chunks()
        anchors = Anchors(ids, labels, in_steps(flat, length), np.zeros((len(ids), 0), np.int64))
        positives = saved(_ranked(_scored(rows, anchors, length)))
        known = positives.toPandas()
        scores = np.full((len(ids), POSITIVES), LOWEST)
        order = np.argsort(ids)
        scores[order[np.searchsorted(ids[order], known["anchor"])], known["place"]] = known["score"]
        negatives = _scored(rows, anchors._replace(positives=scores), length)
        for found, is_negative in ((positives.select("anchor", "score", "id"), 0), (negatives, 1)):
            packed = found.rdd.map(lambda r, side=is_negative: ((r.anchor, -r.score, side, r.id), None))
            pairs = pairs.union(packed)
    dealt = pairs.repartitionAndSortWithinPartitions(
        int(spark.conf.get("spark.sql.shuffle.partitions")), lambda key: portable_hash(key[0])
    )
    return spark.createDataFrame(dealt.mapPartitions(negatives_in_windows), MINED)


def embedding_hard_negatives(spark: SparkSession, folder: str) -> DataFrame:
    """Hard negatives of every hundredth embedding of the folder.

    Every seventh row carries the next label, as noisy labels would, so that rows
    which are near each other do differ in label.
    """
    shifted = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    return hard_negatives(table(spark, folder, "embeddings"), F.col("vec_id") % 100 == 0, label=shifted)
