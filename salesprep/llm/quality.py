"""Document quality from text statistics, by kernel ridge regression.

Each document becomes a short row of statistics. Random Fourier features turn
the row into cosines whose products approximate a Gaussian kernel, so a linear
fit to them acts as a smooth curve over the statistics. The normal equations
of that fit are sums over documents: every task adds up its own, Spark adds up
the tasks', and one small system is solved. Isotonic calibration then turns
fitted values into probabilities that never fall as the value rises.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salesprep.llm.common import hash_sample, held_out, table, text_slices

TRAINING_ROWS = 20_000
FEATURES = 256
WIDTH = 2.0  # of the kernel, in standard deviations of a statistic
RIDGE = 1e-3  # per training row
BINS = 200
THRESHOLD = 0.3
SEED = 7
WORD = re.compile(r"\w+")
MARKS = re.compile(r"[^\w\s.,;:'\"()-]")


def statistics(text: str) -> list[float]:
    """What sets prose apart from junk: letters, marks, repetition and shape."""
    words = text.split()
    n, n_words = max(1, len(text)), max(1, len(words))
    lines = text.split("\n")
    letters = sum(map(len, WORD.findall(text)))
    capitals = sum(map(str.isupper, words))
    again = sum(map(str.__eq__, words, words[1:]))
    pairs = set(zip(words, words[1:], strict=False))
    return [
        np.log1p(n),
        np.log1p(len(words)),
        letters / n,
        len(MARKS.findall(text)) / n_words,
        sum(map(text.count, "0123456789")) / n,
        capitals / n_words,
        again / n_words,
        len(set(words)) / n_words,
        len(pairs) / n_words,
        len(set(lines)) / len(lines),
        np.log1p(n_words / len(lines)),
        (text.count(".") + text.count(",")) / n_words,
        letters / n_words,
    ]


class QualityModel:
    """Scores texts from 0 to 1."""

    def __init__(self, mean: np.ndarray, spread: np.ndarray, features: int = FEATURES):
        draw = np.random.default_rng(SEED)
        self.mean, self.spread = mean, spread
        self.waves = draw.normal(size=(len(mean), features)) / WIDTH
        self.shifts = draw.uniform(0, 2 * np.pi, features)
        self.weights = np.zeros(features + 1)
        self.steps, self.levels = np.zeros(1), np.zeros(1)

    def expanded(self, rows: np.ndarray) -> np.ndarray:
        """The random Fourier features of rows of statistics, and a constant."""
        scaled = np.clip((rows - self.mean) / self.spread, -5, 5)
        waves = np.sqrt(2 / len(self.shifts)) * np.cos(scaled @ self.waves + self.shifts)
        return np.column_stack((waves, np.ones(len(rows))))

    def values(self, rows: np.ndarray) -> np.ndarray:
        return self.expanded(rows) @ self.weights

    def score(self, texts: Iterable[str | None]) -> np.ndarray:
        """Calibrated scores; a NULL text is scored like an empty one."""
        rows = np.array([statistics(t or "") for t in texts]).reshape(-1, len(self.mean))
        return np.interp(self.values(rows), self.steps, self.levels)

    def column(self, text: str) -> Column:
        model = self

        @F.pandas_udf("double")
        def scored(texts: pd.Series) -> pd.Series:
            return pd.Series(model.score(texts))

        return scored(text)


def isotonic(values: np.ndarray, labels: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The never-falling curve nearest to ``labels``, whose ``values`` rise."""
    pools: list[list[float]] = []
    for label, size in zip(labels, sizes, strict=True):
        pools.append([label * size, size, 1])
        while len(pools) > 1 and pools[-2][0] * pools[-1][1] >= pools[-1][0] * pools[-2][1]:
            total, weight, n = pools.pop()
            pools[-1] = [pools[-1][0] + total, pools[-1][1] + weight, pools[-1][2] + n]
    return np.repeat([total / weight for total, weight, _ in pools], [int(n) for *_, n in pools])


def _summed(rows: DataFrame, values) -> np.ndarray:
    """Add up an array over all tasks: ``values`` gives each task's share of it."""

    def share(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0
        for batch in batches:
            stats = np.array(batch.column("stats").to_pylist(), float)
            if len(stats):
                total = total + values(stats, batch.column("label").to_numpy().astype(float)).ravel()
        if np.ndim(total):
            arrays = [pa.array(np.arange(len(total))), pa.array(total)]
            yield pa.RecordBatch.from_arrays(arrays, names=["cell", "total"])

    cells = rows.mapInArrow(share, "cell long, total double").groupBy("cell").agg(F.sum("total").alias("total"))
    return cells.toPandas().sort_values("cell")["total"].to_numpy()


def fit(labelled: DataFrame, text: str, label: str) -> QualityModel:
    """Learn from ``labelled`` texts with a 0 or 1 in ``label``; none give a model that scores 0.5."""

    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, text):
            stats = pa.array([statistics(t or "") for t in batch.column(text).to_pylist()], pa.list_(pa.float64()))
            yield pa.RecordBatch.from_arrays([stats, batch.column(label)], names=["stats", "label"])

    known = labelled.where(F.col(label).isNotNull()).select(text, F.col(label).cast("double").alias(label))
    rows = known.mapInArrow(read, "stats array<double>, label double").persist()
    try:
        moments = _summed(rows, lambda x, y: np.column_stack((np.ones(len(x)), x, x * x)).sum(axis=0))
        if not len(moments):
            model = QualityModel(np.zeros(len(statistics(""))), np.ones(len(statistics(""))))
            model.levels += 0.5
            return model
        n, (mean, square) = moments[0], np.split(moments[1:] / moments[0], 2)
        model = QualityModel(mean, np.sqrt(np.maximum(square - mean**2, 1e-12)))

        def equations(x: np.ndarray, y: np.ndarray) -> np.ndarray:
            waves = model.expanded(x)
            return waves.T @ np.column_stack((waves, y))

        sums = _summed(rows, equations).reshape(FEATURES + 1, FEATURES + 2)
        model.weights = np.linalg.solve(sums[:, :-1] + RIDGE * n * np.eye(FEATURES + 1), sums[:, -1])
        edges = np.linspace(-0.25, 1.25, BINS + 1)

        def histogram(x: np.ndarray, y: np.ndarray) -> np.ndarray:
            at = np.digitize(model.values(x), edges[1:-1])
            return np.stack([np.bincount(at, weights=w, minlength=BINS) for w in (np.ones(len(y)), y)])

        sizes, ones = _summed(rows, histogram).reshape(2, BINS)
        used = sizes > 0
        model.steps = ((edges[1:] + edges[:-1]) / 2)[used]
        model.levels = isotonic(model.steps, ones[used] / sizes[used], sizes[used])
        return model
    finally:
        rows.unpersist()


def learned(
    docs: DataFrame, labels: DataFrame, label: str, key: str = "doc_id", text: str = "text",
    rows: int = TRAINING_ROWS,
) -> QualityModel:
    """A model from at most ``rows`` labelled documents."""
    known = labels.where(F.col(label).isNotNull()).select(key, F.col(label).alias("__label"))
    sample = F.broadcast(hash_sample(known, key, rows))
    return fit(docs.select(key, text).join(sample, key), text, "__label")


def training_part(labels: DataFrame) -> DataFrame:
    """Labels that may be learned from: four of five folds."""
    return labels.where(~held_out("doc_id", 5, 0))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """A quality score for every document of the folder, with the fold that is held out."""
    docs = table(spark, folder, "documents")
    model = learned(docs, training_part(table(spark, folder, "labels")), "quality")
    scored = docs.select("doc_id", held_out("doc_id", 5, 0).alias("held_out"), model.column("text").alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))
