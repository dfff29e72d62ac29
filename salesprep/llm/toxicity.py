"""Toxicity scores from a small recurrent network over overlapping windows.

The network reads a window of words in both directions with gated recurrent
units and pools what it has read by attention. It is given two inputs per word:
how much more often the word itself occurs in toxic documents, and how much
more often its character grams do, which also covers words never seen before.
A document's score combines its highest window with the share of high ones.

Everything is learned from a bounded sample of labelled documents: Spark counts
words and grams and prepares windows, and numpy trains the network on those.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salesprep.llm.common import hash_sample, held_out, table, text_slices

TRAINING_ROWS = 6000
WINDOW, STEP = 64, 48
HIDDEN = 8
EPOCHS = 4
BATCH = 256
GRAM = 5
STARTS = (6, 7, 8)  # letters at a word's start that count as a gram too
EVIDENCE = 50_000  # words and grams kept, the strongest
LEAST_TEXTS = 3  # toxic documents a word or gram must occur in
CACHED = 300_000  # words a task remembers at a time
WORD = re.compile(r"\w+")


def word_marks(word: str) -> list[str]:
    """A word and its character grams; ``<`` and ``>`` stand for its ends."""
    closed = f"<{word}>"
    grams = [closed[i : i + GRAM] for i in range(max(1, len(closed) - GRAM + 1))]
    return [f"={word}", *grams, *[closed[:n] for n in STARTS if n <= len(closed)]]


class Evidence:
    """Log-odds of words and character grams in toxic documents."""

    def __init__(self, odds: dict[str, float]):
        self.odds = odds
        self.seen: dict[str, int] = {}
        self.rows = np.zeros((1024, 2), np.float32)

    def inputs(self, words: list[str]) -> np.ndarray:
        """The network's two inputs for each word: by word and by characters."""
        if len(self.seen) > CACHED:
            self.seen = {}
        known = self.seen
        for word in set(words).difference(known):
            marks = word_marks(word)
            row = known[word] = len(known)
            if row == len(self.rows):
                self.rows = np.concatenate((self.rows, np.zeros_like(self.rows)))
            by_gram = max((self.odds.get(gram, 0.0) for gram in marks[1:]), default=0.0)
            self.rows[row] = self.odds.get(marks[0], 0.0), by_gram
        return self.rows[[known[word] for word in words]]

    def windows(self, text: str) -> np.ndarray:
        """All overlapping windows of a text, the last one filled up with zeros."""
        values = self.inputs(WORD.findall(text.lower()))
        n = 1 + max(0, -(-(len(values) - WINDOW) // STEP))
        padded = np.zeros(((n - 1) * STEP + WINDOW, 2), np.float32)
        padded[: len(values)] = values
        return padded[np.arange(n)[:, None] * STEP + np.arange(WINDOW)]


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


class Network:
    """Bidirectional gated recurrent units with attention pooling."""

    def __init__(self, inputs: int = 2, hidden: int = HIDDEN, seed: int = 3):
        draw = np.random.default_rng(seed)

        def matrix(*shape: int) -> np.ndarray:
            return draw.normal(size=shape).astype(np.float32) / np.float32(np.sqrt(shape[0]))

        self.hidden = hidden
        self.weights = {"attend": matrix(2 * hidden, hidden), "focus": matrix(hidden), "out": matrix(2 * hidden)}
        self.weights["bias"] = np.zeros(1, np.float32)
        for way in ("ahead", "back"):
            self.weights[f"{way}_in"] = matrix(inputs, 3 * hidden)
            self.weights[f"{way}_start"] = np.zeros(3 * hidden, np.float32)
            self.weights[f"{way}_gates"] = matrix(hidden, 2 * hidden)
            self.weights[f"{way}_new"] = matrix(hidden, hidden)

    def _read(self, x: np.ndarray, way: str, steps: list | None = None) -> np.ndarray:
        """States after each word of ``x`` (window, word, input), read in order."""
        w, n = self.weights, self.hidden
        given = x @ w[f"{way}_in"] + w[f"{way}_start"]
        state = np.zeros((len(x), n), np.float32)
        states = np.empty((*x.shape[:2], n), np.float32)
        for t in range(x.shape[1]):
            gates = _sigmoid(given[:, t, : 2 * n] + state @ w[f"{way}_gates"])
            update, reset = gates[:, :n], gates[:, n:]
            new = np.tanh(given[:, t, 2 * n :] + (reset * state) @ w[f"{way}_new"])
            if steps is not None:
                steps.append((state, update, reset, new))
            state = states[:, t] = state + update * (new - state)
        return states

    def _unread(self, x: np.ndarray, way: str, steps: list, slope: np.ndarray, grads: dict) -> None:
        """Add the gradients of one direction; ``slope``: of the loss by each state."""
        w, n = self.weights, self.hidden
        given = np.empty((*x.shape[:2], 3 * n), np.float32)
        carried = np.zeros((len(x), n), np.float32)
        gates_grad, new_grad = np.zeros_like(w[f"{way}_gates"]), np.zeros_like(w[f"{way}_new"])
        for t in range(x.shape[1] - 1, -1, -1):
            state, update, reset, new = steps[t]
            carried = carried + slope[:, t]
            by_new = carried * update * (1 - new**2)
            by_held = by_new @ w[f"{way}_new"].T
            by_gates = np.hstack(
                (carried * (new - state) * update * (1 - update), by_held * state * reset * (1 - reset))
            )
            gates_grad += state.T @ by_gates
            new_grad += (reset * state).T @ by_new
            given[:, t] = np.hstack((by_gates, by_new))
            carried = carried * (1 - update) + by_held * reset + by_gates @ w[f"{way}_gates"].T
        grads[f"{way}_in"] = np.einsum("bti,bth->ih", x, given)
        grads[f"{way}_start"] = given.sum(axis=(0, 1))
        grads[f"{way}_gates"], grads[f"{way}_new"] = gates_grad, new_grad

    def _pooled(self, states: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        seen = np.tanh(states @ self.weights["attend"])
        focus = seen @ self.weights["focus"]
        share = np.exp(focus - focus.max(axis=1, keepdims=True))
        share /= share.sum(axis=1, keepdims=True)
        return seen, share, np.einsum("bt,bth->bh", share, states)

    def logits(self, x: np.ndarray) -> np.ndarray:
        """One number per window, higher for toxic ones."""
        states = np.concatenate((self._read(x, "ahead"), self._read(x[:, ::-1], "back")[:, ::-1]), axis=2)
        return self._pooled(states)[2] @ self.weights["out"] + self.weights["bias"]

    def gradients(self, x: np.ndarray, labels: np.ndarray) -> dict[str, np.ndarray]:
        """Slopes of the mean log loss by every weight."""
        w, n, ahead, back = self.weights, self.hidden, [], []
        turned = x[:, ::-1]
        states = np.concatenate((self._read(x, "ahead", ahead), self._read(turned, "back", back)[:, ::-1]), axis=2)
        seen, share, pooled = self._pooled(states)
        error = ((_sigmoid(pooled @ w["out"] + w["bias"]) - labels) / len(x)).astype(np.float32)
        grads = {"out": pooled.T @ error, "bias": error.sum(keepdims=True)}
        by_pooled = error[:, None] * w["out"]
        by_share = np.einsum("bh,bth->bt", by_pooled, states)
        by_focus = share * (by_share - (share * by_share).sum(axis=1, keepdims=True))
        grads["focus"] = np.einsum("bt,bth->h", by_focus, seen)
        by_seen = by_focus[:, :, None] * w["focus"] * (1 - seen**2)
        grads["attend"] = np.einsum("bti,bth->ih", states, by_seen)
        slope = share[:, :, None] * by_pooled[:, None] + by_seen @ w["attend"].T
        self._unread(x, "ahead", ahead, slope[:, :, :n], grads)
        self._unread(turned, "back", back, slope[:, ::-1, n:], grads)
        return grads

    def train(self, x: np.ndarray, labels: np.ndarray, epochs: int = EPOCHS, rate: float = 0.01) -> None:
        """Adam over shuffled batches."""
        draw = np.random.default_rng(5)
        first = {k: np.zeros_like(v) for k, v in self.weights.items()}
        second = {k: np.zeros_like(v) for k, v in self.weights.items()}
        steps = max(epochs * -(-len(x) // BATCH), 120)
        order = np.concatenate([draw.permutation(len(x)) for _ in range(-(-steps * BATCH // len(x)))])
        for step in range(1, steps + 1):
            rows = order[(step - 1) * BATCH : step * BATCH]
            for name, slope in self.gradients(x[rows], labels[rows]).items():
                first[name] = 0.9 * first[name] + 0.1 * slope
                second[name] = 0.99 * second[name] + 0.01 * slope**2
                size = first[name] / (1 - 0.9**step) / (np.sqrt(second[name] / (1 - 0.99**step)) + 1e-6)
                self.weights[name] = (self.weights[name] - rate * size).astype(np.float32)


def _summary(logits: np.ndarray) -> list[float]:
    """What a document's score is made from: its highest windows and their share."""
    top = np.sort(logits)[::-1][:2]
    return [top[0], top[-1], float((logits > 0).mean()), float(np.log(len(logits))), 1.0]


class ToxicityModel:
    """Scores texts from 0 to 1."""

    def __init__(self, evidence: Evidence, network: Network):
        self.evidence, self.network = evidence, network
        self.weights = np.array([1.0, 0.0, 0.0, 0.0, 0.0])

    def summaries(self, texts: Iterable[str | None]) -> np.ndarray:
        """A row per text, from the network's output for every window of it."""
        windows = [self.evidence.windows(t or "") for t in texts]
        if not windows:
            return np.zeros((0, 5))
        bounds = np.cumsum([0, *map(len, windows)])
        x = np.concatenate(windows)
        # windows without any evidence are all alike, so one of them is read for all
        telling = np.flatnonzero(x.any(axis=(1, 2)))
        logits = np.full(len(x), self.network.logits(np.zeros((1, WINDOW, 2), np.float32))[0])
        for i in range(0, len(telling), 2048):
            rows = telling[i : i + 2048]
            logits[rows] = self.network.logits(x[rows])
        return np.array([_summary(logits[a:b]) for a, b in zip(bounds, bounds[1:], strict=False)])

    def score(self, texts: Iterable[str | None]) -> np.ndarray:
        return _sigmoid(self.summaries(texts) @ self.weights)

    def column(self, text: str) -> Column:
        model = self

        @F.pandas_udf("double")
        def scored(texts: pd.Series) -> pd.Series:
            parts = [model.score(texts[i : i + 500]) for i in range(0, len(texts), 500)]
            return pd.Series(np.concatenate(parts) if parts else np.zeros(0))

        return scored(text)


def _odds(toxic: pd.Series, clean: pd.Series, n_toxic: int, n_clean: int) -> np.ndarray:
    """Smoothed log-odds of occurring in a toxic document; 0 where there is little to go by."""
    odds = np.log((toxic + 0.5) / (n_toxic + 1)) - np.log((clean + 0.5) / (n_clean + 1))
    return np.where((toxic >= LEAST_TEXTS) & (odds > 1), odds, 0.0)


def _count_marks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """In how many toxic and clean texts of each half every word and gram occurs."""
    for batch in text_slices(batches, "text", 1_000_000):
        counts = [Counter() for _ in range(4)]
        for text, group in zip(*(batch.column(c).to_pylist() for c in ("text", "group")), strict=True):
            words = set(WORD.findall((text or "").lower()))
            counts[group].update({mark for word in words for mark in word_marks(word)})
        for group, own in enumerate(counts):
            arrays = [pa.array(own, pa.string()), pa.array([group] * len(own), pa.int32()), pa.array(own.values(), pa.int64())]
            yield pa.RecordBatch.from_arrays(arrays, names=["mark", "group", "n"])


def fit(labelled: DataFrame, text: str, label: str, key: str) -> ToxicityModel:
    """Learn from ``labelled`` texts with a 0 or 1 in ``label``.

    The texts are split in two halves. The network is trained on windows whose
    evidence was counted in the other half, so it learns what evidence from
    unseen texts is worth. Without labelled texts of both kinds all score 0.5.
    """
    group = (F.pmod(F.xxhash64(key), F.lit(2)) * 2 + F.col(label)).cast("int").alias("group")
    rows = labelled.where(F.col(label).isin(0, 1)).select(F.col(text).alias("text"), group).persist()
    try:
        sizes = dict(rows.groupBy("group").count().collect())
        n = [sizes.get(i, 0) for i in range(4)]
        if not (n[0] + n[2]) or not (n[1] + n[3]):
            model = ToxicityModel(Evidence({}), Network())
            model.weights *= 0
            return model
        counted = rows.mapInArrow(_count_marks, "mark string, group int, n long").groupBy("mark")
        marks = counted.agg(*[F.sum(F.when(F.col("group") == i, F.col("n")).otherwise(0)).alias(f"n{i}") for i in range(4)])
        toxic, clean = F.col("n1") + F.col("n3"), F.col("n0") + F.col("n2")
        telling = (toxic + 0.5) / (n[1] + n[3] + 1) / ((clean + 0.5) / (n[0] + n[2] + 1))
        strong = marks.where((toxic >= LEAST_TEXTS) & (telling > 2)).orderBy(F.desc(telling * F.sqrt(toxic)), "mark")
        m = strong.limit(EVIDENCE).toPandas()
        both = Evidence(dict(zip(m["mark"], _odds(m.n1 + m.n3, m.n0 + m.n2, n[1] + n[3], n[0] + n[2]), strict=True)))
        other = [
            Evidence(dict(zip(m["mark"], _odds(m.n3, m.n2, n[3], n[2]), strict=True))),
            Evidence(dict(zip(m["mark"], _odds(m.n1, m.n0, n[1], n[0]), strict=True))),
        ]

        def windows(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for frame in frames:
                out = []
                for words, group in zip(frame["text"], frame["group"], strict=True):
                    x = other[group // 2].windows(words or "")
                    # windows without any evidence are all alike, so one of them stands for all
                    silent = np.flatnonzero(~x.any(axis=(1, 2)))
                    out += [(group % 2, window.tobytes()) for window in np.delete(x, silent[1:], axis=0)]
                yield pd.DataFrame(out, columns=["label", "window"])

        train = rows.mapInPandas(windows, "label int, window binary").toPandas()
        x = np.frombuffer(b"".join(train["window"]), np.float32).reshape(-1, WINDOW, 2)
        network = Network()
        network.train(x, train["label"].to_numpy())

        def summaries(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for frame in frames:
                for half in (0, 1):
                    own = frame[frame["group"] // 2 == half]
                    seen = ToxicityModel(other[half], network).summaries(own["text"])
                    yield pd.DataFrame({"label": own["group"] % 2, "seen": pd.Series(list(seen), own.index, object)})

        seen = rows.mapInPandas(summaries, "label int, seen array<double>").toPandas()
        model = ToxicityModel(both, network)
        model.weights = _logistic(np.stack(seen["seen"]), seen["label"].to_numpy())
        return model
    finally:
        rows.unpersist()


def _logistic(x: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Weights of a logistic regression, by Newton's method with a small penalty."""
    weights = np.zeros(x.shape[1])
    for _ in range(30):
        p = _sigmoid(x @ weights)
        curve = (x * (p * (1 - p))[:, None]).T @ x + 0.1 * np.eye(len(weights))
        weights = weights - np.linalg.solve(curve, x.T @ (p - labels) + 0.1 * weights)
    return weights


def learned(
    docs: DataFrame, labels: DataFrame, label: str, key: str = "doc_id", text: str = "text",
    rows: int = TRAINING_ROWS,
) -> ToxicityModel:
    """A model from at most ``rows`` labelled documents."""
    known = labels.where(F.col(label).isNotNull()).select(key, F.col(label).alias("__label"))
    sample = F.broadcast(hash_sample(known, key, rows))
    return fit(docs.select(key, text).join(sample, key), text, "__label", key)


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """A toxicity score for every document of the folder, with the fold that is held out."""
    docs, labels = table(spark, folder, "documents"), table(spark, folder, "labels")
    model = learned(docs, labels.where(~held_out("doc_id", 5, 0)), "toxic")
    scored = docs.select("doc_id", held_out("doc_id", 5, 0).alias("held_out"), model.column("text").alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
