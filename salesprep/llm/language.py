"""Language identification by rank-order profiles of letter n-grams.

A profile lists the most frequent one- to three-letter grams of a language,
most frequent first. A document's own list is compared with each profile: every
gram costs the difference of its two places, or the full length of a profile
where it is missing. The language with the smallest sum wins.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from salesprep.llm.common import held_out, ranked, table, text_slices

PROFILE = 300
TRAINING_ROWS = 4000
UNKNOWN = "und"
NOT_LETTERS = regex.compile(r"\P{L}+")
LETTER_BITS = 21  # enough for any character; three of them fit one number


def letter_grams(text: str) -> tuple[np.ndarray, np.ndarray]:
    """The one- to three-letter grams of a text and how often each occurs.

    Words are lower-cased and set apart by one space, which belongs to the
    grams at a word's start and end but is no gram itself.
    """
    words = NOT_LETTERS.sub(" ", text.lower()).strip()
    if not words:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    one = np.frombuffer(f" {words} ".encode("utf-32-le"), np.uint32).astype(np.int64)
    two = (one[:-1] << LETTER_BITS) + one[1:]
    three = (two[:-1] << LETTER_BITS) + one[2:]
    grams, counts = np.unique(np.concatenate((one[one != 32], two, three)), return_counts=True)
    return grams, counts


def most_frequent(grams: np.ndarray, counts: np.ndarray, n: int = PROFILE) -> np.ndarray:
    """The ``n`` grams with the highest counts, highest first; equal ones by their letters."""
    return grams[np.lexsort((grams, -counts))[:n]]


def profiles(docs: DataFrame, text: str, lang: str) -> dict[str, np.ndarray]:
    """A profile for each language of the labelled ``docs``.

    Grams are counted by Spark; only the profiles themselves are collected.
    """

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, text):
            frames = []
            for words, name in zip(*(batch.column(c).to_pylist() for c in (text, lang)), strict=True):
                grams, counts = letter_grams(words or "")
                frames.append(pd.DataFrame({"lang": name, "gram": grams, "n": counts}))
            total = pd.concat(frames).groupby(["lang", "gram"], as_index=False)["n"].sum()
            yield pa.RecordBatch.from_pandas(total, preserve_index=False)

    counted = docs.select(text, lang).mapInArrow(count, "lang string, gram long, n long")
    total = counted.groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    order = Window.partitionBy("lang").orderBy(F.desc("n"), "gram")
    top = total.withColumn("place", F.row_number().over(order)).where(F.col("place") <= PROFILE).toPandas()
    return {name: own.sort_values("place")["gram"].to_numpy() for name, own in top.groupby("lang")}


class LanguageModel:
    """Compares texts with the profiles of known languages."""

    def __init__(self, known: dict[str, np.ndarray]):
        self.names = sorted(known)
        self.grams = np.unique(np.concatenate([known[n] for n in self.names] or [np.zeros(0, np.int64)]))
        self.places = np.full((len(self.names), len(self.grams) + 1), -1)
        for row, name in enumerate(self.names):
            self.places[row, np.searchsorted(self.grams, known[name])] = np.arange(len(known[name]))

    def predict(self, text: str) -> tuple[str, float]:
        """The nearest language and how near it is, from 0 to 1.

        The score is 1 if the document's list equals the profile and 0 if they
        share no gram. Equal distances go to the first name in the alphabet.
        A text without letters is ``und`` with score 0.
        """
        own = most_frequent(*letter_grams(text))
        if not len(own) or not self.names:
            return UNKNOWN, 0.0
        at = np.searchsorted(self.grams, own)
        known = self.grams[np.minimum(at, len(self.grams) - 1)] == own
        places = self.places[:, np.where(known, at, len(self.grams))]
        away = np.where(places < 0, PROFILE, np.abs(places - np.arange(len(own)))).sum(axis=1)
        best = int(np.argmin(away))
        return self.names[best], 1 - float(away[best]) / (PROFILE * len(own))

    def column(self, text: str) -> Column:
        """A column with ``lang_pred`` and ``score`` for a text column."""
        model = self

        @F.pandas_udf("lang_pred string, score double")
        def predicted(texts: pd.Series) -> pd.DataFrame:
            found = [model.predict(t or "") for t in texts]
            return pd.DataFrame(found, columns=["lang_pred", "score"])

        return predicted(text)


def learned(docs: DataFrame, key: str, text: str, lang: str, rows: int = TRAINING_ROWS) -> LanguageModel:
    """A model of the languages in stored ``docs``, from at most ``rows`` documents of each."""
    labelled = docs.where(F.col(lang).isNotNull())
    numbered = ranked(labelled.select(key, lang), [lang], [key], "__place")
    chosen = numbered.where(F.col("__place") < rows).select(key, lang).distinct()
    return LanguageModel(profiles(labelled.join(F.broadcast(chosen), [key, lang]), text, lang))


def training_part(docs: DataFrame) -> DataFrame:
    """Documents that languages may be learned from: three of four folds."""
    return docs.where(~held_out("doc_id", 4, 2))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document of the folder, with the fold that is held out."""
    docs = table(spark, folder, "documents")
    model = learned(training_part(docs), "doc_id", "text", "lang")
    predicted = docs.select("doc_id", model.column("text").alias("found"))
    return predicted.select("doc_id", held_out("doc_id", 4, 2).alias("held_out"), "found.*")
