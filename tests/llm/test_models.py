"""Held-out accuracy of the trained operators, and odd rows."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from salesprep.llm import language, quality, toxicity


def area_under_curve(labels: np.ndarray, scores: np.ndarray) -> float:
    """The chance that a row labelled 1 scores above one labelled 0."""
    above = scores[labels == 1][:, None] - scores[labels == 0]
    return float((above > 0).mean() + (above == 0).mean() / 2)


def test_languages_of_held_out_documents(spark, mid_dir):
    found = language.document_languages(spark, mid_dir).where("held_out")
    docs = spark.read.parquet(f"{mid_dir}/documents.parquet").select("doc_id", "lang")
    rows = found.join(docs.where("lang is not null"), "doc_id").collect()
    assert np.mean([r.lang_pred == r.lang for r in rows]) > 0.98


@pytest.mark.parametrize("query, label, least", [
    (quality.document_quality, "quality", 0.97),
    (toxicity.document_toxicity, "toxic", 0.8),
])
def test_scores_of_held_out_documents(spark, mid_dir, query, label, least):
    labels = spark.read.parquet(f"{mid_dir}/labels.parquet").where(F.col(label).isNotNull())
    rows = query(spark, mid_dir).where("held_out").join(labels, "doc_id").toPandas()
    assert area_under_curve(rows[label].to_numpy(), rows["score"].to_numpy()) > least


def test_a_rare_language_gets_a_profile(spark):
    rows = [(i, "the cat sat on the mat", "en") for i in range(3000)] + [(5000, "êtes-vous là", "fr")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    assert language.learned(docs, "doc_id", "text", "lang", rows=20).names == ["en", "fr"]


def test_network_slopes_match_differences():
    net = toxicity.Network(hidden=3)
    net.weights = {name: w.astype(float) for name, w in net.weights.items()}
    draw = np.random.default_rng(0)
    x, labels = draw.normal(size=(4, 5, 2)), np.array([0, 1, 1, 0])

    def loss() -> float:
        p = 1 / (1 + np.exp(-net.logits(x)))
        return -np.mean(np.log(np.where(labels == 1, p, 1 - p)))

    for name, slopes in net.gradients(x, labels).items():
        place = (0,) * slopes.ndim
        around = []
        for step in (1e-3, -2e-3):
            net.weights[name][place] += step
            around.append(loss())
        net.weights[name][place] += 1e-3
        assert slopes[place] == pytest.approx((around[0] - around[1]) / 2e-3, abs=1e-4)


def test_odd_rows_get_defined_scores(odd_docs, no_docs):
    model = language.learned(odd_docs, "doc_id", "text", "lang")
    found = {r.doc_id: r.p for r in odd_docs.select("doc_id", model.column("text").alias("p")).collect()}
    assert found[1].lang_pred == "en" and found[7].lang_pred == "fr"
    assert all(tuple(found[i]) == ("und", 0.0) for i in (2, 3, 4))
    labels = odd_docs.select("doc_id", (F.col("doc_id") % 2).alias("good"))
    for module in (quality, toxicity):
        scores = module.learned(odd_docs, labels, "good").column("text")
        rows = odd_docs.select(scores.alias("p")).collect()
        assert len(rows) == 7 and all(0 <= r.p <= 1 for r in rows)
        none = module.learned(no_docs, labels, "good")
        assert {r.p for r in odd_docs.select(none.column("text").alias("p")).collect()} == {0.5}
    assert language.learned(no_docs, "doc_id", "text", "lang").predict("text") == ("und", 0.0)
    assert {model.predict(text) for text in ("½", "²", "Ⅷ", "٣ _", "\u0301")} == {("und", 0.0)}


def test_isotonic_curve_pools_what_falls():
    got = quality.isotonic(np.arange(4), np.array([0.0, 0.6, 0.2, 1.0]), np.array([1, 1, 1, 1]))
    assert got.tolist() == pytest.approx([0, 0.4, 0.4, 1])
