"""Stages of the corpus pipeline on documents without ids or with repeated ones."""

from __future__ import annotations

import random

import corpus_pipeline


def test_ids_decide_nothing_about_other_documents(spark, tmp_path):
    """Invented texts: what goes depends on a document's own text, not on its id."""
    draw = random.Random(8)
    a, b, c, d, e, leaked = (" ".join(f"w{draw.randrange(10**6)}" for _ in range(60)) for _ in range(6))
    rows = [(None, a), (None, b), (None, b), (1, c), (1, d), (2, c), (2, e), (3, a), (None, leaked), (3, leaked + " end")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    one = corpus_pipeline.one_of_each(spark, docs.where(~docs.text.startswith(leaked)), str(tmp_path))
    assert one.columns == docs.columns
    assert sorted(map(tuple, one.collect()), key=str) == sorted([(3, a), (None, b), (1, c), (1, d), (2, e)], key=str)

    spark.createDataFrame([(1, leaked)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    clean = corpus_pipeline.uncontaminated(spark, docs, str(tmp_path))
    assert clean.columns == docs.columns
    assert sorted(map(tuple, clean.collect()), key=str) == sorted(rows[:8], key=str)
