"""A document table with the odd rows that every text operator must take."""

from __future__ import annotations

import pytest


@pytest.fixture(scope="session")
def odd_docs(spark):
    rows = [
        (1, "The cat sat on the mat and looked at the dog", "en", 7),
        (2, None, None, None),
        (3, "", "en", 7),
        (4, "1234 !!! ...", None, 7),
        (5, "word " * 30_000, "en", 7),
        (6, "The cat sat on the mat and looked at the dog", "en", 7),
        (7, "Êtes-vous là? 😀  \t\r\n fin", "fr", 7),
    ]
    # score is a column that operators also return
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, score int")


@pytest.fixture(scope="session")
def no_docs(odd_docs):
    return odd_docs.limit(0)
