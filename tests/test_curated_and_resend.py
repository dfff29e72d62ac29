"""The curated table, corrected lines, the returns reserve and growth on small hand-written rows."""

from __future__ import annotations

import datetime as dt

import pytest
from salesprep.plans import feeds, reports
from salesprep.plans.detail import build_sales_detail
from salesprep.plans.quality import one_row_per_delivery
from salesprep.sources.tables import Sources


def test_rows_without_copies_are_delivered_once_too(spark):
    """Invented deliveries: a repeated row, two rows without an id, and the same id in two feeds."""
    names = ", ".join(f"{n} {t}" for n, t in feeds.LINE_COLUMNS)
    ids = [("w", 1), ("w", 1), ("w", 2), ("e", 2), ("e", None), ("e", None)]
    rows = spark.createDataFrame([(f, i, *[None] * (len(feeds.LINE_COLUMNS) - 1)) for f, i in ids], f"feed string, {names}")
    got = one_row_per_delivery(rows, few_copies=True)
    assert got.columns == one_row_per_delivery(rows).columns
    assert sorted(map(str, ((r.feed, r.row_id) for r in got.collect()))) == sorted(map(str, set(ids)))


def test_pairs_count_orders_not_lines(spark):
    rows = [(f"o{i}", p) for i in range(3) for p in ("a", "b", "b")] + [("o9", "a"), (None, "a"), (None, "b"), ("o8", None)]
    lines = spark.createDataFrame(rows, "order_id string, product_id string")
    got = [tuple(r) for r in reports.product_pairs(lines, min_orders=3).collect()]
    assert got == [("a", "b", 3, 4, 3, 3 * 5 / (4 * 3))]
    assert reports.product_pairs(lines, min_orders=4).count() == 0


def test_own_states_and_exact_amounts(spark, small_dir):
    src = Sources.from_folder(spark, small_dir)
    detail = build_sales_detail(src, states={"Texas": "TX"}, money_type="decimal(18,2)")
    assert dict(detail.dtypes)["sales"] == dict(detail.dtypes)["profit"] == "decimal(18,2)"
    states = {r.state for r in detail.filter("region = 'Central'").select("state").distinct().collect()}
    assert "TX" in states and "Texas" not in states
