"""Backlog, names, deliveries, prices and likely lines on small inputs with known answers.

All orders and claims are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import math

import pandas as pd
import pytest
from salesprep.plans import deliveries, returns
from salesprep.sources.sinks import ensure_database, table_locations, work_path, write_table


def day(text):
    return dt.date.fromisoformat(text) if text else None


LINE = "feed string, row_id long, state string, quantity int"


def test_a_delivery_brings_stored_lines_up_to_date(spark):
    before = [("w", 1, "TX", 1), ("w", 2, "TX", None), ("w", 3, None, 5), ("w", 4, "x", 4), ("w", 4, "x", 4), ("e", 1, "TX", 1)]
    after = [("w", 1, "TX", 1), ("w", 2, None, 2), ("w", 3, "5", None), ("w", 5, None, None), ("w", 5, None, None), ("e", 1, "tx", 1)]
    ensure_database(spark, "deliveries", work_path(spark, "deliveries"))
    table = "deliveries.lines"
    write_table(spark.createDataFrame(before, LINE), table, path=table_locations(spark, [table])[table])
    new = spark.createDataFrame(after, LINE)
    changes = deliveries.delivery_changes(spark.table(table), new).persist()
    assert {(r.feed, r.row_id, r.change, tuple(r.changed_columns or ())) for r in changes.collect()} == {
        ("w", 2, "changed", ("quantity", "state")), ("w", 3, "changed", ("quantity", "state")),
        ("w", 4, "withdrawn", ()), ("w", 5, "added", ()), ("e", 1, "changed", ("state",)),
    }
    plan = deliveries.delivery_changes(spark.table(table), new)._jdf.queryExecution().optimizedPlan().toString()
    assert "bitmap_construct_agg" in plan  # only lines that may have changed are shuffled whole
    deliveries.apply_delivery(spark, table, new, changes)
    assert sorted(map(tuple, spark.table(table).collect()), key=str) == sorted(set(after), key=str)
    assert deliveries.delivery_changes(spark.table(table), new).count() == 0


def test_chances_equal_the_whole_binomial_sum():
    cases = [(1, 3, 0.1), (4, 10, 0.2), (30, 200, 0.05), (10, 10, 0.9), (5, 5, 1.0), (3000, 40_000, 0.07)]
    got = returns.at_least(*(pd.Series(values) for values in zip(*cases, strict=True)))
    for (k, n, p), chance in zip(cases, got, strict=True):
        whole = math.fsum(math.exp(math.lgamma(n + 1) - math.lgamma(i + 1) - math.lgamma(n - i + 1) + i * math.log(p)
                                   + (n - i) * math.log1p(-p)) for i in range(k, n + 1)) if p < 1 else 1.0
        assert chance == pytest.approx(whole, rel=1e-8)
