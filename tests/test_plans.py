"""Physical plans: built-in expressions only, no cross products, pruned scans."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from salesprep.operators.combine import left_join, mark_possible_repeat, null_safe_left_join
from salesprep.plans import detail, feeds, quality, reports, returns, summary


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


CORE = [
    feeds.orders_union, feeds.file_orders_union, detail.sales_detail, detail.returns_detail,
    summary.annual_vs_quota, summary.returns_annual, reports.top_products_by_sales,
    reports.region_year_rollup, returns.return_rate_by_region_year, quality.late_order_lines,
    quality.cross_feed_conflicts, quality.product_catalog,
]


@pytest.mark.parametrize("query", CORE, ids=lambda q: q.__name__)
def test_no_python_and_no_cross_product(spark, small_dir, query):
    text = plan_text(query(spark, small_dir))
    for forbidden in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert forbidden not in text


def test_null_order_ids_filtered_in_the_scan(spark, small_dir):
    text = plan_text(feeds.central_feed_clean(spark, small_dir))
    assert "PushedFilters: [IsNotNull(order_id)]" in text


def test_summary_reads_only_needed_columns(spark, small_dir):
    text = plan_text(summary.annual_vs_quota(spark, small_dir))
    schemas = [part.split(">")[0] for part in text.split("ReadSchema: struct<")[1:]]
    central = [s for s in schemas if "order_year" in s]
    assert central and all("state" not in s and "product:" not in s for s in central)


def test_top_k_limits_before_the_shuffle(spark, small_dir):
    text = plan_text(reports.top_products_by_sales(spark, small_dir))
    assert "WindowGroupLimit" in text and "Partial" in text


def test_null_keys_spread_over_the_join_shuffle(spark, small_dir):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        text = plan_text(detail.sales_detail(spark, small_dir))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert "__spread" in text and "SortMergeJoin" in text


def test_null_keys_do_not_gather_in_one_task(spark):
    # made-up lines: a third of them have no order id
    rows = [(i, None if i % 3 == 0 else f"o{i}", "p1") for i in range(6000)]
    left = spark.createDataFrame(rows, "row_id bigint, order_id string, product_id string")
    right = spark.createDataFrame([(f"o{i}", "p1", i) for i in range(0, 6000, 7)],
                                  "order_id string, product_id string, claim_id bigint")
    conf = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.enabled": "false",
            "spark.sql.shuffle.partitions": "16"}
    old = {k: spark.conf.get(k) for k in conf}
    for k, v in conf.items():
        spark.conf.set(k, v)
    try:
        joined = null_safe_left_join(left, right, ["order_id", "product_id"], spread_by=["row_id"])
        sizes = [r["count"] for r in joined.groupBy(F.spark_partition_id()).count().collect()]
        assert sum(sizes) == 6000
        assert max(sizes) < 2000 / 4
    finally:
        for k, v in old.items():
            spark.conf.set(k, v)


@pytest.fixture
def no_small_joins(spark):
    """Joins as they are planned where no side is small enough to broadcast."""
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def shuffled_rows(df) -> int:
    """Rows that the shuffles of ``df`` wrote when it last ran."""
    df.collect()
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "isFinalPlan=true" in plan
    seen, waiting = [], [df._jdf.queryExecution().executedPlan().finalPhysicalPlan()]
    while waiting:
        node = waiting.pop()
        if node.nodeName() == "Exchange":
            seen.append(node.metrics().apply("shuffleRecordsWritten").value())
        below = [node.plan()] if node.nodeName() in ("ShuffleQueryStage", "BroadcastQueryStage") else []
        waiting += below or [node.children().apply(i) for i in range(node.children().size())]
    return sum(seen)


def test_lines_without_a_match_are_not_shuffled(spark, no_small_joins):
    # made-up lines: one in a hundred has a claim, some have no order id
    lines = spark.range(20000).selectExpr("id row_id", "if(id % 7 = 0, null, concat('o', id)) order_id", "'p' product_id")
    claims = spark.range(0, 20000, 100).selectExpr("concat('o', id) order_id", "'p' product_id", "id claim_id")
    keys = ["order_id", "product_id"]
    joined = left_join(lines, claims, keys, spread_by=["row_id"], few_matches=True)
    plain = left_join(lines, claims, keys)
    assert joined.schema == plain.schema
    assert sorted(joined.collect(), key=str) == sorted(plain.collect(), key=str)
    assert shuffled_rows(joined) < 2000 < 20000 <= shuffled_rows(plain)


def test_possible_repeats_include_every_repeat_and_few_others(spark):
    single = [(i, f"o{i}") for i in range(2000)]
    repeated = [(-1, "x"), (-2, None), (None, None)]
    rows = spark.createDataFrame(single + repeated * 2, "n long, o string")
    marked = [(r.n, r.o) for r in mark_possible_repeat(rows, ["n", "o"], "maybe").where("maybe").collect()]
    assert all(marked.count(row) == 2 for row in repeated)
    assert len(marked) < 20


def test_groups_are_built_of_possible_repeats_only(spark):
    rows = [("w", f"o{i}", "p", i) for i in range(500)] + [("w", "o1", "p", 1), ("w", "o2", "p", 900), ("w", None, "p", 3), ("w", None, "p", 4)]
    groups = quality.repeated_lines(spark.createDataFrame(rows, "feed string, order_id string, product_id string, row_id long"))
    assert {(r.order_id, r["rows"], r.distinct_rows) for r in groups.collect()} == {("o1", 2, 1), ("o2", 2, 2)}
    assert "bitmap_construct_agg" in groups._jdf.queryExecution().optimizedPlan().toString()
