"""Properties over generated inputs: sizes add up, nothing is lost or invented."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from salesprep.operators.combine import null_safe_left_join, right_join, union_by_name, unpivot

SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])

keys = st.sampled_from(["o1", "o2", "o3", None])
products = st.sampled_from(["p1", "p2"])
amounts = st.one_of(st.none(), st.floats(min_value=-1000, max_value=1000, allow_nan=False).map(lambda x: round(x, 2)))
discounts = st.one_of(st.none(), st.sampled_from([0.0, 10.0, 16.5, 17.0, 17.5, 18.0, 18.5, 30.0]))

line_rows = st.lists(st.tuples(st.integers(1, 50), keys, products, amounts, discounts), max_size=25)
claim_rows = st.lists(st.tuples(st.integers(1, 9), keys.filter(lambda k: k is not None), products,
                                st.sampled_from(["Defective", None])), max_size=10)

LINE_SCHEMA = "row_id bigint, order_id string, product_id string, sales double, discount double"


def as_lines(spark, rows):
    df = spark.createDataFrame(rows, LINE_SCHEMA)
    return df.select(
        "row_id", "order_id", "product_id", F.lit("West").alias("region"), F.lit("Ohio").alias("state"),
        F.lit("Pen").alias("product_name"), "sales", F.lit(1).alias("quantity"), "discount",
        F.lit(0.5).alias("profit"), F.lit("2016-01-04").cast("date").alias("order_date"),
        F.lit("2016-01-09").cast("date").alias("ship_date"),
    )


def as_claims(spark, rows):
    df = spark.createDataFrame(rows, "claim_id bigint, order_id string, product_id string, return_reason string")
    return df.select("*", F.lit("Box - Desk A").alias("notes"),
                     F.lit("2016-02-01 10:00:00").cast("timestamp").alias("reported_at"))


@SETTINGS
@given(a=line_rows, b=line_rows)
def test_union_sizes_add_up(spark, a, b):
    assert union_by_name([as_lines(spark, a), as_lines(spark, b)]).count() == len(a) + len(b)


@SETTINGS
@given(rows=st.lists(st.tuples(st.sampled_from(["E", "W"]), amounts, amounts, amounts), max_size=10))
def test_unpivot_gives_rows_times_columns(spark, rows):
    df = spark.createDataFrame(rows, "region string, y1 double, y2 double, y3 double")
    assert unpivot(df, ["region"], {"y1": 1, "y2": 2, "y3": 3}, "year", "v", "int").count() == 3 * len(rows)


@SETTINGS
@given(lines=line_rows, claims=claim_rows)
def test_left_join_keeps_every_left_row(spark, lines, claims):
    left, right = as_lines(spark, lines), as_claims(spark, claims)
    joined = null_safe_left_join(left, right, ["order_id", "product_id"], spread_by=["row_id"])
    matched = {}
    for c in claims:
        matched[(c[1], c[2])] = matched.get((c[1], c[2]), 0) + 1
    expected = sum(max(1, matched.get((r[1], r[2]), 0)) if r[1] is not None else 1 for r in lines)
    assert joined.count() == expected
    assert joined.select("row_id").distinct().count() == len({r[0] for r in lines})


def test_right_join_of_few_matches_shuffles_only_those(spark):
    left = spark.range(1000).select(F.when(F.col("id") > 5, F.col("id").cast("string")).alias("k"), F.col("id").alias("l"))
    right = spark.createDataFrame([("7", 1), ("7", 2), ("x", 3), (None, 4)], "k string, r int").hint("merge")
    got = right_join(left, right, ["k"], few_matches=True)
    assert sorted(map(str, map(tuple, got.collect()))) == sorted(map(str, map(tuple, right_join(left, right, ["k"]).collect())))
    assert "LeftSemi" not in got._jdf.queryExecution().executedPlan().toString()
