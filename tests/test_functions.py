"""Edge cases of the column functions and operators, under both ANSI settings."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from salesprep.functions import columns as C
from salesprep.functions import (
    date_from_parts,
    digits_and_dots_number,
    discount_band,
    label_when,
    map_values_expr,
    normalized_name,
    parse_number,
    plain_number,
    presence_flag,
    split_piece,
    strict_decimal,
    strict_iso_date,
    strict_whole_number,
)
from salesprep.operators.clean import (
    cast_columns,
    exclude_range,
    fill_nulls,
    filter_not_null,
    rename_columns,
    split_columns,
    trim_columns,
)
from salesprep.operators.combine import (
    inner_join,
    left_join,
    null_safe_left_join,
    union_by_name,
    union_by_position,
    unpivot,
)
from salesprep.plans.detail import notes_parts


@pytest.fixture(params=["true", "false"], ids=["ansi", "legacy"])
def ansi(spark, request):
    old = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", request.param)
    yield request.param
    spark.conf.set("spark.sql.ansi.enabled", old)


def values(df, col="v"):
    return [r[col] for r in df.collect()]


def test_date_from_parts(spark, ansi):
    rows = [(2020, 3, 7), (2020, 2, 30), (2020, None, 7), (20, 3, 7), (2016, 2, 29),
            (2015, 2, 29), (2016, 4, 31), (2016, 1, 32), (2016, 13, 1), (2016, 1, 0), (None, 1, 1)]
    df = spark.createDataFrame(rows, "y int, m int, d int").select(
        date_from_parts("y", "m", "d").alias("v")
    )
    assert values(df) == [dt.date(2020, 3, 7), None, None, None, dt.date(2016, 2, 29),
                          None, None, None, None, None, None]


def test_number_rules(spark, ansi):
    texts = ["USD 1,234.50", "-12.50", "1.2345E+03", " 12.50 ", "n/a", "", "1.2.3", "$9.99", "(7.00)",
             "1d", "NaN", "+3", ".5"]
    df = spark.createDataFrame([(t,) for t in texts], "s string").select(
        digits_and_dots_number("s").alias("table"), plain_number("s").alias("file"),
        parse_number("s", keep_sign=True).alias("signed"),
    )
    rows = df.collect()
    assert [r.table for r in rows] == [1234.5, 12.5, 1.234503, 12.5, None, None, None, 9.99, 7.0,
                                      1.0, None, 3.0, 0.5]
    assert [r.file for r in rows] == [None, -12.5, 1234.5, 12.5, None, None, None, None, None,
                                     None, None, 3.0, 0.5]
    assert rows[1].signed == -12.5


def test_strict_text_conversions(spark, ansi):
    rows = [(" 153.86", "3", "2016-03-07"), ("-26.63", "3.0", "2016-02-30"), ("", " 12 ", "2016-3-7"),
            ("1e3", "x", " 2016-12-31 "), (None, None, None)]
    df = spark.createDataFrame(rows, "a string, q string, d string").select(
        strict_decimal("a").alias("a"), strict_whole_number("q").alias("q"), strict_iso_date("d").alias("d")
    )
    got = [tuple(r) for r in df.collect()]
    assert got == [(153.86, 3, dt.date(2016, 3, 7)), (-26.63, None, None), (None, 12, None),
                   (None, None, dt.date(2016, 12, 31)), (None, None, None)]


def test_notes_split(spark, ansi):
    # made-up claim notes for the test
    notes = ["a - b", "a", "a-b - c", "a-", None, "x - Ana-Lu", "note – Desk", "-x"]
    df = spark.createDataFrame([(n,) for n in notes], "notes string")
    parts = notes_parts(F.col("notes"))
    got = [tuple(r) for r in df.select(parts["return_notes"], parts["approver"]).collect()]
    assert got == [("a ", "b"), ("a", None), ("a", "b"), ("a", ""), (None, None), ("x ", "Ana"),
                   ("note – Desk", None), ("", "x")]


def test_map_values_is_single_pass(spark):
    df = spark.createDataFrame([("a",), ("b",), ("A",), (None,)], "v string")
    out = df.select(map_values_expr("v", {"a": "b", "b": "c"}).alias("v"))
    assert values(out) == ["b", "c", "A", None]


def test_labels_and_flags(spark):
    df = spark.createDataFrame([("x",), (None,)], "r string")
    got = df.select(presence_flag("r").alias("p"), label_when(presence_flag("r")).alias("l")).collect()
    assert [tuple(r) for r in got] == [(True, "Yes"), (False, "No")]


def test_split_piece_literal_separator(spark):
    df = spark.createDataFrame([("a.b.c",)], "s string")
    assert df.select(split_piece("s", ".", 1).alias("v")).first().v == "b"


def test_discount_band_and_names(spark):
    df = spark.createDataFrame([(None,), (0.0,), (10.0,), (10.5,), (20.0,), (30.0,), (30.5,)], "d double")
    assert values(df.select(discount_band("d").alias("v"))) == [
        "none", "none", "0-10", "10-20", "10-20", "20-30", "30+"
    ]
    names = spark.createDataFrame([("  Big\tRED  box ",), ("ÉCRAN  x",)], "n string")
    assert values(names.select(normalized_name("n").alias("v"))) == ["big red box", "écran x"]


def test_exclude_range_drops_bounds_and_nulls(spark, ansi):
    df = spark.createDataFrame([(16.5,), (17.0,), (17.5,), (18.0,), (18.5,), (None,)], "d double")
    assert values(exclude_range(df, "d", 17, 18), "d") == [16.5, 18.5]


def test_cleaning_operators_keep_odd_names(spark):
    df = spark.createDataFrame([(1, None, " x ", "a-b"), (2, "id", "y", None)],
                               "`Order ID` int, `Returned?` string, `2015` string, `a.b` string")
    out = fill_nulls(df, {"Returned?": "No"})
    out = trim_columns(out, ["2015"])
    out = split_columns(out, "a.b", "-", ["left", "right"])
    out = cast_columns(out, {"Order ID": "string"})
    out = rename_columns(out, {"Order ID": "order id", "missing": "x"})
    out = filter_not_null(out, ["order id"])
    assert out.columns == ["order id", "Returned?", "2015", "a.b", "left", "right"]
    assert [tuple(r) for r in out.collect()] == [("1", "No", "x", "a-b", "a", "b"),
                                                 ("2", "id", "y", None, None, None)]
    with pytest.raises(ValueError):
        rename_columns(df, {"Order ID": "2015"})


def test_empty_input_keeps_schema(spark):
    df = spark.createDataFrame([], "`Order ID` string, `Returned?` string")
    out = filter_not_null(trim_columns(df, ["Returned?"]), ["Order ID"])
    assert out.columns == ["Order ID", "Returned?"] and out.count() == 0


def test_unpivot_keeps_null_and_widens(spark):
    df = spark.createDataFrame([("East", 1, None), ("West", 2, 2.5)], "region string, a int, b double")
    out = unpivot(df, ["region"], {"a": 2015, "b": 2016}, "year", "quota", "int")
    assert out.count() == 4
    assert dict(out.dtypes)["quota"] == "double"
    assert ("East", 2016, None) in [tuple(r) for r in out.collect()]


def test_unions_check_widths_and_names(spark):
    a = spark.createDataFrame([(1, "x")], "id int, s string")
    b = spark.createDataFrame([("y", 2)], "s string, id int")
    assert [tuple(r) for r in union_by_name([a, b]).collect()] == [(1, "x"), (2, "y")]
    with pytest.raises(ValueError):
        union_by_position([a, spark.createDataFrame([(1,)], "id int")])
    with pytest.raises(Exception):
        union_by_name([a, spark.createDataFrame([(1,)], "id int")]).collect()


def test_joins_multiply_and_never_match_null(spark):
    lines = spark.createDataFrame([("o1", "p1", 1.0), ("o1", "p1", 2.0), (None, "p1", 3.0)],
                                  "order_id string, product_id string, sales double")
    claims = spark.createDataFrame([("o1", "p1", "Defective"), ("o1", "p1", None), (None, "p1", "x")],
                                   "order_id string, product_id string, return_reason string")
    joined = left_join(lines, claims, ["order_id", "product_id"])
    assert joined.count() == 5
    safe = null_safe_left_join(lines, claims, ["order_id", "product_id"])
    assert sorted(map(tuple, safe.collect()), key=str) == sorted(map(tuple, joined.collect()), key=str)
    labelled = safe.select(label_when(presence_flag("return_reason")).alias("l"))
    assert sorted(values(labelled, "l")) == ["No", "No", "No", "Yes", "Yes"]
    quota = spark.createDataFrame([("o1", 7)], "key string, q int")
    inner = inner_join(lines, quota, {"order_id": "key"})
    assert inner.count() == 2 and "key" not in inner.columns


def test_numbers_end_where_the_text_ends(spark):
    df = spark.createDataFrame([("12.5",), ("12.5\n",), ("7\n",)], "v string")
    got = df.select(C.plain_number("v"), C.strict_decimal("v"), C.strict_whole_number("v")).collect()
    assert [tuple(r) for r in got] == [(12.5, 12.5, None), (None, None, None), (None, None, None)]


def test_parse_number_leaves_numbers_alone(spark):
    df = spark.createDataFrame([(1.0e7, "1,000"), (-12.5, "-3")], "n double, t string")
    got = df.select(C.parse_number("n"), C.parse_number("t"), C.parse_number("t", keep_sign=True)).collect()
    assert [tuple(r) for r in got] == [(1.0e7, 1000.0, 1000.0), (-12.5, 3.0, -3.0)]


def test_fill_nulls_keeps_the_column_type(spark):
    from salesprep.operators.clean import fill_nulls

    df = spark.createDataFrame([("n/a", None), (None, 1)], "t string, n int")
    filled = fill_nulls(df, {"t": 0, "n": 5})
    assert [tuple(r) for r in filled.collect()] == [("n/a", 5), ("0", 1)]
    assert filled.dtypes == df.dtypes
