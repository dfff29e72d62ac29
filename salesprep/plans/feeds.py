"""Conforming the four regional feeds into one order-line table.

Two rule sets exist because the business ran two versions of the job, and a
third keeps what both would lose:

* the *catalog* rules (``central_feed_clean``, ``orders_union``) overwrite
  Central's region, read its sales text by keeping digits and dots only and
  recode two state names;
* the *file* rules (``file_orders_union``) fill Central's region only where
  it is missing, read sales text as a plain signed number and recode nine
  state names;
* the *curated* rules overwrite the region, read sales text as a plain signed
  number or, failing that, by its digits and dots, and recode no state.

Each job's state names can be replaced by a caller's own (``states``), and
amounts can be exact decimals instead of doubles (``money_type``).

Every feed is conformed to :data:`LINE_COLUMNS` before the union, so columns
meet by name and type and never by position. The union itself is a narrow
operation: no shuffle, and filters on the result are pushed into each scan.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salesprep.functions.columns import (
    date_from_parts,
    digits_and_dots_number,
    map_values_expr,
    plain_number,
    strict_decimal,
    strict_iso_date,
    strict_whole_number,
)
from salesprep.operators.combine import union_by_name
from salesprep.sources.tables import FEEDS, Sources

# Conformed order-line columns and their types, in output order.
LINE_COLUMNS = (
    ("row_id", "bigint"),
    ("order_id", "string"),
    ("product_id", "string"),
    ("region", "string"),
    ("state", "string"),
    ("product_name", "string"),
    ("sales", "double"),
    ("quantity", "int"),
    ("discount", "double"),
    ("profit", "double"),
    ("order_date", "date"),
    ("ship_date", "date"),
)
LINE_NAMES = tuple(n for n, _ in LINE_COLUMNS)

# State name to two-letter code used by the catalog job.
CATALOG_STATE_CODES = {"California": "CA", "New York": "NY"}

# State name to two-letter code used by the file job.
FILE_STATE_CODES = {
    "California": "CA",
    "New York": "NY",
    "Texas": "TX",
    "Florida": "FL",
    "Illinois": "IL",
    "Pennsylvania": "PA",
    "Ohio": "OH",
    "Georgia": "GA",
    "North Carolina": "NC",
}

# The region each feed is meant to carry.
FEED_REGIONS = {
    "orders_central": "Central",
    "orders_west": "West",
    "orders_east": "East",
    "orders_south": "South",
}


def central_order_date() -> Column:
    """Order date of a raw Central row, built from its three parts."""
    return date_from_parts("order_year", "order_month", "order_day")


def central_ship_date() -> Column:
    """Ship date of a raw Central row, built from its three parts."""
    return date_from_parts("ship_year", "ship_month", "ship_day")


def _conformed(exprs: dict[str, Column], money_type: str) -> list[Column]:
    types = dict(LINE_COLUMNS) | {"sales": money_type, "profit": money_type}
    return [exprs[n].try_cast(t).alias(n) for n, t in types.items()]


def central_columns(
    rules: str, states: Mapping[str, str] | None = None, money_type: str = "double"
) -> list[Column]:
    """:data:`LINE_COLUMNS` of the raw Central export under one job's rules."""
    if rules == "catalog":
        region = F.lit("Central")
        sales = digits_and_dots_number("sales")
        codes = CATALOG_STATE_CODES
    elif rules == "file":
        region = F.coalesce(F.col("region"), F.lit("Central"))
        sales = plain_number("sales")
        codes = FILE_STATE_CODES
    elif rules == "curated":
        region = F.lit("Central")
        sales = F.coalesce(plain_number("sales"), digits_and_dots_number("sales"))
        codes = {}
    else:
        raise ValueError(f"unknown rules {rules!r}")
    exprs = {
        "row_id": F.col("row_id"),
        "order_id": F.col("order_id"),
        "product_id": F.col("product_id"),
        "region": region,
        "state": map_values_expr("state", codes if states is None else states),
        "product_name": F.col("product"),
        "sales": sales,
        "quantity": F.col("quantity"),
        "discount": F.col("discounts"),
        "profit": F.col("profit"),
        "order_date": central_order_date(),
        "ship_date": central_ship_date(),
    }
    return _conformed(exprs, money_type)


def central_lines(
    raw: DataFrame,
    rules: str = "catalog",
    keep_null_ids: bool = False,
    states: Mapping[str, str] | None = None,
    money_type: str = "double",
) -> DataFrame:
    """Conform the raw Central export to :data:`LINE_COLUMNS`.

    ``rules`` is ``"catalog"``, ``"file"`` or ``"curated"`` (see the module docstring).
    Rows with a NULL order id are dropped unless ``keep_null_ids``.
    """
    df = raw if keep_null_ids else raw.filter(F.col("order_id").isNotNull())
    return df.select(*central_columns(rules, states, money_type))


def text_lines(raw: DataFrame, money_type: str = "double") -> DataFrame:
    """Conform a feed delivered as text (the East workbooks).

    Values are trimmed of spaces, then amounts must be decimal numbers with
    an optional leading minus, quantity a whole number and dates
    ``yyyy-MM-dd``; anything else, the empty string included, becomes NULL.
    """
    exprs = {n: F.col(n) for n in LINE_NAMES}
    exprs.update(
        sales=strict_decimal("sales"),
        discount=strict_decimal("discount"),
        profit=strict_decimal("profit"),
        quantity=strict_whole_number("quantity"),
        order_date=strict_iso_date("order_date"),
        ship_date=strict_iso_date("ship_date"),
    )
    return raw.select(*_conformed(exprs, money_type))


def typed_lines(raw: DataFrame, money_type: str = "double") -> DataFrame:
    """Conform a typed feed (West, South): select by name, values unchanged."""
    return raw.select(*_conformed({n: F.col(n) for n in LINE_NAMES}, money_type))


def conform_feeds(
    src: Sources,
    rules: str = "catalog",
    keep_null_central_ids: bool = False,
    states: Mapping[str, str] | None = None,
    money_type: str = "double",
) -> dict[str, DataFrame]:
    """Each feed conformed to :data:`LINE_COLUMNS`, keyed by its table name."""
    return {
        "orders_central": central_lines(src.central, rules, keep_null_central_ids, states, money_type),
        "orders_west": typed_lines(src.west, money_type),
        "orders_east": text_lines(src.east, money_type),
        "orders_south": typed_lines(src.south, money_type),
    }


def union_lines(
    src: Sources,
    rules: str = "catalog",
    with_feed: bool = False,
    keep_null_central_ids: bool = False,
    states: Mapping[str, str] | None = None,
    money_type: str = "double",
) -> DataFrame:
    """UNION ALL of the conformed feeds, matched by name.

    With ``with_feed`` a leading ``feed`` column names each row's source table.
    ``states`` recodes Central's states in place of the rules' own names.
    """
    parts = []
    for name, df in conform_feeds(src, rules, keep_null_central_ids, states, money_type).items():
        if with_feed:
            df = df.select(F.lit(name).alias("feed"), *df.columns)
        parts.append(df)
    return union_by_name(parts)


def lines_under_both_rules(src: Sources) -> DataFrame:
    """Every combined line once, with a struct of its columns under each job's rules.

    The structs are named ``catalog`` and ``file``; only Central lines can
    differ between them.
    """
    parts = [
        src.central.filter(F.col("order_id").isNotNull()).select(
            *[F.struct(*central_columns(rules)).alias(rules) for rules in ("catalog", "file")]
        )
    ]
    for name, df in conform_feeds(src).items():
        if name != "orders_central":
            parts.append(df.select(*[F.struct(*LINE_NAMES).alias(rules) for rules in ("catalog", "file")]))
    return union_by_name(parts)


def clean_central(raw: DataFrame) -> DataFrame:
    """The Central feed cleaned under the catalog job's rules."""
    return central_lines(raw, "catalog")


# Queries over a folder of source tables -------------------------------------


def central_feed_clean(spark: SparkSession, folder: str) -> DataFrame:
    """Central rows with an order id, cleaned under the catalog job's rules."""
    return clean_central(Sources.from_folder(spark, folder).central)


def orders_union(spark: SparkSession, folder: str) -> DataFrame:
    """All four feeds as one line table under the catalog job's rules."""
    return union_lines(Sources.from_folder(spark, folder), "catalog")


def file_orders_union(spark: SparkSession, folder: str) -> DataFrame:
    """All four feeds as one line table under the file job's rules."""
    return union_lines(Sources.from_folder(spark, folder), "file")


__all__ = [
    "CATALOG_STATE_CODES",
    "FEEDS",
    "FEED_REGIONS",
    "FILE_STATE_CODES",
    "LINE_COLUMNS",
    "LINE_NAMES",
    "central_feed_clean",
    "central_lines",
    "clean_central",
    "conform_feeds",
    "file_orders_union",
    "orders_union",
    "text_lines",
    "typed_lines",
    "union_lines",
]
