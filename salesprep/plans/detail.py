"""Order lines joined with their return claims.

``sales_detail`` keeps every order line (the catalog job's detail table);
``returns_detail`` keeps every claim (the file job's detail table). Both are
equi-joins on ``(order_id, product_id)``: Spark shuffles both sides on that
pair, a fine-grained key, so even the hot product spreads over many tasks.
Most order lines have no claim. They are told by a broadcast summary of the
claims' keys and pass without a shuffle (see
:func:`salesprep.operators.combine.sparse_left_join`). When the claims are
small enough, Spark broadcasts them by their measured size and no line is
shuffled at all.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesprep.functions.columns import (
    days_between,
    label_when,
    presence_flag,
    split_piece,
    year_of,
)
from salesprep.operators.combine import right_join, sparse_left_join
from salesprep.plans.feeds import union_lines
from salesprep.sources.tables import Sources

JOIN_KEYS = ("order_id", "product_id")
# Discount range, in percent, that the catalog job leaves out of its detail.
EXCLUDED_DISCOUNT = (17, 18)

SALES_DETAIL_COLUMNS = (
    "row_id", "order_id", "product_id", "region", "state", "product_name", "sales",
    "quantity", "discount", "profit", "order_date", "ship_date", "claim_id",
    "return_reason", "reported_at", "returned", "days_to_ship", "year_of_sale",
    "return_notes", "approver",
)
RETURNS_DETAIL_COLUMNS = (
    "order_id", "product_id", "claim_id", "return_reason", "notes", "reported_at",
    "row_id", "region", "state", "product_name", "sales", "quantity", "discount",
    "profit", "order_date", "ship_date", "returned", "days_to_ship", "year_of_sale",
)
CLAIM_COLUMNS = ("claim_id", "order_id", "product_id", "return_reason", "notes", "reported_at")


def with_filled_discount(lines: DataFrame) -> DataFrame:
    """Read a missing discount as 0."""
    return lines.withColumn("discount", F.coalesce(F.col("discount"), F.lit(0.0)))


def keep_outside_discount_range(lines: DataFrame, excluded=EXCLUDED_DISCOUNT) -> DataFrame:
    """Lines whose (filled) discount is outside the closed excluded range."""
    low, high = excluded
    return lines.filter(~F.col("discount").between(low, high))


def notes_parts(notes) -> dict:
    """``return_notes`` and ``approver`` from notes shaped ``note - approver``.

    Notes split at every hyphen-minus: the first piece is the note as is, the
    second, trimmed of spaces, the approver. No hyphen gives a NULL approver;
    nothing after the first hyphen gives an empty one.
    """
    return {
        "return_notes": split_piece(notes, "-", 0),
        "approver": F.trim(split_piece(notes, "-", 1)),
    }


def detail_with_claims(
    lines: DataFrame, claims: DataFrame, excluded=EXCLUDED_DISCOUNT
) -> DataFrame:
    """Every conformed order line outside the excluded discount range, with its claims.

    One row per (line, matching claim) pair, plus one row with NULL claim
    columns per line without a claim. The discount filter runs before the
    join, so the excluded lines are never shuffled, and neither are lines that
    surely have no claim.
    """
    kept = keep_outside_discount_range(with_filled_discount(lines), excluded)
    claim_side = claims.select(*CLAIM_COLUMNS)
    joined = sparse_left_join(kept, claim_side, list(JOIN_KEYS), spread_by=["row_id"])
    derived = joined.withColumns(
        {
            "returned": label_when(presence_flag("return_reason")),
            "days_to_ship": days_between("order_date", "ship_date"),
            "year_of_sale": year_of("order_date"),
            **notes_parts(F.col("notes")),
        }
    )
    return derived.select(*SALES_DETAIL_COLUMNS)


def claims_with_lines(lines: DataFrame, claims: DataFrame) -> DataFrame:
    """Every claim with the conformed order lines it matches.

    One row per (claim, matching line) pair, plus one row with NULL line
    columns per claim matching no line. No discount range is removed. Lines
    that surely have no claim are not shuffled.
    """
    claim_side = claims.select(*CLAIM_COLUMNS)
    joined = right_join(lines, claim_side, list(JOIN_KEYS), few_matches=True)
    derived = joined.withColumns(
        {
            "discount": F.coalesce(F.col("discount"), F.lit(0.0)),
            "returned": presence_flag("return_reason"),
            "days_to_ship": days_between("order_date", "ship_date"),
            "year_of_sale": year_of("order_date"),
        }
    )
    return derived.select(*RETURNS_DETAIL_COLUMNS)


def build_sales_detail(
    src: Sources,
    excluded=EXCLUDED_DISCOUNT,
    states: Mapping[str, str] | None = None,
    money_type: str = "double",
) -> DataFrame:
    """The catalog job's line detail from its six sources.

    ``states`` replaces the job's state names and codes. With a decimal
    ``money_type`` totals don't depend on the order in which rows are added.
    """
    lines = union_lines(src, "catalog", states=states, money_type=money_type)
    return detail_with_claims(lines, src.claims, excluded)


def build_returns_detail(
    src: Sources, states: Mapping[str, str] | None = None, money_type: str = "double"
) -> DataFrame:
    """The file job's claim detail from its sources; parameters as for the sales detail."""
    return claims_with_lines(union_lines(src, "file", states=states, money_type=money_type), src.claims)


# Queries over a folder of source tables -------------------------------------


def sales_detail(spark: SparkSession, folder: str) -> DataFrame:
    """Every order line outside the 17-18 discount range, with its claims."""
    return build_sales_detail(Sources.from_folder(spark, folder))


def returns_detail(spark: SparkSession, folder: str) -> DataFrame:
    """Every return claim with the order lines it matches (file job rules)."""
    return build_returns_detail(Sources.from_folder(spark, folder))
