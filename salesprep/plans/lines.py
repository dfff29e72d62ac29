"""Helpers over the conformed order lines shared by several reports."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesprep.functions.columns import days_between, month_start, year_of
from salesprep.operators.clean import derive_columns
from salesprep.operators.combine import null_safe_left_join
from salesprep.plans.detail import JOIN_KEYS


def with_sale_year(lines: DataFrame) -> DataFrame:
    """Add ``year_of_sale``, the calendar year of the order date."""
    return derive_columns(lines, {"year_of_sale": year_of("order_date")})


def with_days_to_ship(lines: DataFrame) -> DataFrame:
    """Add ``days_to_ship``: ship date minus order date in days."""
    return derive_columns(lines, {"days_to_ship": days_between("order_date", "ship_date")})


def with_month(lines: DataFrame) -> DataFrame:
    """Add ``month``, the first day of the order date's month."""
    return derive_columns(lines, {"month": month_start("order_date")})


def returned_keys(claims: DataFrame) -> DataFrame:
    """Distinct (order_id, product_id) pairs with at least one claim giving a reason.

    Partial aggregation removes repeated claims inside each task before the
    shuffle, so a line claimed many times costs one row.
    """
    return (
        claims.filter(F.col("return_reason").isNotNull())
        .select(*JOIN_KEYS)
        .distinct()
        .withColumn("is_returned", F.lit(True))
    )


def flag_returned(lines: DataFrame, claims: DataFrame) -> DataFrame:
    """Add boolean ``is_returned`` to each line without multiplying rows.

    A line is returned when a claim with a non-NULL reason has its order id
    and product id. Lines with a NULL key never match and are spread over
    the shuffle rather than gathered in one task.
    """
    flagged = null_safe_left_join(lines, returned_keys(claims), list(JOIN_KEYS), spread_by=["row_id"])
    return flagged.withColumn("is_returned", F.coalesce(F.col("is_returned"), F.lit(False)))
