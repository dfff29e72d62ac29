"""Annual totals per region: against quota (catalog job) and over claims (file job)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesprep.operators.aggregate import summarize
from salesprep.operators.combine import inner_join, unpivot
from salesprep.plans.detail import build_returns_detail, build_sales_detail
from salesprep.sources.tables import Sources

# Years the quota sheet carries, each in a column named y<year>.
QUOTA_YEARS = (2014, 2015, 2016, 2017, 2018)
# Years the catalog job compares against quota.
SUMMARY_YEARS = (2015, 2016, 2017, 2018)
# Years the file job unpivots from the quota sheet, kept as text labels.
FILE_QUOTA_YEARS = (2014, 2015, 2016, 2017)

ANNUAL_KEYS = ("region", "year_of_sale")
ANNUAL_SUMS = {"total_profit": "profit", "total_sales": "sales", "total_quantity": "quantity"}
ANNUAL_AVGS = {"average_discount": "discount"}


def long_quota(quota: DataFrame, years: Sequence[int] = QUOTA_YEARS) -> DataFrame:
    """One (region, year, quota) row per quota-sheet row and year; NULL cells kept."""
    present = [y for y in years if f"y{y}" in quota.columns]
    long = unpivot(quota, ["region"], {f"y{y}": y for y in present}, "year", "quota", "int")
    return long.select("region", "year", F.col("quota").cast("bigint").alias("quota"))


def long_quota_labels(quota: DataFrame, years: Sequence[int] = FILE_QUOTA_YEARS) -> DataFrame:
    """The file job's unpivot: (region, year as text, quota) for ``years``."""
    present = [y for y in years if f"y{y}" in quota.columns]
    long = unpivot(quota, ["region"], {f"y{y}": y for y in present}, "year", "quota", "string")
    return long.select("region", "year", F.col("quota").cast("bigint").alias("quota"))


def annual_totals(detail: DataFrame) -> DataFrame:
    """Profit, sales and quantity sums and the mean discount per region and year.

    One aggregation with partial (map-side) combining; NULL keys form groups.
    """
    return summarize(detail, ANNUAL_KEYS, ANNUAL_SUMS, ANNUAL_AVGS)


def totals_vs_quota(
    detail: DataFrame, quota_rows: DataFrame, years: Sequence[int] = SUMMARY_YEARS
) -> DataFrame:
    """Annual totals beside the region's quota; groups without a quota row vanish.

    Region text matches exactly and ``year_of_sale`` matches the quota year.
    The quota side has one row per region and year, so Spark broadcasts it
    by its measured size; the totals side is one row per group.
    """
    quota_rows = quota_rows.filter(F.col("year").isin(list(years)))
    joined = inner_join(annual_totals(detail), quota_rows, {"region": "region", "year_of_sale": "year"})
    return joined.select(
        "region", "year_of_sale", "total_profit", "total_sales", "total_quantity",
        "average_discount", "quota",
    )


def build_annual_vs_quota(src: Sources, years: Sequence[int] = SUMMARY_YEARS) -> DataFrame:
    """The catalog job's summary from its six sources."""
    return totals_vs_quota(build_sales_detail(src), long_quota(src.quota), years)


def build_returns_annual(src: Sources) -> DataFrame:
    """The file job's summary: annual totals over its claim detail."""
    return annual_totals(build_returns_detail(src))


# Queries over a folder of source tables -------------------------------------


def quota_long(spark: SparkSession, folder: str) -> DataFrame:
    """The quota sheet as one row per region and year."""
    return long_quota(Sources.from_folder(spark, folder).quota)


def file_quota_long(spark: SparkSession, folder: str) -> DataFrame:
    """The quota sheet unpivoted as the file job does: 2014 to 2017, text years."""
    return long_quota_labels(Sources.from_folder(spark, folder).quota)


def annual_vs_quota(spark: SparkSession, folder: str) -> DataFrame:
    """Annual totals per region beside the quota for 2015 to 2018."""
    return build_annual_vs_quota(Sources.from_folder(spark, folder))


def returns_annual(spark: SparkSession, folder: str) -> DataFrame:
    """Annual totals of claimed lines per region, the NULL group included."""
    return build_returns_annual(Sources.from_folder(spark, folder))
