"""Reports about return claims: rates, reasons, approvers, lags and orphans.

A line counts as returned when some claim with a reason names its order and
product. That test is a join with the *distinct* returned keys, so a line
claimed several times is still one line and nothing is multiplied.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from salesprep.functions.columns import discount_band, month_start, normalized_name
from salesprep.plans.detail import JOIN_KEYS, build_returns_detail, notes_parts
from salesprep.plans.feeds import union_lines
from salesprep.plans.lines import flag_returned, with_sale_year
from salesprep.plans.quality import one_row_per_delivery
from salesprep.sources.tables import Sources

# How many products the most-claimed list shows.
TOP_CLAIMED_PRODUCTS = 20
# A month's returns of a product are suspect when chance explains them with less than this probability.
BATCH_CHANCE = 0.001


def _returned_lines(src: Sources) -> DataFrame:
    return flag_returned(union_lines(src, "catalog"), src.claims)


def _rate(returned, lines):
    return F.try_divide(returned, lines)


def rate_by_region_year(flagged: DataFrame) -> DataFrame:
    """Lines, returned lines and return rate per region and sale year."""
    totals = with_sale_year(flagged).groupBy("region", "year_of_sale").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count(F.when(F.col("is_returned"), 1)).alias("returned_lines"),
    )
    return totals.withColumn("return_rate", _rate(F.col("returned_lines"), F.col("lines")))


def rate_by_band(flagged: DataFrame) -> DataFrame:
    """Lines, returned lines and return rate per discount band."""
    totals = (
        flagged.withColumn("band", discount_band("discount"))
        .groupBy("band")
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.count(F.when(F.col("is_returned"), 1)).alias("returned_lines"),
        )
    )
    return totals.withColumn("return_rate", _rate(F.col("returned_lines"), F.col("lines")))


def bands_by_region_year(flagged: DataFrame) -> DataFrame:
    """Return rate and margin per region, sale year and discount band."""
    banded = with_sale_year(flagged).withColumn("band", discount_band("discount"))
    totals = banded.groupBy("region", "year_of_sale", "band").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count(F.when(F.col("is_returned"), 1)).alias("returned_lines"),
        F.sum("sales").alias("total_sales"),
        F.sum("profit").alias("total_profit"),
    )
    return totals.select(
        "region", "year_of_sale", "band", "lines", "returned_lines",
        _rate(F.col("returned_lines"), F.col("lines")).alias("return_rate"),
        "total_sales", "total_profit",
        F.try_divide("total_profit", "total_sales").alias("margin"),
    )


def claims_by_name(lines: DataFrame, claims: DataFrame) -> DataFrame:
    """Products, lines, distinct claims and claim rate per product name.

    Every product id takes its most frequent name (case and spacing aside;
    equally frequent ones: the first in the alphabet), and ids with the same
    name count together. Ids without a name share the row with a NULL name.
    Lines and claims are counted per id first, so a best-seller is one row
    per task when the two meet.
    """
    spelled = lines.groupBy("product_id", normalized_name("product_name").alias("name")).agg(
        F.count(F.lit(1)).alias("n")
    )
    order = F.when(F.col("name").isNotNull(), F.struct(-F.col("n"), F.col("name")))
    named = spelled.groupBy("product_id").agg(
        F.min_by("name", order).alias("product_name"), F.sum("n").alias("n_lines")
    )
    claimed = claims.groupBy("product_id").agg(F.countDistinct("claim_id").alias("n_claims"))
    totals = named.join(claimed, "product_id", "full").groupBy("product_name").agg(
        F.count(F.lit(1)).alias("products"),
        F.coalesce(F.sum("n_lines"), F.lit(0)).alias("lines"),
        F.coalesce(F.sum("n_claims"), F.lit(0)).alias("claims"),
    )
    return totals.withColumn("claim_rate", _rate(F.col("claims"), F.col("lines")))


def net_sales(flagged: DataFrame) -> DataFrame:
    """Gross, returned and net sales per region and sale year (0 when nothing sums)."""
    zero = F.lit(0.0)
    totals = with_sale_year(flagged).groupBy("region", "year_of_sale").agg(
        F.coalesce(F.sum("sales"), zero).alias("gross_sales"),
        F.coalesce(F.sum(F.when(F.col("is_returned"), F.col("sales"))), zero).alias("returned_sales"),
    )
    return totals.withColumn("net_sales", F.col("gross_sales") - F.col("returned_sales"))


def reasons_summary(detail: DataFrame) -> DataFrame:
    """Distinct claims, rows and returned sales per region and return reason."""
    return detail.groupBy("region", "return_reason").agg(
        F.countDistinct("claim_id").alias("claims"),
        F.count(F.lit(1)).alias("rows"),
        F.sum("sales").alias("returned_sales"),
    )


def by_state(detail: DataFrame) -> DataFrame:
    """Distinct claims, returned sales and units per state."""
    return detail.groupBy("state").agg(
        F.countDistinct("claim_id").alias("claims"),
        F.sum("sales").alias("returned_sales"),
        F.sum("quantity").alias("returned_quantity"),
    )


def lag_by_reason(detail: DataFrame) -> DataFrame:
    """Days from shipment to the claim's report date, summarised per reason."""
    lag = F.datediff(F.to_date("reported_at"), F.col("ship_date"))
    shipped = detail.filter(F.col("ship_date").isNotNull()).withColumn("lag", lag)
    return shipped.groupBy("return_reason").agg(
        F.countDistinct("claim_id").alias("claims"),
        F.avg("lag").alias("avg_lag"),
        F.max("lag").alias("max_lag"),
        F.count(F.when(F.col("lag") < 0, 1)).alias("negative_lags"),
    )


def approver_counts(claims: DataFrame) -> DataFrame:
    """Distinct claims and first and last report time per approver in the notes."""
    with_approver = claims.withColumn("approver", notes_parts(F.col("notes"))["approver"])
    return with_approver.groupBy("approver").agg(
        F.countDistinct("claim_id").alias("claims"),
        F.min("reported_at").alias("first_reported"),
        F.max("reported_at").alias("last_reported"),
    )


def most_claimed(lines: DataFrame, claims: DataFrame, k: int = TOP_CLAIMED_PRODUCTS) -> DataFrame:
    """The ``k`` products with the most distinct claims, with line counts.

    The ranking is a global top-k: each task keeps its best ``k`` before the
    merge, so the ``k`` winners are all that reach the driver. Their ids
    then filter the order-line scan directly (the filter is pushed into the
    Parquet reader), and only those ``k`` small groups are counted.
    """
    counts = claims.groupBy("product_id").agg(F.countDistinct("claim_id").alias("claims"))
    top = counts.orderBy(F.col("claims").desc(), F.col("product_id").asc()).limit(k).collect()
    spark = lines.sparkSession
    ranked = spark.createDataFrame(
        [(i + 1, r.product_id, r.claims) for i, r in enumerate(top)],
        "rank int, product_id string, claims bigint",
    )
    ids = [r.product_id for r in top]
    line_counts = (
        lines.filter(F.col("product_id").isin(ids))
        .groupBy("product_id")
        .agg(F.count(F.lit(1)).alias("lines"))
    )
    joined = ranked.join(line_counts, "product_id", "left").withColumn(
        "lines", F.coalesce(F.col("lines"), F.lit(0).cast("bigint"))
    )
    rate = F.when(F.col("lines") != 0, F.col("claims") / F.col("lines"))
    return joined.select("rank", "product_id", "claims", "lines", rate.alias("claim_rate"))


def claims_by_month(detail: DataFrame) -> DataFrame:
    """Distinct claims and claimed sales per region and month of report."""
    month = F.trunc(F.to_date("reported_at"), "month")
    return detail.withColumn("report_month", month).groupBy("region", "report_month").agg(
        F.countDistinct("claim_id").alias("claims"),
        F.sum("sales").alias("claimed_sales"),
    )


def orphan_claims(lines: DataFrame, claims: DataFrame) -> DataFrame:
    """Claims matching no order line; ``known_order`` tells if the order exists.

    Only lines of claimed orders matter, so the others are dropped first.
    """
    keyed = lines.select(*JOIN_KEYS).join(claims.select("order_id"), "order_id", "left_semi")
    orphans = claims.join(keyed.select(*JOIN_KEYS), list(JOIN_KEYS), "left_anti")
    orders = keyed.select("order_id").distinct().withColumn("known_order", F.lit(True))
    flagged = orphans.join(orders, "order_id", "left")
    return flagged.select(
        "claim_id", "order_id", "product_id", "return_reason", "reported_at",
        F.coalesce(F.col("known_order"), F.lit(False)).alias("known_order"),
    )


def repeated_claims(claims: DataFrame) -> DataFrame:
    """Order lines with more than one claim row, re-deliveries told from new claims."""
    groups = claims.groupBy(*JOIN_KEYS).agg(
        F.count(F.lit(1)).alias("claims"),
        F.countDistinct("claim_id").alias("distinct_claims"),
        F.min("reported_at").alias("first_reported"),
        F.max("reported_at").alias("last_reported"),
    )
    return groups.filter(F.col("claims") > 1)


def at_least(returned: pd.Series, lines: pd.Series, rate: pd.Series) -> pd.Series:
    """The chance that so many lines or more are returned, each with the same probability.

    For counts above the expected one. This binomial tail is summed from its
    first and largest term on, each following from the one before, until what is
    left can't matter.
    """
    n, p = lines.to_numpy(float), rate.to_numpy(float)
    k = returned.to_numpy(float)
    odds = np.divide(p, 1 - p, out=np.zeros_like(p), where=p < 1)
    log_gamma = np.vectorize(math.lgamma, otypes=[float])
    with np.errstate(divide="ignore", invalid="ignore"):
        log_first = log_gamma(n + 1) - log_gamma(k + 1) - log_gamma(n - k + 1) + k * np.log(p) + (n - k) * np.log1p(-p)
    term = np.exp(log_first)
    total, i = term.copy(), k.copy()
    while ((i < n) & (term > 1e-17 * total)).any():
        term = term * np.maximum(n - i, 0) / (i + 1) * odds
        total, i = total + term, i + 1
    return pd.Series(np.where((k <= 0) | (p >= 1), 1.0, np.minimum(total, 1.0)))


def suspect_batches(lines: DataFrame, claims: DataFrame, chance: float = BATCH_CHANCE) -> DataFrame:
    """Products' shipping months with so many returns that chance hardly explains them.

    A batch is judged by its product's own return rate over all months. Only
    batches above that rate are examined, as the others are likely by chance.
    """
    shipped = flag_returned(lines.where("ship_date is not null"), claims)
    batches = shipped.groupBy("product_id", month_start("ship_date").alias("month")).agg(
        F.count(F.lit(1)).alias("lines"), F.count_if("is_returned").alias("returned_lines")
    )
    product = Window.partitionBy("product_id")
    usual = F.sum("returned_lines").over(product) / F.sum("lines").over(product)
    often = batches.withColumn("usual_rate", usual).where(F.col("returned_lines") > F.col("lines") * F.col("usual_rate"))
    tail = F.pandas_udf(at_least, "double")("returned_lines", "lines", "usual_rate")
    return often.withColumn("chance", tail).where(F.col("chance") < chance)


# Queries over a folder of source tables -------------------------------------


def return_rate_by_region_year(spark: SparkSession, folder: str) -> DataFrame:
    """Share of order lines returned per region and sale year."""
    return rate_by_region_year(_returned_lines(Sources.from_folder(spark, folder)))


def discount_band_return_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Share of order lines returned per discount band."""
    return rate_by_band(_returned_lines(Sources.from_folder(spark, folder)))


def discount_band_by_region_year(spark: SparkSession, folder: str) -> DataFrame:
    """Whether deep discounts bring returns and losses everywhere or only in some offices."""
    return bands_by_region_year(_returned_lines(Sources.from_folder(spark, folder)))


def returns_by_product_name(spark: SparkSession, folder: str) -> DataFrame:
    """Claims and claim rate per product name, renamed products kept whole."""
    src = Sources.from_folder(spark, folder)
    return claims_by_name(union_lines(src, "catalog"), src.claims)


def net_sales_after_returns(spark: SparkSession, folder: str) -> DataFrame:
    """Gross, returned and net sales per region and sale year."""
    return net_sales(_returned_lines(Sources.from_folder(spark, folder)))


def return_reasons_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Claims and returned sales per region and return reason."""
    return reasons_summary(build_returns_detail(Sources.from_folder(spark, folder)))


def returned_sales_by_state(spark: SparkSession, folder: str) -> DataFrame:
    """Claims and returned sales per state as the file job codes states."""
    return by_state(build_returns_detail(Sources.from_folder(spark, folder)))


def claim_lag_by_reason(spark: SparkSession, folder: str) -> DataFrame:
    """Days from shipment to claim report per return reason."""
    return lag_by_reason(build_returns_detail(Sources.from_folder(spark, folder)))


def monthly_claims_by_region(spark: SparkSession, folder: str) -> DataFrame:
    """Claims and claimed sales per region and report month (file job detail)."""
    return claims_by_month(build_returns_detail(Sources.from_folder(spark, folder)))


def approver_workload(spark: SparkSession, folder: str) -> DataFrame:
    """Claims per approver named in the notes, with first and last report time."""
    return approver_counts(Sources.from_folder(spark, folder).claims)


def top_returned_products(spark: SparkSession, folder: str) -> DataFrame:
    """The twenty most-claimed products with line counts and claim rate."""
    src = Sources.from_folder(spark, folder)
    return most_claimed(union_lines(src, "catalog"), src.claims)


def returns_orphans(spark: SparkSession, folder: str) -> DataFrame:
    """Claims that match no order line in any feed."""
    src = Sources.from_folder(spark, folder)
    return orphan_claims(union_lines(src, "catalog"), src.claims)


def duplicate_claims(spark: SparkSession, folder: str) -> DataFrame:
    """Order lines claimed more than once, re-deliveries told from new claims."""
    return repeated_claims(Sources.from_folder(spark, folder).claims)


def bad_batches(spark: SparkSession, folder: str) -> DataFrame:
    """Products whose lines shipped in one month came back far more often than usual."""
    src = Sources.from_folder(spark, folder)
    return suspect_batches(one_row_per_delivery(union_lines(src, "catalog", with_feed=True)), src.claims)
