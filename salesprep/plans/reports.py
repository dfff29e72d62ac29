"""Sales reports over the conformed order lines (catalog job rules).

Every report is a grouped aggregation, a window over already aggregated
rows, or a filter. Aggregations combine partially inside each task before
the shuffle, so hot keys (a product on a tenth of all lines, a dominant
state) cost one row per task. Windows only ever run over aggregated rows,
whose count is bounded by the number of groups, never by the line count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from salesprep.functions.columns import discount_band
from salesprep.plans.detail import EXCLUDED_DISCOUNT, with_filled_discount
from salesprep.plans.feeds import union_lines
from salesprep.plans.lines import with_days_to_ship, with_month, with_sale_year
from salesprep.plans.summary import build_annual_vs_quota
from salesprep.sources.tables import Sources

# Years laid out as columns in the wide sales sheet, like the quota sheet.
PIVOT_YEARS = (2014, 2015, 2016, 2017, 2018)
# Shipping later than this many days counts as slow in the delay summary.
SLOW_SHIPPING_DAYS = 7
# Orders that must hold two products together before the pair is reported.
PAIR_ORDERS = 10
# Shipping later than this many days is listed as an anomaly.
ANOMALY_SHIPPING_DAYS = 30


def _lines(spark: SparkSession, folder: str) -> DataFrame:
    return union_lines(Sources.from_folder(spark, folder), "catalog")


def _safe_ratio(num, den):
    return F.when(den.isNotNull() & (den != 0), num / den)


# Per-line derivations --------------------------------------------------------


def days_to_ship_rows(lines: DataFrame) -> DataFrame:
    """Each line's dates, days to ship and sale year."""
    return with_sale_year(with_days_to_ship(lines)).select(
        "row_id", "order_date", "ship_date", "days_to_ship", "year_of_sale"
    )


def product_pairs(lines: DataFrame, min_orders: int = PAIR_ORDERS) -> DataFrame:
    """Pairs of products held together by at least ``min_orders`` orders, with their lift.

    A product in fewer orders cannot be in such a pair, so it is left out
    before lines of the same order meet.
    """
    items = lines.filter(F.col("order_id").isNotNull()).select("order_id", "product_id").distinct()
    held = items.groupBy("product_id").agg(F.count(F.lit(1)).alias("orders")).filter(F.col("orders") >= min_orders)
    common = items.join(held, "product_id")
    a, b = (common.select("order_id", F.col("product_id").alias(f"product_{x}"), F.col("orders").alias(f"orders_{x}"))
            for x in "ab")
    pairs = a.join(b, "order_id").filter(F.col("product_a") < F.col("product_b"))
    counted = pairs.groupBy("product_a", "product_b", "orders_a", "orders_b").agg(
        F.count(F.lit(1)).alias("orders_together")
    ).filter(F.col("orders_together") >= min_orders)
    all_orders = items.agg(F.countDistinct("order_id")).scalar()
    lift = F.col("orders_together").cast("double") * all_orders / (F.col("orders_a").cast("double") * F.col("orders_b"))
    return counted.select("product_a", "product_b", "orders_together", "orders_a", "orders_b", lift.alias("lift"))


def anomalies(lines: DataFrame, limit_days: int = ANOMALY_SHIPPING_DAYS) -> DataFrame:
    """Lines shipped before their order date (early) or more than ``limit_days`` after (slow)."""
    d = with_days_to_ship(lines).filter(
        F.col("order_date").isNotNull() & F.col("ship_date").isNotNull()
    )
    d = d.filter((F.col("days_to_ship") < 0) | (F.col("days_to_ship") > limit_days))
    kind = F.when(F.col("days_to_ship") < 0, "early").otherwise("slow")
    return d.select(
        "row_id", "order_id", "region", "order_date", "ship_date", "days_to_ship", kind.alias("kind")
    )


def excluded_lines(lines: DataFrame, excluded=EXCLUDED_DISCOUNT) -> DataFrame:
    """Lines whose filled discount lies in the excluded closed range."""
    low, high = excluded
    d = with_filled_discount(lines).filter(F.col("discount").between(low, high))
    return d.select("row_id", "order_id", "product_id", "region", "sales", "discount")


# Grouped reports -------------------------------------------------------------


def monthly_totals(lines: DataFrame) -> DataFrame:
    """Lines, sales, profit and units per region and order month."""
    return (
        with_month(lines)
        .groupBy("region", "month")
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.sum("sales").alias("total_sales"),
            F.sum("profit").alias("total_profit"),
            F.sum("quantity").alias("total_quantity"),
        )
    )


def state_totals(lines: DataFrame) -> DataFrame:
    """Lines, sales and profit per region and state as the values stand."""
    return lines.groupBy("region", "state").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum("sales").alias("total_sales"),
        F.sum("profit").alias("total_profit"),
    )


def top_products(lines: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` best-selling products per region and year.

    Totals per product are aggregated first; the ranking window then keeps
    ``k`` rows per group. Spark runs a partial group limit before the
    window's shuffle, so at most ``k`` rows per group leave each task.
    """
    totals = (
        with_sale_year(lines)
        .groupBy("region", "year_of_sale", "product_id")
        .agg(F.sum("sales").alias("total_sales"))
    )
    w = Window.partitionBy("region", "year_of_sale").orderBy(
        F.col("total_sales").desc_nulls_last(), F.col("product_id").asc()
    )
    ranked = totals.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k)
    return ranked.select("region", "year_of_sale", "rank", "product_id", "total_sales")


def yearly_totals(lines: DataFrame) -> DataFrame:
    """Sales per region and sale year."""
    return (
        with_sale_year(lines)
        .groupBy("region", "year_of_sale")
        .agg(F.sum("sales").alias("total_sales"))
    )


def sales_growth(lines: DataFrame) -> DataFrame:
    """Each region's yearly sales beside the previous calendar year's.

    The previous row of the region's yearly totals counts only if it is the
    year just before; the totals are computed once.
    """
    totals = yearly_totals(
        lines.filter(F.col("region").isNotNull() & F.col("order_date").isNotNull())
    )
    by_year = Window.partitionBy("region").orderBy("year_of_sale")
    follows = F.lag("year_of_sale").over(by_year) == F.col("year_of_sale") - 1
    compared = totals.withColumn("prior_sales", F.when(follows, F.lag("total_sales").over(by_year)))
    growth = _safe_ratio(F.col("total_sales"), F.col("prior_sales")) - 1
    return compared.select("region", "year_of_sale", "total_sales", "prior_sales", growth.alias("growth"))


def running_totals(lines: DataFrame) -> DataFrame:
    """Year-to-date sales per region, month by month."""
    kept = lines.filter(F.col("region").isNotNull() & F.col("order_date").isNotNull())
    months = with_month(kept).groupBy("region", "month").agg(F.sum("sales").alias("month_sales"))
    w = (
        Window.partitionBy("region", F.year("month"))
        .orderBy("month")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return months.select("region", "month", "month_sales", F.sum("month_sales").over(w).alias("ytd_sales"))


def year_shares(lines: DataFrame) -> DataFrame:
    """Each region's share of its year's sales (a window over the yearly totals)."""
    totals = yearly_totals(lines.filter(F.col("order_date").isNotNull()))
    w = Window.partitionBy("year_of_sale")
    share = F.try_divide(F.col("total_sales"), F.sum("total_sales").over(w))
    return totals.select("region", "year_of_sale", "total_sales", share.alias("share"))


def per_order(lines: DataFrame) -> DataFrame:
    """Lines, products, units, sales, profit, dates and regions per order id.

    Products and regions are collected as sets, which are small for an order;
    distinct counts would multiply every line before the shuffle.
    """
    return (
        lines.filter(F.col("order_id").isNotNull())
        .groupBy("order_id")
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.size(F.collect_set("product_id")).cast("bigint").alias("products"),
            F.sum("quantity").alias("total_quantity"),
            F.sum("sales").alias("total_sales"),
            F.sum("profit").alias("total_profit"),
            F.min("order_date").alias("order_date"),
            F.max("ship_date").alias("last_ship_date"),
            F.size(F.collect_set("region")).cast("bigint").alias("regions"),
        )
    )


def losing_orders(lines: DataFrame) -> DataFrame:
    """Orders whose summed profit is negative, with sales, deepest discount and lines."""
    totals = (
        lines.filter(F.col("order_id").isNotNull())
        .groupBy("order_id")
        .agg(
            F.sum("profit").alias("total_profit"),
            F.sum("sales").alias("total_sales"),
            F.max("discount").alias("max_discount"),
            F.count(F.lit(1)).alias("lines"),
        )
    )
    return totals.filter(F.col("total_profit") < 0)


def band_profit(lines: DataFrame) -> DataFrame:
    """Lines, sales, profit and margin per region and discount band."""
    totals = (
        lines.withColumn("band", discount_band("discount"))
        .groupBy("region", "band")
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.sum("sales").alias("total_sales"),
            F.sum("profit").alias("total_profit"),
        )
    )
    margin = _safe_ratio(F.col("total_profit"), F.col("total_sales"))
    return totals.withColumn("margin", margin)


def rollup_totals(lines: DataFrame) -> DataFrame:
    """Totals per region and year, per region and overall in one aggregation."""
    agg = (
        with_sale_year(lines)
        .rollup("region", "year_of_sale")
        .agg(
            F.grouping_id().alias("gid"),
            F.count(F.lit(1)).alias("lines"),
            F.sum("sales").alias("total_sales"),
        )
    )
    level = F.when(F.col("gid") == 0, "region_year").when(F.col("gid") == 1, "region").otherwise("all")
    return agg.select(level.alias("level"), "region", "year_of_sale", "lines", "total_sales")


def year_pivot(lines: DataFrame, years=PIVOT_YEARS) -> DataFrame:
    """One row per region, one sales column per year (``y2014`` ...).

    The year list is given, so Spark plans the pivot without a first pass
    to discover the values.
    """
    wide = with_sale_year(lines).groupBy("region").pivot("year_of_sale", list(years)).agg(F.sum("sales"))
    return wide.select("region", *[F.col(str(y)).alias(f"y{y}") for y in years])


def weekday_totals(lines: DataFrame) -> DataFrame:
    """Lines and sales per region and order weekday, 1 for Monday to 7 for Sunday."""
    dated = lines.filter(F.col("order_date").isNotNull())
    weekday = (F.weekday("order_date") + 1).cast("int")
    return (
        dated.withColumn("weekday", weekday)
        .groupBy("region", "weekday")
        .agg(F.count(F.lit(1)).alias("lines"), F.sum("sales").alias("total_sales"))
    )


def product_totals(lines: DataFrame) -> DataFrame:
    """Lines, units, sales, profit and margin per product."""
    totals = lines.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum("quantity").alias("total_quantity"),
        F.sum("sales").alias("total_sales"),
        F.sum("profit").alias("total_profit"),
    )
    return totals.withColumn("margin", _safe_ratio(F.col("total_profit"), F.col("total_sales")))


def date_ranges(lines: DataFrame) -> DataFrame:
    """Per region: lines, distinct orders, first and last order date, undated lines."""
    return lines.groupBy("region").agg(
        F.count(F.lit(1)).alias("lines"),
        F.countDistinct("order_id").alias("orders"),
        F.min("order_date").alias("first_order"),
        F.max("order_date").alias("last_order"),
        F.count(F.when(F.col("order_date").isNull(), 1)).alias("undated_lines"),
    )


def order_sizes(feed_lines: DataFrame) -> DataFrame:
    """Orders per (region, number of distinct delivered lines).

    ``feed_lines`` carries a ``feed`` column. Lines are counted once per
    (feed, row_id); an order's region is its most frequent region value,
    ties to the smallest text.
    """
    keyed = feed_lines.filter(F.col("order_id").isNotNull())
    per_line = keyed.groupBy("order_id", "feed", "row_id").agg(
        F.first("region", ignorenulls=True).alias("region")
    )
    per_region = per_line.groupBy("order_id", "region").agg(F.count(F.lit(1)).alias("n"))
    ordering = F.when(F.col("region").isNotNull(), F.struct((-F.col("n")).alias("k"), F.col("region")))
    per_order_ = per_region.groupBy("order_id").agg(
        F.sum("n").alias("lines"), F.min_by("region", ordering).alias("region")
    )
    return per_order_.groupBy("region", "lines").agg(F.count(F.lit(1)).alias("orders"))


def delay_stats(lines: DataFrame, slow_days: int = SLOW_SHIPPING_DAYS) -> DataFrame:
    """Days-to-ship statistics per region and year over lines with both dates."""
    d = with_sale_year(with_days_to_ship(lines)).filter(
        F.col("order_date").isNotNull() & F.col("ship_date").isNotNull()
    )
    return d.groupBy("region", "year_of_sale").agg(
        F.count(F.lit(1)).alias("lines"),
        F.avg("days_to_ship").alias("avg_days"),
        F.min("days_to_ship").alias("min_days"),
        F.max("days_to_ship").alias("max_days"),
        F.count(F.when(F.col("days_to_ship") < 0, 1)).alias("early_lines"),
        F.count(F.when(F.col("days_to_ship") > slow_days, 1)).alias("slow_lines"),
    )


def attainment(summary: DataFrame) -> DataFrame:
    """Sales over quota (attainment) and quota minus sales (gap) per summary row."""
    ratio = _safe_ratio(F.col("total_sales"), F.col("quota"))
    gap = F.col("quota") - F.col("total_sales")
    return summary.select(
        "region", "year_of_sale", "total_sales", "quota", ratio.alias("attainment"), gap.alias("gap")
    )


# Queries over a folder of source tables -------------------------------------


def days_to_ship(spark: SparkSession, folder: str) -> DataFrame:
    """Days from order to shipment and the sale year of every line."""
    return days_to_ship_rows(_lines(spark, folder))


def shipping_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    """Lines shipped before they were ordered or more than 30 days after."""
    return anomalies(_lines(spark, folder))


def excluded_discount_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Lines the 17-18 discount rule removes from the detail, for audit."""
    return excluded_lines(_lines(spark, folder))


def monthly_sales_by_region(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly lines, sales, profit and units per region."""
    return monthly_totals(_lines(spark, folder))


def state_sales_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Lines, sales and profit per region and state as delivered after cleaning."""
    return state_totals(_lines(spark, folder))


def top_products_by_sales(spark: SparkSession, folder: str) -> DataFrame:
    """The ten best-selling products per region and sale year."""
    return top_products(_lines(spark, folder), 10)


def yoy_sales_growth(spark: SparkSession, folder: str) -> DataFrame:
    """Year-over-year change of each region's sales."""
    return sales_growth(_lines(spark, folder))


def running_monthly_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Year-to-date sales per region through each month."""
    return running_totals(_lines(spark, folder))


def region_share_of_year(spark: SparkSession, folder: str) -> DataFrame:
    """Each region's share of a year's sales."""
    return year_shares(_lines(spark, folder))


def order_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Lines, products, units, sales, profit, dates and regions per order."""
    return per_order(_lines(spark, folder))


def loss_making_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Orders whose lines lose money together."""
    return losing_orders(_lines(spark, folder))


def discount_band_profit(spark: SparkSession, folder: str) -> DataFrame:
    """Sales, profit and margin per region and discount band."""
    return band_profit(_lines(spark, folder))


def region_year_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Sales per region and year with region subtotals and a grand total."""
    return rollup_totals(_lines(spark, folder))


def sales_pivot_by_year(spark: SparkSession, folder: str) -> DataFrame:
    """Each region's sales with one column per year, like the quota sheet."""
    return year_pivot(_lines(spark, folder))


def weekday_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Lines and sales per region and order weekday (1 Monday to 7 Sunday)."""
    return weekday_totals(_lines(spark, folder))


def product_margin(spark: SparkSession, folder: str) -> DataFrame:
    """Sales, profit, units and margin per product."""
    return product_totals(_lines(spark, folder))


def region_date_range(spark: SparkSession, folder: str) -> DataFrame:
    """Span of order dates, lines and distinct orders per region."""
    return date_ranges(_lines(spark, folder))


def order_size_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """How many orders have one, two, ... distinct lines, per region."""
    return order_sizes(union_lines(Sources.from_folder(spark, folder), "catalog", with_feed=True))


def shipping_delay_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Days-to-ship summary with early and slow line counts per region and year."""
    return delay_stats(_lines(spark, folder))


def quota_attainment(spark: SparkSession, folder: str) -> DataFrame:
    """Each region's yearly sales as a ratio of and gap to its quota."""
    return attainment(build_annual_vs_quota(Sources.from_folder(spark, folder)))


def products_bought_together(spark: SparkSession, folder: str) -> DataFrame:
    """Pairs of products ordered together more often than chance, for bundles and shelf planning."""
    return product_pairs(_lines(spark, folder))
