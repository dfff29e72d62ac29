"""Data-quality checks on the delivered feeds and claims.

They find repeated deliveries, lines sent by two offices, conflicting
product names, rows that cleaning drops or damages, late deliveries and the
groups the summary's inner join silently loses. All run as distributed
aggregations; lists such as the feeds or names of one key are bounded by
the number of distinct values, never by the number of rows.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from salesprep.functions.columns import (
    digits_and_dots_number,
    normalized_name,
    strict_decimal,
    strict_iso_date,
)
from salesprep.operators.combine import left_join, mark_possible_repeat
from salesprep.plans.detail import EXCLUDED_DISCOUNT, JOIN_KEYS, build_sales_detail
from salesprep.plans.feeds import (
    CATALOG_STATE_CODES,
    FEED_REGIONS,
    FILE_STATE_CODES,
    LINE_NAMES,
    central_order_date,
    central_ship_date,
    lines_under_both_rules,
    union_lines,
)
from salesprep.plans.summary import SUMMARY_YEARS, annual_totals, long_quota
from salesprep.sources.sinks import ensure_database, table_locations, work_path, write_table
from salesprep.sources.tables import Sources

# A line is late when ordered more than this many days before a line
# delivered earlier in the same feed.
LATE_AFTER_DAYS = 30
# Row ids per block when finding late lines: the running maximum is
# computed inside blocks of this many ids, then carried across blocks.
LATE_BLOCK_IDS = 1 << 16

# Where rejected Central rows are kept until they are corrected and resent.
QUARANTINE_TABLE = "sales.central_rejects"

VALIDATION_CHECKS = (
    "null_order_id", "bad_order_date", "bad_ship_date", "bad_sales",
    "ship_before_order", "repeated_row", "wrong_region",
)


def _raw_names(src: Sources) -> DataFrame:
    """(feed, product_id, name) over every delivered row."""
    parts = []
    for feed, df in src.feeds().items():
        name = "product" if feed == "orders_central" else "product_name"
        parts.append(df.select(F.lit(feed).alias("feed"), "product_id", F.col(name).alias("name")))
    return reduce(DataFrame.unionByName, parts)


def feed_conflicts(feed_lines: DataFrame) -> DataFrame:
    """(order_id, product_id) pairs delivered by two or more feeds."""
    keyed = feed_lines.filter(F.col("order_id").isNotNull())
    groups = keyed.groupBy("order_id", "product_id").agg(
        F.array_sort(F.collect_set("feed")).alias("feeds"),
        F.array_sort(F.collect_set("region")).alias("regions"),
    )
    return groups.filter(F.size("feeds") >= 2)


def repeated_lines(feed_lines: DataFrame) -> DataFrame:
    """(feed, order, product) groups of more than one row, with distinct row ids.

    Most lines are alone in their group. They are left out by a hash before
    the groups are built, so tasks keep few keys in memory.
    """
    keys = ["feed", "order_id", "product_id"]
    keyed = feed_lines.filter(F.col("order_id").isNotNull()).select(*keys, "row_id")
    groups = mark_possible_repeat(keyed, keys, "__maybe").where("__maybe").groupBy(*keys).agg(
        F.count(F.lit(1)).alias("rows"), F.countDistinct("row_id").alias("distinct_rows")
    )
    return groups.filter(F.col("rows") > 1)


def one_row_per_delivery(feed_lines: DataFrame, few_copies: bool = False) -> DataFrame:
    """One row per (feed, row_id): copies of one delivery collapse to one.

    With ``few_copies`` only rows that may have a copy are shuffled whole; of the
    others only a hash of the key is. The lines are then read three times, so they
    should come from a scan.
    """
    key = ["feed", "row_id"]
    if not few_copies:
        return feed_lines.dropDuplicates(key).select("feed", *LINE_NAMES)
    marked = mark_possible_repeat(feed_lines, key, "__maybe")
    rows = marked.where("__maybe").dropDuplicates(key).unionByName(marked.where("not __maybe"))
    return rows.select("feed", *LINE_NAMES)


def name_conflicts(names: DataFrame) -> DataFrame:
    """Products with two or more names once case and spacing are ignored."""
    groups = names.groupBy("product_id").agg(
        F.array_sort(F.collect_set(normalized_name("name"))).alias("names"),
        F.count(F.lit(1)).alias("lines"),
    )
    return groups.filter(F.size("names") >= 2)


def catalog_rows(all_lines: DataFrame) -> DataFrame:
    """One row per product: usual name, line count, first and last order date."""
    per_name = all_lines.groupBy("product_id", "product_name").agg(
        F.count(F.lit(1)).alias("n"),
        F.min("order_date").alias("first_order"),
        F.max("order_date").alias("last_order"),
    )
    ordering = F.when(
        F.col("product_name").isNotNull(), F.struct((-F.col("n")).alias("k"), F.col("product_name"))
    )
    return per_name.groupBy("product_id").agg(
        F.min_by("product_name", ordering).alias("product_name"),
        F.sum("n").alias("lines"),
        F.min("first_order").alias("first_order"),
        F.max("last_order").alias("last_order"),
    )


def reconciliation(src: Sources) -> DataFrame:
    """Row counts and sales totals at each stage from delivery to summary.

    Two passes over the lines: one for the delivered and combined rows, one
    that groups the detail by region and year, from which both the detail's
    and the summary's figures follow.
    """
    every = union_lines(src, "catalog", with_feed=True, keep_null_central_ids=True)
    kept = (F.col("feed") != "orders_central") | F.col("order_id").isNotNull()
    stages = every.agg(
        F.count(F.lit(1)).alias("delivered_rows"),
        F.sum("sales").alias("delivered_sales"),
        F.count(F.when(kept, 1)).alias("union_rows"),
        F.sum(F.when(kept, F.col("sales"))).alias("union_sales"),
    )
    quota = long_quota(src.quota).filter(F.col("year").isin(list(SUMMARY_YEARS)))
    quota_rows = quota.groupBy(F.col("region"), F.col("year").alias("year_of_sale")).agg(
        F.count(F.lit(1)).alias("in_summary")
    )
    groups = build_sales_detail(src).withColumn("n", F.lit(1)).groupBy("region", "year_of_sale").agg(
        F.sum("n").alias("n"), F.sum("sales").alias("sales")
    )
    written = groups.join(quota_rows, ["region", "year_of_sale"], "left").agg(
        F.coalesce(F.sum("n"), F.lit(0)).alias("detail_rows"),
        F.sum("sales").alias("detail_sales"),
        F.coalesce(F.sum("in_summary"), F.lit(0)).alias("summary_rows"),
        F.sum(F.col("sales") * F.col("in_summary")).alias("summary_sales"),
    )
    return _stacked(stages, "delivered", "union").unionByName(_stacked(written, "detail", "summary"))


def _stacked(totals: DataFrame, *stages: str) -> DataFrame:
    """One row per stage from one row with ``<stage>_rows`` and ``<stage>_sales``."""
    rows = [
        F.struct(F.lit(s).alias("stage"), F.col(f"{s}_rows").alias("rows"), F.col(f"{s}_sales").alias("total_sales"))
        for s in stages
    ]
    return totals.select(F.inline(F.array(*rows)))


def differences_between_jobs(lines: DataFrame, claims: DataFrame) -> DataFrame:
    """Rows and sales on which the file job's detail and the catalog job's disagree.

    ``lines`` has each line under both jobs' rules. Every line meets its
    claims once; claims without a line are counted apart. One row per kind of
    difference, also where there is none.
    """
    keyed = lines.select(
        *[F.col(f"file.{k}").alias(k) for k in JOIN_KEYS], F.col("file.row_id").alias("row_id"), "catalog", "file"
    )
    marked = claims.select(*JOIN_KEYS).withColumn("claimed", F.lit(True))
    pairs = left_join(keyed, marked, JOIN_KEYS, spread_by=["row_id"])
    claimed = F.col("claimed").isNotNull()
    low, high = EXCLUDED_DISCOUNT
    left_out = F.coalesce(F.col("catalog.discount").between(low, high), F.lit(False))
    file_sales, catalog_sales, nothing = F.col("file.sales"), F.col("catalog.sales"), F.lit(None).cast("double")
    kinds = {
        "excluded_discount": (claimed & left_out, file_sales, nothing),
        "unclaimed_line": (~claimed & ~left_out, nothing, catalog_sales),
    }
    for name in ("region", "state", "sales"):
        differs = ~F.col(f"file.{name}").eqNullSafe(F.col(f"catalog.{name}"))
        kinds[name] = (claimed & ~left_out & differs, file_sales, catalog_sales)
    counted = pairs.agg(*[
        F.struct(
            F.lit(kind).alias("difference"),
            F.count(F.when(applies, 1)).alias("rows"),
            F.sum(F.when(applies, of_file)).alias("file_sales"),
            F.sum(F.when(applies, of_catalog)).alias("catalog_sales"),
        ).alias(kind)
        for kind, (applies, of_file, of_catalog) in kinds.items()
    ]).select(F.inline(F.array(*kinds)))
    claimed_lines = keyed.select(*JOIN_KEYS).join(claims.select(*JOIN_KEYS), list(JOIN_KEYS), "left_semi")
    orphans = claims.join(claimed_lines, list(JOIN_KEYS), "left_anti").agg(
        F.lit("orphan_claim").alias("difference"), F.count(F.lit(1)).alias("rows"),
        nothing.alias("file_sales"), nothing.alias("catalog_sales"),
    )
    return orphans.unionByName(counted)


def _validation_inputs(src: Sources) -> dict[str, DataFrame]:
    """Per feed: row_id, order_id, raw region and the converted dates and sales."""
    out = {}
    for feed, df in src.feeds().items():
        if feed == "orders_central":
            order_date, ship_date = central_order_date(), central_ship_date()
            sales = digits_and_dots_number("sales")
        elif feed == "orders_east":
            order_date, ship_date = strict_iso_date("order_date"), strict_iso_date("ship_date")
            sales = strict_decimal("sales")
        else:
            order_date, ship_date, sales = F.col("order_date"), F.col("ship_date"), F.col("sales")
        out[feed] = df.select(
            "row_id", "order_id", "region",
            order_date.cast("date").alias("order_date"), ship_date.cast("date").alias("ship_date"),
            sales.cast("double").alias("sales"),
        )
    return out


def validation(src: Sources) -> DataFrame:
    """Rows failing each check per feed: exactly one row per (feed, check).

    Each feed is checked with one global aggregation, which always yields
    one row, so a check with no failures still reports zero.
    """
    parts = []
    for feed, df in _validation_inputs(src).items():
        counts = df.agg(
            F.count(F.lit(1)).alias("total_rows"),
            F.count(F.when(F.col("order_id").isNull(), 1)).alias("null_order_id"),
            F.count(F.when(F.col("order_date").isNull(), 1)).alias("bad_order_date"),
            F.count(F.when(F.col("ship_date").isNull(), 1)).alias("bad_ship_date"),
            F.count(F.when(F.col("sales").isNull(), 1)).alias("bad_sales"),
            F.count(F.when(F.col("ship_date") < F.col("order_date"), 1)).alias("ship_before_order"),
            (F.count(F.lit(1)) - F.countDistinct("row_id")).alias("repeated_row"),
            F.count(
                F.when(F.col("region").isNull() | (F.col("region") != FEED_REGIONS[feed]), 1)
            ).alias("wrong_region"),
        )
        stacked = counts.select(
            F.lit(feed).alias("feed"),
            F.explode(F.array(*[
                F.struct(F.lit(c).alias("check"), F.col(c).cast("bigint").alias("bad_rows"))
                for c in VALIDATION_CHECKS
            ])).alias("c"),
            F.col("total_rows"),
        )
        parts.append(stacked.select("feed", "c.check", "c.bad_rows", "total_rows"))
    return reduce(DataFrame.unionByName, parts)


def rejects(central: DataFrame) -> DataFrame:
    """One row per (raw Central row, reason) for rows cleaning drops or damages."""
    order_date, ship_date = central_order_date(), central_ship_date()
    sales = digits_and_dots_number("sales")
    reasons = F.array_compact(F.array(
        F.when(F.col("order_id").isNull(), F.lit("null_order_id")),
        F.when(order_date.isNull(), F.lit("bad_order_date")),
        F.when(
            ship_date.isNull() & F.col("ship_month").isNotNull() & F.col("ship_day").isNotNull(),
            F.lit("bad_ship_date"),
        ),
        F.when(sales.isNull() | F.col("sales").rlike("[-eE]"), F.lit("bad_sales")),
    ))
    return central.select(
        "row_id", F.explode(reasons).alias("reason"), "order_id", "sales",
        "order_year", "order_month", "order_day",
    )


def late_lines(
    feed_lines: DataFrame, after_days: int = LATE_AFTER_DAYS, block_ids: int = LATE_BLOCK_IDS
) -> DataFrame:
    """Lines ordered more than ``after_days`` before a line delivered earlier.

    Delivery order is row_id order within a feed. Copies of one row are
    collapsed first. The running maximum of order dates is computed in two
    levels so no task ever holds a whole feed: inside blocks of
    ``block_ids`` consecutive ids (a window over at most that many rows),
    and across blocks from one maximum per block, taken straight from the
    lines, so that each task shuffles one row per block.
    """
    block = F.floor(F.col("row_id") / block_ids).alias("block")
    rows = feed_lines.groupBy("feed", "row_id").agg(
        F.first("order_id").alias("order_id"), F.max("order_date").alias("order_date")
    ).select("*", block)
    in_block = Window.partitionBy("feed", "block").orderBy("row_id").rowsBetween(
        Window.unboundedPreceding, -1
    )
    rows = rows.withColumn("latest_in_block", F.max("order_date").over(in_block))
    blocks = feed_lines.groupBy("feed", block).agg(F.max("order_date").alias("block_max"))
    earlier = Window.partitionBy("feed").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.select("feed", "block", F.max("block_max").over(earlier).alias("latest_before_block"))
    joined = rows.join(blocks, ["feed", "block"], "left")
    latest = F.greatest("latest_in_block", "latest_before_block")
    days_late = F.datediff(F.col("latest_before"), F.col("order_date"))
    out = joined.withColumn("latest_before", latest).withColumn("days_late", days_late)
    out = out.filter(F.col("order_date").isNotNull() & (F.col("days_late") > after_days))
    return out.select("feed", "row_id", "order_id", "order_date", "latest_before", "days_late")


def coverage_gaps(detail: DataFrame, quota_rows: DataFrame, years=SUMMARY_YEARS) -> DataFrame:
    """Sales groups without quota, quota rows without sales and NULL quotas."""
    totals = annual_totals(detail).select(
        F.col("region").alias("t_region"), F.col("year_of_sale").alias("t_year"), "total_sales",
        F.lit(True).alias("has_sales"),
    )
    quota = quota_rows.filter(F.col("year").isin(list(years))).select(
        F.col("region").alias("q_region"), F.col("year").alias("q_year"), "quota",
        F.lit(True).alias("has_quota"),
    )
    cond = (F.col("t_region") == F.col("q_region")) & (F.col("t_year") == F.col("q_year"))
    both = totals.join(quota, cond, "full_outer")
    side = (
        F.when(F.col("has_quota").isNull(), "no_quota")
        .when(F.col("has_sales").isNull(), "no_sales")
        .when(F.col("quota").isNull(), "null_quota")
    )
    out = both.select(
        F.coalesce("t_region", "q_region").alias("region"),
        F.coalesce("t_year", "q_year").alias("year"),
        side.alias("side"),
        "total_sales",
    )
    return out.filter(F.col("side").isNotNull())


def state_coverage(src: Sources) -> DataFrame:
    """Delivered state values with row counts and whether each dictionary maps them."""
    states = reduce(DataFrame.unionByName, [df.select("state") for df in src.feeds().values()])
    counts = states.groupBy("state").agg(F.count(F.lit(1)).alias("rows"))
    return counts.select(
        "state", "rows",
        F.coalesce(F.col("state").isin(list(CATALOG_STATE_CODES)), F.lit(False)).alias("mapped_table"),
        F.coalesce(F.col("state").isin(list(FILE_STATE_CODES)), F.lit(False)).alias("mapped_file"),
    )


# Queries over a folder of source tables -------------------------------------


def cross_feed_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Order lines delivered by more than one regional office."""
    return feed_conflicts(union_lines(Sources.from_folder(spark, folder), "catalog", with_feed=True))


def duplicate_order_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Re-delivered rows and order-product pairs repeated under new row ids."""
    src = Sources.from_folder(spark, folder)
    return repeated_lines(union_lines(src, "catalog", with_feed=True, keep_null_central_ids=True))


def dedup_order_lines(spark: SparkSession, folder: str) -> DataFrame:
    """The combined order lines, one row per (feed, row_id)."""
    return one_row_per_delivery(union_lines(Sources.from_folder(spark, folder), "catalog", with_feed=True))


def product_name_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Products sold under names that differ beyond case and spacing."""
    return name_conflicts(_raw_names(Sources.from_folder(spark, folder)))


def product_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """One catalog row per product derived from the feeds."""
    src = Sources.from_folder(spark, folder)
    return catalog_rows(union_lines(src, "catalog", keep_null_central_ids=True))


def load_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Rows and sales at delivery, union, detail and summary."""
    return reconciliation(Sources.from_folder(spark, folder))


def job_differences(spark: SparkSession, folder: str) -> DataFrame:
    """Where the two jobs disagree about the same data, and the sales at stake."""
    src = Sources.from_folder(spark, folder)
    return differences_between_jobs(lines_under_both_rules(src), src.claims)


def feed_validation(spark: SparkSession, folder: str) -> DataFrame:
    """Rows failing each basic check, per feed."""
    return validation(Sources.from_folder(spark, folder))


def central_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Central rows that cleaning drops or damages, as written to the quarantine table."""
    ensure_database(spark, "sales", work_path(spark, "sales_db"))
    where = table_locations(spark, [QUARANTINE_TABLE])[QUARANTINE_TABLE]
    write_table(rejects(Sources.from_folder(spark, folder).central), QUARANTINE_TABLE, path=where)
    return spark.table(QUARANTINE_TABLE)


def late_order_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Lines delivered well after lines with later order dates."""
    src = Sources.from_folder(spark, folder)
    return late_lines(union_lines(src, "catalog", with_feed=True, keep_null_central_ids=True))


def quota_coverage_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """What the summary's inner join with the quota drops."""
    src = Sources.from_folder(spark, folder)
    return coverage_gaps(build_sales_detail(src), long_quota(src.quota))


def state_mapping_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Delivered state values and whether each dictionary maps them."""
    return state_coverage(Sources.from_folder(spark, folder))

