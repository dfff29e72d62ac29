"""Single steps of the jobs, each run on its own over the source tables.

Every function applies one operator the way the jobs use it, so a step can
be inspected, timed and checked in isolation: the Central region constant,
the column renames and drops, the casts, the NULL fills, the value recoding,
the range exclusion, the unions, the three joins and the grouped measures.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesprep.functions.columns import concat_columns, regex_replace, year_of
from salesprep.operators.aggregate import group_avg, group_sum
from salesprep.operators.clean import (
    add_constant,
    cast_columns,
    drop_columns,
    exclude_range,
    fill_nulls,
    filter_not_null,
    map_values,
    rename_columns,
    trim_columns,
)
from salesprep.operators.combine import inner_join, left_join, right_join, union_by_position
from salesprep.plans.detail import CLAIM_COLUMNS, EXCLUDED_DISCOUNT, JOIN_KEYS, build_sales_detail
from salesprep.plans.feeds import FILE_STATE_CODES, conform_feeds, union_lines
from salesprep.plans.jobs import register_folder_tables
from salesprep.plans.summary import ANNUAL_KEYS, annual_totals, long_quota
from salesprep.sources.sinks import drop_table, work_path, write_table
from salesprep.sources.tables import FEEDS, Sources, scan_table

# Parts of the split Central dates, dropped once the dates are built.
DATE_PARTS = ("order_year", "order_month", "order_day", "ship_year", "ship_month", "ship_day")
# Central's column names and the names the other feeds use.
CENTRAL_RENAMES = {"discounts": "discount", "product": "product_name"}
# Target types for the East feed's text columns.
EAST_TYPES = {"sales": "double", "quantity": "int", "discount": "double", "profit": "double",
              "order_date": "date", "ship_date": "date"}


def central_region_constant(spark: SparkSession, folder: str) -> DataFrame:
    """Every raw Central row with its region overwritten by ``Central``."""
    central = Sources.from_folder(spark, folder).central
    return add_constant(central, "region", "Central").select("row_id", "order_id", "region")


def central_without_date_parts(spark: SparkSession, folder: str) -> DataFrame:
    """Raw Central rows without the six date-part columns."""
    return drop_columns(Sources.from_folder(spark, folder).central, DATE_PARTS)


def central_renamed(spark: SparkSession, folder: str) -> DataFrame:
    """Raw Central rows with ``discounts`` and ``product`` renamed as elsewhere."""
    return rename_columns(Sources.from_folder(spark, folder).central, CENTRAL_RENAMES)


def east_cast(spark: SparkSession, folder: str) -> DataFrame:
    """East text columns cast to their types; values that do not convert are NULL."""
    return cast_columns(Sources.from_folder(spark, folder).east, EAST_TYPES)


def lines_discount_filled(spark: SparkSession, folder: str) -> DataFrame:
    """Conformed lines with a missing discount read as 0."""
    return fill_nulls(union_lines(Sources.from_folder(spark, folder)), {"discount": 0.0})


def central_states_recoded(spark: SparkSession, folder: str) -> DataFrame:
    """Raw Central rows with the nine state names recoded (whole values only)."""
    central = Sources.from_folder(spark, folder).central
    return map_values(central, "state", FILE_STATE_CODES).select("row_id", "state")


def claims_returned_flag(spark: SparkSession, folder: str) -> DataFrame:
    """Each claim with a boolean: does it give a return reason?"""
    claims = Sources.from_folder(spark, folder).claims
    return claims.select("claim_id", "return_reason", F.col("return_reason").isNotNull().alias("returned"))


def claims_returned_label(spark: SparkSession, folder: str) -> DataFrame:
    """Each claim with ``Yes``/``No`` for a given return reason."""
    claims = Sources.from_folder(spark, folder).claims
    label = F.when(F.col("return_reason").isNotNull(), "Yes").otherwise("No")
    return claims.select("claim_id", "return_reason", label.alias("returned"))


def central_with_order_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Raw Central rows whose order id is present."""
    return filter_not_null(Sources.from_folder(spark, folder).central, ["order_id"])


def lines_outside_discount_range(spark: SparkSession, folder: str) -> DataFrame:
    """Conformed lines (discount filled) outside the closed 17 to 18 range."""
    lines = fill_nulls(union_lines(Sources.from_folder(spark, folder)), {"discount": 0.0})
    return exclude_range(lines, "discount", *EXCLUDED_DISCOUNT)


def central_date_text(spark: SparkSession, folder: str) -> DataFrame:
    """Central order and ship dates as hyphen-joined text, NULL parts skipped."""
    central = Sources.from_folder(spark, folder).central
    return central.select(
        "row_id",
        concat_columns("-", "order_year", "order_month", "order_day").alias("order_date_text"),
        concat_columns("-", "ship_year", "ship_month", "ship_day").alias("ship_date_text"),
    )


def lines_sale_year(spark: SparkSession, folder: str) -> DataFrame:
    """Conformed lines' order date and its calendar year."""
    lines = union_lines(Sources.from_folder(spark, folder))
    return lines.select("row_id", "order_date", year_of("order_date").alias("year_of_sale"))


def central_sales_digits(spark: SparkSession, folder: str) -> DataFrame:
    """Central sales text with everything but digits and dots removed."""
    central = Sources.from_folder(spark, folder).central
    return central.select("row_id", "sales", regex_replace("sales", r"[^0-9.]", "").alias("sales_digits"))


def claims_approver_trimmed(spark: SparkSession, folder: str) -> DataFrame:
    """Each claim's approver piece of the notes, untrimmed and trimmed of spaces."""
    claims = Sources.from_folder(spark, folder).claims
    raw = F.get(F.split(F.col("notes"), "-"), 1)
    return trim_columns(
        claims.select("claim_id", raw.alias("approver_raw"), raw.alias("approver")), ["approver"]
    )


def feeds_by_position(spark: SparkSession, folder: str) -> DataFrame:
    """The conformed feeds unioned by column position (they share one layout)."""
    parts = conform_feeds(Sources.from_folder(spark, folder))
    return union_by_position([parts[f] for f in FEEDS])


def lines_left_join_claims(spark: SparkSession, folder: str) -> DataFrame:
    """Every conformed line with its matching claims (NULL claim columns if none)."""
    src = Sources.from_folder(spark, folder)
    claims = src.claims.select(*CLAIM_COLUMNS)
    return left_join(union_lines(src), claims, list(JOIN_KEYS), spread_by=["row_id"], few_matches=True)


def lines_right_join_claims(spark: SparkSession, folder: str) -> DataFrame:
    """Every claim with its matching conformed lines (NULL line columns if none)."""
    src = Sources.from_folder(spark, folder)
    return right_join(union_lines(src), src.claims.select(*CLAIM_COLUMNS), list(JOIN_KEYS))


def totals_join_quota(spark: SparkSession, folder: str) -> DataFrame:
    """Annual totals matched to every quota year (region and year equal)."""
    src = Sources.from_folder(spark, folder)
    totals = annual_totals(build_sales_detail(src))
    return inner_join(totals, long_quota(src.quota), {"region": "region", "year_of_sale": "year"})


def detail_sums(spark: SparkSession, folder: str) -> DataFrame:
    """Profit, sales and quantity totals of the detail per region and year."""
    detail = build_sales_detail(Sources.from_folder(spark, folder))
    return group_sum(detail, ANNUAL_KEYS, {"total_profit": "profit", "total_sales": "sales",
                                           "total_quantity": "quantity"})


def detail_mean_discount(spark: SparkSession, folder: str) -> DataFrame:
    """Mean discount of the detail per region and year."""
    detail = build_sales_detail(Sources.from_folder(spark, folder))
    return group_avg(detail, ANNUAL_KEYS, {"average_discount": "discount"})


def sources_by_name(spark: SparkSession, folder: str) -> DataFrame:
    """The four feeds read back by table name and conformed into one union."""
    names = register_folder_tables(spark, folder, prefix="named_src_")
    src = Sources(*[scan_table(spark, names[n]) for n in names])
    return union_lines(src)


def quota_table_written(spark: SparkSession, folder: str) -> DataFrame:
    """The long quota written as a table (replacing any earlier one) and read back by name."""
    name = "salesprep_quota_long"
    write_table(long_quota(Sources.from_folder(spark, folder).quota), name,
                path=work_path(spark, "quota_table"))
    return spark.table(name)


def quota_table_dropped(spark: SparkSession, folder: str) -> DataFrame:
    """Write the long quota as a table, drop it twice (the second drop is a no-op).

    Returns the table name, the rows it held and whether it still exists.
    """
    name = "salesprep_quota_long_dropped"
    write_table(long_quota(Sources.from_folder(spark, folder).quota), name,
                path=work_path(spark, "quota_table_dropped"))
    held = spark.table(name).count()
    drop_table(spark, name)
    drop_table(spark, name)
    exists = spark.catalog.tableExists(name)
    return spark.createDataFrame(
        [(name, held, exists)], "table_name string, rows bigint, exists_after_drop boolean"
    )
