"""Column expressions for cleaning and deriving order-line values."""

from salesprep.functions.columns import (
    concat_columns,
    date_from_parts,
    days_between,
    digits_and_dots_number,
    discount_band,
    fill_null,
    label_when,
    map_values_expr,
    month_start,
    normalized_name,
    parse_number,
    plain_number,
    presence_flag,
    regex_replace,
    split_piece,
    strict_decimal,
    strict_iso_date,
    strict_whole_number,
    year_of,
)

__all__ = [
    "concat_columns",
    "days_between",
    "digits_and_dots_number",
    "discount_band",
    "fill_null",
    "label_when",
    "map_values_expr",
    "month_start",
    "normalized_name",
    "plain_number",
    "presence_flag",
    "regex_replace",
    "split_piece",
    "strict_decimal",
    "strict_iso_date",
    "strict_whole_number",
    "year_of",
]
