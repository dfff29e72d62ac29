"""Column-level building blocks.

Every function here takes and returns :class:`pyspark.sql.Column` objects
built from Spark's own expressions, so they stay inside whole-stage code
generation and give the same answer whether or not ANSI mode is on.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str

# A plain decimal literal with optional sign, decimal point and exponent,
# such as "-12.50", "+3", ".5" or "1.2345E+03".
SIGNED_NUMBER_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
# A decimal number with an optional leading minus and no exponent.
DECIMAL_PATTERN = r"^-?([0-9]+\.?[0-9]*|\.[0-9]+)\z"
# A whole number with an optional leading minus.
WHOLE_NUMBER_PATTERN = r"^-?[0-9]+\z"
# An ISO calendar date written as yyyy-MM-dd.
ISO_DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def concat_columns(sep: str, *cols: ColumnOrName) -> Column:
    """Join values with ``sep``, skipping NULLs; all NULL gives ``""``."""
    return F.concat_ws(sep, *[_col(c) for c in cols])


def date_from_parts(year: ColumnOrName, month: ColumnOrName, day: ColumnOrName) -> Column:
    """The calendar date of three integer parts, or NULL.

    NULL when any part is NULL, when the year does not have four digits or
    when the date does not exist (31 April, 29 February of a common year).
    A missing part never shifts the date, unlike ``concat_ws`` followed by a
    cast. The checks run before ``make_date``, so no row can raise.
    """
    y, m, d = _col(year), _col(month), _col(day)
    month_ok = y.between(1000, 9999) & m.between(1, 12) & (d >= 1)
    last_day = F.dayofmonth(F.last_day(F.make_date(y, m, F.lit(1))))
    return F.when(month_ok, F.when(d <= last_day, F.make_date(y, m, d)))


def days_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Signed whole days from ``start`` to ``end``; NULL if either is NULL."""
    return F.datediff(_col(end), _col(start))


def year_of(date: ColumnOrName) -> Column:
    """Calendar year of a date as an int."""
    return F.year(_col(date))


def month_start(date: ColumnOrName) -> Column:
    """First day of the date's calendar month."""
    return F.trunc(_col(date), "month")


def regex_replace(col: ColumnOrName, pattern: str, replacement: str) -> Column:
    """Replace every match of a Java regular expression."""
    return F.regexp_replace(_col(col), pattern, replacement)


def digits_and_dots_number(col: ColumnOrName, to: str = "double") -> Column:
    """Keep only 0-9 and '.', then read what is left as a number.

    ``USD 1,234.50`` gives 1234.5, ``-12.50`` gives 12.5 (the sign is lost),
    ``1.2345E+03`` gives 1.234503, and text with no number left gives NULL.
    """
    kept = F.regexp_replace(_col(col), r"[^0-9.]", "")
    return kept.try_cast(to)


def plain_number(col: ColumnOrName, to: str = "double") -> Column:
    """Read space-trimmed text as a number with optional sign, point and exponent.

    Anything else (currency marks, thousands separators, ``n/a``, the empty
    string) gives NULL. The pattern check keeps Java's extra spellings such
    as ``1d``, ``NaN`` or ``Infinity`` out.
    """
    text = F.trim(_col(col))
    return F.when(text.rlike(SIGNED_NUMBER_PATTERN), text.try_cast(to))


def parse_number(col: ColumnOrName, to: str = "double", keep_sign: bool = False) -> Column:
    """Digits-and-dots rule for text; with ``keep_sign`` a leading minus survives.

    A column that holds numbers already is only converted.
    """
    text = _col(col).cast("string")
    value = digits_and_dots_number(text, to)
    if keep_sign:
        value = F.when(F.trim(text).startswith("-"), -value).otherwise(value)
    return F.when(F.typeof(_col(col)) == "string", value).otherwise(_col(col).try_cast(to))


def strict_decimal(col: ColumnOrName, to: str = "double") -> Column:
    """Trimmed text as a decimal number with an optional leading minus, else NULL."""
    text = F.trim(_col(col))
    return F.when(text.rlike(DECIMAL_PATTERN), text.try_cast(to))


def strict_whole_number(col: ColumnOrName, to: str = "int") -> Column:
    """Trimmed text as a whole number, else NULL (``3.0`` is not whole)."""
    text = F.trim(_col(col))
    return F.when(text.rlike(WHOLE_NUMBER_PATTERN), text.try_cast(to))


def strict_iso_date(col: ColumnOrName) -> Column:
    """Trimmed text as a ``yyyy-MM-dd`` date that exists, else NULL."""
    text = F.trim(_col(col))
    return F.when(text.rlike(ISO_DATE_PATTERN), F.try_to_date(text, "yyyy-MM-dd"))


def presence_flag(col: ColumnOrName) -> Column:
    """True when the value is not NULL; never NULL itself."""
    return _col(col).isNotNull()


def label_when(cond: Column, yes: str = "Yes", no: str = "No") -> Column:
    """Label a condition; false and NULL both give ``no``."""
    return F.when(cond, F.lit(yes)).otherwise(F.lit(no))


def split_piece(col: ColumnOrName, sep: str, index: int) -> Column:
    """The ``index``-th piece (0-based) of splitting on a literal separator.

    NULL when there are fewer pieces, or when the input is NULL.
    """
    import re

    return F.get(F.split(_col(col), re.escape(sep)), index)


def map_values_expr(col: ColumnOrName, mapping: dict) -> Column:
    """Recode whole values in one pass; others, NULL included, stay.

    Each value is looked up once, so a code is never recoded again.
    """
    c = _col(col)
    if not mapping:
        return c
    lookup = F.create_map(*[F.lit(x) for kv in mapping.items() for x in kv])
    return F.coalesce(F.try_element_at(lookup, c), c)


def fill_null(col: ColumnOrName, value) -> Column:
    """Replace only NULL with ``value``, a plain value or a column."""
    return F.coalesce(_col(col), value if isinstance(value, Column) else F.lit(value))


def discount_band(discount: ColumnOrName) -> Column:
    """Discount band label: none, 0-10, 10-20, 20-30 or 30+ (upper bounds closed).

    A discount below 0 is none.
    """
    d = _col(discount)
    return (
        F.when(d.isNull() | (d <= 0), "none")
        .when(d <= 10, "0-10")
        .when(d <= 20, "10-20")
        .when(d <= 30, "20-30")
        .otherwise("30+")
    )


def normalized_name(col: ColumnOrName) -> Column:
    """Lower-cased name with outer white space removed and inner runs collapsed."""
    c = F.regexp_replace(_col(col), r"(?U)\s+", " ")
    c = F.regexp_replace(c, r"(?U)^\s+|\s+$", "")
    return F.lower(c)
