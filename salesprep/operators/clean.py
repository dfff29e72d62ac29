"""Row-preserving DataFrame operators: projections, casts, recoding, filters.

Each takes a DataFrame first so it can be chained with ``DataFrame.transform``.
They only add nodes to the logical plan; Catalyst collapses the projections,
pushes the filters towards the scan and prunes unused columns.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesprep.functions.columns import fill_null, map_values_expr, split_piece


def add_constant(df: DataFrame, name: str, value) -> DataFrame:
    """Set ``name`` to a literal on every row, replacing any existing values."""
    return df.withColumn(name, F.lit(value))


def derive_columns(df: DataFrame, exprs: Mapping[str, Column]) -> DataFrame:
    """Add computed columns; existing names are replaced in place."""
    return df.withColumns(dict(exprs))


def drop_columns(df: DataFrame, cols: Iterable[str]) -> DataFrame:
    """Remove columns; unknown names are ignored."""
    return df.drop(*list(cols))


def rename_columns(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Rename columns; unknown names are ignored, clashing results are refused."""
    present = {old: new for old, new in mapping.items() if old in df.columns}
    result = [present.get(c, c) for c in df.columns]
    if len(set(result)) != len(result):
        raise ValueError(f"renaming {present} would repeat a column name: {result}")
    return df.withColumnsRenamed(present)


def cast_columns(df: DataFrame, types: Mapping[str, str], strict: bool = False) -> DataFrame:
    """Convert columns to the given types.

    Values that do not convert become NULL (``try_cast``), so the result does
    not depend on the session's ANSI setting. With ``strict`` a bad value
    raises instead.
    """
    exprs = {}
    for name, to in types.items():
        c = F.col(f"`{name}`")
        exprs[name] = c.cast(to) if strict else c.try_cast(to)
    return df.withColumns(exprs)


def fill_nulls(df: DataFrame, defaults: Mapping[str, object]) -> DataFrame:
    """Replace only NULLs in the named columns, which keep their types."""
    filled = {c: F.lit(v).cast(df.schema[c].dataType) for c, v in defaults.items()}
    return df.withColumns({c: fill_null(F.col(f"`{c}`"), v) for c, v in filled.items()})


def map_values(df: DataFrame, col: str, mapping: Mapping) -> DataFrame:
    """Recode whole values of one column, case-sensitively, in one pass."""
    return df.withColumn(col, map_values_expr(F.col(f"`{col}`"), dict(mapping)))


def filter_not_null(df: DataFrame, cols: Iterable[str]) -> DataFrame:
    """Drop rows with a NULL in any of ``cols``; empty strings and NaN stay."""
    cond = None
    for c in cols:
        term = F.col(f"`{c}`").isNotNull()
        cond = term if cond is None else cond & term
    return df if cond is None else df.filter(cond)


def exclude_range(df: DataFrame, col: str, low, high) -> DataFrame:
    """Drop rows whose value lies in the closed range [low, high].

    NULL values are dropped too (the comparison is unknown), so fill first.
    """
    return df.filter(~F.col(f"`{col}`").between(low, high))


def split_columns(df: DataFrame, col: str, sep: str, names: Iterable[str]) -> DataFrame:
    """Split ``col`` on a literal separator into the named columns.

    Extra pieces are discarded and missing pieces are NULL.
    """
    source = F.col(f"`{col}`")
    return df.withColumns({n: split_piece(source, sep, i) for i, n in enumerate(names)})


def trim_columns(df: DataFrame, cols: Iterable[str]) -> DataFrame:
    """Strip leading and trailing spaces (not tabs) from string columns."""
    return df.withColumns({c: F.trim(F.col(f"`{c}`")) for c in cols})
