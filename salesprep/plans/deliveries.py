"""Keeping stored order lines in step with full deliveries.

Offices send all their lines each time. Comparing a delivery with the one before
shows what it adds, changes and withdraws. The comparison shuffles keys and row
hashes only; whole rows are read again just for the lines that differ.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salesprep.operators.combine import split_by_possible_match
from salesprep.sources.sinks import table_locations

LINE_KEY = ("feed", "row_id")


def _row_hash(columns: Sequence[str]) -> Column:
    """A hash of all values, and of which are NULL, as hashing alone skips those."""
    missing = F.concat(*[F.when(F.col(c).isNull(), "1").otherwise("0") for c in columns])
    return F.xxhash64(*columns, missing)


def delivery_changes(before: DataFrame, after: DataFrame, key: Sequence[str] = LINE_KEY) -> DataFrame:
    """Lines that ``after`` adds to, changes in or withdraws from ``before``.

    Both have the same columns. Returns ``key``, ``change`` (``added``,
    ``changed`` or ``withdrawn``) and ``changed_columns``, sorted, for changed
    lines. NULL equals NULL and no other value. Rows with an equal key are copies
    of one line.
    """
    key = list(key)
    values = sorted(c for c in after.columns if c not in key)

    def hashed(lines: DataFrame, name: str) -> DataFrame:
        return lines.groupBy(*key).agg(F.min(_row_hash(values)).alias(name))

    both = hashed(before, "old").join(hashed(after, "new"), key, "full_outer").where("not old <=> new")
    change = F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "withdrawn").otherwise("changed")
    found = both.select(*key, change.alias("change"))

    changed = found.where("change = 'changed'").select(*key)

    def rows(lines: DataFrame, name: str) -> DataFrame:
        row = F.min_by(F.struct(*values), _row_hash(values))
        maybe, _ = split_by_possible_match(lines, changed, key)
        return maybe.join(changed, key, "left_semi").groupBy(*key).agg(row.alias(name))

    differing = [F.when(~F.col(f"old.{c}").eqNullSafe(F.col(f"new.{c}")), F.lit(c)) for c in values]
    columns = rows(before, "old").join(rows(after, "new"), key).select(*key, F.array_compact(F.array(*differing)).alias("changed_columns"))
    return found.join(columns, key, "left")


def apply_delivery(spark: SparkSession, table: str, after: DataFrame, changes: DataFrame, key: Sequence[str] = LINE_KEY) -> None:
    """Bring the stored lines of ``table`` up to date with the delivery ``after``.

    ``changes`` must be stored if it is needed afterwards, as it is found by
    reading ``table``. Lines without a change are copied as they are, without a shuffle. The new rows go to a new
    folder and the table then switches to it, so readers never see half of them.
    """
    key = list(key)
    stored = spark.table(table)
    replaced, sent = changes.where("change <> 'added'"), changes.where("change <> 'withdrawn'")
    maybe, other = split_by_possible_match(stored, replaced, key)
    kept = maybe.join(replaced, key, "left_anti").select(*stored.columns).unionByName(other)
    arrived = split_by_possible_match(after, sent, key)[0].join(sent, key, "left_semi").dropDuplicates(key)
    path = f"{table_locations(spark, [table])[table]}_{uuid.uuid4().hex}"
    kept.unionByName(arrived).write.parquet(path)
    spark.sql(f"ALTER TABLE {table} SET LOCATION '{path}'")
    spark.catalog.refreshTable(table)
