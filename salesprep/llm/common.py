"""Helpers the text operators share: bounded slices of text, ranks, saved steps."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from salesprep.sources.sinks import shared_root

SLICE_BYTES = 1_000_000


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The Parquet table ``name`` of a folder of tables."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def saved(df: DataFrame) -> DataFrame:
    """``df``, computed once and kept in the cluster's shared folder.

    Later steps read the stored rows, so they see the same values however
    often they run and survive the loss of any executor.
    """
    context = df.sparkSession.sparkContext
    if not context.getCheckpointDir():
        context.setCheckpointDir(shared_root(df.sparkSession))
    return df.checkpoint()


def hash_sample(rows: DataFrame, key: str, limit: int) -> DataFrame:
    """At most ``limit`` rows, the ones with the smallest hash of ``key``.

    The choice depends only on the keys, not on how the rows are stored.
    """
    return rows.orderBy(F.xxhash64(F.lit("sample"), key), key).limit(limit)


def text_slices(
    batches: Iterable[pa.RecordBatch], column: str, limit: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Cut Arrow batches so that each holds about ``limit`` bytes of text.

    A row is never cut: one that is longer makes a slice of its own.
    """
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0)
        ends = np.cumsum(sizes.to_numpy(zero_copy_only=False), dtype=np.int64)
        start = 0
        while start < batch.num_rows:
            before = int(ends[start - 1]) if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, before + limit, side="right")))
            yield batch.slice(start, stop - start)
            start = stop


def flat_text(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts in one array, and where each text begins.

    The second array has one more entry than there are texts. NULL is empty.
    """
    texts = pc.fill_null(texts, "")
    _, offsets, data = texts.buffers()
    kind = np.int64 if pa.types.is_large_string(texts.type) else np.int32
    bounds = np.frombuffer(offsets, kind)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    flat = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return flat[bounds[0] : bounds[-1]], bounds - bounds[0]


def ranked(
    rows: DataFrame, groups: list[str], order: list[str], name: str, parts: int = 256
) -> DataFrame:
    """Number the rows of each group from 0 without gaps, in column ``name``.

    Each group is spread over ``parts`` by the hash of the ``order`` columns
    and numbered part by part, so a group with most of the rows is shared by
    many tasks. ``rows`` must give the same values each time it is read.
    """
    part, before = "__part", "__before"
    dealt = rows.withColumn(part, F.pmod(F.xxhash64(*order), F.lit(parts)).cast("int"))
    sizes = dealt.groupBy(*groups, part).agg(F.count(F.lit(1)).alias("__n"))
    earlier = Window.partitionBy(*groups).orderBy(part).rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select(
        *[F.col(g).alias(f"__{g}") for g in groups],
        F.col(part).alias("__in"),
        F.coalesce(F.sum("__n").over(earlier), F.lit(0)).alias(before),
    )
    here = Window.partitionBy(*groups, part).orderBy(*order)
    numbered = dealt.withColumn(name, F.row_number().over(here).cast("long") - 1)
    same = [F.col(g).eqNullSafe(F.col(f"__{g}")) for g in groups] + [F.col(part) == F.col("__in")]
    condition: Column = same[0]
    for other in same[1:]:
        condition = condition & other
    return (
        numbered.join(starts, condition)
        .withColumn(name, F.col(name) + F.col(before))
        .select(*rows.columns, name)
    )


def held_out(key: str, folds: int, fold: int) -> Column:
    """Whether a row is kept for measuring: the CRC-32 of its key falls in ``fold``.

    NULL for rows without a key, which are neither learned from nor measured.
    """
    return F.crc32(F.col(key).cast("string").cast("binary")) % folds == fold


def whole_groups(batches: Iterable[pa.RecordBatch], keys: list[str]) -> Iterator[pa.Table]:
    """Join Arrow batches sorted by ``keys`` so that none of their groups is cut."""
    held: pa.Table | None = None
    for batch in batches:
        rows = pa.Table.from_batches([batch])
        rows = pa.concat_tables([held, rows]) if held is not None else rows
        if not rows.num_rows:
            continue
        same = np.ones(rows.num_rows, bool)
        for key in keys:
            values = rows.column(key).to_numpy()
            same &= values == values[-1]
        cut = rows.num_rows - int(same.sum())
        if cut:
            yield rows.slice(0, cut)
        held = rows.slice(cut)
    if held is not None and held.num_rows:
        yield held


BROADCAST_IDS = 1_000_000


def without(docs: DataFrame, rejected: DataFrame, key: str) -> DataFrame:
    """``docs`` whose ``key`` is not among ``rejected``; those without a key stay.

    Up to a million rejected keys go to every task; more are joined by shuffle.
    """
    ids = saved(rejected.select(key).distinct())
    return docs.join(F.broadcast(ids) if ids.count() <= BROADCAST_IDS else ids, key, "left_anti")
