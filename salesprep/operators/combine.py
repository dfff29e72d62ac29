"""Reshaping, unions and equi-joins."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Bits that tell which keys occur on the right side of a join.
MATCH_BITS = 1 << 28
# Spark's bitmaps have 4 kB. Every row copies the one it looks into, so they are cut up.
BITMAP_PIECES, PIECE_BYTES = 16, 256


def unpivot(
    df: DataFrame,
    ids: Sequence[str],
    values: Mapping[str, object],
    name_col: str,
    value_col: str,
    name_type: str = "string",
) -> DataFrame:
    """Turn wide value columns into (ids..., name, value) rows, keeping NULL values.

    ``values`` maps each source column to the label written in ``name_col``;
    the label is cast to ``name_type``. Spark runs it as an ``Expand`` in
    the scan's stage, with no shuffle.
    """
    cols = list(values)
    long = df.unpivot(
        [F.col(f"`{i}`") for i in ids], [F.col(f"`{c}`") for c in cols], "__name", value_col
    )
    label = F.create_map(*[F.lit(x) for c in cols for x in (c, str(values[c]))])
    return long.withColumn(name_col, label[F.col("__name")].cast(name_type)).select(
        *[F.col(f"`{i}`") for i in ids], F.col(f"`{name_col}`"), F.col(f"`{value_col}`")
    )


def union_by_position(dfs: Sequence[DataFrame]) -> DataFrame:
    """UNION ALL by position; names come from the first input, widths must match."""
    widths = {len(d.columns) for d in dfs}
    if len(widths) != 1:
        raise ValueError(f"inputs have different widths: {sorted(widths)}")
    return reduce(DataFrame.union, dfs)


def union_by_name(dfs: Sequence[DataFrame]) -> DataFrame:
    """UNION ALL by column name; a missing or extra column is an error."""
    return reduce(lambda a, b: a.unionByName(b), dfs)


def _prepare_right(left: DataFrame, right: DataFrame, keys, suffix: str):
    if isinstance(keys, Mapping):
        right = right.withColumnsRenamed({r: l for l, r in keys.items() if r != l})
        keys = list(keys)
    keys = list(keys)
    clashes = {c: c + suffix for c in right.columns if c in left.columns and c not in keys}
    if clashes:
        right = right.withColumnsRenamed(clashes)
    return right, keys


def _join(left: DataFrame, right: DataFrame, keys, how: str, suffix: str) -> DataFrame:
    right, keys = _prepare_right(left, right, keys, suffix)
    return left.join(right, keys, how)


def left_join(
    left: DataFrame,
    right: DataFrame,
    keys,
    suffix: str = "_right",
    spread_by: Sequence[str] | None = None,
    few_matches: bool = False,
) -> DataFrame:
    """Keep every left row, attaching matching right rows on equal keys.

    Keys appear once, first; NULL keys never match; duplicate keys multiply
    rows; clashing right-side names get ``suffix``. Where many left rows have
    a NULL key, name columns that tell them apart in ``spread_by``, so that
    they don't gather in one task (see :func:`null_safe_left_join`). With
    ``few_matches`` only left rows that may match are shuffled (see
    :func:`sparse_left_join`).
    """
    if not spread_by and not few_matches:
        return _join(left, right, keys, "left", suffix)
    right, keys = _prepare_right(left, right, keys, suffix)
    if few_matches:
        return sparse_left_join(left, right, keys, spread_by)
    return null_safe_left_join(left, right, keys, spread_by)


def mark_possible_match(left: DataFrame, right: DataFrame, keys: Sequence[str], mark: str) -> DataFrame:
    """``left`` with a boolean column ``mark``: false where its keys surely don't occur on the right.

    The hashes of the right keys set bits in bitmaps of 32 MB at most, which
    are broadcast, so no left row is shuffled to find out. NULL keys never match.
    """
    position = F.pmod(F.xxhash64(*keys), F.lit(MATCH_BITS)) + 1
    bitmaps = (
        right.dropna(subset=list(keys))
        .select(position.alias("__position"))
        .groupBy(F.bitmap_bucket_number("__position").alias("__bucket"))
        .agg(F.bitmap_construct_agg(F.bitmap_bit_position("__position")).alias("__bitmap"))
    )
    cut = F.array(*[F.substring("__bitmap", i * PIECE_BYTES + 1, PIECE_BYTES) for i in range(BITMAP_PIECES)])
    pieces = bitmaps.select("__bucket", F.posexplode(cut).alias("__piece", "__bits")).select(
        (F.col("__bucket") * BITMAP_PIECES + F.col("__piece")).alias("__bucket"), "__bits"
    )
    known = reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in keys])
    bit = F.bitmap_bit_position(position)
    piece = F.floor(bit / (8 * PIECE_BYTES))
    placed = left.withColumn("__bucket", F.when(known, F.bitmap_bucket_number(position) * BITMAP_PIECES + piece))
    byte = F.hex(F.substring("__bits", (F.shiftright(bit, 3) % PIECE_BYTES).cast("int") + 1, F.lit(1)))
    is_set = F.getbit(F.conv(byte, 16, 10).cast("bigint"), (bit % 8).cast("int")) == 1
    found = placed.join(F.broadcast(pieces), "__bucket", "left")
    return found.select(*left.columns, F.coalesce(is_set, F.lit(False)).alias(mark))


def split_by_possible_match(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> tuple[DataFrame, DataFrame]:
    """Left rows whose keys may occur on the right, and those whose keys surely don't."""
    marked = mark_possible_match(left, right, keys, "__maybe")
    return tuple(marked.where(part).select(*left.columns) for part in (F.col("__maybe"), ~F.col("__maybe")))


def mark_possible_repeat(df: DataFrame, keys: Sequence[str], mark: str) -> DataFrame:
    """``df`` with a boolean column ``mark``: false where surely no other row has the same keys.

    Only hashes of the keys are shuffled to find out. NULL equals NULL here.
    """
    hashed = df.withColumn("__keys", F.xxhash64(*keys))
    repeated = hashed.groupBy("__keys").count().where("count > 1")
    return mark_possible_match(hashed, repeated, ["__keys"], mark).drop("__keys")


def right_join(left: DataFrame, right: DataFrame, keys, suffix: str = "_right", few_matches: bool = False) -> DataFrame:
    """Keep every right row, attaching matching left rows on equal keys.

    Left rows without a match are dropped before the join by a semi-join.
    Where the right keys are few, Spark broadcasts them, and a large left
    side sends only its matching rows through the shuffle. With ``few_matches``
    it does so however many right keys there are: a broadcast summary of them
    tells the left rows that may match. Keys must then have equal types.
    """
    right, keys = _prepare_right(left, right, keys, suffix)
    if few_matches:
        return split_by_possible_match(left, right, keys)[0].join(right, keys, "right")
    matching = left.join(right.select(*keys), keys, "left_semi")
    return matching.join(right, keys, "right")


def inner_join(left: DataFrame, right: DataFrame, keys, suffix: str = "_right") -> DataFrame:
    """Rows of both sides with equal keys. ``keys`` may map left names to right names."""
    return _join(left, right, keys, "inner", suffix)


def spread_null_keys(df: DataFrame, keys: Sequence[str], by: Sequence[str], spread: int = 1024) -> DataFrame:
    """``df`` with the hidden key ``__spread``: 0, or a hash of ``by`` from 1 to ``spread`` where one of ``keys`` is NULL."""
    any_null = reduce(lambda a, b: a | b, [F.col(k).isNull() for k in keys])
    row_hash = F.pmod(F.xxhash64(*[F.col(c) for c in by]), F.lit(spread)) + 1
    return df.withColumn("__spread", F.when(any_null, row_hash).otherwise(F.lit(0).cast("bigint")))


def null_safe_left_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    spread_by: Sequence[str] | None = None,
    spread: int = 1024,
) -> DataFrame:
    """Left join whose rows with a NULL key do not pile up in one task.

    NULL keys never match, yet hash partitioning sends every such row to the
    same task. A hidden extra join key spreads them: 0 for rows whose keys
    are all present (and for every right row), and a hash of the row's
    ``spread_by`` columns between 1 and ``spread`` otherwise (all left
    columns by default; name a cheap identifying column such as ``row_id``
    so the scan still reads only the columns the query needs). Matches are
    unchanged and the left side is scanned once. Identical rows hash alike;
    adaptive execution's skew-join splitting covers such a hot group.
    A left side that has the hidden key already (see :func:`spread_null_keys`)
    keeps it, so rows partitioned by it and ``keys`` are not shuffled again.
    """
    keys = list(keys)
    by = list(spread_by) if spread_by else list(left.columns)
    salted = left if "__spread" in left.columns else spread_null_keys(left, keys, by, spread)
    # Zero for every right row, written as a nullable expression of the key so
    # the optimizer cannot fold it into a constant and drop it from the join
    # keys (which would gather the NULL-key rows again); the tests check this.
    right = right.withColumn("__spread", (F.length(F.col(keys[0]).cast("string")) * 0).cast("bigint"))
    return salted.join(right, keys + ["__spread"], "left").drop("__spread")


def sparse_left_join(left: DataFrame, right: DataFrame, keys: Sequence[str], spread_by: Sequence[str] | None = None) -> DataFrame:
    """Left join for a left side of which few rows find a match.

    Only rows whose keys may occur on the right are shuffled; the others are
    passed on with NULL right columns. The left side is read twice, so it
    should come from a scan rather than from another shuffle.
    """
    keys = list(keys)
    maybe, never = split_by_possible_match(left, right, keys)
    return null_safe_left_join(maybe, right, keys, spread_by).unionByName(never, allowMissingColumns=True)
