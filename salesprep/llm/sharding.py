"""Shards of equal size that keep linked documents together, by balanced label propagation.

Linked documents (here: those with an equal text) form a group. Every document starts in the shard that its id's hash names. Then, in
each round, it wishes to go where most of its neighbours are. Spark adds up the
wishes between every two shards, and as much moves as the shards' quotas allow:
full shards let equal amounts change places, also in a circle of several shards.

The few groups too large to move freely are placed before, each where it leaves
the least room; one is divided only if no shard has room for it. Groups that are
still apart after the last round, and documents without links, are placed at the
end, largest first and each whole in the shard with the least in it, which evens
the sizes out.
"""

from __future__ import annotations

import heapq

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesprep.llm.common import ranked, saved, table

SHARDS = 8
PIECES = 256  # a group with more than this part of a shard's bytes or rows is placed by itself
RANKS = 1 << 40  # more than the groups of one size
ROUNDS = 12  # of moves, at most
TURNS = 1024  # parts of the wishes between two shards that are let through one by one
SLACK = 1.001  # how full a shard may get, as a multiple of an equal share


def _place_large(cells: pd.DataFrame, shards: int, quota: float) -> tuple[list[tuple[int, int, int]], list[float]]:
    """Shards for the pieces of large groups, and how full that makes each shard.

    ``cells`` has ``link``, ``piece`` and ``bytes``. Rows of the result: link,
    piece, shard.
    """
    loads = [0.0] * shards
    most = quota * SLACK
    plan: list[tuple[int, int, int]] = []

    def divide(link: int, pieces: list[tuple[int, int]]) -> None:
        shard = int(np.argmin(loads))
        for size, piece in pieces:
            if loads[shard] + size > most:
                shard = int(np.argmin(loads))
            loads[shard] += size
            plan.append((link, piece, shard))

    groups: dict[int, list[tuple[int, int]]] = {}
    for link, piece, size in cells.itertuples(index=False):
        groups.setdefault(int(link), []).append((int(size), int(piece)))
    sizes = {link: sum(size for size, _ in pieces) for link, pieces in groups.items()}
    without_room = []
    for link in sorted(groups, key=lambda link: (-sizes[link], link)):
        pieces = sorted(groups[link], reverse=True)
        fitting = [s for s in range(shards) if loads[s] + sizes[link] <= most]
        if fitting:
            shard = max(fitting, key=loads.__getitem__)
            loads[shard] += sizes[link]
            plan += [(link, piece, shard) for _, piece in pieces]
        elif sizes[link] > most:
            divide(link, pieces)
        else:
            without_room.append((link, pieces))
    for link, pieces in without_room:
        divide(link, pieces)
    return plan, loads


def _fill(classes: pd.DataFrame, loads: list[float]) -> np.ndarray:
    """Share groups out by size, largest first, each to the emptiest shard.

    ``classes`` has ``size``, ``count`` and ``mean`` of groups about as large as
    each other. Rows of the result: size, first number, count, shard.
    """
    plan = []
    for size, count, mean in classes.sort_values("size", ascending=False).itertuples(index=False):
        given = np.zeros(len(loads), np.int64)
        if count > len(loads):  # up to a common level at once
            level, levels = 0.0, np.sort(loads)
            for n in range(1, len(loads) + 1):
                level = (levels[:n].sum() + count * mean) / n
                if n == len(loads) or level <= levels[n]:
                    break
            given = np.maximum(0, np.floor((level - np.array(loads)) / mean)).astype(np.int64)
        heap = [(load + n * mean, shard) for shard, (load, n) in enumerate(zip(loads, given, strict=True))]
        heapq.heapify(heap)
        for _ in range(count - int(given.sum())):
            load, shard = heap[0]
            given[shard] += 1
            heapq.heapreplace(heap, (load + mean, shard))
        first = np.cumsum(given) - given
        plan += [(size, first[s], given[s], s) for s in range(len(loads)) if given[s]]
        loads = [load + n * mean for load, n in zip(loads, given.tolist(), strict=True)]
    return np.array(sorted(plan), np.int64).reshape(-1, 4)


def _let_through(wishes: pd.DataFrame, loads: np.ndarray, most: float) -> list[tuple[int, int, int]]:
    """How many turns of the wishes between every two shards can be granted.

    ``wishes`` has ``shard``, ``wish``, ``turn`` and ``bytes``. What a shard takes
    in is cut down until it fits the room it has and the room that others leave.
    """
    n = len(loads)
    wished = np.zeros((n, n, TURNS))
    wished[wishes["shard"], wishes["wish"], wishes["turn"]] = wishes["bytes"]
    granted = wished.sum(axis=2)
    while True:
        for _ in range(200):
            room = np.maximum(0, most - loads + granted.sum(axis=1))
            granted *= np.minimum(1, room / np.maximum(granted.sum(axis=0), 1))
        turns = (wished.cumsum(axis=2) <= granted[:, :, None] + 0.5).sum(axis=2)
        moved = np.where(np.arange(TURNS) < turns[:, :, None], wished, 0).sum(axis=2)
        # whole turns leave less room than was counted on
        if (loads - moved.sum(axis=1) + moved.sum(axis=0) <= np.maximum(loads, most * SLACK) + 0.5).all():
            return [(i, j, int(turns[i, j])) for i in range(n) for j in range(n) if moved[i, j]]
        granted = np.minimum(moved, granted)


def _propagated(cells: DataFrame, fixed: list[float], quota: float) -> DataFrame:
    """Move the documents of groups towards their neighbours, round by round.

    ``cells`` has ``__link``, ``shard`` and ``bytes``: a row for each shard that
    holds some of a group. Documents of one group in one shard have the same
    neighbours, so they share a wish. ``fixed`` is what the shards hold already.
    """
    for turn in range(ROUNDS):
        # equal pulls are decided by hash, alike for all documents of a group
        most = F.max_by("shard", F.struct("bytes", F.xxhash64("__link", "shard", F.lit(turn)))).alias("wish")
        at_turn = F.pmod(F.xxhash64("__link", F.lit(turn)), F.lit(TURNS)).cast("int").alias("turn")
        asked = saved(cells.join(cells.groupBy("__link").agg(most), "__link").select(*cells.columns, "wish", at_turn))
        amounts = asked.where("wish <> shard").groupBy("shard", "wish", "turn").agg(F.sum("bytes").alias("bytes"))
        loads = np.array(fixed, float)
        for shard, held in asked.groupBy("shard").agg(F.sum("bytes")).collect():
            loads[shard] += held
        granted = _let_through(amounts.toPandas(), loads, quota * SLACK)
        if not granted:
            break
        turns = F.broadcast(cells.sparkSession.createDataFrame(granted, "shard int, wish int, turns int"))
        moves = F.when(F.col("turn") < F.col("turns"), F.col("wish")).otherwise(F.col("shard"))
        now = asked.join(turns, ["shard", "wish"], "left").withColumn("shard", moves)
        cells = saved(now.groupBy("__link", "shard").agg(F.sum("bytes").alias("bytes")))
    return cells


def shard_documents(docs: DataFrame, key: str, size: str, link: list[str], shards: int = SHARDS) -> DataFrame:
    """Add ``shard`` and ``slot`` (gapless from 0 in each shard) to stored ``docs``.

    ``size`` is a column of positive numbers whose sums come out nearly equal;
    rows equal in all ``link`` columns belong together. Columns of the two new
    names are replaced. A group is divided only if it is larger than the room of one shard.
    Repeated rows are rows of their own; rows without a key are dealt like others;
    an empty table gives no rows.
    """
    docs = docs.drop("shard", "slot")
    total, rows = docs.agg(F.sum(size), F.count(F.lit(1))).first()
    quota = (total or 0) / shards
    known = docs.withColumn("__link", F.xxhash64(*link))
    start = F.pmod(F.xxhash64(F.lit("start"), key), F.lit(shards)).cast("int").alias("shard")
    cells = saved(known.groupBy("__link", start).agg(F.sum(size).alias("bytes"), F.count(F.lit(1)).alias("n")))
    groups = saved(cells.groupBy("__link").agg(F.sum("bytes").alias("__bytes"), F.sum("n").alias("__n")))

    # at most 2 * shards * PIECES groups can be this large
    is_large = (F.col("__bytes") * PIECES > quota) | (F.col("__n") * PIECES * shards > rows)
    pieces = F.ceil(F.col("__bytes") * PIECES / max(quota, 1)).cast("int").alias("__pieces")
    large = F.broadcast(groups.where(is_large).select("__link", pieces))
    known = known.join(large, "__link", "left")
    piece = F.pmod(F.xxhash64(key), F.col("__pieces")).cast("int")
    cut = known.where("__pieces is not null").withColumn("__piece", piece)
    sizes = cut.groupBy("__link", "__piece").agg(F.sum(size).alias("bytes"))
    plan, loads = _place_large(sizes.toPandas(), shards, quota)
    places = docs.sparkSession.createDataFrame(plan, "__link long, __piece int, shard int")
    placed = cut.join(F.broadcast(places), ["__link", "__piece"]).select(*docs.columns, "shard")

    small = groups.where(~is_large)
    linked = small.where("__n > 1").select("__link")
    cells = _propagated(cells.drop("n").join(linked, "__link"), loads, quota)
    joined = cells.groupBy("__link").agg(F.count(F.lit(1)).alias("cells"), F.first("shard").alias("shard"), F.sum("bytes").alias("bytes"))
    joined = saved(joined.where("cells = 1"))
    for shard, held in joined.groupBy("shard").agg(F.sum("bytes")).collect():
        loads[shard] += held

    # sizes are told apart to one part in a thousand
    finest = F.greatest(F.lit(0), F.floor(F.log2("__bytes")).cast("int") - 10)
    size_class = (finest * 2048 + F.floor(F.col("__bytes") / F.pow(F.lit(2), finest))).cast("long")
    rest = saved(small.join(joined, "__link", "left_anti").withColumn("__class", size_class))
    classes = rest.groupBy(F.col("__class").alias("size")).agg(F.count(F.lit(1)).alias("count"), F.mean("__bytes").alias("mean"))
    shares = _fill(classes.toPandas(), loads)
    keys = shares[:, 0] * RANKS + shares[:, 1]

    @F.pandas_udf("int")
    def emptiest(size_class: pd.Series, rank: pd.Series) -> pd.Series:
        at = np.searchsorted(keys, size_class.to_numpy() * RANKS + rank.to_numpy(), side="right") - 1
        return pd.Series(shares[at, 3].astype(np.int32))

    numbered = ranked(rest, ["__class"], ["__link"], "__rank")
    homes = numbered.select("__link", emptiest("__class", "__rank").alias("shard")).unionByName(joined.select("__link", "shard"))
    others = known.where("__pieces is null").join(homes, "__link").select(*docs.columns, "shard")
    return ranked(saved(placed.unionByName(others)), ["shard"], [key], "slot")


def sharded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents of the folder in eight shards of nearly equal bytes."""
    text = F.coalesce("text", F.lit(""))
    docs = table(spark, folder, "documents").select(
        "doc_id",
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.xxhash64(text).alias("text_hash"),
    )
    placed = shard_documents(saved(docs), "doc_id", "size", ["text_hash", "text_crc32", "size"])
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )
