"""Packing tokenized documents into training sequences of a fixed length.

Documents longer than a sequence are cut into full pieces, the first piece
taking the rest. Which pieces share a sequence depends on their lengths
alone, and there are at most as many lengths as a sequence has tokens, so the
plan is made from a small table of how often each length occurs:

1. Dominance reduction (Martello and Toth): a set of at most three pieces that
   fits a sequence is fixed for good when no other choice for its longest
   piece can lead to fewer sequences. This is repeated until nothing changes.
2. Best fit, longest first, places what is left into the fullest sequence that
   still has room.

Spark then numbers the pieces of each length and looks up their places.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from salesprep.llm.common import ranked, saved, table, text_slices
from salesprep.llm.tokens import encode, tokenizer_folder

SEQUENCE = 2048
SEPARATOR = 0
RANKS = 1 << 48  # more than any number of pieces of one length


def token_pieces(
    docs: DataFrame, key: str, text: str, folder: str | None = None, capacity: int = SEQUENCE
) -> DataFrame:
    """Tokenize whole texts, end each with a separator, and cut those too long.

    Returns ``key``, ``piece`` (from 0), ``start`` (tokens before it),
    ``length`` and ``ids`` (little-endian unsigned 32-bit numbers). A NULL or
    empty text is one piece that holds the separator only.
    """
    folder = folder or tokenizer_folder()
    schema = T.StructType(
        [
            T.StructField(key, docs.schema[key].dataType),
            T.StructField("piece", T.IntegerType()),
            T.StructField("start", T.LongType()),
            T.StructField("length", T.LongType()),
            T.StructField("ids", T.BinaryType()),
        ]
    )

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, text):
            rows = []
            for value, words in zip(*(batch.column(c).to_pylist() for c in (key, text)), strict=True):
                ids = np.append(encode(words or "", folder), SEPARATOR).astype("<u4")
                bounds = [0, *range(len(ids) % capacity or capacity, len(ids) + 1, capacity)]
                for piece, (start, stop) in enumerate(zip(bounds, bounds[1:], strict=False)):
                    rows.append((value, piece, start, stop - start, ids[start:stop].tobytes()))
            types = [batch.schema.field(key).type, pa.int32(), pa.int64(), pa.int64(), pa.binary()]
            arrays = [pa.array(v, t) for v, t in zip(zip(*rows, strict=True), types, strict=True)]
            yield pa.RecordBatch.from_arrays(arrays, names=schema.names)

    return docs.select(key, docs[text].alias(text)).mapInArrow(cut, schema)


class Plan:
    """Where the pieces of each length go; every row places ``count`` of them.

    The pieces of ``length`` numbered from ``rank`` on go to the sequences
    numbered from ``sequence`` on, one each, at ``offset``.
    """

    def __init__(self, lengths: dict[int, int], capacity: int):
        self.capacity = capacity
        self.left = np.zeros(capacity + 1, np.int64)
        for length, count in lengths.items():
            self.left[length] = count
        self.placed = np.zeros(capacity + 1, np.int64)
        self.sequences = 0
        self.rows: list[tuple[int, int, int, int, int]] = []
        while self._reduce():
            pass
        self._best_fit()

    def _place(self, length: int, count: int, sequence: int, offset: int) -> None:
        self.rows.append((length, int(self.placed[length]), count, sequence, offset))
        self.placed[length] += count
        self.left[length] -= count

    def _reduce(self) -> bool:
        """Fix dominating sets for every length, longest first; whether any was found."""
        found = False
        for length in range(self.capacity, 0, -1):
            while self.left[length]:
                partners = self._dominating(length)
                if partners is None:
                    break
                together = Counter([length, *partners])
                times = min(int(self.left[x]) // n for x, n in together.items())
                offset = 0
                for x in (length, *partners):
                    self._place(x, times, self.sequences, offset)
                    offset += x
                self.sequences += times
                found = True
        return found

    def _dominating(self, length: int) -> tuple[int, ...] | None:
        """Pieces that fill up a sequence with ``length`` at least as well as any others.

        Every other choice could be exchanged for this one piece by piece,
        each new piece being as long as the one or ones it replaces.
        """
        room = self.capacity - length
        left = self.left[: room + 1].copy()
        if length <= room:
            left[length] -= 1
        fitting = np.flatnonzero(left)
        if not len(fitting):
            return ()
        longest = int(fitting[-1])
        least = np.repeat(fitting[:3], np.minimum(left[fitting[:3]], 3))[:3]
        if longest == room or len(least) < 2 or least[:2].sum() > room:
            return (longest,)
        if len(least) == 3 and least.sum() <= room:
            return None
        left[longest] -= 1
        second = np.flatnonzero(left[: room - longest + 1])
        if not len(second):
            return None
        left[longest] += 1
        # the longest piece that fits beside another one at least as long
        for shorter in fitting[::-1]:
            others = fitting[(fitting > shorter) | ((fitting == shorter) & (left[shorter] > 1))]
            if len(others) and shorter + others[0] <= room:
                return (longest, int(second[-1])) if shorter <= second[-1] else None
        return None

    def _best_fit(self) -> None:
        open_at: list[list[tuple[int, int]]] = [[] for _ in range(self.capacity + 1)]
        has_open = np.zeros(self.capacity + 1, bool)

        def put(room: int, sequence: int, count: int) -> None:
            if count and room:
                open_at[room].append((sequence, count))
                has_open[room] = True

        for length in range(self.capacity, 0, -1):
            while self.left[length]:
                rooms = np.flatnonzero(has_open[length:])
                if len(rooms):
                    room = length + int(rooms[0])
                    sequence, count = open_at[room].pop()
                    has_open[room] = bool(open_at[room])
                else:
                    room, sequence = self.capacity, self.sequences
                    count = -(-int(self.left[length]) // (self.capacity // length))
                    self.sequences += count
                each = min(room // length, int(self.left[length]))
                times = min(count, int(self.left[length]) // each)
                for i in range(each):
                    self._place(length, times, sequence, self.capacity - room + i * length)
                put(room - each * length, sequence, times)
                put(room, sequence + times, count - times)


def pack(pieces: DataFrame, order: list[str], capacity: int = SEQUENCE) -> DataFrame:
    """Give every piece a sequence and its place there.

    ``pieces`` needs a ``length`` from 1 to ``capacity`` and must be stored, as
    it is read more than once; ``order`` names columns that tell pieces apart.
    Returns its columns with ``sequence_id`` and ``offset``. Rows that are
    equal are separate pieces. An empty table gives no rows.
    """
    counts = {r.length: r["count"] for r in pieces.groupBy("length").count().collect()}
    plan = np.array(sorted(Plan(counts, capacity).rows), np.int64).reshape(-1, 5)
    keys = plan[:, 0] * RANKS + plan[:, 1]

    @F.pandas_udf("sequence_id long, offset long")
    def place(length: pd.Series, rank: pd.Series) -> pd.DataFrame:
        at = np.searchsorted(keys, length.to_numpy() * RANKS + rank.to_numpy(), side="right") - 1
        ids = plan[at, 3] + rank.to_numpy() - plan[at, 1]
        return pd.DataFrame({"sequence_id": ids, "offset": plan[at, 4]})

    numbered = ranked(pieces, ["length"], order, "__rank")
    placed = numbered.withColumn("__place", place("length", "__rank"))
    return placed.select(*pieces.columns, "__place.sequence_id", "__place.offset")


def pack_documents(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Tokenize ``docs`` and pack all pieces; ids are given by their CRC-32."""
    ids = token_pieces(docs, key, text)
    pieces = ids.select(key, "piece", "start", "length", F.crc32("ids").alias("ids_crc32"))
    return pack(saved(pieces), [key, "piece"])


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents of the folder, packed into sequences of 2048 tokens."""
    return pack_documents(table(spark, folder, "documents"))
