"""Near-duplicate documents by SimHash fingerprints.

A fingerprint has 64 bits; each is set if more than half of the document's
word shingles have it set in their hash. Two documents are linked if their
fingerprints differ in at most three bits.

Candidates come from pigeonring filtering. The 64 bits form a ring of eight
segments. If two fingerprints differ in d <= 3 bits, then from some segment on
every chain of l segments holds at most l * 3 / 8 differing bits. So the first
two segments of that chain are equal, and of the next three at most one
differs: the pair agrees on 32 known bits. Each fingerprint is therefore filed
under 8 * 3 keys of 32 bits, and within a key the longer chains are checked
before the full distance.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from salesprep.llm.common import saved, table, text_slices, whole_groups
from salesprep.llm.components import smallest_reachable

SHINGLE = 3
MAX_BITS = 3
SEED = 42
SEGMENTS = 8
BLOCK = 2048  # fingerprints of one key that a task compares with as many others
AT_ONCE = 1 << 16  # shingles whose bits are counted together


def fingerprint(text: str, words: int = SHINGLE) -> int:
    """The SimHash of a text's word shingles; 0 if it has no words."""
    split = text.encode().lower().split()
    n = max(1, len(split) - words + 1) if split else 0
    votes = np.zeros(64, np.int64)
    for first in range(0, n, AT_ONCE):
        starts = range(first, min(n, first + AT_ONCE))
        hashes = [xxhash.xxh64_intdigest(b" ".join(split[i : i + words]), SEED) for i in starts]
        bits = np.unpackbits(np.array(hashes, ">u8").view(np.uint8))
        votes += bits.reshape(-1, 64).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * votes > n).tobytes(), "big")


def fingerprints(docs: DataFrame, key: str, text: str, words: int = SHINGLE) -> DataFrame:
    """``key`` and ``bits``, the fingerprint as a signed 64-bit number, per document."""
    schema = T.StructType([T.StructField(key, docs.schema[key].dataType), T.StructField("bits", T.LongType())])

    def hashed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, text):
            found = [fingerprint(t or "", words) for t in batch.column(text).to_pylist()]
            bits = pa.array(np.array(found, np.uint64).view(np.int64))
            yield pa.RecordBatch.from_arrays([batch.column(key), bits], names=schema.names)

    return docs.select(key, text).mapInArrow(hashed, schema)


def _chain_keys() -> Column:
    """An array of (start of the chain, segment left out, 32 equal bits) for ``bits``."""
    width = 64 // SEGMENTS
    segment = [
        F.shiftrightunsigned("bits", 64 - width * (i + 1)).bitwiseAND(F.lit((1 << width) - 1))
        for i in range(SEGMENTS)
    ]
    keys = []
    for start in range(SEGMENTS):
        for left_out in (2, 3, 4):
            value: Column = F.lit(start * SEGMENTS + left_out).cast("long")
            for step in range(5):
                if step != left_out:
                    value = F.shiftleft(value, width).bitwiseOR(segment[(start + step) % SEGMENTS])
            keys.append(value)
    return F.array(*keys)


def _spanning_links(keys: np.ndarray, groups: np.ndarray, bits: np.ndarray) -> np.ndarray:
    """Pairs of rows that join all fingerprints of a group within the distance.

    Rows of a group lie next to each other. All rows are compared with the row
    1, 2, ... places on; pairs already joined by earlier ones are skipped.
    """
    turn = ((keys >> 32) // SEGMENTS * (64 // SEGMENTS)).astype(np.uint64)
    ring = (bits << turn) | (bits >> ((np.uint64(64) - turn) & np.uint64(63)))  # the chain first
    home = np.arange(len(bits))
    longest = int(np.unique(groups, return_counts=True)[1].max())
    links = []
    for lag in range(1, longest):
        at = np.flatnonzero((groups[lag:] == groups[:-lag]) & (home[lag:] != home[:-lag]))
        differing = ring[at] ^ ring[at + lag]
        for length in (5, 7, SEGMENTS):  # where the share of a chain grows by one
            left = np.uint64(64 - length * 64 // SEGMENTS)
            kept = np.bitwise_count(differing >> left) <= length * MAX_BITS // SEGMENTS
            at, differing = at[kept], differing[kept]
        for i in at:
            if home[i] != home[i + lag]:
                home[home == home[i + lag]] = home[i]
                links.append((i, i + lag))
    return np.array(links, np.int64).reshape(-1, 2)


def _compared(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for rows in whole_groups(batches, ["key", "pair"]):
        keys, pair, bits = (rows.column(c).to_numpy() for c in ("key", "pair", "bits"))
        new = (np.diff(keys, prepend=keys[:1]) != 0) | (np.diff(pair, prepend=pair[:1]) != 0)
        links = _spanning_links(keys, np.cumsum(new), bits.view(np.uint64))
        yield pa.RecordBatch.from_arrays([pa.array(bits[links[:, i]]) for i in (0, 1)], names=["a", "b"])


def linked_fingerprints(distinct: DataFrame) -> DataFrame:
    """Links ``a``, ``b`` that connect all fingerprints at most three bits apart.

    ``distinct`` has each fingerprint once, in ``bits``. Keys shared by many
    fingerprints are cut into blocks, and every two blocks meet in a group of
    their own, so no key has to fit one task and no pair is left out. Each
    group returns only the links needed to join what it found.
    """
    filed = saved(distinct.select("bits", F.explode(_chain_keys()).alias("key")))
    shared = filed.groupBy("key").count().where("count > 1")
    blocks = F.ceil(F.col("count") / BLOCK).cast("long").alias("blocks")
    members = filed.join(shared.select("key", blocks), "key")
    block = F.pmod(F.xxhash64("bits"), "blocks")
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other")
    met = members.select("key", "bits", "blocks", block.alias("block"), other)
    pair = F.least("block", "other") * F.col("blocks") + F.greatest("block", "other")
    dealt = met.select("key", "bits", pair.alias("pair")).repartition("key", "pair")
    return dealt.sortWithinPartitions("key", "pair").mapInArrow(_compared, "a long, b long")


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Fingerprint and group of every document.

    Returns ``key``, ``fingerprint`` (16 hexadecimal digits) and
    ``component_id``, the smallest key among all documents that can be reached
    over links, or NULL if none of them has one. NULL and empty texts have fingerprint 0 and are linked like
    any other. Equal rows stay; an empty table gives no rows.
    """
    marked = saved(fingerprints(docs, key, text))
    nodes = saved(marked.groupBy(F.col("bits").alias("node")).agg(F.min(key).alias("least")))
    links = linked_fingerprints(nodes.select(F.col("node").alias("bits")))
    # keys can be missing or repeated, so fingerprints name the groups until they are complete
    reached = smallest_reachable(nodes.select("node", F.col("node").alias("label")), links)
    least = saved(reached.join(nodes, "node").groupBy("label").agg(F.min("least").alias("component_id")))
    groups = reached.join(least, "label").select(F.col("node").alias("bits"), "component_id")
    digits = F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint")
    return marked.join(groups, "bits", "left").select(key, digits, "component_id")


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups over all documents of the folder."""
    return near_duplicates(table(spark, folder, "documents"))
