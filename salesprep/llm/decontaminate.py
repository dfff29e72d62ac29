"""Finding benchmark passages in training documents by winnowing.

Both sides are read as words. From every seven consecutive seven-word grams
the one with the smallest hash is a fingerprint, so any thirteen words that a
document shares with a benchmark item share a fingerprint too (7 + 7 - 1).
Where a fingerprint of a document is also one of the benchmark, the match is
extended: all thirteen-word windows that hold it are looked up among the
benchmark's windows by a 128-bit hash. Items shorter than a window are matched
whole, by the hash of all their words.

Documents are never shuffled: the benchmark's fingerprints and windows go to
the tasks, in parts of a bounded number of words. A benchmark that needs more
than one part is matched part by part, and each document's hits are merged.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from salesprep.llm.common import flat_text, table, text_slices

WINDOW = 13
GRAM = 7
PART_WORDS = 1_000_000  # of the benchmark, about 40 MB in each task
PIECE = 1 << 18  # bytes of text whose words are hashed at once

# Words are digits, lower-case letters and all characters beyond ASCII.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
IN_WORD = np.zeros(256, bool)
IN_WORD[48:58] = IN_WORD[97:123] = IN_WORD[128:] = True

FACTOR = np.uint64(0x9E3779B97F4A7C15)  # odd, so multiplying by it loses nothing


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * FACTOR
    return x ^ (x >> np.uint64(29))


def _after_word(flat: np.ndarray, at: int) -> int:
    """The first place from ``at`` on that follows a separator, or the end."""
    while at < len(flat):
        separators = np.flatnonzero(~IN_WORD[LOWER[flat[at : at + PIECE]]])
        if len(separators):
            return at + int(separators[0]) + 1
        at += PIECE
    return len(flat)


def word_hashes(flat: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A hash per word of all texts, and how many words lie before each text.

    Hashing takes about fifty times a text's size, so it is done piece by piece.
    """
    hashes, before = [np.zeros(0, np.uint64)], np.zeros(len(bounds), np.int64)
    start = done = 0
    while start < len(flat):
        stop = _after_word(flat, start + PIECE)
        own = slice(*np.searchsorted(bounds, (start, stop)))
        found, starts = _hashed(flat[start:stop], bounds[own] - start)
        before[own] = done + np.searchsorted(starts, bounds[own] - start)
        hashes.append(found)
        start, done = stop, done + len(found)
    before[np.searchsorted(bounds, len(flat)) :] = done
    return np.concatenate(hashes), before


def _hashed(flat: np.ndarray, heads: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The hash of each word and where it starts; a new text starts at each of ``heads``."""
    flat = LOWER[flat]
    inside = IN_WORD[flat]
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    first[heads] = inside[heads]  # a word ends where its text ends
    starts = np.flatnonzero(first)
    hashes = np.zeros(len(starts), np.uint64)
    if len(starts):
        # the characters' order counts: each is mixed with its place in the word
        word = np.cumsum(first) - 1
        at = np.flatnonzero(inside)
        place = (at - starts[word[at]]).astype(np.uint64)
        letters = _mixed((place << np.uint64(8)) + flat[at] + np.uint64(1))
        ends = np.flatnonzero(np.diff(word[at], append=-1))
        sums = np.cumsum(letters, dtype=np.uint64)[ends]
        hashes = _mixed(np.diff(sums, prepend=np.uint64(0)))
    return hashes, starts


def gram_hashes(words: np.ndarray, length: int, salt: int = 0) -> np.ndarray:
    """A hash of every ``length`` consecutive words."""
    n = max(0, len(words) - length + 1)
    total = np.full(n, salt, np.uint64)
    for i in range(length):
        total = _mixed(total + words[i : i + n])
    return total


def winnowed(grams: np.ndarray) -> np.ndarray:
    """Where the smallest of each window's gram hashes stand (the last one if equal)."""
    span = WINDOW - GRAM + 1
    if len(grams) < span:
        return np.zeros(0, np.int64)
    windows = np.lib.stride_tricks.sliding_window_view(grams[::-1], span)
    chosen = np.zeros(len(grams), bool)
    chosen[len(grams) - 1 - (np.argmin(windows, axis=1) + np.arange(len(windows)))] = True
    return np.flatnonzero(chosen)


def _window_hashes(words: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    """Two hashes of the ``length`` words from each start on, as one sortable value."""
    both = np.empty(len(starts), [("low", "u8"), ("high", "u8")])
    for salt, side in enumerate(("low", "high"), 1):
        total = np.full(len(starts), salt * 256 + length, np.uint64)
        for i in range(length):
            total = _mixed(total + words[starts + i])
        both[side] = total
    return both


class Part:
    """Fingerprints and windows of some benchmark items, ready for lookup."""

    def __init__(self, items: list[str | None], texts: pa.Array):
        words, before = word_hashes(*flat_text(texts))
        sizes = np.diff(before)
        self.prints = {}  # by length of the gram: sorted hashes
        windows, owners = [], []
        for length in np.unique(np.minimum(sizes, WINDOW)).tolist():
            if not length:
                continue
            own = np.flatnonzero(np.minimum(sizes, WINDOW) == length)
            starts = [np.arange(before[i], before[i + 1] - length + 1) for i in own]
            windows.append(_window_hashes(words, np.concatenate(starts), length))
            owners.append(np.repeat(own, [len(s) for s in starts]))
            gram = GRAM if length == WINDOW else length
            kept = []
            for i in own:
                grams = gram_hashes(words[before[i] : before[i + 1]], gram)
                kept.append(grams[winnowed(grams)] if length == WINDOW else grams)
            self.prints[length] = np.unique(np.concatenate(kept))
        self.windows = np.concatenate(windows) if windows else _window_hashes(words, sizes[:0], 1)
        self.owners = np.concatenate(owners) if owners else np.zeros(0, np.int64)
        order = np.argsort(self.windows, order=("low", "high"))
        self.windows, self.owners, self.items = self.windows[order], self.owners[order], items

    def matches(self, words: np.ndarray, text_of: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """For each window length: where shared windows start, and whose they are."""
        for length, prints in self.prints.items():
            grams = gram_hashes(words, GRAM if length == WINDOW else length)
            at = winnowed(grams) if length == WINDOW else np.arange(len(grams))
            place = np.searchsorted(prints, grams[at])
            at = at[prints[np.minimum(place, len(prints) - 1)] == grams[at]]
            if length == WINDOW:  # the windows that hold the gram
                at = np.unique(at[:, None] - np.arange(WINDOW - GRAM + 1))
            at = at[(at >= 0) & (at + length <= len(words))]
            at = at[text_of[at] == text_of[at + length - 1]]
            found = _window_hashes(words, at, length)
            left = np.searchsorted(self.windows["low"], found["low"], side="left")
            right = np.searchsorted(self.windows["low"], found["low"], side="right")
            starts = np.repeat(np.arange(len(at)), right - left)
            rows = np.arange(len(starts)) - np.repeat(np.cumsum(right - left) - (right - left), right - left)
            rows += left[starts]
            same = self.windows["high"][rows] == found["high"][starts]
            yield length, at[starts[same]], self.owners[rows[same]]


def _benchmark_parts(items: DataFrame, key: str, text: str, part_words: int) -> Iterator[Part]:
    rows = items.select(F.col(key).cast("string").alias("item"), F.col(text).alias("text"))
    n_bytes = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = 1 + n_bytes // (6 * part_words)  # a word and its space have about six bytes
    for part in range(parts):
        mine = F.pmod(F.xxhash64("item", "text"), F.lit(parts)) == part
        chosen = rows.where(mine).toArrow()
        yield Part(chosen.column("item").to_pylist(), chosen.column("text").combine_chunks())


SCANNED = "n_words long, text_hash long, spans array<struct<start:long,stop:long>>, items array<string>"


def hash_of(text: pa.Scalar) -> int:
    """A hash that tells texts apart; NULL has its own."""
    return -1 if not text.is_valid else xxhash.xxh64_intdigest(text.as_buffer()) >> 1


def _scan(docs: DataFrame, key: str, text: str, part: Part) -> DataFrame:
    """Per document: its words, the spans of words that were hit, and by which items."""
    shared = docs.sparkSession.sparkContext.broadcast(part)
    schema = T.StructType([T.StructField(key, docs.schema[key].dataType), *T._parse_datatype_string(SCANNED)])
    span = pa.struct([("start", pa.int64()), ("stop", pa.int64())])

    def scan(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = shared.value
        for batch in text_slices(batches, text):
            words, before = word_hashes(*flat_text(batch.column(text)))
            text_of = np.repeat(np.arange(batch.num_rows), np.diff(before))
            edges = np.zeros(len(words) + 1, np.int64)
            items: list[set] = [set() for _ in range(batch.num_rows)]
            for length, starts, owners in part.matches(words, text_of):
                np.add.at(edges, starts, 1)
                np.add.at(edges, starts + length, -1)
                pairs = np.unique(text_of[starts] * len(part.items) + owners)
                for row, owner in zip(*np.divmod(pairs, len(part.items) or 1), strict=True):
                    items[row].add(part.items[owner])
            hit = np.cumsum(edges)[:-1] > 0
            new_text = np.zeros(len(words), bool)
            new_text[before[:-1][before[:-1] < len(words)]] = True
            opens = np.flatnonzero(hit & (new_text | ~np.roll(hit, 1)))
            closes = np.flatnonzero(hit & np.append(new_text[1:] | ~hit[1:], True)) + 1
            spans: list[list] = [[] for _ in range(batch.num_rows)]
            for row, start, stop in zip(text_of[opens], opens, closes, strict=True):
                spans[row].append({"start": start - before[row], "stop": stop - before[row]})
            columns = [
                batch.column(key),
                pa.array(np.diff(before)),
                pa.array([hash_of(t) for t in batch.column(text)]),
                pa.array(spans, pa.list_(span)),
                pa.array([sorted(i for i in own if i is not None) for own in items], pa.list_(pa.string())),
            ]
            yield pa.RecordBatch.from_arrays(columns, names=schema.names)

    return docs.select(key, text).mapInArrow(scan, schema)


def contamination(
    docs: DataFrame,
    items: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    item_key: str = "item_id",
    item_text: str = "text",
    part_words: int = PART_WORDS,
) -> DataFrame:
    """The words of each document that lie in a passage shared with the benchmark.

    Returns ``key``, ``n_words``, ``spans`` (word numbers, from ``start`` to
    before ``stop``) and ``items`` (the items hit, sorted as strings). NULL and
    empty texts have no words. Items without words match nothing; an item
    without an id still hits words but is not listed. Equal rows stay.
    """
    parts = [_scan(docs, key, text, part) for part in _benchmark_parts(items, item_key, item_text, part_words)]
    if len(parts) == 1:
        return parts[0].drop("text_hash")
    every = parts[0]
    for part in parts[1:]:
        every = every.unionByName(part)
    # every part saw each row once, so equal rows are as many as they were
    copies = F.count(F.lit(1)) / len(parts)
    merged = every.groupBy(key, "n_words", "text_hash").agg(
        F.array_sort(F.flatten(F.collect_list("spans"))).alias("spans"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("items")))).alias("items"),
        F.sequence(F.lit(1), copies.cast("int")).alias("copies"),
    )
    joined = merged.withColumn("spans", F.expr(MERGED_SPANS))
    return joined.select(key, "n_words", "spans", "items", F.explode("copies")).drop("col")


# Sorted spans, those that touch or overlap joined into one.
MERGED_SPANS = """
aggregate(spans, cast(array() as array<struct<start:long,stop:long>>), (done, x) ->
  if(size(done) > 0 and x.start <= element_at(done, -1).stop,
     concat(slice(done, 1, size(done) - 1),
            array(named_struct('start', element_at(done, -1).start,
                               'stop', greatest(element_at(done, -1).stop, x.stop)))),
     concat(done, array(x))))"""


def n_hit() -> Column:
    """Words inside the ``spans`` of a document."""
    return F.aggregate("spans", F.lit(0).cast("long"), lambda n, span: n + span["stop"] - span["start"])


def contaminated() -> Column:
    """Whether at least one word in twenty was hit."""
    return (n_hit() > 0) & (20 * n_hit() >= F.col("n_words"))


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark passages in every document of the folder, counted and judged."""
    found = contamination(table(spark, folder, "documents"), table(spark, folder, "benchmark"))
    return found.select(
        "doc_id",
        "n_words",
        n_hit().alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        contaminated().alias("contaminated"),
    )
