"""Token counts of a record's parts, from one encoding of the whole record.

A document's fields are joined by line breaks and encoded once, as a model
would read them. Every token covers a span of the text; the spans are joined
with the spans of the parts (lines of a field), so the parts' counts add up to
the count of the whole, which counting each part on its own does not give.

A token that crosses from one part into the next belongs to the part that
holds its first byte (``rule="first"``), its last byte (``"last"``), or most
of its bytes (``"most"``, the earlier part if equal).
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from tokenizers import Tokenizer

from salesprep.llm.common import table, text_slices

VOCABULARY = "byte_bpe_50k.tiktoken"
WHOLE_TOKENIZER = "byte_bpe_50k.json"  # the same vocabulary in another library's form
LONG_BLANK = 100_000  # white-space characters in a row; from a million on the faster encoder fails
BLANK = re.compile(rf"\s{{{LONG_BLANK}}}")
END_OF_TEXT = {"<|endoftext|>": 50256}
# How the vocabulary's texts are split before pairs are merged.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


def tokenizer_folder() -> str:
    """The folder of tokenizer files that TOKENIZER_DIR names."""
    return os.environ["TOKENIZER_DIR"]


@lru_cache(maxsize=2)
def encoding(folder: str) -> tiktoken.Encoding:
    """The byte-level tokenizer whose ranks lie in ``folder``, loaded once a process."""
    with open(os.path.join(folder, VOCABULARY), "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding(
        VOCABULARY, pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=END_OF_TEXT
    )


@lru_cache(maxsize=2)
def whole_tokenizer(folder: str) -> Tokenizer:
    """The slower encoder with the same ids, for texts that the other can't take."""
    return Tokenizer.from_file(os.path.join(folder, WHOLE_TOKENIZER))


def encode(text: str, folder: str) -> np.ndarray:
    """Token ids of a whole text (32-bit unsigned)."""
    if len(text) >= LONG_BLANK and BLANK.search(text):
        return np.array(whole_tokenizer(folder).encode(text, add_special_tokens=False).ids, np.uint32)
    return encoding(folder).encode_to_numpy(text, allowed_special="all")


@lru_cache(maxsize=2)
def token_sizes(folder: str) -> np.ndarray:
    """Bytes of text behind each token id."""
    tokens = encoding(folder)
    return np.array([len(tokens.decode_single_token_bytes(i)) for i in range(tokens.n_vocab)])


def attribute(ends: np.ndarray, sizes: np.ndarray, rule: str) -> tuple[np.ndarray, np.ndarray]:
    """Tokens per part, and how many of them cross into or out of the part.

    ``ends``: where each part ends, in bytes; ``sizes``: bytes of each token.
    """
    stops = np.cumsum(sizes)
    first = np.searchsorted(ends, stops - sizes, side="right")
    last = np.searchsorted(ends, stops - 1, side="right")
    crossing = np.flatnonzero(first != last)
    owner = (last if rule == "last" else first).copy()
    if rule == "most":
        for i in crossing:
            cuts = np.concatenate(([stops[i] - sizes[i]], ends[first[i] : last[i]], [stops[i]]))
            owner[i] = first[i] + int(np.argmax(np.diff(cuts)))
    crossed = np.bincount(owner[crossing], minlength=len(ends))
    return np.bincount(owner, minlength=len(ends)), crossed


def count_tokens(
    docs: DataFrame, key: str, fields: list[str], folder: str | None = None, rule: str = "first"
) -> DataFrame:
    """Tokens of every line of every field, one row per line.

    Returns ``key``, ``field``, ``line`` (from 0 in each field), ``start`` and
    ``length`` (characters within the field; a line keeps its line break),
    ``n_tokens`` and ``n_crossing`` (those that also cover another line). The
    line break between two fields counts with the field before it. A NULL or
    empty field is one line of length 0; repeated rows give repeated results;
    an empty table gives no rows.
    """
    if rule not in ("first", "last", "most"):
        raise ValueError(f"unknown rule: {rule}")
    folder = folder or tokenizer_folder()
    schema = T.StructType(
        [
            T.StructField(key, docs.schema[key].dataType),
            T.StructField("field", T.StringType()),
            T.StructField("line", T.IntegerType()),
            T.StructField("start", T.LongType()),
            T.StructField("length", T.LongType()),
            T.StructField("n_tokens", T.LongType()),
            T.StructField("n_crossing", T.LongType()),
        ]
    )

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bytes_of = token_sizes(folder)
        for batch in text_slices(batches, fields[-1]):
            records = zip(*[batch.column(f).to_pylist() for f in fields], strict=True)
            out: list[list] = [[] for _ in schema]
            for value, record in zip(batch.column(key).to_pylist(), records, strict=True):
                lines = [split_lines(text or "") for text in record]
                sizes = [len(line.encode()) for own in lines for line in own]
                for last in np.cumsum([len(own) for own in lines])[:-1] - 1:
                    sizes[last] += 1  # the break between two fields
                ids = encode("\n".join(text or "" for text in record), folder)
                counts, crossed = attribute(np.cumsum(sizes), bytes_of[ids], rule)
                at = 0
                for name, own in zip(fields, lines, strict=True):
                    n, lengths = len(own), [len(line) for line in own]
                    out[0] += [value] * n
                    out[1] += [name] * n
                    out[2] += range(n)
                    out[3] += (np.cumsum(lengths) - lengths).tolist()
                    out[4] += lengths
                    out[5] += counts[at : at + n].tolist()
                    out[6] += crossed[at : at + n].tolist()
                    at += n
            longs = [pa.int64()] * 4
            types = [batch.schema.field(key).type, pa.string(), pa.int32(), *longs]
            arrays = [pa.array(v, t) for v, t in zip(out, types, strict=True)]
            yield pa.RecordBatch.from_arrays(arrays, names=schema.names)

    texts = [docs[f].cast("string").alias(f) for f in fields]
    return docs.select(key, *texts).mapInArrow(count, schema)


def split_lines(text: str) -> list[str]:
    """The lines of a text, each with its line break; one empty line if it is empty."""
    lines = [line + "\n" for line in text.split("\n")]
    lines[-1] = lines[-1][:-1]
    return lines if lines[-1] or len(lines) == 1 else lines[:-1]


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens per line of every document, its source name encoded before its text."""
    return count_tokens(table(spark, folder, "documents"), "doc_id", ["source", "text"])
