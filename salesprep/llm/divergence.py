"""How far the sources of a language differ in the terms they use.

Texts are tokenized with one translation table: ``bytes.translate`` lowers the
letters A-Z and blanks every separator in a single pass, and ``bytes.split``
yields the terms. A counter per document gives each term's frequency and in how
many documents it occurs; only terms that do occur become rows, and Spark sums
them per language, source and term.

A source is compared with every other source of its language, and its terms with
the language as a whole. Terms that a source lacks count as well, with the small
share that smoothing gives them. Their part is the same for all such terms, so it
is added as one product instead of row by row.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from salesprep.llm.common import saved, table, text_slices

LEAST_TEXTS = 3  # documents of a language that a term must occur in
TOP_TERMS = 200
UNIT = 1_000_000_000  # shares are whole numbers of this part
PIECE = 1 << 20  # bytes of a text that are split at once
HELD = 300_000  # terms that a task counts before it passes them on
BLOCK_SOURCES = 256  # sources compared with as many others in one task
BLOCK_TERMS = 250_000  # counts of terms that one task compares, about
AT_ONCE = 1 << 20  # shares compared together
# Letters and all bytes beyond ASCII are kept, A-Z in lower case; the rest separates terms.
TERMS = bytes(ord(chr(b).lower()) if chr(b).isalpha() or b > 127 else 32 for b in range(128)) + bytes(range(128, 256))


def term_lists(text: bytes) -> Iterator[list[bytes]]:
    """The terms of a UTF-8 text, in order; a long text gives several lists."""
    plain = text.translate(TERMS)
    start = 0
    while start < len(plain):
        stop = plain.find(b" ", start + PIECE)  # between two terms
        stop = len(plain) if stop < 0 else stop
        yield plain[start:stop].split()
        start = stop


def _counted(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Occurrences and documents per language, source and term; a NULL term marks the group."""
    occurrences: dict[tuple, Counter] = {}
    documents: dict[tuple, Counter] = {}

    def rows() -> pa.RecordBatch:
        out: list[list] = [[], [], [], [], []]
        for (lang, source), terms in documents.items():
            found = occurrences[lang, source]
            out[0] += [lang] * len(terms)
            out[1] += [source] * len(terms)
            out[2] += terms.keys()
            out[3] += [found[term] for term in terms]
            out[4] += terms.values()
        types = [pa.string(), pa.string(), pa.binary(), pa.int64(), pa.int64()]
        arrays = [pa.array(v, t) for v, t in zip(out, types, strict=True)]
        arrays[2] = arrays[2].cast(pa.string())
        occurrences.clear()
        documents.clear()
        return pa.RecordBatch.from_arrays(arrays, names=["lang", "source", "term", "n", "texts"])

    for batch in text_slices(batches, "text"):
        texts = batch.column("text").cast(pa.binary()).to_pylist()
        for lang, source, text in zip(*(batch.column(c).to_pylist() for c in ("lang", "source")), texts, strict=True):
            own: Counter = Counter()
            total = occurrences.setdefault((lang, source), Counter())
            for terms in term_lists(text):
                own.update(terms)
                total.update(terms)
            documents.setdefault((lang, source), Counter({None: 1})).update(own.keys())
        if sum(map(len, documents.values())) > HELD:
            yield rows()
    yield rows()


def _share(count: str, total: Column) -> Column:
    """A term's smoothed share of all occurrences, in exact whole numbers."""
    more = F.col(count) + 1
    exact = F.call_function("div", F.lit(UNIT).cast("decimal(10,0)") * more.cast("decimal(20,0)"), total.cast("decimal(20,0)"))
    # most products fit 64 bits, which is the faster way to the same number
    return 1 + F.when(more < UNIT, F.call_function("div", F.lit(UNIT).cast("long") * more, total)).otherwise(exact)


def _excess(own: np.ndarray, other: np.ndarray) -> np.ndarray:
    """How far shares lie from others: the squared difference per share of the other."""
    return (own - other) ** 2 // other


def _compared(counts: pd.DataFrame, groups: pd.DataFrame) -> pd.DataFrame:
    """Divergence of every source from every other, over the terms in ``counts``.

    ``groups`` has the sources of two blocks (or of one, with itself); only pairs
    across the blocks are compared. Terms that neither source has are left out here,
    except in the first part, which adds them for the whole vocabulary.
    """
    groups = groups.sort_values("source", ignore_index=True)
    missing = groups["missing"].to_numpy()
    block = groups["own_block"].to_numpy()
    either = groups["low"].iat[0] == groups["high"].iat[0]
    unseen = _excess(missing[:, None], missing[None, :])
    total = unseen * (groups["vocabulary"].to_numpy() if groups["part"].iat[0] == 0 else 0)
    rows = np.searchsorted(groups["source"].to_numpy(), counts["source"].to_numpy())
    terms, names = pd.factorize(counts["term"])
    order = np.argsort(terms, kind="stable")
    rows, terms, shares = rows[order], terms[order], counts["share"].to_numpy()[order]
    width = max(1, AT_ONCE // len(groups))
    for first in range(0, len(names), width):
        a, b = np.searchsorted(terms, (first, first + width))
        here = np.repeat(missing[:, None], min(width, len(names) - first), axis=1)
        here[rows[a:b], terms[a:b] - first] = shares[a:b]
        for other in range(len(groups)):
            own = slice(None) if either else block != block[other]
            total[own, other] += _excess(here[own], here[other]).sum(axis=1) - here.shape[1] * unseen[own, other]
    own, other = np.nonzero((block[:, None] != block) | (either & ~np.eye(len(groups), dtype=bool)))
    names = groups["source"].to_numpy()
    return pd.DataFrame({"lang": groups["lang"].iat[0], "source": names[own], "item": names[other], "value": total[own, other]})


def divergence(docs: DataFrame, text: str = "text", lang: str = "lang", source: str = "source") -> DataFrame:
    """Per source: its distance to every other source of the language, and its most telling terms.

    Returns ``lang``, ``source``, ``part``, ``item``, ``value`` and ``rank`` (from 1,
    highest value first, then by the item's bytes). Part ``pair`` names the other
    source; part ``term`` names up to 200 terms that the source uses more than its
    language does. Only terms in at least three documents of the language count.

    NULL texts, languages and sources are read as empty; an empty text has no
    terms, but its source is compared. Repeated rows count each time; an empty
    table gives no rows.
    """
    filled = [F.coalesce(F.col(c).cast("string"), F.lit("")).alias(n) for c, n in ((lang, "lang"), (source, "source"), (text, "text"))]
    counted = docs.select(*filled).mapInArrow(_counted, "lang string, source string, term string, n long, texts long")
    counts = saved(counted.groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("texts").alias("texts")))

    same_term = Window.partitionBy("lang", "term")
    in_lang = counts.where("term is not null").withColumns(
        {
            "lang_n": F.sum("n").over(same_term),
            "lang_texts": F.sum("texts").over(same_term),
            "leads": F.col("source") == F.max("source").over(same_term),  # one row of each term
        }
    )
    kept = saved(in_lang.where(F.col("lang_texts") >= LEAST_TEXTS).drop("texts", "lang_texts"))
    langs = kept.where("leads").groupBy("lang").agg(F.sum("lang_n").alias("lang_total"), F.count(F.lit(1)).alias("vocabulary"))
    totals = kept.groupBy("lang", "source").agg(F.sum("n").alias("total"), F.count(F.lit(1)).alias("entries"))
    groups = counts.where("term is null").select("lang", "source").join(langs, "lang", "left").join(totals, ["lang", "source"], "left")
    groups = saved(groups.na.fill(0))

    smoothed = F.col("total") + F.col("vocabulary")
    shares = kept.join(groups, ["lang", "source"]).withColumn("share", _share("n", smoothed))
    usual = shares.withColumn("usual", _share("lang_n", F.col("lang_total") + F.col("vocabulary")))
    excess = F.expr("(share - usual) * (share - usual) div usual")
    telling = usual.where("share > usual").select("lang", "source", F.col("term").alias("item"), excess.alias("value"))
    pairs = _pairs(shares.select("lang", "source", "term", "share"), groups)

    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    ranked = [
        rows.withColumn("rank", F.row_number().over(order)).select("lang", "source", F.lit(part).alias("part"), "item", "value", "rank")
        for part, rows in (("pair", pairs), ("term", telling))
    ]
    return ranked[0].unionByName(ranked[1].where(F.col("rank") <= TOP_TERMS))


def _pairs(shares: DataFrame, groups: DataFrame) -> DataFrame:
    """The divergence of each source from every other of its language.

    The terms of a language are dealt over parts, and its sources over blocks of
    which every two meet, so a task holds a bounded number of shares at any size.
    """
    sizes = groups.groupBy("lang").agg(
        F.ceil(F.count(F.lit(1)) / BLOCK_SOURCES).cast("int").alias("blocks"),
        F.ceil(F.greatest(F.sum("entries"), F.lit(1)) / BLOCK_TERMS).cast("int").alias("parts"),
    )
    block = F.pmod(F.xxhash64("source"), "blocks").cast("int")
    every_block = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other_block")

    def met(rows: DataFrame, part: Column, *values: Column | str) -> DataFrame:
        dealt = rows.join(sizes, "lang").withColumn("own_block", block)
        dealt = dealt.select("*", every_block).withColumn("part", part)
        low, high = F.least("own_block", "other_block"), F.greatest("own_block", "other_block")
        chosen = dealt.select("lang", "part", low.alias("low"), high.alias("high"), "source", *values)
        return chosen.toDF(*chosen.columns)  # both sides come from the same counts

    missing = (F.expr(f"{UNIT}L div greatest(total + vocabulary, 1L)") + 1).alias("missing")
    left = met(shares, F.pmod(F.xxhash64("term"), "parts").cast("int"), "term", "share")
    right = met(groups, F.explode(F.sequence(F.lit(0), F.col("parts") - 1)), "own_block", "vocabulary", missing)
    key = ["lang", "part", "low", "high"]
    found = left.groupBy(*key).cogroup(right.groupBy(*key)).applyInPandas(
        _compared, "lang string, source string, item string, value long"
    )
    return found.groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))


def document_divergence(spark: SparkSession, folder: str) -> DataFrame:
    """How far the sources of the folder's documents differ, per language."""
    return divergence(table(spark, folder, "documents"))
