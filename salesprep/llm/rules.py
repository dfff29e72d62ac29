"""Quality rules over documents, tried in the order that rejects most for least work.

Rules are boolean columns. On a sample of the documents each is timed by itself
and its rejections are counted; the rule with the most rejections per second
comes first. The rules then form one CASE expression, which Spark stops
evaluating at the first rule that rejects a document, so the costly ones only
see what the cheap ones let pass. The order changes the work, never the verdict.

Everything is built-in column functions: no text leaves the JVM, and no document
is shuffled.
"""

from __future__ import annotations

import time
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salesprep.llm.common import saved, table

SAMPLE_ROWS = 2000  # documents, about, that costs and rejections are estimated on
TIMED = 3  # runs of each rule over the sample; the fastest counts
WORD = r"[^\x20\x09-\x0D]+"
SYMBOL = r"[#*$%&|<>]"
WINDOW = 3  # words
LEAST_WORDS = 50
MOST_REPEATED = 50  # percent of the words


class Rule(NamedTuple):
    """A rule and the condition under which it rejects a document; NULL rejects nothing."""

    name: str
    rejects: Column


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` computed once however often it is used."""
    return F.element_at(F.transform(F.array(value), use), 1)


def repeated_words(words: Column) -> Column:
    """How many of an array's words lie in three-word windows that occur twice or more.

    A window is one number: its hash, with the window's place in the lowest bits.
    Sorting the numbers brings equal windows together, so a text with a hundred
    thousand words costs little more per word than a short one. The place takes
    only the bits that the text needs: 49 are left for the hash at 32,000 words.
    """

    def starts_found_again(words: Column, bits: Column) -> Column:
        place = F.call_function("shiftleft", F.lit(1).cast("long"), bits) - 1  # a mask over the lowest bits

        def window(word: Column, at: Column) -> Column:
            others = [F.get(words, at + i) for i in range(1, WINDOW)]
            return F.call_function("shiftleft", F.xxhash64(word, *others), bits).bitwiseOR(at.cast("long"))

        def equal_neighbours(windows: Column) -> Column:
            def same(at: Column) -> Column:
                differing = F.get(windows, at).bitwiseXOR(F.get(windows, at + 1))
                return F.call_function("shiftright", differing, bits) == 0

            def starts(found: Column) -> Column:
                def places(by: int) -> Column:
                    return F.transform(found, lambda at: F.get(windows, at + by).bitwiseAND(place))

                return F.concat(places(0), places(1))

            pairs = F.sequence(F.lit(0), F.size(windows) - 2)
            return F.when(F.size(windows) > 1, _once(F.filter(pairs, same), starts)).otherwise(F.array())

        whole = F.greatest(F.size(words) - (WINDOW - 1), F.lit(0))
        return _once(F.sort_array(F.slice(F.transform(words, window), 1, whole)), equal_neighbours)

    def covered(starts: Column) -> Column:
        def shifted(by: int) -> Column:
            return F.transform(starts, lambda at: at + by)

        return F.size(F.array_distinct(F.concat(*map(shifted, range(WINDOW)))))

    def bits_for(words: Column) -> Column:
        return F.ceil(F.log2(F.size(words) + 1)).cast("int")

    return _once(_once(words, lambda own: _once(bits_for(own), lambda bits: starts_found_again(own, bits))), covered)


def with_statistics(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with the columns that rules read; columns of these names are replaced.

    ``words`` and ``lines`` (those with a word) are arrays. ``n_words``,
    ``word_chars`` (characters in words), ``n_symbols``, ``n_dup_lines`` (lines
    equal to an earlier one) and ``n_repeat_words`` are counts over the whole
    text. NULL counts as an empty text.
    """
    whole = F.coalesce(F.col(text), F.lit(""))
    split = docs.withColumns(
        {
            "words": F.regexp_extract_all(whole, F.lit(WORD), F.lit(0)),
            "lines": F.filter(F.split(whole, "\n"), lambda line: line.rlike(WORD)),
            "n_symbols": F.regexp_count(whole, F.lit(SYMBOL)).cast("long"),
        }
    )
    return split.withColumns(
        {
            "n_words": F.size("words").cast("long"),
            "word_chars": F.length(F.array_join("words", "")).cast("long"),
            "n_dup_lines": (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long"),
            "n_repeat_words": repeated_words(F.col("words")).cast("long"),
        }
    )


def base_failed() -> Column:
    """Whether a document is too short, or half of it repeats itself."""
    repeats = 100 * F.col("n_repeat_words") > MOST_REPEATED * F.col("n_words")
    return (F.col("n_words") < LEAST_WORDS) | repeats


def text_rules() -> list[Rule]:
    """Rules for running text in languages that separate words by spaces."""
    n_words, n_lines = F.col("n_words"), F.size("lines")

    def share_of_lines(pattern: str) -> Column:
        return F.size(F.filter("lines", lambda line: line.rlike(pattern))) / n_lines

    def share_of_words(pattern: str) -> Column:
        return F.size(F.filter("words", lambda word: word.rlike(pattern))) / n_words

    return [
        Rule("symbols", 10 * F.col("n_symbols") > n_words),
        Rule("word_length", ~(F.col("word_chars") / n_words).between(3, 10)),
        Rule("repeated_lines", (F.col("n_dup_lines") > 2) & (10 * F.col("n_dup_lines") > 3 * n_lines)),
        Rule("cut_lines", share_of_lines(r"(\.\.\.|…)\s*$") > 0.3),
        Rule("list_items", share_of_lines(r"^\s*[-*•‣]") > 0.9),
        Rule("no_letters", share_of_words(r"^\P{L}+$") > 0.2),
        Rule("shouting", share_of_words(r"^[^\p{Ll}]*\p{Lu}{2}[^\p{Ll}]*$") > 0.3),
    ]


def _fastest(run: Callable[[], object]) -> float:
    """Seconds of the fastest of several runs."""
    times = []
    for _ in range(TIMED):
        start = time.perf_counter()
        run()
        times.append(time.perf_counter() - start)
    return min(times)


def by_rejections_per_cost(sample: DataFrame, rules: list[Rule]) -> list[Rule]:
    """The rules in the order in which a cascade should try them.

    ``sample`` must be stored, as every rule reads it several times. The time to
    read it is taken off, so a rule over known columns costs next to nothing.
    """
    idle = _fastest(sample.count)
    worth = {}
    for rule in rules:
        rejected = sample.agg(F.count_if(rule.rejects))
        seconds = max(_fastest(rejected.collect) - idle, 0.001)
        worth[rule.name] = rejected.first()[0] / seconds
    return sorted(rules, key=lambda rule: -worth[rule.name])


def passes(rules: list[Rule]) -> Column:
    """Whether no rule rejects a document; later rules are not tried after one has."""
    cascade = F.when(F.lit(False), False)
    for rule in rules:
        cascade = cascade.when(rule.rejects, False)
    return cascade.otherwise(True)


def judge(
    docs: DataFrame, rules: list[Rule] | None = None, text: str = "text", sample_rows: int = SAMPLE_ROWS
) -> DataFrame:
    """``docs`` with their statistics, ``base_failed`` and ``kept``.

    A document is kept if it neither fails the base conditions nor any rule. NULL
    and empty texts fail for want of words; equal rows get equal verdicts; an
    empty table gives no rows. Columns of the names given here are replaced.
    """
    rules = text_rules() if rules is None else rules
    share = min(1.0, sample_rows / max(docs.count(), 1))
    sample = saved(with_statistics(docs.sample(share, seed=1), text))
    ordered = by_rejections_per_cost(sample.where(~base_failed()), rules)
    judged = with_statistics(docs, text).withColumn("base_failed", base_failed())
    kept = F.when(F.col("base_failed"), False).otherwise(passes(ordered))
    return judged.withColumn("kept", kept).drop("words", "lines")


def judged_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Statistics of every document of the folder, and whether the quality rules keep it."""
    return judge(table(spark, folder, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"
    )
