"""Spelling variants: words that differ by one letter, grouped under the form that is used most.

Every word is cut into overlapping grams of variable length. A gram that is frequent is extended by the next letter, up to
a limit, so that no list of words with the same gram gets long for want of letters. One edit changes only the grams
that were read across it, and how many these are at most is known for each word. Of its rarest grams, one more than
that are enough: two words one edit apart share one of them, at the same place or the next. Only those lists are
merged, and what meets there is verified.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airtide.llm.scratch import kept

#: Letters of the grams. Words must be at least as long as the longest gram, so that no edit changes all of their grams.
SHORTEST, LONGEST = 2, 4
#: Words with a gram, counted once for each place, from which the gram is extended.
FREQUENT = 200
#: A form is used at least so many times as often as its variant.
DOMINANCE = 2
#: Different words that a task counts before it hands them on.
HELD = 300_000
#: ASCII letters and U+00C0 to U+00FF, in UTF-8.
_WORD = re.compile(rb"(?:[A-Za-z]|\xC3[\x80-\xBF])+")


def count_words(docs: DataFrame) -> DataFrame:
    """``word`` and ``n``, its occurrences in all of ``text``. Words are runs of Latin letters with A-Z lowered."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: Counter = Counter()

        def sums() -> pa.RecordBatch:
            batch = pa.RecordBatch.from_arrays([pa.array(found.keys(), pa.binary()).cast(pa.string()),
                                                pa.array(found.values(), pa.int64())], names=["word", "n"])
            found.clear()
            return batch

        for batch in batches:
            for text in batch["text"].cast(pa.binary()):
                found.update(_WORD.findall((text.as_py() or b"").lower()))
                if len(found) > HELD:
                    yield sums()
        yield sums()

    return docs.select("text").mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def _grams(words: DataFrame) -> DataFrame:
    """``word``, ``n`` and ``size`` with one row for each place ``at`` and its ``gram``; the word's ends count as letters."""
    marked = F.concat(F.lit("^"), F.col("word"), F.lit("$"))
    places = F.regexp_extract_all(marked, F.lit(f"(?=(.{{{SHORTEST},{LONGEST}}}))"), F.lit(1))
    starts = words.select("word", "n", "size", F.posexplode(places).alias("at", "gram"))

    shorter = [F.substring("gram", 1, k) for k in range(SHORTEST, LONGEST)]
    frequent = starts.select(F.explode(F.array_distinct(F.array(*shorter))).alias("prefix")).groupBy("prefix").agg(
        F.count("*").alias("found")).where(F.col("found") > FREQUENT).select("prefix")
    # Each place takes its shortest gram that isn't frequent. Prefixes of a frequent gram are frequent too.
    for k in reversed(range(SHORTEST, LONGEST)):
        known = frequent.where(F.length("prefix") == k).withColumn("extended", F.lit(True))
        starts = starts.withColumn("prefix", F.substring("gram", 1, k)).join(known, "prefix", "left").select(
            "word", "n", "size", "at", F.when(F.col("extended"), F.col("gram")).otherwise(F.col("prefix")).alias("gram"))
    return starts


def _rarest(grams: DataFrame) -> DataFrame:
    """Of each word, the rarest grams that a word one edit away must share one of."""
    lists = grams.groupBy("gram").agg(F.count("*").alias("found"))
    words = grams.join(lists, "gram").groupBy("word", "n", "size").agg(
        F.collect_list(F.struct("at", "found", "gram")).alias("grams"))
    words = words.withColumn("read", F.transform(F.array_sort("grams"), lambda g: F.length(g["gram"])))
    crossing = lambda i: sum(F.when(F.get("read", i - k) > k, 1).otherwise(0) for k in range(LONGEST))
    affected = F.array_max(F.transform(F.sequence(F.lit(0), F.col("size")), crossing))
    by_rarity = F.array_sort(F.transform("grams", lambda g: F.struct(g["found"], g["gram"], g["at"])))
    return words.select("word", "n", "size", F.explode(F.slice(by_rarity, F.lit(1), affected + 1)).alias("g")).select(
        "word", "n", "size", "g.gram", "g.at")


def near_words(words: DataFrame) -> DataFrame:
    """Every ordered pair of words one inserted, deleted or replaced letter apart: ``word``, ``near`` and ``near_n``.

    Takes distinct words of at least LONGEST letters with their ``n``.
    """
    rare = kept(_rarest(_grams(words.select("word", "n", F.length("word").alias("size")))), "grams")
    # The longer of two words has the shared gram at the same place or, after the additional letter, at the next.
    meet = F.array(*[F.struct((F.col("size") + more).alias("size"), (F.col("at") + step).alias("at"))
                     for more, step in ((0, 0), (1, 0), (1, 1))])
    a = rare.select(F.col("word").alias("a"), F.col("n").alias("a_n"), F.col("size").alias("a_size"), "gram", F.inline(meet))
    b = rare.select(F.col("word").alias("b"), F.col("n").alias("b_n"), "size", "gram", "at")
    pairs = a.join(b, ["gram", "size", "at"]).where(
        ((F.col("a_size") < F.col("size")) | (F.col("a") < F.col("b"))) & (F.levenshtein("a", "b", 1) == 1))
    pairs = pairs.select("a", "a_n", "b", "b_n").distinct()
    return pairs.select(F.inline(F.array(
        F.struct(F.col("a").alias("word"), F.col("b").alias("near"), F.col("b_n").alias("near_n")),
        F.struct(F.col("b").alias("word"), F.col("a").alias("near"), F.col("a_n").alias("near_n")))))


def _roots(forms: DataFrame) -> DataFrame:
    """``word`` and ``root``, the last of the forms that follow one another from ``word`` to ``form``.

    Each turn doubles the steps taken. Forms grow in use with every step, so chains are short and have no circles.
    """
    ways = kept(forms.select("word", F.col("form").alias("root")), "roots")
    while True:
        on = ways.select(F.col("word").alias("root"), F.col("root").alias("further"))
        longer = kept(ways.join(on, "root", "left").select("word", F.coalesce("further", "root").alias("root"), "further"), "roots")
        ways = longer.select("word", "root")
        if longer.where(F.col("further").isNotNull()).isEmpty():
            return ways


def spelling_variants(counted: DataFrame, shortest: int = 5, fewest: int = 3) -> DataFrame:
    """Groups words of ``word`` and ``n`` that have at least ``shortest`` letters and ``fewest`` occurrences.

    Returns ``word``, ``form``, ``root``, ``n``, ``n_near`` and ``form_n``. Of all words one letter away, the most frequent
    one is the form if it is used DOMINANCE times as often; ties go to the first by code points. ``root`` is where forms
    of forms end, the word itself if it has none. Other columns are ignored.
    """
    if shortest < LONGEST:
        raise ValueError(f"words need at least {LONGEST} letters")
    words = kept(counted.where((F.length("word") >= shortest) & (F.col("n") >= fewest)).select("word", "n"), "words")
    best = near_words(words).groupBy("word").agg(
        F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("minus_n"), "near")).alias("best"))
    enough = -F.col("best.minus_n") >= DOMINANCE * F.col("n")
    found = kept(words.join(best, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(enough, F.col("best.near")).alias("form"),
        F.when(enough, -F.col("best.minus_n")).alias("form_n")), "words")
    roots = _roots(found.where(F.col("form").isNotNull()))
    return found.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
