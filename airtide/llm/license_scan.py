"""License scans: ordered signatures behind a keyword filter, with contained detections suppressed.

Texts that mention no license are left after one look. In the others every word gets its number, ``0:under 1:the
2:mit``, so that a plain regular expression over them tells which words it covers. A detection inside another one
of the same or a higher rank is dropped: ``GPL version 3`` hides the ``GPL`` in it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from airtide.llm.license_rules import IDENTIFIER, rules, signature
from airtide.llm.scratch import documents

#: Phrases that always count, wherever their words stand in a row, whatever other signatures say.
PHRASES = {"mit": "under the mit license", "apache-2": "apache license version 2", "cc-by-nc": "cc by nc"}
#: Every signature has a word that begins like this.
MENTION = (r"(?i)(?<![a-z0-9])(?:licen[sc]|unlicense|[al]?gpl|gfdl|mpl|asl|eupl|cddl|cc0?(?![a-z0-9])|commons|wtfpl|cecill"
           r"|bsd|domain|reserved|apache|hereby|permission|redistribution|warranty|unencumbered)")
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: ASCII letters, digits and everything beyond ASCII. Listing the other characters one by one lets the regular
#: expression engine use a table, which is several times faster than ranges.
WORD = "[^" + "".join(f"\\x{c:02X}" for c in range(128) if not chr(c).isalnum()) + "]+"


def numbered_words(text: Column) -> Column:
    """`` 0:first 1:second `` for a text that may mention a license, null for others. A-Z are lowered.

    Every SPDX identifier has a second space before it.
    """
    words = F.regexp_extract_all(F.translate(text, UPPER, LOWER), F.lit(WORD), F.lit(0))
    numbered = F.transform(words, lambda w, i: F.concat(i.cast("string"), F.lit(":"), w))
    joined = F.concat(F.lit(" "), F.array_join(numbered, " "), F.lit(" "))
    return F.when(text.rlike(MENTION), F.regexp_replace(joined, IDENTIFIER, " $1"))


def _first_number(place: Column) -> Column:
    return F.substring_index(place, ":", 1).cast("long")


def phrase_starts(numbered: Column, phrase: str) -> Column:
    """Number of the first word of every place where the phrase stands."""
    return F.transform(F.regexp_extract_all(numbered, F.lit(signature(phrase)), F.lit(0)), _first_number)


def detections(numbered: Column) -> Column:
    """Licenses found in numbered words: structs of first and last word, ``rank`` and ``label``, in text order."""
    known = rules()
    keywords, patterns, labels = (F.lit([r[k] for r in known]) for k in ("keyword", "pattern", "label"))
    ranks = F.lit([r["rank"] for r in known])
    likely = F.filter(F.lit([*range(len(known))]), lambda i: F.contains(numbered, F.get(keywords, i)))
    # Of all places that start with the same word, the longest comes first, then the highest rank.
    places = F.flatten(F.transform(likely, lambda i: F.transform(
        F.regexp_extract_all(numbered, F.get(patterns, i), F.lit(0)), lambda m: F.struct(
            _first_number(m).alias("first"),
            (-_first_number(F.element_at(F.split(F.rtrim(m), " "), -1))).alias("minus_last"),
            F.get(ranks, i).alias("rank"), F.get(labels, i).alias("label")))))
    nothing = F.array().cast("array<struct<first: bigint, minus_last: bigint, rank: int, label: string>>")

    def add(state: Column, d: Column) -> Column:
        last = -d["minus_last"]
        hidden = (last <= state["versioned"]) | ((d["rank"] == 2) & (last <= state["named"]))
        return F.when(hidden, state).otherwise(F.struct(
            F.when(d["rank"] == 1, F.greatest(last, state["versioned"])).otherwise(state["versioned"]).alias("versioned"),
            F.when(d["rank"] == 2, F.greatest(last, state["named"])).otherwise(state["named"]).alias("named"),
            F.concat(state["kept"], F.array(d)).alias("kept")))

    start = F.struct(F.lit(-1).cast("long").alias("versioned"), F.lit(-1).cast("long").alias("named"), nothing.alias("kept"))
    return F.transform(F.aggregate(F.array_sort(places), start, add, lambda s: s["kept"]), lambda d: F.struct(
        d["first"].alias("first"), (-d["minus_last"]).alias("last"), d["rank"].alias("rank"), d["label"].alias("label")))


def document_licenses(spark: SparkSession, root: str) -> DataFrame:
    """Licenses that every document mentions.

    ``n_base``, ``first_word``, ``last_word`` and ``base_labels`` tell of the fixed phrases alone; ``labels`` adds
    all other signatures. ``score`` is 1 for a license with a version or a fixed phrase, 0.5 for a bare name, 0 for
    none. Null and empty texts have no words.
    """
    docs = documents(spark, root, "doc_id", "text").select(
        "doc_id", F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("n_words"),
        numbered_words(F.col("text")).alias("numbered"))
    starts = F.array(*[phrase_starts(F.col("numbered"), p) for p in PHRASES.values()])
    docs = docs.select("doc_id", "n_words", F.when(F.col("numbered").isNotNull(), starts).alias("starts"),
                       F.when(F.col("numbered").isNotNull(), detections(F.col("numbered"))).alias("found"))
    every = F.flatten("starts")
    labels = F.transform(F.filter(F.arrays_zip(F.lit([*PHRASES]).alias("label"), F.col("starts").alias("at")),
                                  lambda p: F.size(p["at"]) > 0), lambda p: p["label"])
    best = F.array_min(F.transform("found", lambda d: d["rank"]))
    return docs.select(
        "doc_id", "n_words", F.coalesce(F.size(every), F.lit(0)).cast("long").alias("n_base"),
        F.array_min(every).alias("first_word"), F.array_max(every).alias("last_word"),
        F.coalesce(F.array_join(F.array_sort(labels), ","), F.lit("")).alias("base_labels"),
        F.coalesce(F.array_join(F.array_sort(F.array_union(labels, F.transform("found", lambda d: d["label"]))), ","),
                   F.lit("")).alias("labels"),
        F.when((F.size(every) > 0) | (best == 1), 1.0).when(best == 2, 0.5).otherwise(0.0).alias("score"))
