"""From raw documents to token ids: language, near-duplicates, personal data, source mix and encoding.

Every stage takes ``(spark, docs, root)``, works on all rows that its predecessor kept and returns the columns of the
documents table; the last one returns token ids. ``run`` writes each stage's result and reads it for the next one.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airtide.llm import bpe, language_id, mixing, near_duplicates, private_data
from airtide.llm.scratch import documents, kept

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def known_language(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drops documents without a language, those with no letter in them, and corrects ``lang`` for the others.

    If no document names its language, nothing can be learned, and ``lang`` stays null.
    """
    key = F.coalesce(F.col("doc_id").cast("string"), F.lit(""))
    prototypes = language_id.learn_prototypes(docs.select("text", "lang", key.alias("key")))
    if not prototypes:
        return docs.where(F.col("text").rlike(r"\p{L}")).select(*COLUMNS)
    found = docs.withColumn("lang", language_id.identify(F.col("text"), prototypes)["lang"])
    return found.where(F.col("lang") != language_id.UNDETERMINED).select(*COLUMNS)


def one_of_each(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keeps one document of every group of near-duplicates, the one with the smallest id.

    Rows that repeat an id are one document. Rows without an id are compared with nothing and all stay.
    """
    docs = docs.select(*COLUMNS)
    named = docs.where("doc_id IS NOT NULL")
    first = near_duplicates.near_duplicates(named).where("doc_id = component_id").select("doc_id")
    return named.join(first, "doc_id", "left_semi").dropDuplicates(["doc_id"]).select(*COLUMNS).unionByName(
        docs.where("doc_id IS NULL"))


def without_private_data(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Hides personal data and the terms that give it away."""
    hidden = private_data.sanitise(docs)
    return hidden.withColumn("n_chars", F.length("text").cast("long")).select(*COLUMNS)


def mixed_sources(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Repeats or leaves out documents so that sources reach their target weights."""
    sized = kept(mixing.with_keys(docs).select("doc_id", "source", "size", "key"), "mix")
    taken = mixing.copies(mixing.with_keys(docs), mixing.plan_mix(sized)).where("copies > 0")
    return taken.withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int")))).select(*COLUMNS)


def encoded(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Token ids of every document, with the vocabulary in TOKENIZER_DIR; ``bpe.decode_ids`` turns them into text again."""
    vocabulary = bpe.read_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], bpe.VOCABULARY_FILE))
    ids = bpe.encode_ids(F.col("text"), vocabulary)
    return docs.select("doc_id", "lang", "source", ids.alias("token_ids"))


STAGES = [
    ("language", known_language),
    ("near-duplicates", one_of_each),
    ("private data", without_private_data),
    ("source mix", mixed_sources),
    ("encoding", encoded),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Applies all stages to the documents below ``root``."""
    docs = documents(spark, root, *COLUMNS)
    for name, stage in STAGES:
        docs = kept(stage(spark, docs, root), name.replace(" ", "-"))
    return docs
