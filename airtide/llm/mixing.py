"""Mixing sources to target weights with weighted sampling without replacement.

Every document draws an exponential key whose rate is its quality weight. Sorted by key, each source's documents
form a weighted random order (Efraimidis and Spirakis), and the source's budget of words takes a prefix of it, after
as many complete passes over the source as the budget allows.

The prefix is found without sorting a source: keys fall into buckets, sums per bucket show where the budget ends,
and only that one bucket is put in order. What remains is one row per source, which any document can be held against.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from airtide.llm.scratch import chance, documents, kept

#: Sources in order of their names weigh these, over and over.
WEIGHTS = (1, 2, 3)
#: No document is taken more often than this.
MOST_COPIES = 3
BUCKETS = 4096
SYMBOL = "[#*$%&|<>]"


def word_count(text: Column) -> Column:
    """Runs of characters other than ASCII white space; 0 for a null text."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def quality_weight(text: Column) -> Column:
    """From 1 for plain prose down to 0.1 for texts of which a tenth or more is symbols; 0.1 for empty and null ones."""
    symbols = F.regexp_count(text, F.lit(SYMBOL))
    return F.coalesce(F.greatest(1 - 10 * symbols / F.nullif(F.length(text), F.lit(0)), F.lit(0.1)), F.lit(0.1))


def order_key(doc_id: Column, weight: Column, seed: int) -> Column:
    """Exponential key with the weight as its rate; the same for the same id and seed."""
    return -F.log(1 - chance(doc_id, F.lit(seed))) / weight


def _bucket() -> Column:
    return F.least(F.floor((1 - F.exp(-F.col("key"))) * BUCKETS), F.lit(BUCKETS - 1))


def source_targets(sizes: DataFrame) -> DataFrame:
    """Adds ``target`` to one row per source with its ``source_size`` in words.

    All sources share the total by weight, but none gets more than MOST_COPIES times its own size; what it cannot
    take goes to the others by weight. Sorted by how soon each reaches its limit, running sums tell where that ends.
    """
    by_name = Window.orderBy(F.asc_nulls_last("source"))
    weight = F.element_at(F.lit(list(WEIGHTS)), F.pmod(F.row_number().over(by_name) - 1, F.lit(len(WEIGHTS))) + 1)
    sizes = sizes.withColumn("weight", weight).withColumn("limit", MOST_COPIES * F.col("source_size"))
    soonest = Window.orderBy(F.col("limit") / F.col("weight"), F.asc_nulls_last("source"))
    everyone = Window.partitionBy()
    left = F.sum("source_size").over(everyone) - (F.sum("limit").over(soonest) - F.col("limit"))
    weights_left = F.sum("weight").over(everyone) - (F.sum("weight").over(soonest) - F.col("weight"))
    sizes = sizes.withColumn("level", left / weights_left)
    fits = F.when(F.col("level") * F.col("weight") <= F.col("limit"), F.struct(F.col("limit") / F.col("weight"), "level"))
    level = F.min(fits).over(everyone)["level"]
    return sizes.withColumn("target", F.coalesce(F.least(level * F.col("weight"), F.col("limit")), F.col("limit")).cast(
        "double")).select("source", "source_size", "target")


def plan_mix(sized: DataFrame) -> DataFrame:
    """One row per source: its target, complete passes, and where the last, partial pass ends.

    Takes ``doc_id``, ``source``, ``size`` and ``key``. A null source is a source of its own.
    """
    buckets = sized.groupBy("source", _bucket().alias("bucket")).agg(F.sum("size").alias("words"))
    targets = source_targets(buckets.groupBy("source").agg(F.sum("words").alias("source_size")))
    passes = F.coalesce(F.floor(F.col("target") / F.nullif(F.col("source_size"), F.lit(0))), F.lit(0))
    targets = kept(targets.withColumn("passes", passes).withColumn(
        "rest", F.col("target") - F.col("passes") * F.col("source_size")), "mix")

    same = lambda a, b: a["source"].eqNullSafe(b["source"])
    upto = F.sum("words").over(Window.partitionBy("source").orderBy("bucket"))
    sums = buckets.withColumn("before", upto - F.col("words"))
    ends = sums.join(targets, same(sums, targets)).where(
        (F.col("before") <= F.col("rest")) & (F.col("rest") < F.col("before") + F.col("words"))).select(
        sums["source"], F.col("bucket").alias("last_bucket"), "before", "rest")
    ends = kept(ends, "mix")
    inside = sized.join(ends, same(sized, ends) & (_bucket() == F.col("last_bucket"))).select(
        sized["source"], "doc_id", "key", "size", "before", "rest")
    reached = F.col("before") + F.sum("size").over(
        Window.partitionBy("source").orderBy("key", "doc_id").rowsBetween(Window.unboundedPreceding, 0))
    # The document on the edge is taken if that leaves the total closer to the target.
    last = inside.withColumn("taken", reached - F.col("size") / 2 <= F.col("rest")).where("taken").groupBy("source").agg(
        F.max(F.struct("key", "doc_id")).alias("last"))
    plan = targets.join(ends.drop("before", "rest"), same(targets, ends), "left").drop(ends["source"])
    return kept(plan.join(last, same(plan, last), "left").drop(last["source"]), "mix")


def copies(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Adds ``copies``, how often the mix takes a document, with ``source_size`` and ``target`` of its source.

    Needs the columns that ``plan_mix`` took. Columns of the three added names are replaced, all others stay.
    """
    partial = (_bucket() < plan["last_bucket"]) | (
        (_bucket() == plan["last_bucket"]) & (F.struct(docs["key"], docs["doc_id"]) <= plan["last"]))
    added = {"source_size": plan["source_size"], "target": plan["target"],
             "copies": plan["passes"] + F.coalesce(partial, F.lit(False)).cast("long")}
    return docs.join(plan, docs["source"].eqNullSafe(plan["source"])).select(
        *[docs[c] for c in docs.columns if c not in added], *[value.alias(name) for name, value in added.items()])


def with_keys(docs: DataFrame, seed: int = 0) -> DataFrame:
    """Adds ``size`` and ``key`` to documents of ``doc_id`` and ``text``."""
    return docs.withColumn("size", word_count(F.col("text"))).withColumn(
        "key", order_key(F.col("doc_id"), quality_weight(F.col("text")), seed))


def document_mix(spark: SparkSession, root: str) -> DataFrame:
    """How many words the mix takes from every document, repeats counted."""
    sized = kept(with_keys(documents(spark, root, "doc_id", "text", "source")).drop("text"), "mix")
    return copies(sized, plan_mix(sized)).select(
        "doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))
