"""Toxicity scores from logistic regression over hashed words, word pairs and skip-grams.

The model is trained with FTRL-proximal: every weight has its own learning rate, and the L1 penalty keeps weights
without steady evidence at exactly zero. What is left is small enough to travel to every task.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from airtide.llm.scratch import chance, documents
from airtide.llm.words import ALPHANUMERIC, Words, mix, word_blocks

FEATURE_BITS = 20
#: About so many labelled texts are learned from, at most. They pass through one task, as every step needs the last.
EXAMPLES = 30_000
TOXIC_FROM = 0.7


class Model(NamedTuple):
    """Weights other than zero with their feature numbers, and the intercept."""

    features: np.ndarray
    weights: np.ndarray
    intercept: float


def _features(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """(text, feature) of every word, neighbouring pair and pair with one word between."""
    shift = np.uint64(64 - FEATURE_BITS)
    rows, codes = [words.row], [words.code >> shift]
    for gap in (1, 2):
        same = words.row[:-gap] == words.row[gap:]
        pair = mix(words.code[:-gap] * np.uint64(2 * gap + 1) + words.code[gap:])
        rows.append(words.row[:-gap][same])
        codes.append(pair[same] >> shift)
    return np.concatenate(rows), np.concatenate(codes).astype(np.int64)


def _distinct(rows: np.ndarray, features: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    both = np.unique(rows << FEATURE_BITS | features)
    return both >> FEATURE_BITS, both & ((1 << FEATURE_BITS) - 1)


def _feature_lists(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for words in word_blocks(batch["text"], fold_case=True, of=ALPHANUMERIC):
            rows, features = _distinct(*_features(words))
            ends = np.searchsorted(rows, np.arange(words.last - words.first + 1))
            lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(features, pa.int32()))
            size = words.last - words.first
            yield pa.RecordBatch.from_arrays([lists, batch["label"].slice(words.first, size),
                                              batch["turn"].slice(words.first, size)],
                                             names=["features", "label", "turn"])


def ftrl(examples: list[np.ndarray], labels: np.ndarray, passes: int = 3, alpha: float = 4.0, beta: float = 1.0,
         l1: float = 10.0, l2: float = 0.0) -> np.ndarray:
    """Weights after some passes over the examples, each an array of distinct features; the last is the intercept."""
    z, n = np.zeros((1 << FEATURE_BITS) + 1), np.zeros((1 << FEATURE_BITS) + 1)

    def weight(zi: np.ndarray, ni: np.ndarray) -> np.ndarray:
        pull = np.maximum(np.abs(zi) - l1, 0)
        return -np.sign(zi) * pull / ((beta + np.sqrt(ni)) / alpha + l2)

    for _ in range(passes):
        for x, y in zip(examples, labels):
            at = np.append(x, 1 << FEATURE_BITS)
            zi, ni = z[at], n[at]
            w = weight(zi, ni)
            g = 1 / (1 + np.exp(-np.clip(w.sum(), -35, 35))) - y
            z[at] = zi + g - (np.sqrt(ni + g * g) - np.sqrt(ni)) / alpha * w
            n[at] = ni + g * g
    return weight(z, n)


def train(examples: DataFrame, at_most: int = EXAMPLES) -> Model:
    """Learns from columns ``text``, ``label`` (0 or 1) and ``key``, which decides what is sampled and its turn.

    Rows without a label are left out. Without any example every weight is zero.
    """
    examples = examples.where(F.col("label").isin(0, 1))
    share = at_most / max(examples.count(), 1)
    picked = examples.where(chance(F.col("key")) < share).select(
        "text", F.col("label").cast("int").alias("label"), F.xxhash64("key", F.lit("turn")).alias("turn"))

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        features, labels, turns = [], [], []
        for batch in batches:
            features += batch["features"].to_numpy(zero_copy_only=False).tolist()
            labels.append(batch["label"].to_numpy())
            turns.append(batch["turn"].to_numpy())
        if features:
            order = np.argsort(np.concatenate(turns), kind="stable")
            weights = ftrl([features[i] for i in order], np.concatenate(labels)[order])
            kept = np.flatnonzero(weights)
            yield pa.RecordBatch.from_pydict({"feature": pa.array(kept, pa.int32()), "weight": weights[kept]})

    learned = (picked.mapInArrow(_feature_lists, "features array<int>, label int, turn long")
               .repartition(1).mapInArrow(learn, "feature int, weight double").toArrow())
    features, weights = learned["feature"].to_numpy(), learned["weight"].to_numpy()
    word = features < 1 << FEATURE_BITS
    return Model(features[word], weights[word], float(weights[~word].sum()))


def score(text: Column, model: Model) -> Column:
    """Probability from 0 to 1 that a text is toxic; an empty or null text gets the intercept's."""
    dense: list[np.ndarray] = []

    @F.arrow_udf("double")
    def probability(texts: pa.Array) -> pa.Array:
        if not dense:
            dense.append(np.zeros(1 << FEATURE_BITS))
            dense[0][model.features] = model.weights
        total = np.full(len(texts), model.intercept)
        for words in word_blocks(texts, fold_case=True, of=ALPHANUMERIC):
            rows, features = _features(words)
            known = dense[0][features] != 0
            rows, features = _distinct(rows[known], features[known])
            total[words.first:words.last] += np.bincount(rows, dense[0][features], words.last - words.first)
        return pa.array(1 / (1 + np.exp(-np.clip(total, -35, 35))))

    return probability(text)


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document, learned from the labelled ones.

    A third of the documents, by the checksum of their id, is held out: their labels are never learned.
    """
    key = F.coalesce(F.col("doc_id").cast("string"), F.lit(""))
    docs = documents(spark, root, "doc_id", "text").withColumn("held_out", F.crc32(key) % 3 == 1)
    labels = spark.read.parquet(f"{root.rstrip('/')}/labels.parquet").select("doc_id", F.col("toxic").alias("label"))
    known = docs.where(~F.col("held_out")).join(labels.where("label is not null"), "doc_id")
    model = train(known.select("text", "label", key.alias("key")))
    return docs.select("doc_id", "held_out", score(F.col("text"), model).alias("score")).withColumn(
        "predicted", (F.col("score") >= TOXIC_FROM).cast("int"))
