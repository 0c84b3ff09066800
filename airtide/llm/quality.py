"""Quality rules: outliers among text statistics, found with minimum-covariance-determinant estimates.

Each language and source has its own idea of normal. For every such group the mean and covariance of its most
concentrated three quarters are estimated, so that junk cannot widen the estimate, and texts far from it by
Mahalanobis distance are rejected. All sums over texts are grouped aggregates: a source with a third of the rows
costs a few partial sums per task.
"""

from __future__ import annotations

import math
from statistics import NormalDist

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window

from airtide.llm.scratch import documents, kept
from airtide.llm.words import windows, word_blocks

SYMBOLS = "#*$%&|<>"
#: Logarithms and shares that put the statistics of ordinary prose on bell-shaped scales, and the least standard
#: deviation that each is given, so that a group without any spread doesn't reject the first text that differs.
FEATURES = {
    "length": ("ln(n_words + 1)", 0.7),
    "word_length": ("ln((word_chars + 1) / (n_words + 1))", 0.1),
    "symbols": ("sqrt(n_symbols / (word_chars + 1))", 0.045),
    "repeated_lines": ("sqrt(n_dup_lines / (n_words + 1))", 0.05),
    "repeated_words": ("sqrt(n_repeat_words / (n_words + 1))", 0.13),
}
#: Share of each group that the estimate rests on, and chance of rejecting a text if all were normal.
CORE = 0.75
TAIL = 1e-6

_CONTINUES = (np.arange(256) & 0xC0) == 0x80
_IS_SYMBOL = np.isin(np.arange(256), list(SYMBOLS.encode()))


def _repeated_lines(text: str) -> int:
    seen: set[str] = set()
    again = 0
    for line in text.split("\n"):
        if line.strip(" \t\r\v\f"):
            again += line in seen
            seen.add(line)
    return again


def text_statistics(text: Column) -> Column:
    """Struct of five counts over the words, runs of characters other than ASCII white space, of a text.

    ``n_words``; ``word_chars``, the characters in them; ``n_symbols``, how many of the text's characters are
    one of ``#*$%&|<>``; ``n_dup_lines``, lines with a word that equal an earlier line; ``n_repeat_words``, words
    in a run of three that occurs twice or more in the text. Null and empty texts give zeros.
    """

    @F.arrow_udf("struct<n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long>")
    def count(texts: pa.Array) -> pa.Array:
        out = np.zeros((5, len(texts)), np.int64)
        for words in word_blocks(texts):
            rows, size = slice(words.first, words.last), words.last - words.first
            lead = np.concatenate([[0], np.cumsum(~_CONTINUES[words.data])])
            symbols = np.concatenate([[0], np.cumsum(_IS_SYMBOL[words.data])])
            out[0, rows] = words.count
            out[1, rows] = np.bincount(words.row, lead[words.end] - lead[words.start], size)
            out[2, rows] = np.diff(symbols[words.edges])
            at, code = windows(words, 3)
            order = np.argsort(code, kind="stable")
            row, code = words.row[at[order]], code[order]
            equal = (code[1:] == code[:-1]) & (row[1:] == row[:-1])
            twice = np.zeros(len(order), bool)
            twice[1:] |= equal
            twice[:-1] |= equal
            repeated = np.zeros(len(words.row), bool)
            for k in range(3):
                repeated[at[order[twice]] + k] = True
            out[4, rows] = np.bincount(words.row[repeated], minlength=size)
        out[3] = [_repeated_lines(t) if t and "\n" in t else 0 for t in texts.to_pylist()]
        return pa.StructArray.from_arrays(list(map(pa.array, out)),
                                          names=["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"])

    return count(text)


def chi_square_quantile(p: float, dimensions: int) -> float:
    """Upper bound of the share p of squared distances of normal vectors, by Wilson and Hilferty's formula."""
    part = 2 / (9 * dimensions)
    return dimensions * (1 - part + NormalDist().inv_cdf(p) * math.sqrt(part)) ** 3


def distance(d: int) -> Column:
    """Squared Mahalanobis distance of ``x`` from the row's ``centre``, under its ``precision``; all are arrays."""
    gap = [f"(x[{i}] - centre[{i}])" for i in range(d)]
    return F.expr(" + ".join(f"{gap[i]} * {gap[j]} * precision[{i * d + j}]"
                             for i in range(d) for j in range(d)))


def _sums(terms: list[str]) -> Column:
    return F.expr("array(" + ", ".join(f"sum({t})" for t in terms) + ")")


def _estimates(sums: DataFrame, groups: list[str], least: np.ndarray) -> DataFrame:
    """Centre, precision matrix and logarithm of the determinant from each group's sums of values and products."""
    d = len(least)

    @F.arrow_udf("struct<centre array<double>, precision array<double>, log_det double>")
    def solve(n: pa.Array, values: pa.Array, products: pa.Array) -> pa.Array:
        n = n.to_numpy().astype(float)[:, None]
        centre = np.array(values.to_pylist()).reshape(-1, d) / n
        covariance = np.array(products.to_pylist()).reshape(-1, d, d) / n[:, :, None]
        covariance = covariance - centre[:, :, None] * centre[:, None, :]
        covariance += np.diag(least ** 2)
        return pa.array([{"centre": m, "precision": p.ravel(), "log_det": s} for m, p, s in zip(
            centre.tolist(), np.linalg.inv(covariance), np.linalg.slogdet(covariance)[1])],
            pa.struct([("centre", pa.list_(pa.float64())), ("precision", pa.list_(pa.float64())),
                       ("log_det", pa.float64())]))

    return sums.select(*groups, solve("n", "values", "products").alias("m")).select(*groups, "m.*")


def robust_estimates(vectors: DataFrame, groups: list[str], least: np.ndarray, core: float = CORE,
                     steps: int = 4) -> DataFrame:
    """Minimum-covariance-determinant estimates of the array column ``x`` per group.

    Starting from medians, each concentration step measures all distances, takes each group's nearest share
    ``core`` and estimates anew from it. The cut is made between narrow classes of distance, which keeps every
    step one grouped sum. Rows: the groups, ``centre`` and ``precision``, whose scale is set so that the median
    distance is that of normal data. Null group values form groups of their own.
    """
    d = len(least)
    middle = F.expr("array(" + ", ".join(f"percentile_approx(x[{i}], 0.5, 1000)" for i in range(d)) + ")")
    plain = F.lit(np.diag(least ** -2.0).ravel().tolist())
    models = kept(vectors.groupBy(*groups).agg(middle.alias("centre")).withColumn("precision", plain), "quality")
    whole, nearest_first = Window.partitionBy(*groups), Window.partitionBy(*groups).orderBy("ring")
    for step in range(steps + 1):
        ring = F.floor(F.log2(F.greatest(distance(d), F.lit(1e-6))) * 8)
        rings = with_estimates(vectors, models, groups).groupBy(*groups, ring.alias("ring")).agg(
            F.count(F.lit(1)).alias("n"), _sums([f"x[{i}]" for i in range(d)]).alias("values"),
            _sums([f"x[{i}] * x[{j}]" for i in range(d) for j in range(d)]).alias("products"))
        rings = rings.withColumn("upto", F.sum("n").over(nearest_first)).withColumn("all", F.sum("n").over(whole))
        if step < steps:
            core_rings = rings.where(F.col("upto") - F.col("n") < F.col("all") * core)
            sums = core_rings.groupBy(*groups).agg(
                F.sum("n").alias("n"), _sums([f"values[{i}]" for i in range(d)]).alias("values"),
                _sums([f"products[{i}]" for i in range(d * d)]).alias("products"))
            models = kept(_estimates(sums, groups, least), "quality")
    middle_ring = F.min(F.when(F.col("upto") >= F.col("all") / 2, F.col("ring")))
    widths = rings.groupBy(*groups).agg(
        F.greatest(F.pow(F.lit(2.0), (middle_ring + 1) / 8) / chi_square_quantile(0.5, d), F.lit(1.0)).alias("width"))
    return kept(with_estimates(widths, models, groups).select(
        *groups, "centre", F.transform("precision", lambda p: p / F.col("width")).alias("precision")), "quality")


def with_estimates(rows: DataFrame, models: DataFrame, groups: list[str]) -> DataFrame:
    """Adds ``centre`` and ``precision`` of each row's group; null where the group has none."""
    models = models.select(*[F.col(g).alias(f"{g}_of_model") for g in groups], "centre", "precision")
    same = [rows[g].eqNullSafe(models[f"{g}_of_model"]) for g in groups]
    return rows.join(models, same, "left").drop(*[f"{g}_of_model" for g in groups])


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Text statistics of every document and whether it passes.

    ``base_failed``: fewer than 50 words, or more than half of them in repeated runs of three. ``kept`` is false
    for those and for outliers among the other documents of the same language and source; ``distance`` is the
    squared Mahalanobis distance behind that, null where ``base_failed``.
    """
    docs = documents(spark, root, "doc_id", "text", "lang", "source")
    stats = docs.select("doc_id", "lang", "source", text_statistics(F.col("text")).alias("s")).select(
        "doc_id", "lang", "source", "s.*")
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    stats = kept(stats.withColumn("base_failed", failed).withColumn(
        "x", F.array(*[F.expr(value) for value, _ in FEATURES.values()])), "quality")
    d, groups = len(FEATURES), ["lang", "source"]
    models = robust_estimates(stats.where("not base_failed"), groups, np.array([s for _, s in FEATURES.values()]))
    far = F.when(~F.col("base_failed"), distance(d))
    return with_estimates(stats, models, groups).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
        (~F.col("base_failed") & (far <= chi_square_quantile(1 - TAIL, d))).alias("kept"), far.alias("distance"))
