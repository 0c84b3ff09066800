"""Near-duplicate documents by the similarity of their word shingles, found with SetSketch registers.

A register keeps the least of many exponentially distributed hashes as a step on a logarithmic scale. Registers of
similar sets tend to agree, so documents that agree on a whole band of them become candidates. The similarity of a
candidate pair is then estimated from all registers by maximum likelihood, and what may pass is confirmed on the
full shingle sets.

Documents with equal sets are one class from the start. Members of a band are compared with one leader only, which
joins most of a large group. Whoever is still apart from others of the band is compared over its rarest
shingles: sets that overlap enough must share one of those early on. So no link is lost, and no group is ever
compared all with all, not even thousands of loosely similar copies of one template.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window
from pyspark.sql.types import DoubleType

from airtide.llm.components import connected_components
from airtide.llm.scratch import documents, kept
from airtide.llm.words import mix, windows, word_blocks

BANDS, ROWS = 32, 5
REGISTERS = BANDS * ROWS
#: Texts whose shingles are held at a time.
TOGETHER = 1000
#: Base of the register scale and rate of the exponential hashes.
STEP, RATE = 1.001, 20.0
#: Pairs are confirmed if their estimate is no more than five standard errors below the threshold.
MARGIN = 5 * 0.5 / REGISTERS ** 0.5

_random = np.random.default_rng(20)
_ODD = _random.integers(0, 1 << 63, REGISTERS, np.uint64) * np.uint64(2) + np.uint64(1)
_SHIFT = _random.integers(0, 1 << 63, REGISTERS, np.uint64)


def shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Sorted distinct hashes of each text's runs of ``width`` words; a shorter text is one run; A-Z count as a-z."""
    sets: list[np.ndarray] = []
    for words in word_blocks(texts, fold_case=True):
        at, code = windows(words, width)
        row = words.row[at]
        for k in range(1, width):
            short = np.flatnonzero(words.count == k)
            if len(short):
                first, whole = windows(words, k)
                alone = np.isin(words.row[first], short)
                row = np.concatenate([row, words.row[first[alone]]])
                code = np.concatenate([code, whole[alone]])
        order = np.argsort(row, kind="stable")
        ends = np.searchsorted(row[order], np.arange(words.last - words.first + 1))
        code = code[order]
        sets += [np.unique(code[a:b]) for a, b in zip(ends[:-1], ends[1:])]
    return sets


def _parts(texts: pa.Array) -> Iterator[pa.Array]:
    """A batch in parts of TOGETHER texts; one empty part if there is none."""
    return (texts.slice(at, TOGETHER) for at in range(0, max(len(texts), 1), TOGETHER))


def registers(shingles: np.ndarray) -> np.ndarray:
    """SetSketch registers of a set of hashes that isn't empty."""
    least = np.full(REGISTERS, np.iinfo(np.uint64).max)
    for at in range(0, len(shingles), 2048):
        least = np.minimum(least, ((shingles[at:at + 2048, None] ^ _SHIFT) * _ODD).min(0))
    exponential = -np.log1p(-(least.astype(float) + 1) / 2.0 ** 64.000001) / RATE
    return np.clip(np.floor(1 - np.log(exponential) / np.log(STEP)), 0, 65535).astype(np.uint16)


def sketch(text: Column, width: int) -> Column:
    """Struct of the set's size, two order-free checksums that identify it, its registers and band hashes."""

    def some_sketches(texts: pa.Array) -> pa.Array:
        sets = shingle_sets(texts, width)
        filled = [registers(s) if len(s) else None for s in sets]
        bands = np.zeros((len(sets), BANDS), np.uint64)
        some = [i for i, r in enumerate(filled) if r is not None]
        if some:
            rows = np.array([filled[i] for i in some], np.uint64).reshape(-1, BANDS, ROWS)
            code = np.arange(BANDS, dtype=np.uint64) + np.uint64(1)
            for k in range(ROWS):
                code = mix(code + np.uint64(k)) ^ rows[:, :, k]
            bands[some] = mix(code)
        lists = pa.FixedSizeListArray.from_arrays(pa.array(bands.view(np.int64).ravel()), BANDS).cast(pa.list_(pa.int64()))
        sums = np.array([[mix(s ^ np.uint64(k)).sum(dtype=np.uint64) for k in (1, 2)] for s in sets], np.uint64)
        sums = sums.reshape(-1, 2).view(np.int64)
        return pa.StructArray.from_arrays(
            [pa.array([len(s) for s in sets], pa.int64()), pa.array(sums[:, 0]), pa.array(sums[:, 1]),
             pa.array([None if r is None else r.tobytes() for r in filled], pa.binary()), lists],
            names=["n", "high", "low", "registers", "bands"])

    @F.arrow_udf("struct<n long, high long, low long, registers binary, bands array<long>>")
    def sketches(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays([*map(some_sketches, _parts(texts))])

    return sketches(text)


def estimate(size_a: np.ndarray, size_b: np.ndarray, above: np.ndarray, below: np.ndarray) -> np.ndarray:
    """Most likely similarity of pairs of sets, from their sizes and how many registers of a lie above or below b's."""
    a, b = (size_a / (size_a + size_b))[:, None], (size_b / (size_a + size_b))[:, None]
    similarity = np.linspace(0, 1, 201)[None, :] * np.minimum(a / b, b / a)
    differs = lambda x: -np.log1p(-np.clip(x, 1e-9, 1) * (STEP - 1) / STEP) / np.log(STEP)
    more, less = differs(a - b * similarity), differs(b - a * similarity)
    likelihood = (above[:, None] * np.log(more) + below[:, None] * np.log(less)
                  + (REGISTERS - above - below)[:, None] * np.log(np.maximum(1 - more - less, 1e-12)))
    return np.take_along_axis(similarity, likelihood.argmax(1)[:, None], 1)[:, 0]


@F.arrow_udf(DoubleType())
def estimated_similarity(n_a: pa.Array, n_b: pa.Array, a: pa.Array, b: pa.Array) -> pa.Array:
    a, b = (np.frombuffer(b"".join(x.to_pylist()), np.uint16).reshape(-1, REGISTERS) for x in (a, b))
    return pa.array(estimate(n_a.to_numpy().astype(float), n_b.to_numpy().astype(float), (a > b).sum(1), (a < b).sum(1)))


def _likely(pairs: DataFrame, classes: DataFrame, percent: int) -> DataFrame:
    """Those of the pairs ``a``, ``b`` whose sizes allow a link and whose registers make one possible."""
    side = lambda x: classes.select(F.col("id").alias(x), F.col("n").alias(f"n_{x}"), F.col("registers").alias(f"r_{x}"))
    near = pairs.join(side("a"), "a").join(side("b"), "b").where(
        100 * F.least("n_a", "n_b") >= percent * F.greatest("n_a", "n_b"))
    similarity = estimated_similarity("n_a", "n_b", "r_a", "r_b")
    return near.withColumn("estimate", similarity).where(F.col("estimate") >= percent / 100 - MARGIN).select("a", "b")


def _full_sets(docs: DataFrame, ids: DataFrame, width: int) -> DataFrame:
    """Shingles of the documents whose ``doc_id`` is among the ids."""

    @F.arrow_udf("array<long>")
    def members(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays([pa.array([s.view(np.int64) for s in shingle_sets(part, width)], pa.list_(pa.int64()))
                                 for part in _parts(texts)])

    chosen = docs.select("doc_id", "text").join(ids.select(F.col("id").alias("doc_id")).distinct(), "doc_id")
    return kept(chosen.select(F.col("doc_id").alias("id"), members("text").alias("members")), "sets")


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Those of the pairs ``a``, ``b`` whose sets share at least ``percent`` of their union."""
    both = pairs.join(sets.select(F.col("id").alias("a"), F.col("members").alias("s_a")), "a").join(
        sets.select(F.col("id").alias("b"), F.col("members").alias("s_b")), "b")
    shared = F.size(F.array_intersect("s_a", "s_b"))
    return both.where(100 * shared >= percent * (F.size("s_a") + F.size("s_b") - shared)).select("a", "b")


def _apart(sets: DataFrame, groups: DataFrame, percent: int) -> DataFrame:
    """Pairs of documents in different ``component``s whose sets may still overlap enough.

    Every set is ordered from its rarest shingle on. Two sets that share as much as a link takes have their first
    common shingle so early that enough others can follow in both; only pairs that meet in such a place are given.
    """
    shingles = sets.select("id", F.size("members").alias("n"), F.explode("members").alias("shingle"))
    rarity = shingles.groupBy("shingle").agg(F.count("*").alias("found"))
    rank = F.row_number().over(Window.partitionBy("id").orderBy("found", "shingle"))
    early = shingles.join(rarity.where("found > 1"), "shingle", "left").withColumn(
        "found", F.coalesce("found", F.lit(1))).withColumn("rank", rank).where(
        (F.col("found") > 1) & (F.col("rank") <= F.col("n") - F.ceil(F.col("n") * percent / 100) + 1))
    early = kept(early.join(groups, "id").select("shingle", "id", "component", "n", "rank"), "shingles")
    x, y = early.alias("x"), early.alias("y")
    needed = F.ceil((F.col("x.n") + F.col("y.n")) * percent / (100 + percent))
    can_follow = F.least(F.col("x.n") - F.col("x.rank"), F.col("y.n") - F.col("y.rank")) + 1
    return x.join(y, (F.col("x.shingle") == F.col("y.shingle")) & (F.col("x.id") < F.col("y.id"))
                  & (F.col("x.component") != F.col("y.component")) & (can_follow >= needed)).select(
        F.col("x.id").alias("a"), F.col("y.id").alias("b")).distinct()


def near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """Groups the documents of ``doc_id`` and ``text`` whose shingle sets are linked.

    Two documents are linked if their sets of runs of ``width`` words share at least ``percent`` of the union.
    Returns ``doc_id``, ``n_shingles``, and ``component_id``, the smallest id reachable over links. A text without
    words has no shingle, is linked with nothing and is its own component. Rows with one id are one document,
    linked with whatever any of its texts is linked with.
    """
    found = kept(docs.select("doc_id", sketch(F.col("text"), width).alias("s")).select("doc_id", "s.*"), "sketches")
    identity = ["n", "high", "low"]
    classes = kept(found.where("n > 0").groupBy(*identity).agg(
        F.min("doc_id").alias("id"), F.max("registers").alias("registers"), F.max("bands").alias("bands")), "classes")

    members = classes.select("id", F.explode("bands").alias("bucket"))
    leaders = members.groupBy("bucket").agg(F.min("id").alias("leader"), F.max("id").alias("last"))
    crowded = kept(members.join(leaders.where("leader < last"), "bucket").select("bucket", "id", "leader"), "buckets")
    sets = _full_sets(docs, crowded, width)
    pairs = crowded.where("id <> leader").select(F.col("leader").alias("a"), F.col("id").alias("b")).distinct()
    links = kept(_confirmed(_likely(pairs, classes, percent), sets, percent), "links")

    groups = connected_components(links)
    placed = crowded.select("bucket", "id").join(groups, F.col("id") == F.col("node"), "left").select(
        "bucket", "id", F.coalesce("component", "id").alias("component"))
    mixed = placed.groupBy("bucket").agg(F.min("component").alias("first"), F.max("component").alias("last"))
    placed = kept(placed.join(mixed.where("first < last"), "bucket").select("id", "component").distinct(), "apart")
    more = kept(_confirmed(_apart(sets.join(placed.select("id"), "id", "left_semi"), placed, percent), sets, percent), "links")
    if not more.isEmpty():
        groups = connected_components(links.union(more))

    whole = classes.join(groups, F.col("id") == F.col("node"), "left").select(
        *identity, F.coalesce("component", "id").alias("component"))
    return found.select("doc_id", *identity).join(whole, identity, "left").groupBy("doc_id").agg(
        F.max("n").alias("n_shingles"), F.least(F.min("component"), "doc_id").alias("component_id"))


def document_copies(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate groups of all documents, over runs of three words that share 85 % or more.

    ``kept`` marks the document of each group that stays, the one with the smallest id.
    """
    found = near_duplicates(documents(spark, root, "doc_id", "text"), width=3, percent=85)
    return found.withColumn("kept", F.col("doc_id") == F.col("component_id"))
