"""Near-duplicate vectors: spherical k-means cells, blocked cosine products within them, one vector of each group kept.

A vector belongs to the cell of its nearest centre. Its near-duplicates may lie just beyond the border, so it is also
compared with the members of every cell whose centre is almost as near. Equal vectors are one from the start. A cell's
members are cut into blocks of bounded size, and everything that looks into the cell streams past each of them: no task
holds more than a block, however large a group is. Of each comparison only the number of links leaves the task, and so
few links that every group stays connected.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airtide.llm.components import connected_components
from airtide.llm.scratch import chance, kept

#: Vectors that are linked have at least this cosine.
SIMILAR = 0.95
#: A vector looks into cells whose centre has a cosine by so much lower than its own cell's. Two vectors with cosine 0.95
#: lie 0.32 apart, of which rarely more than half points from one centre to another.
MARGIN = 0.15
#: There are as many cells as the root of the number of vectors, but no more than this.
MOST_CELLS = 16_384
#: The centres are learned from about so many vectors per cell.
EXAMPLES_PER_CELL = 20
#: Members of a cell that are compared at a time, and vectors that are held against them.
BLOCK, CHUNK = 2048, 1024


def _units(vectors: pa.Array) -> np.ndarray:
    """Vectors of one length as rows of length one."""
    rows = vectors.flatten().to_numpy(zero_copy_only=False).astype(float).reshape(len(vectors), -1)
    rows = rows / np.abs(rows).max(1, initial=0, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def find_centres(vectors: DataFrame, count: int) -> np.ndarray:
    """Centres of the cells, from a sample of ``count`` vectors of one length."""
    cells = min(max(int(count ** 0.5), 1), MOST_CELLS)
    share = cells * EXAMPLES_PER_CELL / max(count, 1)
    examples = vectors.where(chance(F.col("id")) < share).select(array_to_vector("embedding").alias("features"))
    if examples.isEmpty():
        examples = vectors.limit(1).select(array_to_vector("embedding").alias("features"))
    model = KMeans(k=max(cells, 2), distanceMeasure="cosine", initMode="random", maxIter=5, seed=1).fit(examples)
    centres = np.array(model.clusterCenters())
    return centres / np.maximum(np.linalg.norm(centres, axis=1, keepdims=True), 1e-300)


def _placed(classes: DataFrame) -> DataFrame:
    """Adds each vector's ``cell`` and the cells it looks into. Every length but the commonest has a cell of its own."""
    usual = classes.groupBy("size").count().orderBy(F.desc("count"), "size").first()
    if usual is None:
        return classes.select("*", F.lit(0).alias("cell"), F.array(F.lit(0)).alias("looks"))
    centres = find_centres(classes.where(F.col("size") == usual["size"]), usual["count"])

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cells, looks = np.zeros(len(batch), np.int32), []
            for at in range(0, len(batch), CHUNK):
                cosine = _units(batch["embedding"].slice(at, CHUNK)) @ centres.T
                cells[at:at + CHUNK] = cosine.argmax(1)
                looks += [np.flatnonzero(x).astype(np.int32) for x in cosine >= cosine.max(1, keepdims=True) - MARGIN]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(cells), pa.array(looks, pa.list_(pa.int32()))],
                                             names=[*batch.schema.names, "cell", "looks"])

    schema = classes.select("*", F.lit(0).alias("cell"), F.array(F.lit(0)).alias("looks")).schema
    alone = classes.where(F.col("size") != usual["size"]).select("*", (-F.col("size")).alias("cell"), F.array(-F.col("size")).alias("looks"))
    return classes.where(F.col("size") == usual["size"]).mapInArrow(place, schema).unionByName(alone)


class _Side:
    """Vectors of one cell, as arrays."""

    def __init__(self, batches: list[pa.RecordBatch]) -> None:
        rows = pa.Table.from_batches(batches).combine_chunks()
        column = lambda name: rows[name].combine_chunks() if rows[name].num_chunks != 1 else rows[name].chunk(0)
        self.id, self.copies, self.home = (column(c).to_numpy() for c in ("id", "copies", "home"))
        looks = column("looks")
        self.looks = looks.flatten().to_numpy()
        self.looks_of = np.repeat(np.arange(len(self.id)), looks.value_lengths().to_numpy())
        self.units = _units(column("embedding"))


def _star(a: np.ndarray, b: np.ndarray, sizes: tuple[int, int]) -> tuple[np.ndarray, np.ndarray]:
    """For linked rows ``a`` and ``b`` of two sides, a row of b that stands for the group of each row of a and of b."""
    group = np.arange(sizes[1])
    while True:
        of_a = np.full(sizes[0], sizes[1])
        np.minimum.at(of_a, a, group[b])
        least = group.copy()
        np.minimum.at(least, b, of_a[a])
        if np.array_equal(least, group):
            return of_a, group
        group = least


def _link(visitors: _Side, members: _Side, cell: int, similar: float) -> Iterator[pa.RecordBatch]:
    """Numbers of links, and enough links to keep groups connected, between a cell's members and who looks into it."""
    for at in range(0, len(visitors.id), CHUNK):
        ids, copies = visitors.id[at:at + CHUNK], visitors.copies[at:at + CHUNK]
        a, b = np.nonzero(visitors.units[at:at + CHUNK] @ members.units.T >= similar)
        other = ids[a] != members.id[b]
        a, b = a[other], b[other]
        if not len(a):
            continue
        links = np.bincount(a, members.copies[b], len(ids)).astype(np.int64)
        # A member that looks into the visitor's cell finds the link there; for all others it is counted here.
        back = np.zeros(len(members.id), np.int64)
        home = visitors.home[at:at + CHUNK][a]
        for cell_of_a in np.unique(home[home != cell]):
            looks = np.zeros(len(members.id), bool)
            looks[members.looks_of[members.looks == cell_of_a]] = True
            once = (home == cell_of_a) & ~looks[b]
            np.add.at(back, b[once], copies[a[once]])
        of_a, of_b = _star(a, b, (len(ids), len(members.id)))
        a, b = np.unique(a), np.unique(b)
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.concatenate([ids[a], members.id[b]])),
             pa.array(np.concatenate([members.id[of_a[a]], members.id[of_b[b]]])),
             pa.array(np.concatenate([links[a], back[b]]))], names=["a", "b", "links"])


def _compare(placed: DataFrame, similar: float) -> DataFrame:
    """``a``, ``b`` and ``links``: rows add up to a's number of links, and each ``a`` is in one group with ``b``."""
    blocks = placed.groupBy("cell").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    carried = ["id", "copies", "embedding", F.col("cell").alias("home"), "looks"]
    members = placed.join(blocks, "cell").select(
        "cell", F.pmod(F.xxhash64("id"), "blocks").cast("int").alias("block"), F.lit(False).alias("visits"), *carried)
    visitors = placed.select(F.explode("looks").alias("into"), *carried).join(
        blocks.withColumnRenamed("cell", "into"), "into").select(
        F.col("into").alias("cell"), F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block"),
        F.lit(True).alias("visits"), "id", "copies", "embedding", "home", "looks")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place, waiting, block = None, [], None
        for batch in batches:
            keys = np.stack([batch[c].to_numpy(zero_copy_only=False).astype(np.int64) for c in ("cell", "block", "visits")], 1)
            cuts = [0, *(np.flatnonzero((keys[1:] != keys[:-1]).any(1)) + 1), len(batch)]
            for start, end in zip(cuts[:-1], cuts[1:]):
                rows = batch.slice(start, end - start)
                *here, visits = keys[start].tolist()
                if not visits:
                    if here != place:
                        place, waiting, block = here, [], None
                    waiting.append(rows)
                elif here == place:
                    block = block or _Side(waiting)
                    waiting = []
                    yield from _link(_Side([rows]), block, here[0], similar)

    ordered = members.unionByName(visitors).repartition("cell", "block").sortWithinPartitions("cell", "block", "visits")
    return ordered.mapInArrow(compare, "a long, b long, links long")


def near_duplicate_vectors(vectors: DataFrame, similar: float = SIMILAR) -> DataFrame:
    """Groups vectors of ``vec_id`` and ``embedding`` that are linked by a cosine of at least ``similar``.

    Returns ``vec_id``, ``n_links``, the number of other vectors linked directly, and ``component_id``, the smallest id
    reachable over links. Every row is a vector; rows that share an id are one node of the links. Vectors that are null,
    empty or zero, hold a null or a component that isn't finite, or have no id are linked with nothing and are their own
    component. Vectors of different lengths are never linked.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf"))) & F.exists("embedding", lambda x: x != 0)
    sound = F.coalesce(finite & F.col("vec_id").isNotNull(), F.lit(False))
    # Two hashes with different seeds tell vectors apart.
    rows = vectors.select("vec_id", "embedding", *[F.when(sound, F.xxhash64(F.lit(seed), "embedding")).alias(name)
                                                    for seed, name in enumerate(("high", "low"))])
    classes = kept(rows.where(F.col("high").isNotNull()).groupBy("high", "low").agg(
        F.min("vec_id").alias("id"), F.count("*").alias("copies"), F.first("embedding").alias("embedding")).withColumn(
        "size", F.size("embedding")), "vectors")
    found = kept(_compare(kept(_placed(classes), "vectors"), similar), "links")
    groups = connected_components(found.select("a", "b"))
    linked = found.groupBy(F.col("a").alias("id")).agg(F.sum("links").alias("links"))
    known = classes.select("high", "low", "id", "copies").join(linked, "id", "left").join(
        groups, F.col("id") == F.col("node"), "left").select(
        "high", "low", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"), F.coalesce("component", "id").alias("component"))
    return rows.select("vec_id", "high", "low").join(known, ["high", "low"], "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component", "vec_id").alias("component_id"))


def embedding_copies(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate groups of all embeddings; ``kept`` marks the one of each group that stays, that of the smallest id."""
    vectors = spark.read.parquet(f"{root.rstrip('/')}/embeddings.parquet").select("vec_id", "embedding")
    return near_duplicate_vectors(vectors).withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))
