"""Exact search for the vectors with the highest inner product, pruned by segment statistics.

A vector is cut into segments, each described by its mean and deviation. For two vectors the product over one
segment is at most ``length * (mean * mean + deviation * deviation)``, so few numbers per vector bound the whole
score. Candidates are sifted with coarse segments first, then with finer ones, and only survivors are scored in full.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from airtide.llm.scratch import kept

#: Segments per vector, coarse to fine.
LEVELS = (4, 16)
#: Vectors compared at a time, on either side.
BLOCK = 4096


def segment_statistics(vectors: np.ndarray, segments: int) -> np.ndarray:
    """Means and deviations of equal cuts of each vector, scaled so that the dot product of two rows is the bound."""
    parts = np.array_split(vectors, min(segments, vectors.shape[1]), axis=1)
    root = np.sqrt([p.shape[1] for p in parts])
    return np.hstack([np.stack([p.mean(1) for p in parts], 1) * root, np.stack([p.std(1) for p in parts], 1) * root])


def _scores(queries: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Exact products of matching rows: plain floats hold them unless components are huge."""
    if np.abs(queries).max(initial=0) * np.abs(vectors).max(initial=0) * max(queries.shape[1], 1) < 2.0 ** 53:
        return np.einsum("ij,ij->i", queries, vectors).astype(np.int64)
    exact = [sum(int(a) * int(b) for a, b in zip(q, v)) for q, v in zip(queries, vectors)]
    return np.array([min(max(s, -2 ** 63), 2 ** 63 - 1) for s in exact], np.int64)


def best_in_block(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray,
                  k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(query id, vector id, score) of each query's k best among the vectors, itself apart."""
    open_ = query_ids[:, None] != ids[None, :]
    for level, segments in enumerate(LEVELS):
        bound = segment_statistics(queries, segments) @ segment_statistics(vectors, segments).T
        bound = np.where(open_, bound, -np.inf)
        if level == 0:
            # Scores of the k most promising candidates set the mark that every other one has to reach.
            first = np.argpartition(-bound, min(k, len(ids)) - 1, 1)[:, :k]
            q = np.repeat(np.arange(len(query_ids)), first.shape[1])
            scores = _scores(queries[q], vectors[first.ravel()]).astype(float).reshape(first.shape)
            real = np.take_along_axis(open_, first, 1)
            mark = np.where(real, scores, -np.inf).min(1) if first.shape[1] == k else np.full(len(query_ids), -np.inf)
        open_ &= bound >= (mark - 1e-6 * np.abs(mark) - 1e-6)[:, None]
    q, v = np.nonzero(open_)
    scores = np.concatenate([_scores(queries[q[i:i + BLOCK * 16]], vectors[v[i:i + BLOCK * 16]])
                             for i in range(0, len(q), BLOCK * 16)] or [np.zeros(0, np.int64)])
    order = np.lexsort([ids[v], ~scores, q])
    order = order[np.arange(len(q)) - np.searchsorted(q[order], q[order]) < k]
    return query_ids[q[order]], ids[v[order]], scores[order]


def _blocks(vectors: DataFrame, scale: int) -> DataFrame:
    """Packs vectors into blocks of one length: ``size``, ``ids`` and ``parts`` as bytes. Unfit vectors are left out."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            by_size: dict[int, list[tuple[int, np.ndarray]]] = {}
            for i, v in zip(batch["vec_id"].to_pylist(), batch["embedding"].to_numpy(zero_copy_only=False)):
                if i is not None and v is not None and len(v) and np.isfinite(v := np.asarray(v, float)).all():
                    by_size.setdefault(len(v), []).append((i, np.floor(v * scale)))
            for size, rows in by_size.items():
                for at in range(0, len(rows), BLOCK):
                    ids, parts = zip(*rows[at:at + BLOCK])
                    yield pa.RecordBatch.from_pydict({
                        "size": pa.array([size], pa.int32()), "ids": [np.array(ids, np.int64).tobytes()],
                        "parts": [np.stack(parts).tobytes()]})

    return vectors.select("vec_id", "embedding").mapInArrow(pack, "size int, ids binary, parts binary")


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 10, scale: int = 1024) -> DataFrame:
    """The k vectors with the highest inner product for each query, over ``vec_id`` and ``embedding``.

    Components count as ``floor(scale * x)``, so scores are whole numbers; ties go to the smaller id. A query isn't
    its own neighbour. Vectors that are null or empty, or hold a null or a component that isn't finite, take no
    part, and only vectors of equal length are compared. Returns ``query_id``, ``rank``, ``vec_id`` and ``score``.
    """
    asked = kept(_blocks(queries, scale).select("size", F.col("ids").alias("q_ids"), F.col("parts").alias("q_parts")),
                 "queries")
    pairs = _blocks(vectors, scale).join(asked, "size")

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                q_ids, ids = np.frombuffer(row["q_ids"], np.int64), np.frombuffer(row["ids"], np.int64)
                q, v = (np.frombuffer(row[c]).reshape(-1, row["size"]) for c in ("q_parts", "parts"))
                for at in range(0, len(q_ids), 256):
                    found = best_in_block(q_ids[at:at + 256], q[at:at + 256], ids, v, k)
                    yield pa.RecordBatch.from_arrays([*map(pa.array, found)], names=["query_id", "vec_id", "score"])

    found = pairs.mapInArrow(search, "query_id long, vec_id long, score long")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The ten nearest other embeddings of every hundredth one."""
    vectors = spark.read.parquet(f"{root.rstrip('/')}/embeddings.parquet").select("vec_id", "embedding")
    return nearest(vectors, vectors.where("vec_id % 100 = 0"))
