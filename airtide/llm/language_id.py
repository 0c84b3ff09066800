"""Language identification with hyperdimensional profiles.

Every letter has a fixed random vector of +1 and -1. Three neighbouring letters are bound into one vector by
rotating each by its place and multiplying them; a text is the sum (bundle) of its letter triples. A language's
prototype is the bundle of its example texts, and a text gets the language whose prototype has the highest cosine.
Sums are mergeable, so prototypes are learned with ordinary grouped sums and no text leaves its partition.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from airtide.llm.scratch import chance, documents

DIMENSIONS = 1024
UNDETERMINED = "und"
#: About so many example texts are taken per language.
EXAMPLES_PER_LANGUAGE = 2000
_BLOCK_CHARS, _BLOCK_PIECES = 1 << 17, 512
#: Texts whose vectors are held at a time.
TOGETHER = 512


class _Letters:
    """Vectors of the letters met so far; index 0 stands for any gap between letters."""

    def __init__(self) -> None:
        self.index = np.full(0x110000, -1, np.int32)
        self.vectors = self._vector(0)[None, :]

    @staticmethod
    def _vector(code_point: int) -> np.ndarray:
        bits = np.random.Generator(np.random.Philox(key=code_point)).integers(0, 2, DIMENSIONS, dtype=np.int8)
        return bits * np.int8(2) - np.int8(1)

    def of(self, code_points: np.ndarray) -> np.ndarray:
        found = self.index[code_points]
        for c in np.unique(code_points[found < 0]).tolist():
            if chr(c).isalpha():
                self.index[c] = len(self.vectors)
                self.vectors = np.vstack([self.vectors, self._vector(c)])
            else:
                self.index[c] = 0
        return self.index[code_points]


_letters: list[_Letters] = []


def _pieces(texts: pa.Array) -> Iterator[tuple[list[int], list[str]]]:
    """Texts in blocks of bounded size; long texts are cut into pieces that share two characters."""
    rows, pieces, size = [], [], 0
    for row, text in enumerate(texts):
        text = (text.as_py() or "").lower()
        for at in range(0, len(text), _BLOCK_CHARS):
            piece = text[max(0, at - 2):at + _BLOCK_CHARS]
            rows.append(row)
            pieces.append(piece)
            size += len(piece) + 2
            if size >= _BLOCK_CHARS or len(pieces) == _BLOCK_PIECES:
                yield rows, pieces
                rows, pieces, size = [], [], 0
    if pieces:
        yield rows, pieces


def text_vectors(texts: pa.Array) -> np.ndarray:
    """One row per text: the bundle of its bound letter triples; zeros if it has no letter."""
    if not _letters:
        _letters.append(_Letters())
    letters = _letters[0]
    out = np.zeros((len(texts), DIMENSIONS), np.float32)
    for rows, pieces in _pieces(texts):
        joined = " " + "  ".join(pieces) + " "
        letter = letters.of(np.frombuffer(joined.encode("utf-32-le", "replace"), np.uint32)).astype(np.int64)
        lengths = np.fromiter(map(len, pieces), np.int64) + 2
        piece_of = np.repeat(np.arange(len(pieces)), lengths)[1:-1]
        has_letter = letter[1:-1] > 0
        n = len(letters.vectors)
        triple = ((letter[:-2] * n + letter[1:-1]) * n + letter[2:])[has_letter]
        distinct, which = np.unique(triple, return_inverse=True)
        counts = np.bincount(piece_of[has_letter] * len(distinct) + which, minlength=len(pieces) * len(distinct))
        v = letters.vectors
        bound = (np.roll(v, 2, 1)[distinct // (n * n)] * np.roll(v, 1, 1)[distinct // n % n]
                 * v[distinct % n]).astype(np.float32)
        np.add.at(out, rows, counts.reshape(len(pieces), len(distinct)).astype(np.float32) @ bound)
    return out


def learn_prototypes(examples: DataFrame, per_language: int = EXAMPLES_PER_LANGUAGE) -> dict[str, np.ndarray]:
    """Unit prototype vectors by language from columns ``text``, ``lang`` and ``key``.

    About ``per_language`` texts of each language are taken, picked by a hash of ``key``. Rows without a
    language, and texts without a letter, teach nothing. What reaches the caller is one vector per language.
    """
    examples = examples.where(F.col("lang").isNotNull())
    sizes = {r["lang"]: r["count"] for r in examples.groupBy("lang").count().collect()}
    if not sizes:
        return {}
    share = F.create_map(*[F.lit(x) for k, n in sizes.items() for x in (k, per_language / n)])
    picked = examples.where(chance(F.col("key")) < F.element_at(share, F.col("lang"))).select("lang", "text")

    def partial_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[str, np.ndarray] = {}
        for batch in batches:
            for at in range(0, len(batch), TOGETHER):
                vectors = text_vectors(batch["text"].slice(at, TOGETHER))
                length = np.linalg.norm(vectors, axis=1, keepdims=True)
                units = np.rint(vectors / np.where(length > 0, length, 1) * 1e6).astype(np.int64)
                for lang, unit in zip(batch["lang"].slice(at, TOGETHER).to_pylist(), units):
                    total[lang] = total.get(lang, 0) + unit
        for lang, vector in total.items():
            yield pa.RecordBatch.from_pydict({"lang": pa.array([lang] * DIMENSIONS, pa.string()),
                                              "place": pa.array(range(DIMENSIONS), pa.int32()),
                                              "value": pa.array(vector, pa.int64())})

    sums = picked.mapInArrow(partial_sums, "lang string, place int, value long").groupBy("lang", "place").agg(
        F.sum("value").alias("value"))
    prototypes: dict[str, np.ndarray] = {}
    for r in sums.collect():
        prototypes.setdefault(r["lang"], np.zeros(DIMENSIONS, np.float32))[r["place"]] = r["value"]
    return {k: v / np.linalg.norm(v) for k, v in sorted(prototypes.items()) if np.any(v)}


def identify(text: Column, prototypes: dict[str, np.ndarray]) -> Column:
    """Struct of ``lang`` and ``score`` for a text column.

    ``score`` is the cosine with the language's prototype, from 0 to 1. Null texts and texts without a letter
    give 'und' and 0, as does every text when nothing was learned. Equal cosines go to the first name.
    """
    names = [*prototypes, UNDETERMINED]
    profiles = np.array([prototypes[k] for k in names[:-1]], np.float32).reshape(-1, DIMENSIONS)

    @F.arrow_udf("struct<lang string, score double>")
    def closest(texts: pa.Array) -> pa.Array:
        best, score = np.full(len(texts), len(names) - 1), np.zeros(len(texts))
        for at in range(0, len(texts) if len(profiles) else 0, TOGETHER):
            vectors = text_vectors(texts.slice(at, TOGETHER))
            length = np.linalg.norm(vectors, axis=1)
            some = np.flatnonzero(length)
            if len(some):
                cosine = (vectors[some] @ profiles.T) / length[some, None]
                best[at + some] = cosine.argmax(1)
                score[at + some] = np.clip(cosine.max(1), 0, 1)
        return pa.StructArray.from_arrays([pa.array(names, pa.string()).take(pa.array(best)), pa.array(score)],
                                          names=["lang", "score"])

    return closest(text)


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Predicted language of every document.

    A quarter of the documents, by the checksum of their id, is held out: their languages are never learned.
    """
    docs = documents(spark, root, "doc_id", "text", "lang")
    key = F.coalesce(F.col("doc_id").cast("string"), F.lit(""))
    docs = docs.withColumn("held_out", F.crc32(key) % 4 == 2)
    prototypes = learn_prototypes(docs.where(~F.col("held_out")).select("text", "lang", key.alias("key")))
    return docs.select("doc_id", "held_out", identify(F.col("text"), prototypes).alias("found")).select(
        "doc_id", "held_out", F.col("found.lang").alias("lang_pred"), F.col("found.score").alias("score"))
