"""How far the sources of a language differ in their choice of words.

Only terms of several documents count. They are found by refining prefixes: short byte prefixes are counted first, in
documents, and whatever is too rare is dropped before longer prefixes of it are looked at, up to complete terms. A long
tail of junk words is cut off early that way and never grouped in full.

Sources are compared over all kept terms of their language, also those that neither of them uses. Such terms all
contribute the same amount, so only terms that occur are joined, and the rest is added by its number.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from airtide.llm.scratch import documents, kept
from airtide.llm.words import word_blocks

#: Bytes of the prefixes that are refined, before complete terms. They are held in 64 bits, so 8 is the most.
PREFIXES = (2, 4)
WHOLE = 0
#: Most prefixes that are sent to every task. More are joined by a shuffle.
SENT_PREFIXES = 500_000
#: Documents of its language that a term needs.
FEWEST_DOCUMENTS = 3
#: Shares are whole numbers of billionths.
UNIT = 1_000_000_000
#: Most telling terms that are listed for each source.
TOP_TERMS = 200
#: Texts that are counted together, and rows of sums that a task holds before it adds them up.
TOGETHER, HELD = 2000, 500_000
#: Bytes of terms: ASCII letters and all characters beyond ASCII.
LETTERS = np.array([c > 127 or chr(c).isalpha() for c in range(256)])
_KEYS = ["lang", "source", "width", "part"]


def _gathered(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> pa.Array:
    """The bytes of each span, as an array of binary values."""
    size = end - start
    edges = np.concatenate([[0], np.cumsum(size)])
    values = data[np.repeat(start - edges[:-1], size) + np.arange(edges[-1])]
    return pa.Array.from_buffers(pa.binary(), len(start), [None, pa.py_buffer(edges.astype(np.int32)), pa.py_buffer(values)])


def _sums(texts: pa.Array, langs: pa.Array, sources: pa.Array) -> Iterator[pa.Table]:
    """Sums over a few texts, as ``count_parts`` describes them."""
    blocks = list(word_blocks(texts, fold_case=True, of=LETTERS))
    if not sum(len(w.code) for w in blocks):
        return
    data = np.concatenate([w.data for w in blocks])
    offsets = np.cumsum([0, *[len(w.data) for w in blocks]])
    row = np.concatenate([w.row + w.first for w in blocks])
    _, example, term = np.unique(np.concatenate([w.code for w in blocks]), return_index=True, return_inverse=True)
    start, end = (np.concatenate([getattr(w, x) + at for w, at in zip(blocks, offsets)])[example] for x in ("start", "end"))

    # Each text counts once for each of its terms and prefixes.
    seen, uses = np.unique(row * len(example) + term, return_counts=True)
    row, term = np.divmod(seen, len(example))
    langs, sources = langs.dictionary_encode(), sources.dictionary_encode()
    lang, source = (x.indices.to_numpy()[row].astype(np.int64) for x in (langs, sources))
    group, at, which = np.unique((lang * len(sources.dictionary) + source) * len(example) + term,
                                 return_index=True, return_inverse=True)
    terms = term[at]
    yield pa.table([langs.dictionary.take(pa.array(lang[at])), sources.dictionary.take(pa.array(source[at])),
                    pa.array(np.full(len(group), WHOLE, np.int32)), _gathered(data, start[terms], end[terms]),
                    pa.array(np.bincount(which)), pa.array(np.bincount(which, uses).astype(np.int64))], names=[*_KEYS, "docs", "n"])
    for width in PREFIXES:
        prefix = np.zeros(len(example), np.uint64)
        for k in range(width):
            inside = start + k < end
            prefix[inside] |= data[start[inside] + k].astype(np.uint64) << np.uint64(8 * k)
        prefixes, shortest, of_term = np.unique(prefix, return_index=True, return_inverse=True)
        found = np.unique(row * len(prefixes) + of_term[term])
        there = langs.indices.to_numpy()[found // len(prefixes)].astype(np.int64)
        group, docs = np.unique(there * len(prefixes) + found % len(prefixes), return_counts=True)
        there, prefix = np.divmod(group, len(prefixes))
        first = start[shortest[prefix]]
        yield pa.table([langs.dictionary.take(pa.array(there)), pa.nulls(len(group), pa.string()),
                        pa.array(np.full(len(group), width, np.int32)),
                        _gathered(data, first, np.minimum(first + width, end[shortest[prefix]])),
                        pa.array(docs), pa.array(np.zeros(len(group), np.int64))], names=[*_KEYS, "docs", "n"])


def count_parts(docs: DataFrame) -> DataFrame:
    """Sums of each task over ``text``, ``lang`` and ``source``, with A-Z lowered.

    Returns ``lang``, ``source``, ``width``, ``part``, ``docs`` and ``n``. Rows of width WHOLE tell in how many documents of a
    source the complete term ``part`` stands, and how often. Other rows have no source: they tell in how many documents
    of the language a term begins with ``part``, of ``width`` bytes at most.
    """

    def merged(tables: list[pa.Table]) -> pa.Table:
        total = pa.concat_tables(tables).group_by(_KEYS).aggregate([("docs", "sum"), ("n", "sum")])
        return total.rename_columns([*_KEYS, "docs", "n"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.Table] = []
        for batch in batches:
            for at in range(0, len(batch), TOGETHER):
                held += _sums(*(batch[c].slice(at, TOGETHER) for c in ("text", "lang", "source")))
                if sum(map(len, held)) > HELD:
                    held = [merged(held)]
                    if len(held[0]) > HELD // 2:
                        yield from held.pop().to_batches(100_000)
        if held:
            yield from merged(held).to_batches(100_000)

    return docs.select("text", "lang", "source").mapInArrow(
        count, "lang string, source string, width int, part binary, docs long, n long")


def frequent_terms(parts: DataFrame, fewest: int = FEWEST_DOCUMENTS) -> DataFrame:
    """``lang``, ``source``, ``part`` and ``n`` of the terms that stand in at least so many documents of the language."""
    alive, before = None, 0
    for width in (*PREFIXES, WHOLE):
        level = parts.where(F.col("width") == width)
        if alive is not None:
            shorter = alive.select("lang", F.col("part").alias("prefix"))
            # Few prefixes go to the terms, so that the terms need not be shuffled to them.
            if shorter.count() <= SENT_PREFIXES:
                shorter = F.broadcast(shorter)
            level = level.withColumn("prefix", F.substring("part", 1, before)).join(shorter, ["lang", "prefix"], "left_semi")
        if width != WHOLE:
            alive = kept(level.groupBy("lang", "part").agg(F.sum("docs").alias("docs")).where(
                F.col("docs") >= fewest).select("lang", "part"), "prefixes")
            before = width
    # All sources of a term meet in one place, so that one shuffle serves both sums.
    uses = level.repartition("lang", "part").groupBy("lang", "part", "source").agg(F.sum("docs").alias("docs"), F.sum("n").alias("n"))
    everywhere = F.sum("docs").over(Window.partitionBy("lang", "part"))
    return uses.withColumn("docs", everywhere).where(F.col("docs") >= fewest).select("lang", "source", "part", "n")


def _share(n: Column) -> Column:
    """Billionths of a group's words that a term with so many uses has, smoothed by one; never 0."""
    return 1 + F.call_function("div", UNIT * (n + 1).cast("decimal(20,0)"), F.greatest(
        F.col("total") + F.col("terms"), F.lit(1)).cast("decimal(20,0)"))


def _excess(p: Column, q: Column) -> Column:
    """Squared difference of two shares, relative to the second one, as a whole number."""
    return F.call_function("div", (p - q) * (p - q), q)


def _differences(uses: DataFrame, groups: DataFrame) -> DataFrame:
    """``lang``, ``source``, ``item`` and ``value`` for every ordered pair of sources of one language."""
    other = groups.select("lang", F.col("source").alias("item"), F.col("unused").alias("item_unused"))
    pairs = groups.join(other, "lang").where("source <> item")
    neither = _excess(F.col("unused"), F.col("item_unused"))
    parts = [pairs.select("lang", "source", "item", (F.col("terms") * neither).alias("value"))]

    # Terms that one of the two uses, as if the other one never did. Terms with equal shares go together.
    alike = uses.groupBy("lang", "source", "share", "unused").agg(F.count("*").alias("n")).join(other, "lang").where("source <> item")
    back = _excess(F.col("item_unused"), F.col("unused"))
    parts.append(alike.select("lang", "source", "item", F.col("n") * (_excess(F.col("share"), F.col("item_unused")) - neither)))
    parts.append(alike.select("lang", "item", "source", F.col("n") * (_excess(F.col("item_unused"), F.col("share")) - back)))

    # What that got wrong for terms that both use.
    a, b = uses.alias("a"), uses.alias("b")
    both = a.join(b, (F.col("a.lang") == F.col("b.lang")) & (F.col("a.part") == F.col("b.part"))
                  & (F.col("a.source") < F.col("b.source")))

    def correction(x: str, y: str) -> Column:
        p, p0, q, q0 = (F.col(c) for c in (f"{x}.share", f"{x}.unused", f"{y}.share", f"{y}.unused"))
        return F.sum(_excess(p, q) - _excess(p, q0) - _excess(p0, q) + _excess(p0, q0))

    both = both.groupBy("a.lang", F.col("a.source").alias("source"), F.col("b.source").alias("item")).agg(
        correction("a", "b").alias("there"), correction("b", "a").alias("back"))
    both = both.select("lang", F.inline(F.array(
        F.struct("source", "item", F.col("there").alias("value")),
        F.struct(F.col("item").alias("source"), F.col("source").alias("item"), F.col("back").alias("value")))))
    for part in (*parts[1:], both):
        parts[0] = parts[0].union(part)
    return parts[0].groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))


def source_divergence(docs: DataFrame, fewest: int = FEWEST_DOCUMENTS, top: int = TOP_TERMS) -> DataFrame:
    """Compares the sources of each language by their words, over ``text``, ``lang`` and ``source``.

    Returns ``lang``, ``source``, ``part``, ``item``, ``value`` and ``rank``. Rows of part ``pair`` tell how far the source
    lies from each other one of its language; those of part ``term`` list the ``top`` terms that it uses more than the
    language as a whole. Every row is a document. Nulls count as empty strings, so texts without a language or a source
    form groups of their own, and a source without any term is still compared.
    """
    docs = docs.select(*[F.coalesce(c, F.lit("")).alias(c) for c in ("text", "lang", "source")])
    parts = kept(count_parts(docs), "terms")
    uses = kept(frequent_terms(parts, fewest), "terms")

    everywhere = uses.groupBy("lang", "part").agg(F.sum("n").alias("n"))
    kept_terms = everywhere.groupBy("lang").agg(F.count("*").alias("terms"))
    totals = uses.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    groups = docs.select("lang", "source").distinct().join(totals, ["lang", "source"], "left").join(
        kept_terms, "lang", "left").fillna(0, ["total", "terms"])
    groups = kept(groups.withColumn("unused", _share(F.lit(0))), "terms")
    shares = uses.join(groups, ["lang", "source"]).select("lang", "source", "part", _share(F.col("n")).alias("share"), "unused")

    whole = groups.groupBy("lang").agg(F.sum("total").alias("total"), F.max("terms").alias("terms"))
    usual = everywhere.join(whole, "lang").select(
        "lang", "part", _share(F.col("n")).alias("usual"))
    telling = shares.join(usual, ["lang", "part"]).where("share > usual").select(
        "lang", "source", F.col("part").cast("string").alias("item"), _excess(F.col("share"), F.col("usual")).alias("value"))

    order = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item"))
    ranked = _differences(shares, groups).withColumn("rank", order).withColumn("part", F.lit("pair")).unionByName(
        telling.withColumn("rank", order).where(F.col("rank") <= top).withColumn("part", F.lit("term")))
    return ranked.select("lang", "source", "part", "item", "value", "rank")


def document_divergence(spark: SparkSession, root: str) -> DataFrame:
    """Distances between the sources of all documents, and each one's most telling terms."""
    return source_divergence(documents(spark, root, "text", "lang", "source"))
