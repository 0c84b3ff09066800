"""Personal data, and the terms that give it away.

E-mail addresses, IP addresses, card and phone numbers are found by their form. The corpus shows which terms keep them
company: a term that stands in the documents of one address, and hardly in any other, tells a reader whose data was
removed. How much it tells is its pointwise mutual information with the address, as a share of the information in the
address itself. Terms above a threshold are removed, those somewhat below are replaced by a general word.

Near copies of a document count as one. How many documents must show a term together with an address follows from how
unlikely that is by chance: two are enough for a rare name, a common word takes many.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from airtide.llm.scratch import documents, kept

#: Possessive loops give the same matches as plain ones here and stay fast and shallow on very long runs. The first
#: condition of the address keeps the search from starting anew at every letter of a word.
PATTERNS = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
#: What a text must contain for the search of each kind to be worthwhile.
HINTS = {"email": "@", "ip": r"[0-9]\.[0-9]", "card": r"[0-9](?:[\x20-]?[0-9]){12}", "phone": r"\+[0-9]"}
#: Terms are words of three letters or more.
TERM = r"\p{L}{3,}+"
#: Share of the information from which a term is removed or generalised.
REMOVE_FROM, GENERALISE_FROM = 0.8, 0.6
#: Texts are near copies if they agree on one of so many samples of so many words each.
SAMPLES, SAMPLE_WORDS = 16, 5
#: Matches or spans of a text that are handled together.
BLOCK = 100
#: Groups into which equal texts are dealt when they learn which terms to hide.
COPY_PARTS = 32
PLACEHOLDERS = {"email": "[EMAIL]", "ip": "[IP]", "card": "[CARD]", "phone": "[PHONE]", "term": "", "vague": "[TERM]"}


def _bound(value: Column, then: Callable[[Column], Column]) -> Column:
    """``then`` of a value that is computed once, however often ``then`` uses it. The result is copied once."""
    return F.transform(F.array(value), then)[0]


def _cut(items: Column, size: int) -> Column:
    """An array cut into arrays of so many items; an empty one gives one empty part."""
    return F.transform(F.sequence(F.lit(0), F.call_function("div", F.size(items) - 1, F.lit(size)).cast("int")),
                       lambda b: F.slice(items, b * size + 1, F.lit(size)))


def _blocks(items: Column) -> Column:
    """An array cut into arrays of BLOCK items, in two steps, since each slice takes time for the whole array."""
    return F.flatten(F.transform(_cut(items, BLOCK * BLOCK), lambda part: _cut(part, BLOCK)))


def places(text: Column, pattern: str | Column) -> Column:
    """Successive matches in a text as structs of ``start``, ``end`` (exclusive) and ``value``, in characters.

    Places are counted from the start of each block of matches, then moved by the length of all earlier blocks. Arrays
    that grow by one item at a time would take time in proportion to the square of the matches.
    """
    pattern = F.lit(pattern)
    between, found = F.split(text, pattern, -1), F.regexp_extract_all(text, pattern, F.lit(0))
    nothing = F.array().cast("array<struct<start: int, end: int, value: string>>")

    def add(state: Column, x: Column) -> Column:
        start = state["at"] + x["gap"]
        end = start + F.length(x["value"])
        here = F.struct(start.alias("start"), end.alias("end"), x["value"].alias("value"))
        return F.struct(end.alias("at"), F.concat(state["out"], F.array(here)).alias("out"))

    def move(out: Column, by: Column) -> Column:
        return F.transform(out, lambda p: F.struct(
            (p["start"] + by).alias("start"), (p["end"] + by).alias("end"), p["value"].alias("value")))

    def join(state: Column, block: Column) -> Column:
        return F.struct((state["at"] + block["at"]).alias("at"), F.concat(
            state["out"], F.array(move(block["out"], state["at"]))).alias("out"))

    def placed(pairs: Column) -> Column:
        within = F.transform(_blocks(pairs), lambda block: F.aggregate(
            block, F.struct(F.lit(0).alias("at"), nothing.alias("out")), add))
        return F.aggregate(within, F.struct(F.lit(0).alias("at"), F.array().cast(
            "array<array<struct<start: int, end: int, value: string>>>").alias("out")), join, lambda s: F.flatten(s["out"]))

    gaps = F.transform(between, F.length)
    return _bound(found, lambda f: _bound(F.arrays_zip(F.slice(gaps, F.lit(1), F.size(f)).alias("gap"), f.alias("value")), placed))


def _valid(kind: str, value: Column) -> Column:
    digits = F.regexp_replace(value, "[^0-9]", "")
    if kind == "ip":
        return value.rlike(r"^(?:0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{1,2})(?:\.|$)){4}$")
    if kind == "card":
        return F.when(F.length(digits).between(13, 19), F.call_function("luhn_check", digits)).otherwise(False)
    return F.length(digits).between(9, 15) if kind == "phone" else F.lit(True)


def personal_data(text: Column) -> Column:
    """Personal data of a text as structs of ``kind``, ``start``, ``end`` and ``value``, by kind, then by place."""

    def of_kind(kind: str) -> Column:
        valid = F.filter(places(text, PATTERNS[kind]), lambda p: _valid(kind, p["value"]))
        named = F.transform(valid, lambda p: F.struct(
            F.lit(kind).alias("kind"), p["start"].alias("start"), p["end"].alias("end"), p["value"].alias("value")))
        return F.when(text.rlike(HINTS[kind]), named).otherwise(F.array().cast(
            "array<struct<kind: string, start: int, end: int, value: string>>"))

    return F.concat(*map(of_kind, PATTERNS))


def _places_of(terms: Column, text: Column) -> Column:
    """Places of the given lower-case terms in a whole text. Parts of an address are no terms."""
    # Lower-casing turns a dotted capital I into two characters, which match no single one.
    either = F.regexp_replace(F.array_join(terms, "|"), "i\u0307", "(?:i\u0307|\u0130)")
    pattern = F.concat(F.lit(r"(?<!\p{L})(?iu:"), either, F.lit(r")(?!\p{L})"))
    ends = F.concat(F.array(F.lit(0)), F.transform(places(text, PATTERNS["email"]), lambda p: p["end"]))
    gaps = F.arrays_zip(F.split(text, PATTERNS["email"], -1).alias("text"), ends.alias("at"))
    return F.flatten(F.transform(gaps, lambda g: F.transform(places(g["text"], pattern), lambda t: F.struct(
        F.lower(t["value"]).alias("term"), (t["start"] + g["at"]).alias("start"), (t["end"] + g["at"]).alias("end")))))


def _words(text: Column) -> Column:
    """Distinct terms of a whole text, without their places."""
    plain = F.when(text.contains("@"), F.regexp_replace(text, PATTERNS["email"], " ")).otherwise(text)
    return F.array_distinct(F.transform(F.regexp_extract_all(plain, F.lit(TERM), F.lit(0)), F.lower))


def near_copies(texts: DataFrame) -> DataFrame:
    """``text_hash`` and ``class`` for distinct texts with their ``words``; near copies share a class.

    A sample holds the words whose hashes lie nearest to a fixed number. Each text joins the least text that it shares
    a sample with, and no chain is followed, so that texts with only a signature in common stay apart.
    """
    hashes = F.transform("words", lambda w: F.xxhash64(w))
    sample = lambda seed: F.xxhash64(F.lit(seed), F.slice(F.sort_array(F.transform(
        "hashes", lambda h: h.bitwiseXOR(F.xxhash64(F.lit(seed))))), 1, SAMPLE_WORDS))
    members = texts.select("text_hash", hashes.alias("hashes")).select(
        "text_hash", F.explode(F.array(*map(sample, range(SAMPLES)))).alias("sample"))
    first = members.groupBy("sample").agg(F.min("text_hash").alias("first"))
    return members.join(first, "sample").groupBy("text_hash").agg(F.min("first").alias("class"))


def _telling(counts: DataFrame, total: int, tried: int) -> DataFrame:
    """Rows of ``counts`` whose term tells enough of the value, and more surely than chance does in so many trials."""
    information = F.log2(F.lit(float(max(total, 1))) / F.col("of_value"))
    mutual = information - F.log2(F.col("of_term") / F.col("both"))
    # Bits by which chance alone fails to bring them together so often: the tail of a Poisson distribution.
    by_chance = F.col("of_value") * F.col("of_term") / F.lit(float(max(total, 1)))
    support = F.col("both") * mutual - (F.col("both") - by_chance) / math.log(2)
    return counts.where((information > 0) & (mutual > 0) & (support > math.log2(max(tried, 1)))).withColumn(
        "share", mutual / information).where(F.col("share") >= GENERALISE_FROM)


def disclosing_terms(docs: DataFrame, texts: DataFrame) -> DataFrame:
    """``value``, ``term`` and ``share`` for terms that give personal data away.

    ``docs`` has the ``text_hash`` and ``text`` of the whole corpus, ``texts`` one row for each distinct text with
    personal data: ``text_hash``, its ``values`` and all its ``words``. ``share`` is at most 1: the term is seen with that
    value alone.
    """
    classes = kept(near_copies(texts), "private")
    total = docs.select("text_hash").distinct().count()
    mentions = kept(texts.select("text_hash", F.explode("values").alias("value")).join(classes, "text_hash"), "private")
    repeated = kept(mentions.groupBy("value").agg(F.count_distinct("class").alias("of_value")).where("of_value > 1"), "private")
    holders = mentions.join(repeated.select("value"), "value")
    words = texts.select("text_hash", F.explode("words").alias("term"))
    near = kept(words.join(classes, "text_hash").groupBy("term").agg(F.count_distinct("class").alias("of_term")), "private")
    # A more frequent term tells too little even of the most frequent value, so it is not paired with any.
    most = repeated.agg(F.max("of_value")).first()[0] or 0
    ceiling = total * (most / max(total, 1)) ** GENERALISE_FROM + 1
    rare = near.where(F.col("of_term").between(2, ceiling)).select("term")
    told = words.join(holders.select("text_hash"), "text_hash", "left_semi").join(rare, "term", "left_semi")
    together = kept(told.join(holders, "text_hash").select("class", "value", "term").distinct().groupBy(
        "value", "term").agg(F.count("*").alias("both")).where("both > 1").join(repeated, "value"), "private")

    seen = docs.select("text_hash", F.explode(_words(F.col("text"))).alias("term"))
    tried = seen.agg(F.approx_count_distinct("term")).first()[0] * repeated.count()
    # A term is at least as frequent in the corpus as in texts with personal data, so what fails there needs no full count.
    likely = kept(_telling(together.join(near, "term"), total, tried).select("value", "term", "both", "of_value"), "private")
    by_term = seen.join(likely.select("term").distinct(), "term", "left_semi").distinct().join(
        classes, "text_hash", "left").groupBy("term").agg(
        F.count_distinct(F.coalesce("class", "text_hash")).alias("of_term"))
    return _telling(likely.join(by_term, "term"), total, tried).select("value", "term", "share")


def find_private(docs: DataFrame) -> DataFrame:
    """All spans to hide in documents of ``doc_id`` and ``text``, one row per document.

    Returns ``doc_id``, ``text_hash``, ``data`` (the personal data) and ``terms`` (what gives it away: kind ``term`` to
    remove, ``vague`` to generalise), both arrays of ``kind``, ``start`` and ``end``. A telling term is listed at every
    place in the documents that hold its value. A null text counts as empty.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    corpus = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), text.alias("text"))
    found = corpus.withColumn("data", personal_data(F.col("text")))
    some = F.size("data") > 0
    found = kept(found.select("doc_id", "text_hash", "data", F.when(some, F.col("text")).alias("text")), "private")
    texts = found.where(some).select(
        "text_hash", F.array_distinct("data.value").alias("values"), _words(F.col("text")).alias("words"))
    texts = kept(texts.dropDuplicates(["text_hash"]), "private")
    telling = kept(disclosing_terms(corpus.select("text_hash", "text"), texts), "private")
    told = texts.select("text_hash", F.explode("values").alias("value")).join(telling, "value").groupBy(
        "text_hash", "term").agg(F.max("share").alias("share"))
    told = told.groupBy("text_hash").agg(F.map_from_entries(F.collect_list(F.struct("term", "share"))).alias("told"))
    span = lambda kind, s: F.struct(kind.alias("kind"), s["start"].alias("start"), s["end"].alias("end"))
    share = lambda t: F.element_at("told", t["term"])
    terms = F.transform(F.filter(_places_of(F.map_keys("told"), F.col("text")), lambda t: share(t).isNotNull()), lambda t: span(
        F.when(share(t) >= REMOVE_FROM, "term").otherwise("vague"), t))
    none = F.array().cast("array<struct<kind: string, start: int, end: int>>")
    # Copies of a text are spread over many tasks.
    told = told.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(COPY_PARTS - 1))))
    found = found.withColumn("part", F.pmod(F.xxhash64("doc_id"), F.lit(COPY_PARTS)).cast("int"))
    return found.join(told, ["text_hash", "part"], "left").select(
        "doc_id", "text_hash", F.transform("data", lambda d: span(d["kind"], d)).alias("data"),
        F.coalesce(F.when(F.col("told").isNotNull(), F.array_sort(terms)), none).alias("terms"))


def hide(text: Column, spans: Column) -> Column:
    """The text with every span replaced by the placeholder of its kind; of spans that overlap, by the first one's.

    The text is cut once for each block of spans, and each span looks only into its block's part.
    """
    labels = F.create_map(*[F.lit(x) for pair in PLACEHOLDERS.items() for x in pair])

    def block_hidden(state: Column, block: Column) -> Column:
        until = F.greatest(state["at"], F.array_max(F.transform(block, lambda s: s["end"])))
        part = F.substring(text, state["at"] + 1, until - state["at"])

        def add(inner: Column, s: Column) -> Column:
            gap = F.substring(inner["part"], inner["at"] - state["at"] + 1, s["start"] - inner["at"])
            return F.struct(F.greatest(inner["at"], s["end"]).alias("at"), inner["part"].alias("part"), F.when(
                s["start"] >= inner["at"], F.concat(inner["out"], gap, F.element_at(labels, s["kind"]))).otherwise(
                inner["out"]).alias("out"))

        start = F.struct(state["at"].alias("at"), part.alias("part"), F.lit("").alias("out"))
        return F.aggregate(block, start, add, lambda done: F.struct(
            done["at"].alias("at"), F.concat(state["out"], F.array(done["out"])).alias("out")))

    ordered = F.array_sort(F.transform(spans, lambda s: F.struct(*[s[c].alias(c) for c in ("start", "end", "kind")])))
    return _bound(ordered, lambda o: F.aggregate(
        _blocks(o), F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("out")), block_hidden,
        lambda s: F.concat(F.array_join(s["out"], ""), F.substring(text, s["at"] + 1, F.length(text)))))


def sanitise(docs: DataFrame) -> DataFrame:
    """Documents with personal data and telling terms hidden in ``text``; all other columns and null texts stay."""
    found = find_private(docs).where(F.size("data") > 0).dropDuplicates(["doc_id", "text_hash"]).select(
        F.col("doc_id").alias("found_id"), "text_hash", F.concat("data", "terms").alias("spans"))
    found = kept(found, "private")
    same = docs["doc_id"].eqNullSafe(found["found_id"]) & (F.xxhash64(docs["text"]) == found["text_hash"])
    hidden = F.when(found["spans"].isNotNull(), hide(docs["text"], found["spans"])).otherwise(docs["text"])
    return docs.join(found, same, "left").select(*[hidden.alias(c) if c == "text" else docs[c] for c in docs.columns])


def document_private_data(spark: SparkSession, root: str) -> DataFrame:
    """Personal data of every document: counts by kind, a digest of its places, and all places to hide."""
    found = find_private(documents(spark, root, "doc_id", "text"))
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter("data", lambda d: d["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", *map(count, PATTERNS), F.sha2(listed(F.col("data")), 256).alias("base_sha256"),
                        listed(F.concat("data", "terms")).alias("spans"))
