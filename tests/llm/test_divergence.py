"""Comparison of sources by their words, against a plain computation over every kept term."""

from __future__ import annotations

import random
import re
from collections import Counter

from airtide.llm import divergence

SCHEMA = "text string, lang string, source string, part int, value string"


def expected(rows, top=divergence.TOP_TERMS):
    """The same rules, term by term and pair by pair."""
    rows = [tuple(x or "" for x in r[:3]) for r in rows]
    uses, seen = {}, Counter()
    for text, lang, source in rows:
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text)
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", lowered)
        uses.setdefault(lang, {}).setdefault(source, Counter()).update(terms)
        seen.update((lang, t) for t in set(terms))
    out = set()
    for lang, sources in uses.items():
        terms = [t for (l, t), n in seen.items() if l == lang and n >= 3]

        def shares(counts):
            total = sum(counts[t] for t in terms)
            return {t: 1 + 10 ** 9 * (counts[t] + 1) // (total + len(terms)) for t in terms}

        usual = shares(sum(sources.values(), Counter()))
        p = {s: shares(c) for s, c in sources.items()}
        for s in sources:
            pairs = [(-sum((p[s][t] - p[o][t]) ** 2 // p[o][t] for t in terms), o.encode()) for o in sources if o != s]
            telling = [(-((p[s][t] - usual[t]) ** 2 // usual[t]), t.encode()) for t in terms
                       if sources[s][t] and p[s][t] > usual[t]]
            for part, found in (("pair", sorted(pairs)), ("term", sorted(telling)[:top])):
                out |= {(lang, s, part, item.decode(), -value, i + 1) for i, (value, item) in enumerate(found)}
    return out


def test_equals_plain_computation(spark):
    rng = random.Random(5)
    # Made-up words that share long prefixes, some of them longer than every prefix that is refined.
    words = ["anti" + "".join(rng.choices("abé", k=rng.randint(0, 14))) for _ in range(150)] + ["Ab", "ab", "x", "ÀÉ", "日本語"]
    rows = [(" ".join(rng.choices(words, k=rng.randint(1, 30))), rng.choice(["en", "fr"]), rng.choice("abcd"), 1, "x")
            for _ in range(120)]
    rows += [(None, "en", "silent", 1, "x"), ("", "de", "a", 1, None), ("1 2", "de", None, 1, None), ("ab", None, None, None, None),
             ("lone word", "it", "a", 1, "x"), ("ab " * 20_000, "fr", "a", 1, "x"), *rows[:10]]
    docs = spark.createDataFrame(rows, SCHEMA)
    for top in (divergence.TOP_TERMS, 3):
        found = [tuple(r) for r in divergence.source_divergence(docs, top=top).collect()]
        assert len(found) == len(set(found))
        assert set(found) == expected(rows, top)


def test_counts_survive_being_handed_on_early(spark, monkeypatch):
    rows = [("one two three", "en", s, 1, "x") for s in "aabbb"]
    docs = spark.createDataFrame(rows, SCHEMA)
    monkeypatch.setattr(divergence, "HELD", 1)
    monkeypatch.setattr(divergence, "TOGETHER", 1)
    assert {tuple(r) for r in divergence.source_divergence(docs).collect()} == expected(rows)


def test_terms_are_not_shuffled_to_few_prefixes(spark, monkeypatch):
    rows = [("one two three", "en", s, 1, "x") for s in "aabbb"]
    docs = spark.createDataFrame(rows, SCHEMA)
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        parts = divergence.count_parts(docs)
        few = divergence.frequent_terms(parts)
        plan = few._jdf.queryExecution().executedPlan().toString()
        assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
        # With too many prefixes to send, the terms found are the same.
        monkeypatch.setattr(divergence, "SENT_PREFIXES", 0)
        many = divergence.frequent_terms(parts)
        assert "SortMergeJoin" in many._jdf.queryExecution().executedPlan().toString()
        assert sorted(map(tuple, few.collect())) == sorted(map(tuple, many.collect())) != []
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)


def test_no_documents(spark):
    assert divergence.source_divergence(spark.createDataFrame([], SCHEMA)).count() == 0
