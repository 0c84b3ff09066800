"""Places and hidden spans of texts that hold more of them than one block."""

import random
import re

import pytest
from pyspark.sql import functions as F

from airtide.llm import private_data


@pytest.mark.parametrize("n", [0, 1, 99, 100, 101, 250, 12_000])
def test_places_and_hidden_spans_of_any_number(spark, n):
    # The addresses are made up.
    rng = random.Random(n)
    text = " ".join(rng.choice(["héllo", "x@y.example", "Zürich"]) for _ in range(n))
    spans = [(m.start(), m.end(), "email") for m in re.finditer(r"\S+", text)]
    spans += [(a + 1, b + 3, "term") for a, b, _ in spans[::5]]
    row = spark.createDataFrame([(text, spans)], "t string, s array<struct<start: int, end: int, kind: string>>").select(
        private_data.places(F.col("t"), r"\S+").alias("p"), private_data.hide(F.col("t"), F.col("s")).alias("h")).first()
    assert [tuple(p) for p in row.p] == [(m.start(), m.end(), m.group()) for m in re.finditer(r"\S+", text)]
    hidden, at = [], 0
    for start, end, kind in sorted(spans):
        if start >= at:
            hidden += [text[at:start], private_data.PLACEHOLDERS[kind]]
        at = max(at, end)
    assert row.h == "".join(hidden) + text[at:]


def test_a_telling_name_is_found_in_any_case(spark):
    # The names and addresses are made up.
    rng = random.Random(3)
    other = lambda: " ".join("".join(rng.choices("aeioubdk", k=6)) for _ in range(30))
    names = ["İbrahimov", "İBRAHIMOV", "İbrahimoV"]
    texts = [f"{other()} {names[i % 3]} ann@x.example {other()}" for i in range(9)]
    texts += [f"{other()} b{i}@x.example" for i in range(60)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    hidden = {r.doc_id: r.text for r in private_data.sanitise(docs).collect()}
    assert all(names[i % 3] not in hidden[i] for i in range(9))
