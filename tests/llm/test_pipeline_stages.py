"""Every stage of the corpus pipeline on small rows built here: odd, repeated, empty, and with clashing columns."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.test_corpus_operators import made_up_texts

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
CLASHING = ["key", "size", "copies", "copy", "passes", "rest", "target", "last", "spans", "component_id", "score"]
PROSE = made_up_texts(3)


def odd_documents():
    texts = [*PROSE, PROSE[0], None, "", " \n\t ", "7", "é", "word " * 20_000]
    rows = [(i, t, "en" if i % 2 else None, "web" if i % 3 else None, None) for i, t in enumerate(texts)]
    return rows + [rows[1], (None, made_up_texts(1, seed=5)[0], "en", "web", 3)]


@pytest.mark.parametrize("name,stage", corpus_pipeline.STAGES, ids=[n for n, _ in corpus_pipeline.STAGES])
def test_stage_takes_odd_documents(spark, tmp_path, name, stage):
    docs = spark.createDataFrame(odd_documents(), SCHEMA).withColumns({c: F.lit("x") for c in CLASHING})
    rows = stage(spark, docs, str(tmp_path)).collect()
    ids = {r.doc_id for r in rows}
    assert {None, 1, 2} <= ids
    if name == "near-duplicates":
        assert 3 not in ids and sum(r.doc_id == 1 for r in rows) == 1
    if name == "language":
        assert not ids & {4, 5, 6, 7} and all(r.lang == "en" for r in rows)
    if name in ("private data", "encoding"):
        assert len(rows) == len(odd_documents())
    assert stage(spark, docs.where("false"), str(tmp_path)).count() == 0


def test_documents_stay_if_no_language_is_known(spark, tmp_path):
    docs = spark.createDataFrame(odd_documents(), SCHEMA).withColumn("lang", F.lit(None).cast("string"))
    rows = corpus_pipeline.known_language(spark, docs, str(tmp_path)).collect()
    assert {r.doc_id for r in rows} == {None, 0, 1, 2, 3, 8, 9} and all(r.lang is None for r in rows)


def test_whole_pipeline(spark, tmp_path):
    # The address is made up for the test.
    rows = odd_documents() + [(20, made_up_texts(1, seed=9)[0] + " write to ann@mail.example", "en", "web", 1)]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    found = corpus_pipeline.run(spark, str(tmp_path))
    assert found.columns == ["doc_id", "lang", "source", "token_ids"]
    ids = {r.doc_id for r in found.collect()}
    assert ids <= {None, 0, 1, 2, 8, 9, 20} and ids
