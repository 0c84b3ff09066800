"""Corpus operators on small rows built here, odd ones included, against brute-force answers and known cases."""

from __future__ import annotations

import datetime as dt
import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from airtide.llm import bpe, language_id, license_scan, mixing, near_duplicates, private_data, quality
from airtide.llm import toxicity, url_filter, vector_search
from airtide.llm.components import connected_components

ODD = [None, "", " \n\t ", "7", "é", "word " * 20_000]


def made_up_texts(n: int, words: int = 80, seed: int = 1) -> list[str]:
    rng = random.Random(seed)
    return [" ".join("".join(rng.choices("aeimnorst", k=rng.randint(2, 7))) for _ in range(words)) for _ in range(n)]


def save(spark, tmp_path, rows, table="documents",
         schema="doc_id long, text string, lang string, source string, score string"):
    """Writes a table with a column ``score`` that clashes with results."""
    spark.createDataFrame(rows, schema).write.parquet(f"{tmp_path}/{table}.parquet")
    return str(tmp_path)


@pytest.fixture(scope="module")
def odd_root(spark, tmp_path_factory):
    root = tmp_path_factory.mktemp("odd")
    rows = [(i, t, None, None, "x") for i, t in enumerate(ODD)]
    save(spark, root, rows + rows[-1:])
    return save(spark, root, [(0, None), (4, 1), (5, 0)], "labels", "doc_id long, toxic int")


@pytest.fixture(scope="module")
def empty_root(spark, tmp_path_factory):
    root = tmp_path_factory.mktemp("empty")
    save(spark, root, [])
    return save(spark, root, [], "labels", "doc_id long, toxic int")


JOBS = [quality.document_quality, toxicity.document_toxicity, license_scan.document_licenses, mixing.document_mix,
        language_id.document_languages, bpe.document_tokens, private_data.document_private_data,
        near_duplicates.document_copies]


@pytest.mark.parametrize("job", JOBS, ids=lambda j: j.__name__)
def test_odd_and_empty_documents(spark, odd_root, empty_root, job):
    ids = {r.doc_id for r in job(spark, odd_root).collect()}
    assert ids == set(range(len(ODD)))
    assert job(spark, empty_root).count() == 0


def test_text_statistics(spark):
    text = "a b c\nx\n\n \na b c\nx # é$\n a b c"
    row = spark.createDataFrame([(text,)], "text string").select(quality.text_statistics(F.col("text")).alias("s")).first().s
    assert tuple(row) == (13, 14, 2, 1, 11)


def test_symbols_are_outliers(spark, tmp_path):
    texts = made_up_texts(200) + [" ".join(w + "%%%" for w in made_up_texts(1, seed=2)[0].split())]
    root = save(spark, tmp_path, [(i, t, "en", "s", None) for i, t in enumerate(texts)])
    assert [r.doc_id for r in quality.document_quality(spark, root).where("not kept").collect()] == [200]


def test_toxic_words_are_learned(spark, tmp_path):
    texts = made_up_texts(900)
    # "zugbug" is a made-up insult.
    rows = [(i, t + (" zugbug" if i % 5 == 0 else ""), "en", "s", None) for i, t in enumerate(texts)]
    save(spark, tmp_path, [(i, int(i % 5 == 0)) for i in range(900)], "labels", "doc_id long, toxic int")
    found = toxicity.document_toxicity(spark, save(spark, tmp_path, rows)).where("held_out").collect()
    assert np.mean([r.predicted == (r.doc_id % 5 == 0) for r in found]) > 0.95


def test_languages_by_their_letters(spark, tmp_path):
    rng = random.Random(3)
    text = lambda letters: " ".join("".join(rng.choices(letters, k=5)) for _ in range(40))
    rows = [(i, text(("abcde", "cdefgh", "абвгд")[i % 3]), ("one", "two", "three")[i % 3], "s", None) for i in range(90)]
    found = language_id.document_languages(spark, save(spark, tmp_path, rows)).collect()
    assert all(r.lang_pred == ("one", "two", "three")[r.doc_id % 3] for r in found)


def test_near_duplicates_match_all_pairs(spark):
    rng = random.Random(5)
    texts = made_up_texts(12)
    for base in texts[:4]:
        for _ in range(25):
            words = base.split()
            for _ in range(rng.randint(0, 5)):
                words[rng.randrange(len(words))] = "new" + str(rng.random())
            texts.append(" ".join(words))
    texts += [texts[0].upper(), "two words", "Two  words", "", None]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")

    def shingles(t):
        w = (t or "").lower().split()
        return {tuple(w[i:i + 3]) for i in range(len(w) - 2)} or ({tuple(w)} if w else set())

    sets, group = [shingles(t) for t in texts], list(range(len(texts)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and 100 * len(a & b) >= 85 * len(a | b):
                old, new = max(group[i], group[j]), min(group[i], group[j])
                group = [new if g == old else g for g in group]
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicates.near_duplicates(docs, 3, 85).collect()}
    assert found == {i: (len(s), g) for i, (s, g) in enumerate(zip(sets, group))}


def test_components_of_a_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 101)], "a long, b long")
    found = {r.node: r.component for r in connected_components(links).collect()}
    assert found == {**{i: 0 for i in range(41)}, 100: 100, 101: 100}


def test_mix_meets_its_targets(spark, tmp_path):
    sizes = {"a": 100, "b": 2000, "c": 50, None: 700}
    rows = [(i, "w " * 10, source, None) for i, source in enumerate(s for s, n in sizes.items() for _ in range(n))]
    root = save(spark, tmp_path, rows, schema="doc_id long, text string, source string, target string")
    found = mixing.document_mix(spark, root)
    totals = {r[0]: (r[1], r[2]) for r in found.groupBy("source_size").agg(F.max("target"), F.sum("taken")).collect()}
    # Small sources stop at three times their size; the rest is shared two to one.
    assert totals[1000] == (3000, 3000) and totals[500] == (1500, 1500)
    for size, share in ((20000, 2 / 3), (7000, 1 / 3)):
        assert totals[size][0] == pytest.approx(24000 * share) and abs(totals[size][1] - totals[size][0]) <= 10
    assert sorted(found.collect()) == sorted(mixing.document_mix(spark, root).collect())


def test_nearest_vectors_match_full_scores(spark):
    rng = np.random.default_rng(1)
    vectors = np.round(rng.normal(size=(300, 10)), 1)
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(300, None), (301, []), (302, [None] * 10), (303, [float("nan")] * 10), (304, [1.0, 2.0])]
    df = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    found = vector_search.nearest(df, df.where("vec_id % 50 = 0"), k=4).collect()
    whole, want = np.floor(vectors * 1024).astype(int), set()
    for q in range(0, 300, 50):
        best = sorted((-int(s), i) for i, s in enumerate(whole @ whole[q]) if i != q)[:4]
        want |= {(q, k + 1, i, -s) for k, (s, i) in enumerate(best)}
    assert {tuple(r) for r in found} == want


def test_tokens_equal_the_tokenizers_library():
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], bpe.VOCABULARY_FILE)
    library, encoder = Tokenizer.from_file(path), bpe.Encoder(bpe.read_vocabulary(path))
    texts = ["", "Hello  WORLD's don't 123!?", "İstanbul ΟΔΟΣ", "<|endoftext|>x<|startoftext|>", "日本語 １２３ ½",
             "a" * 3000, "ab" * 300 + "!" * 250, "😀👩‍👩‍👧", "x​y\x1cz\x85", *made_up_texts(30)]
    for text, ids in zip(texts, encoder.encode(texts)):
        want = library.encode(text, add_special_tokens=False).ids
        assert ids.tolist() == want and encoder.decode(ids) == library.decode(want, skip_special_tokens=False)


def test_every_character_is_encoded_like_the_library_does():
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], bpe.VOCABULARY_FILE)
    library, encoder = Tokenizer.from_file(path), bpe.Encoder(bpe.read_vocabulary(path))
    # Between letters and between digits, so that it shows whether a character counts as one of them.
    texts = [f"a{c}b 1{c}1" for c in map(chr, [*range(0xD800), *range(0xE000, 0x110000)])]
    for at in range(0, len(texts), 20_000):
        part = texts[at:at + 20_000]
        want = [x.ids for x in library.encode_batch_fast(part, add_special_tokens=False)]
        assert [x.tolist() for x in encoder.encode(part)] == want


def test_token_ids_become_text_again(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], bpe.VOCABULARY_FILE)
    vocabulary = bpe.read_vocabulary(path)
    encoder = bpe.Encoder(vocabulary)
    texts = ["Hello WORLD's 123", "", None, "日本 é", "word " * 20_000]
    docs = spark.createDataFrame(list(enumerate(texts)), "i int, text string")
    docs = docs.select("i", bpe.encode_ids(F.col("text"), vocabulary).alias("ids")).unionAll(spark.range(1).selectExpr("9", "null"))
    found = {r.i: r.text for r in docs.select("i", bpe.decode_ids(F.col("ids"), vocabulary).alias("text")).collect()}
    assert found == {i: encoder.decode(encoder.encode([t or ""])[0]) for i, t in enumerate(texts)} | {9: None}


def test_every_identifier_of_an_expression_counts(spark):
    names = ["MIT", "ISC", "Zlib", "X11", "NCSA", "Unlicense", "MS-PL", "MS-RL", "PostgreSQL", "Ruby", "0BSD", "Apache-2.0", "EPL-1.0",
             "GPL-2.0-or-later", "AFL-3.0", "OSL-3.0", "PHP-3.0", "ECL-2.0", "BSL-1.0", "SSPL-1.0"]
    text = "SPDX-License-Identifier: " + " OR ".join(names) + " ruby and mit are words here"
    df = spark.createDataFrame([(text,)], "text string").select(license_scan.numbered_words(F.col("text")).alias("n"))
    found = df.select(F.inline(license_scan.detections(F.col("n")))).collect()
    assert {r.label for r in found} == {
        "mit", "isc", "zlib", "x11", "ncsa", "unlicense", "ms-pl", "ms-rl", "postgresql", "ruby", "0bsd", "apache-2", "epl-1", "gpl-2",
        "afl-3", "osl-3", "php-3", "ecl-2", "bsl-1", "sspl-1"}
    assert len(found) == len(names)


def test_license_overlaps(spark):
    texts = ["GNU GPL, version 3 or later", "the GPL", "CC BY-NC 4.0", "Apache License 2.0; Apache License 2.0", "apple"]
    df = spark.createDataFrame(list(enumerate(texts)), "i int, text string")
    df = df.select("i", license_scan.numbered_words(F.col("text")).alias("n"))
    found = {r.i: [(d.label, d.first, d.last) for d in r.d or []] for r in df.select(
        "i", license_scan.detections(F.col("n")).alias("d")).collect()}
    assert found == {0: [("gpl-3", 0, 3)], 1: [("gpl", 1, 1)], 2: [("cc-by-nc-4", 0, 4)],
                     3: [("apache-2", 0, 3), ("apache-2", 4, 7)], 4: []}


def test_usual_license_notices(spark, tmp_path):
    notices = {
        "released as GPLv3": "gpl-3", "LGPLv2.1 or later": "lgpl-2.1", "SPDX-License-Identifier: MIT": "mit",
        "Apache-2.0": "apache-2", "SPDX-License-Identifier: (GPL-2.0-only OR MIT) AND EPL-2.0": "epl-2,gpl-2,mit",
        "SPDX-License-Identifier: LPPL-1.3c": "lppl-1.3", "SPDX-License-Identifier: MIT for ruby": "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software": "mit",
        "Redistribution and use in source and binary forms, with or without modification, are permitted": "bsd",
        "the GNU General Public License as published by the Free Software Foundation, either version 3": "gpl-3",
        "served by Apache 2.0.52": "", "Apache 2.4": "", "an Apache 2.0 server": "", "with her permission": "",
    }
    root = save(spark, tmp_path, [(i, t, "en", "s", None) for i, t in enumerate(notices)])
    found = {r.doc_id: r.labels for r in license_scan.document_licenses(spark, root).collect()}
    assert [found[i] for i in range(len(notices))] == [*notices.values()]


def test_private_data_and_telling_terms(spark):
    # All addresses and names are made up.
    rng = random.Random(7)
    other = lambda: " ".join("".join(rng.choices("aeiou", k=6)) for _ in range(3))
    texts = [f"{other()} professor Quillfeather ann@x.example {other()}" for _ in range(8)]
    texts += [f"{other()} write to b{i}@x.example professor {other()}" for i in range(60)]
    texts += ["a@b.cc_d@e.ff 1.2.3.4.5.6.7.8 300.1.1.1 card 4111 1111 1111 1111 +1 (944) 555-6250", None]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, data string")
    hidden = {r.doc_id: r.text for r in private_data.sanitise(docs).collect()}
    assert all("Quillfeather" not in hidden[i] and "[EMAIL]" in hidden[i] for i in range(8))
    assert all("professor" in hidden[i] for i in range(8, 68))
    assert hidden[68] == "[EMAIL][EMAIL] [IP].[IP] 300.1.1.1 card [CARD] [PHONE]" and hidden[69] is None


def test_a_signature_gives_its_address_away(spark):
    # The names and the address are made up.
    office = "Press Office, Harbor House, Quay Four,"
    signed = [f"{t} Wendel Quillfeather, {office} wendel@x.example" for t in made_up_texts(12, 30)]
    copies = [f"{made_up_texts(1, 60, 4)[0]} {i} copied@x.example" for i in range(12)]
    texts = signed + copies + [f"{t} {office}" for t in made_up_texts(200, 30, seed=6)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    hidden = {r.doc_id: r.text for r in private_data.sanitise(docs).collect()}
    assert all(hidden[i] == t.replace("Wendel Quillfeather,", " ,").replace("wendel@x.example", "[EMAIL]")
               for i, t in enumerate(signed))
    assert all(hidden[12 + i] == t.replace("copied@x.example", "[EMAIL]") for i, t in enumerate(copies))


def test_telling_terms_are_hidden_far_from_the_address(spark):
    # The name and the addresses are made up.
    texts = [f"Quillfeather {t} ann@x.example {t} quillfeather" for t in made_up_texts(10, 40)]
    texts += [f"{t} b{i}@x.example" for i, t in enumerate(made_up_texts(200, 40, seed=6))]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    hidden = {r.doc_id: r.text for r in private_data.sanitise(docs).collect()}
    assert all("[EMAIL]" in hidden[i] and "uillfeather" not in hidden[i] for i in range(10))


def test_captures_meet_the_entries_of_their_day(spark):
    day = lambda n: dt.datetime(2026, 1, n)
    changes = spark.createDataFrame(
        [("b.example", "add", day(2)), ("b.example", "remove", day(5)), ("b.example", "add", day(5)),
         ("c.example/x/", "add", day(3)), (None, "add", day(1))], "key string, action string, changed_at timestamp")
    captures = spark.createDataFrame(
        [(1, "https://a.b.example/p", day(1)), (2, "https://a.b.example/p", day(2)), (3, "https://a.b.example/p", day(5)),
         (4, "http://c.example/x/y?z", day(4)), (5, "http://c.example/xy", day(4)), (6, None, day(4)), (7, "x", None)],
        "capture_id long, url string, fetched_at timestamp")
    found = {r.capture_id: r.blocked_by for r in url_filter.listed_captures(captures, changes).collect()}
    assert found == {1: None, 2: "b.example", 3: None, 4: "c.example/x/", 5: None, 6: None, 7: None}
