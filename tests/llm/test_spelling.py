"""Grouping of spelling variants, against a comparison of all words with each other."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from airtide.llm import spelling


def one_edit(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(b) - len(a) > 1 or a == b:
        return False
    i = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a[i + (len(a) == len(b)):] == b[i + 1:]


def expected(counts, shortest=5, fewest=3):
    words = {w: n for w, n in counts.items() if len(w) >= shortest and n >= fewest}
    near = {w: [o for o in words if one_edit(w, o)] for w in words}
    forms = {}
    for w, others in near.items():
        best = min(others, key=lambda o: (-words[o], o), default=None)
        forms[w] = best if best and words[best] >= 2 * words[w] else None
    out = set()
    for w, n in words.items():
        root = w
        while forms[root]:
            root = forms[root]
        out.add((w, forms[w], root, n, len(near[w]), words.get(forms[w])))
    return out


def made_up_words(rng: random.Random, letters: str, n: int) -> set[str]:
    words = {"".join(rng.choices(letters, k=rng.randint(4, 9))) for _ in range(n)}
    for word in rng.sample(sorted(words), n // 3):
        for _ in range(3):
            i, new = rng.randrange(len(word) + 1), rng.choice(letters)
            words |= {word[:i] + word[i + 1:], word[:i] + new + word[i:], word[:i] + new + word[i + 1:]}
    return words


@pytest.mark.parametrize("letters", ["ab", "aeémnrst", "abcdefghijklmnopqrstuvwxyzßà÷"])
def test_equals_comparison_of_all_words(spark, monkeypatch, letters):
    monkeypatch.setattr(spelling, "FREQUENT", 20)
    rng = random.Random(len(letters))
    counts = {w: rng.choice([1, 2, 3, 3, 4, 6, 8, 12, 16, 40, 80]) for w in made_up_words(rng, letters, 250)}
    counts |= {"long" * 3000: 5, "long" * 2999 + "lon": 50}
    counted = spark.createDataFrame([(w, n, "x") for w, n in counts.items()], "word string, n long, form string")
    assert {tuple(r) for r in spelling.spelling_variants(counted).collect()} == expected(counts)


def test_words_of_texts(spark):
    texts = ["Été d'ÉTÉ x÷y ×", None, "", "a1b a_b\tB", "日本abc", "word " * 20_000, "a1b a_b\tB"]
    docs = spark.createDataFrame([(t, 1) for t in texts], "text string, n int")
    counts = Counter(re.sub("[A-Z]", lambda m: m[0].lower(), w)
                     for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", t or ""))
    assert {r.word: r.n for r in spelling.count_words(docs).collect()} == counts


def test_no_words(spark):
    nothing = spelling.count_words(spark.createDataFrame([], "text string"))
    assert spelling.spelling_variants(nothing).count() == 0
    with pytest.raises(ValueError):
        spelling.spelling_variants(nothing, shortest=3)
