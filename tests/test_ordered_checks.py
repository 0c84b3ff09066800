"""Ordered checks across many small buckets and groups of them, against a walk through the sorted values."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from airtide.operators import checks


@pytest.fixture(autouse=True)
def small_groups(monkeypatch):
    monkeypatch.setattr(checks, "BUCKETS_TOGETHER", 3)


@pytest.mark.parametrize("keys", [[], ["k"]])
def test_sequential_values(spark, keys):
    rng = random.Random(3)
    rows = [(rng.choice(["a", None]), n) for n in range(-60, 200) if rng.random() < 0.8] + [("a", 7), ("a", 7)]
    found = checks.check_sequential_values(spark.createDataFrame(rows, "k string, v int"), "v", group_by=keys,
                                           bucket=F.floor(F.col("v") / 5)).collect()
    want = []
    for key in {r[0] for r in rows} if keys else {0}:
        values = sorted(v for k, v in rows if not keys or k == key)
        want += [(*[key] * len(keys), b, a) for a, b in zip(values, values[1:]) if b != a + 1]
    assert sorted(map(str, map(tuple, found))) == sorted(map(str, want))


def test_days_between_far_buckets(spark):
    days = [dt.datetime(2026, 1, 1) + dt.timedelta(days=d) for d in (0, 1, 2, 40, 41, 90)]
    found = checks.check_sequential_values(spark.createDataFrame([(d,) for d in days], "t timestamp_ntz"), "t", datepart="day")
    assert {(r.t, r.previous_t) for r in found.collect()} == {(days[3], days[2]), (days[5], days[4])}


@pytest.mark.parametrize("gaps", ["allowed", "not_allowed", "required"])
def test_exclusive_ranges(spark, gaps):
    rng = random.Random(4)
    lows = sorted(rng.sample(range(-100, 300), 90))
    rows = [(a, a + rng.choice([0, 1, 2, 4, 9])) for a in lows]
    found = checks.check_mutually_exclusive_ranges(spark.createDataFrame(rows, "a int, b int"), "a", "b", gaps=gaps,
                                                   bucket=F.floor(F.col("lower_bound") / 4)).collect()
    fits = {"allowed": int.__le__, "not_allowed": int.__eq__, "required": int.__lt__}[gaps]
    want = [(a, b) for i, (a, b) in enumerate(rows) if not a < b or (i + 1 < len(rows) and not fits(b, rows[i + 1][0]))]
    assert sorted(map(tuple, found)) == sorted(want)
