"""The account of received readings, against the jobs whose outcomes it describes."""

from __future__ import annotations

from collections import Counter

import pytest

from airtide.plans import feeds, loads
from airtide.plans.reconciliation import load_reconciliation
from tests.conftest import scale_dir

WEATHER, AIR = ("timestamp", "city"), ("timestamp", "city", "parameter", "location")
JOBS = {
    "weather_feed": (feeds.flatten_weather_payloads, feeds.clean_weather_readings, feeds.weather_rejects, "weather_hourly", WEATHER),
    "aqi_feed": (feeds.flatten_pollutant_payloads, feeds.clean_air_quality_readings, feeds.air_quality_rejects, "air_quality", AIR),
}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_outcomes_match_the_jobs(spark, scale):
    root = scale_dir(scale)
    found = {(r.feed, r.day): r for r in load_reconciliation(spark, root).collect()}
    for feed, (flatten, clean, refuse, table, key) in JOBS.items():
        day = {r.fetch_id: r.day for r in spark.read.parquet(f"{root}/{feed}.parquet").selectExpr(
            "fetch_id", "date_from_unix_date(int(floor(unix_micros(requested_at) / 86400000000))) day").distinct().collect()}
        rejected = Counter((r.fetch_id, r["position" if feed == "weather_feed" else "parameter"]) for r in refuse(spark, root).collect())
        accepted = [r for r in clean(spark, root).collect()
                    if feed == "weather_feed" or (r.fetch_id, r.parameter) not in rejected]
        stored = {tuple(r) for r in spark.read.parquet(f"{root}/{table}.parquet").select(*key).collect()}
        newest = {}
        for r in accepted:
            k, version = tuple(r[c] for c in key), (r.fetch_id, r["position"] if feed == "weather_feed" else 0)
            newest[k] = max(newest.get(k, version), version)
        want = {d: Counter(n_fetches=n) for d, n in Counter(day.values()).items()}
        for r in flatten(spark, root).select("fetch_id").collect():
            want[day[r.fetch_id]].update(n_readings=1, n_dropped=1)
        for (fetch, _), n in rejected.items():
            want[day[fetch]].update(n_rejected=n, n_dropped=-n)
        for r in accepted:
            want[day[r.fetch_id]].update(n_superseded=1, n_dropped=-1)
        for k, (fetch, _) in newest.items():
            want[day[fetch]].update({"n_updated" if k in stored else "n_inserted": 1, "n_superseded": -1})
        assert {d for f, d in found if f == feed} == set(want)
        for d, counts in want.items():
            row = found[feed, d].asDict()
            assert {c: row[c] for c in row if c[:2] == "n_"} == {c: counts[c] for c in row if c[:2] == "n_"}
            assert row["n_readings"] == sum(row[f"n_{o}"] for o in ("dropped", "rejected", "superseded", "updated", "inserted"))


def test_inserted_rows_are_those_the_load_adds(spark, tmp_path):
    root = scale_dir("sf0.01")
    before = spark.read.parquet(f"{root}/weather_hourly.parquet").count()
    after = loads.ingest_weather(spark, root, str(tmp_path)).count()
    told = load_reconciliation(spark, root).where("feed = 'weather_feed'").selectExpr("sum(n_inserted)").first()[0]
    assert after - before == told > 0
