"""Loads into the raw tables: result, idempotence, untouched days, and stream equal to batch."""

from __future__ import annotations

import datetime as dt
import glob
import os
import tempfile

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from airtide.operators.upsert import AIR_QUALITY_TABLE, WEATHER_TABLE, create_raw_table, raw_view
from airtide.plans import loads
from airtide.schemas import FEED
from airtide.streaming.incremental import ingest_incremental
from tests.conftest import norm_rows, scale_dir
from tests.test_feeds_bruteforce import aq_clean, weather_readings

CLOCK = dt.datetime(2026, 12, 6, 8, 0, 0)


def fresh():
    return tempfile.mkdtemp(prefix="airtide-test-")


def expected_weather(root):
    good, _ = weather_readings(root)
    best = {}
    for fid, pos, ts, city, *measures in good:
        key = (ts, city)
        if key not in best or (fid, pos) > best[key][0]:
            best[key] = ((fid, pos), measures)
    target = pq.read_table(f"{root}/weather_hourly.parquet").to_pylist()
    rows, seen = [], set()
    for t in target:
        key = (t["timestamp"], t["city"])
        if key in best:
            seen.add(key)
            rows.append((t["id"], t["timestamp"], t["city"], *best[key][1], t["created_at"]))
        else:
            rows.append((t["id"], t["timestamp"], t["city"], t["temperature"], t["humidity"], t["windspeed"],
                         t["precipitation"], t["created_at"]))
    new = [(None, ts, city, *m, CLOCK) for (ts, city), (_, m) in best.items() if (ts, city) not in seen]
    return rows, new, max(t["id"] for t in target)


def split_new(got, max_id):
    old = [tuple(r) for r in got if r["id"] <= max_id]
    new = [r for r in got if r["id"] > max_id]
    return old, new


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_ingest_weather_matches_bruteforce_and_replays(spark, scale):
    root, wh = scale_dir(scale), fresh()
    rows, new, max_id = expected_weather(root)
    got = loads.ingest_weather(spark, root, wh, CLOCK).collect()
    old, added = split_new(got, max_id)
    assert norm_rows(old) == norm_rows(rows)
    assert len({r["id"] for r in added}) == len(added) == len(new)
    assert norm_rows([(None, *tuple(r)[1:]) for r in added]) == norm_rows(new)
    # Replay: nothing changes, ids and created_at included.
    again = loads.ingest_weather(spark, root, wh, CLOCK + dt.timedelta(days=1)).collect()
    assert norm_rows(again) == norm_rows(got)


def expected_air_quality(root):
    best = {}
    for fid, ts, city, loc, par, v, unit in aq_clean(root):
        if not city or len(city) > 100 or (loc and len(loc) > 200) or len(par) > 50:
            continue
        key = (ts, city, par, loc)
        if key not in best or fid > best[key][0]:
            best[key] = (fid, v, unit)
    target = pq.read_table(f"{root}/air_quality.parquet").to_pylist()
    rows, seen = [], set()
    for t in target:
        key = (t["timestamp"], t["city"], t["parameter"], t["location"])
        if key in best:
            seen.add(key)
            rows.append((t["id"], t["timestamp"], t["city"], t["location"], t["parameter"], best[key][1],
                         best[key][2], t["created_at"]))
        else:
            rows.append(tuple(t.values()))
    new = [(None, ts, city, loc, par, v, unit, CLOCK) for (ts, city, par, loc), (_, v, unit) in best.items()
           if (ts, city, par, loc) not in seen]
    return rows, new, max(t["id"] for t in target)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_ingest_air_quality_matches_bruteforce(spark, scale):
    root, wh = scale_dir(scale), fresh()
    rows, new, max_id = expected_air_quality(root)
    got = loads.ingest_air_quality(spark, root, wh, CLOCK).collect()
    old, added = split_new(got, max_id)
    assert norm_rows(old) == norm_rows(rows)
    assert len({r["id"] for r in added}) == len(added) == len(new)
    assert norm_rows([(None, *tuple(r)[1:]) for r in added]) == norm_rows(new)


def test_untouched_days_keep_their_files(spark):
    root, wh = scale_dir("sf0.01"), fresh()
    table = f"{wh}/raw/weather_hourly"
    create_raw_table(spark, table, WEATHER_TABLE, adopt=spark.read.parquet(f"{root}/weather_hourly.parquet"))
    before = {p: os.path.getmtime(p) for p in glob.glob(f"{table}/day=*/*.parquet")}
    feed = spark.read.parquet(f"{root}/weather_feed.parquet")
    stats = loads.load_weather(spark, feed, table, f"{wh}/quarantine", CLOCK)
    touched = {r[0] for r in spark.read.parquet(table).where("_version IS NOT NULL").select("day").distinct().collect()}
    assert stats["days"] == len(touched) > 0
    for path, mtime in before.items():
        day = dt.date.fromisoformat(path.split("day=")[1][:10])
        if day not in touched:
            assert os.path.exists(path) and os.path.getmtime(path) == mtime


def test_late_older_reply_does_not_overwrite_newer(spark):
    wh = fresh()
    table = f"{wh}/weather"
    # Two made-up forecast replies for the same hour; the newer fetch lands first.
    body = '{"hourly":{"time":["2026-11-01T05:00"],"temperature_2m":[%s],"relative_humidity_2m":[50],' \
           '"windspeed_10m":[1],"precipitation":[0]}}'
    t0 = dt.datetime(2026, 11, 1, tzinfo=dt.timezone.utc)
    newer = [(20, "calder-reach", t0, t0, "u", 200, body % "9.5")]
    older = [(10, "calder-reach", t0, t0, "u", 200, body % "1.0")]
    loads.load_weather(spark, spark.createDataFrame(newer, FEED), table, f"{wh}/q", CLOCK)
    loads.load_weather(spark, spark.createDataFrame(older, FEED), table, f"{wh}/q", CLOCK)
    rows = raw_view(spark, table, WEATHER_TABLE).collect()
    assert len(rows) == 1 and rows[0]["temperature"] == 9.5 and rows[0]["city"] == "CALDER REACH"


def test_update_to_null_is_stored(spark):
    wh = fresh()
    table = f"{wh}/weather"
    body = '{"hourly":{"time":["2026-11-01T05:00"],"temperature_2m":[3],"relative_humidity_2m":[%s],' \
           '"windspeed_10m":[1],"precipitation":[0]}}'
    t0 = dt.datetime(2026, 11, 1, tzinfo=dt.timezone.utc)
    loads.load_weather(spark, spark.createDataFrame([(1, "x", t0, t0, "u", 200, body % "40")], FEED), table,
                       f"{wh}/q", CLOCK)
    loads.load_weather(spark, spark.createDataFrame([(2, "x", t0, t0, "u", 200, body % "null")], FEED), table,
                       f"{wh}/q", CLOCK)
    rows = raw_view(spark, table, WEATHER_TABLE).collect()
    assert len(rows) == 1 and rows[0]["humidity"] is None and rows[0]["id"] == 1


@pytest.mark.parametrize("kind,feed_name,raw_name,layout", [
    ("weather", "weather_feed", "weather_hourly", WEATHER_TABLE),
    ("air_quality", "aqi_feed", "air_quality", AIR_QUALITY_TABLE),
])
def test_stream_with_restart_equals_batch(spark, kind, feed_name, raw_name, layout):
    root, wh = scale_dir("sf0.01"), fresh()
    feed = spark.read.parquet(f"{root}/{feed_name}.parquet")
    landing, table = f"{wh}/landing", f"{wh}/raw"
    create_raw_table(spark, table, layout, adopt=spark.read.parquet(f"{root}/{raw_name}.parquet"))
    lo, hi = feed.agg(F.min("landed_at"), F.max("landed_at")).first()
    cut1, cut2 = lo + (hi - lo) / 3, lo + 2 * (hi - lo) / 3
    pieces = [feed.where(F.col("landed_at") < cut1),
              feed.where((F.col("landed_at") >= cut1) & (F.col("landed_at") < cut2)),
              feed.where(F.col("landed_at") >= cut2)]
    for i, piece in enumerate(pieces[:2]):
        piece.coalesce(1).write.parquet(f"{landing}/part={i}")
    first = ingest_incremental(spark, f"{landing}/*", table, f"{wh}/q", f"{wh}/ckpt", kind, 1, CLOCK)
    assert first["batches"] == 2
    pieces[2].coalesce(1).write.parquet(f"{landing}/part=2")
    second = ingest_incremental(spark, f"{landing}/*", table, f"{wh}/q", f"{wh}/ckpt", kind, 1, CLOCK)
    assert second["batches"] == 1
    streamed = raw_view(spark, table, layout)
    batch = (loads.ingest_weather if kind == "weather" else loads.ingest_air_quality)(spark, root, fresh(), CLOCK)
    keep = [c for c in layout.columns if c not in ("id", "created_at")]
    assert norm_rows(streamed.select(*keep).collect()) == norm_rows(batch.select(*keep).collect())


def test_quarantine_is_written(spark):
    root, wh = scale_dir("odd"), fresh()
    loads.ingest_weather(spark, root, wh, CLOCK)
    q = spark.read.parquet(f"{wh}/quarantine/weather_rejects")
    _, bad = weather_readings(root)
    assert q.count() == len(bad) > 0
