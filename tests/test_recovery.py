"""Loads after interrupted runs, reports on incomplete roots, and requests spread over tasks."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from airtide.operators.upsert import WEATHER_TABLE, create_raw_table, raw_view, upsert
from airtide.plans import feeds, loads, warehouse
from airtide.sources import web_api

CLOCK = dt.datetime(2026, 11, 2)
HOUR = dt.datetime(2026, 11, 1, 5)


def hours(spark, rows):
    return spark.createDataFrame(rows, WEATHER_TABLE.schema)


def batch(spark, city, fetch_id=1):
    return spark.createDataFrame([(HOUR, city, 1.0, 2.0, 3.0, 0.0, fetch_id, 1)],
                                 "timestamp timestamp_ntz, city string, temperature double, humidity double, "
                                 "windspeed double, precipitation double, fetch_id bigint, position int")


def test_killed_creation_is_repeated(spark, tmp_path):
    table = str(tmp_path / "weather")
    os.makedirs(f"{table}/_temporary/0")
    stored = hours(spark, [(7, HOUR, "LAKE", 1.0, 1.0, 1.0, 0.0, CLOCK)])
    assert create_raw_table(spark, table, WEATHER_TABLE, adopt=stored)
    assert not create_raw_table(spark, table, WEATHER_TABLE, adopt=stored)
    os.makedirs(f"{table}/_id_high_water/_temporary/0")
    upsert(spark, table, batch(spark, "PORT"), WEATHER_TABLE, CLOCK)
    upsert(spark, table, batch(spark, "CAPE"), WEATHER_TABLE, CLOCK)
    assert {r.city: r.id for r in raw_view(spark, table, WEATHER_TABLE).collect()} == {"LAKE": 7, "PORT": 8, "CAPE": 9}


def test_quarantine_keeps_rows_of_earlier_loads(spark, tmp_path):
    path = str(tmp_path / "rejects")
    rows = lambda *ids: spark.createDataFrame([(i, 1, ["null_timestamp"]) for i in ids],
                                              "fetch_id bigint, position int, reasons array<string>")
    for found in (rows(1), rows(2, 2), rows(1, 2)):
        loads.write_quarantine(found, path, ["fetch_id", "position"])
    assert sorted(r.fetch_id for r in spark.read.parquet(path).collect()) == [1, 2]


def test_reports_on_an_incomplete_root(spark, tmp_path):
    root = str(tmp_path)
    hours(spark, [(7, HOUR, "LAKE", 1.0, 1.0, 1.0, 0.0, CLOCK)]).write.parquet(f"{root}/weather_hourly.parquet")
    status = {r.relation: r.status for r in warehouse.table_row_counts(spark, root).collect()}
    assert status["mart_daily_weather"] == status["stg_weather"] == "populated"
    assert status["air_quality"] == status["mart_daily_aqi"] == status["mart_combined_daily"] == "error"
    with pytest.raises(warehouse.TooFewRows) as failure:
        warehouse.gate_tables(spark, {"full": spark.range(3), "bare": spark.range(0)})
    assert sorted(failure.value.report) == [("bare", 0, False), ("full", 3, True)]


def test_union_reads_every_feed_of_the_root_only(spark, tmp_path):
    for name in ("weather_feed", "aqi_feed", "pollen_feed", "locations"):
        spark.range(2).write.parquet(f"{tmp_path}/{name}.parquet")
    spark.range(5).createOrReplaceTempView("news_feed")
    found = feeds.union_landing_feeds(spark, str(tmp_path)).groupBy("source_relation").count().collect()
    assert {r[0]: r[1] for r in found} == {"weather_feed": 2, "aqi_feed": 2, "pollen_feed": 2}


def test_requests_run_in_several_tasks_and_land_cut_off_replies(spark, monkeypatch):
    import http.client
    import urllib.request

    def cut_off(*_, **__):
        raise http.client.IncompleteRead(b"{")

    monkeypatch.setattr(urllib.request, "urlopen", cut_off)
    assert web_api.http_fetch("https://api.example") == (0, None)
    places = spark.range(64).selectExpr("cast(id as string) slug").coalesce(1)
    landed = web_api.read_aqi_api(spark, places, "https://api.example", "made-up", fetch=lambda url: (0, None)).collect()
    assert len({r.fetch_id for r in landed}) == 64 and len({r.fetch_id % 4096 for r in landed}) > 4
