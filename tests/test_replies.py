"""Replies that look right at first sight: every load rests on telling them apart."""

from __future__ import annotations

import pytest

from airtide.operators import ingest
from airtide.sources.payloads import is_json_object

FEED = ("fetch_id long, city string, requested_at timestamp, landed_at timestamp, request_url string, http_status int, "
        "body string")


def air_reply(time: str) -> str:
    return '{"status":"ok","data":{"city":{"name":"X"},"iaqi":{"pm25":{"v":NaN},"o3":{"v":3}},"time":%s}}' % time


def feed(spark, bodies):
    return spark.createDataFrame([(i, "port-varden", None, None, "", 200, b) for i, b in enumerate(bodies)], FEED)


@pytest.mark.parametrize("body,whole", [
    ("{}", True), (' {"a": [1, {"b": NaN}]} \n', True), ('{"data": "no"}', True), ('{"a":1}{"b":2}', False),
    ('{"a":1},{"b":2}', False), ('{"a":1} later', False), ('{"a":1}] {}', False), ('{"a":[1,2}', False), ("[{}]", False),
    ("5", False), ("", False), ("<html>}", False), (None, False)])
def test_one_whole_object(spark, body, whole):
    assert spark.createDataFrame([(body,)], "body string").select(is_json_object("body")).first()[0] is whole


@pytest.mark.parametrize("time,read", [
    ('{"s":"2026-11-01 10:00:00"}', True), ('{"tz":{"s":7,"z":{}},"s":"2026-11-01 10:00:00"}', True),
    ('{"s":20261101}, "time":{"s":20261101}, "before":{"time":{"s":"2026-11-01 10:00:00"}}', False),
    ('{"s":20261101}', False), ('{"s":null}', False), ('{"v":1}', False), ("null", False)])
def test_time_must_be_text(spark, time, read):
    rows = ingest.flatten_pollutants(feed(spark, [air_reply(time)])).collect()
    assert {(r.pollutant_type, r.timestamp) for r in rows} == (
        {("PM25", "2026-11-01 10:00:00"), ("O3", "2026-11-01 10:00:00")} if read else set())


def test_two_objects_in_a_row_are_refused_everywhere(spark):
    good = air_reply('{"s":"2026-11-01 10:00:00"}')
    hours = '{"hourly":{%s}}' % ",".join(f'"{a}":["1"]' for a in (
        "time", "temperature_2m", "relative_humidity_2m", "windspeed_10m", "precipitation"))
    air, weather = feed(spark, [good, good + good]), feed(spark, [hours, hours + "{}"])
    assert {r.fetch_id for r in ingest.flatten_pollutants(air).collect()} == {0}
    assert {r.fetch_id for r in ingest.flatten_hourly(weather).collect()} == {0}
    assert {(r.feed, r.fetch_id, r.reason) for r in ingest.payload_rejects(weather, air).collect()} == {
        ("weather_feed", 1, "malformed_body"), ("aqi_feed", 1, "malformed_body")}
    assert {(r.feed, r.n_requests, r.n_failed) for r in ingest.api_failure_rates(weather, air).collect()} == {
        ("weather_feed", 2, 1), ("aqi_feed", 2, 1)}


def test_reasons_without_a_time(spark):
    air = feed(spark, [air_reply(t) for t in ("null", '{"s":null}', '{"v":1}', '{"s":5}', '{"s":"x"}')]
               + ['{"status":"error","data":"no"}'])
    found = {r.fetch_id: r.reason for r in ingest.payload_rejects(feed(spark, []), air).collect()}
    assert found == {0: "missing_time", 1: "missing_time", 2: "missing_time", 5: "error_status"}
