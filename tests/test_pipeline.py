"""The daily run end to end, the non-empty gate, the serving order and the web-service connectors."""

from __future__ import annotations

import datetime as dt
import tempfile

import duckdb
import pytest

from airtide.operators import marts
from airtide.operators.upsert import AIR_QUALITY_TABLE, WEATHER_TABLE, raw_view
from airtide.plans import loads, warehouse
from airtide.sources.tables import read_table
from airtide.sources.web_api import read_aqi_api, read_weather_api
from tests.conftest import scale_dir

CLOCK = dt.datetime(2026, 12, 6, 8, 0, 0)


def test_gate_raises_after_reporting(spark):
    full = read_table(spark, scale_dir("odd"), "weather_hourly")
    with pytest.raises(warehouse.TooFewRows):
        warehouse.gate_tables(spark, {"weather_hourly": full, "air_quality": full.where("false")})
    report = warehouse.gate_tables(spark, {"weather_hourly": full}, min_rows=1).collect()
    assert report[0].passed and report[0].row_count == full.count()


def test_connectors_land_every_reply(spark):
    locations = read_table(spark, scale_dir("sf0.01"), "locations")

    def fake_fetch(url):
        # Made-up replies for the test: a forecast body, or a failure for one city.
        return (503, None) if "lake" in url else (200, '{"hourly":{"time":[]}}')

    weather = read_weather_api(spark, locations, "https://forecast.example/v1", fetch=fake_fetch).collect()
    assert len(weather) == locations.count()
    urls = {r.request_url for r in weather}
    assert all("past_days=7" in u and "hourly=temperature_2m" in u and "timezone=" in u for u in urls)
    assert {r.http_status for r in weather} <= {200, 503}
    # Made-up token for the test.
    aqi = read_aqi_api(spark, locations, "https://aqi.example/feed", "secret-token", fetch=lambda u: (200, "{}")).collect()
    assert len(aqi) == locations.select("slug").distinct().count()
    assert all("secret-token" not in r.request_url and "token=***" in r.request_url for r in aqi)
    assert read_aqi_api(spark, locations, "https://aqi.example/feed", None).count() == 0


def test_command_line_runs_a_named_job(spark, capsys):
    from airtide.__main__ import find_job, main
    assert find_job("hourly_gaps") is not None
    with pytest.raises(SystemExit):
        find_job("no_such_job")
    assert main(["job", "temperature_histogram", scale_dir("odd"), "--show", "3"]) == 0
    assert "n_readings" in capsys.readouterr().out
