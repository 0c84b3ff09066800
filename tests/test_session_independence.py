"""Results do not depend on the session time zone, ANSI mode or shuffle partition count."""

from __future__ import annotations

import duckdb
import pytest

from airtide.plans import feeds
from tests.conftest import scale_dir
from tests.test_feeds_bruteforce import test_api_failure_rates as compare_api_failure_rates

NAMES = ["mart_combined_daily", "mart_daily_aqi", "hourly_gaps", "missing_city_days", "weather_hour_spine",
         "stale_stations", "city_lag_behind_latest", "weather_surrogate_keys", "latest_reading_per_sensor"]


@pytest.fixture
def odd_session(spark):
    keys = ("spark.sql.session.timeZone", "spark.sql.ansi.enabled", "spark.sql.shuffle.partitions")
    saved = {k: spark.conf.get(k) for k in keys}
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    spark.conf.set("spark.sql.ansi.enabled", "false")
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    yield spark
    for k, v in saved.items():
        spark.conf.set(k, v)


def test_request_days_are_utc_under_other_zone(odd_session):
    compare_api_failure_rates(odd_session, scale_dir("odd"))
    assert feeds.api_failure_rates(odd_session, scale_dir("odd")).count() > 0
