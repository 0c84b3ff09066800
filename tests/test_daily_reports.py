"""Station-level air quality and landing lags against the city mart and DuckDB."""

from __future__ import annotations

import duckdb

from airtide.plans import feeds, warehouse
from tests.conftest import norm_rows

LAGS = """
SELECT feed, CAST(requested_at AT TIME ZONE 'UTC' AS DATE) AS day, count(*), count(*) FILTER (lag > 3600000000),
       max(lag) / 1e6
FROM (SELECT DISTINCT '{0}' AS feed, fetch_id, requested_at, epoch_us(landed_at) - epoch_us(requested_at) AS lag
      FROM read_parquet('{1}/{0}.parquet'))
GROUP BY ALL"""


def test_landing_lags(spark, sf001):
    want = [r for feed in ("weather_feed", "aqi_feed") for r in duckdb.sql(LAGS.format(feed, sf001)).fetchall()]
    assert norm_rows(feeds.late_landing_replies(spark, sf001).collect()) == norm_rows(want)


def test_station_readings_add_up_to_the_city(spark, sf001):
    stations = warehouse.station_daily_aqi(spark, sf001)
    total = stations.groupBy("date", "city_name", "pollutant_type").agg(
        {"reading_count": "sum", "max_value": "max", "min_value": "min"})
    total = total.select("date", "city_name", "pollutant_type", "max(max_value)", "min(min_value)", "sum(reading_count)")
    city = warehouse.mart_daily_aqi(spark, sf001).drop("avg_value")
    assert norm_rows(total.collect()) == norm_rows(city.collect())
