"""Forecast accuracy and repaired history against plain computations; views and reports over a warehouse."""

from __future__ import annotations

import datetime as dt
import json
import tempfile
from collections import defaultdict
from decimal import ROUND_HALF_UP, Decimal

import duckdb
import pytest
from pyspark.sql import functions as F

from airtide.plans import analysis, feeds, loads, warehouse
from tests.conftest import norm_rows, scale_dir

TRIMMED = "trim({}, ' ' || chr(9) || chr(10) || chr(13) || chr(160))"
KEYS = {"weather_hourly": '"timestamp", city', "air_quality": '"timestamp", city, parameter, location'}
USABLE = {"weather_hourly": "temperature IS NOT NULL AND NOT isnan(temperature)",
          "air_quality": "value IS NOT NULL AND NOT isnan(value) AND value >= 0"}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_forecast_accuracy_equals_plain_python(spark, scale):
    root = scale_dir(scale)
    local = {}
    for r in feeds.weather_feed(spark, root).where("http_status = 200").select(
            "fetch_id", F.unix_micros("requested_at").alias("t"), "body").collect():
        try:
            offset = json.loads(r.body)["utc_offset_seconds"]
            local[r.fetch_id] = dt.datetime(1970, 1, 1) + dt.timedelta(microseconds=r.t, seconds=offset)
        except (ValueError, TypeError, KeyError):
            pass
    hours = {}
    for r in sorted(feeds.clean_weather_readings(spark, root).collect(), key=lambda r: (r.fetch_id, r.position)):
        hours[r.fetch_id, r.city, r.timestamp] = r
    seen, errors = {}, defaultdict(list)
    for (fetch, city, t), r in hours.items():
        for m in analysis.HOURLY_MEASURES:
            if fetch in local and t <= local[fetch] and r[m] is not None:
                seen[city, t, m] = Decimal(str(r[m]))
    for (fetch, city, t), r in hours.items():
        for m in analysis.HOURLY_MEASURES:
            if fetch in local and t > local[fetch] and r[m] is not None and (city, t, m) in seen:
                lead = (t.date() - local[fetch].date()).days
                errors[city, m, lead].append(Decimal(str(r[m])) - seen[city, t, m])

    def mean(values):
        return (sum(values) / len(values)).quantize(Decimal("0.01"), ROUND_HALF_UP)

    want = [(*k, len(e), mean(e), mean([abs(x) for x in e])) for k, e in errors.items()]
    assert want
    assert norm_rows(analysis.forecast_accuracy(spark, root).collect()) == norm_rows(want)


def test_staging_view_follows_its_table(spark):
    root = tempfile.mkdtemp(prefix="airtide-view-")
    raw = spark.read.parquet(f"{scale_dir('odd')}/weather_hourly.parquet").where("temperature = temperature").limit(30)
    rows = spark.createDataFrame(raw.collect(), raw.schema)
    table = f"{root}/weather_hourly.parquet"
    rows.where("id % 2 = 0").write.parquet(table)
    warehouse.stg_weather(spark, root)
    expected = warehouse.staged_weather(spark, root).count()
    assert spark.table("stg_weather").count() == expected
    rows.where("id % 2 = 1").write.mode("append").parquet(table)
    assert spark.table("stg_weather").count() == warehouse.staged_weather(spark, root).count() > expected
    rows.write.mode("overwrite").parquet(table)
    assert spark.table("stg_weather").count() == warehouse.staged_weather(spark, root).count()


def test_reports_read_published_marts(spark):
    root, wh = scale_dir("odd"), tempfile.mkdtemp(prefix="airtide-published-")
    combined = loads.daily_run(spark, root, wh, dt.datetime(2026, 12, 6, 8))
    written = norm_rows(spark.read.parquet(f"{wh}/reports/check_results").collect())
    assert norm_rows(warehouse.run_quality_checks(spark, root, wh).collect()) == written
    current = warehouse.current_city_conditions(spark, root, wh)
    assert all("/marts/mart_combined_daily/" in f for f in current.inputFiles())
    assert current.count() == combined.select("city_name").distinct().count()
    counts = {r.relation: r.row_count for r in warehouse.table_row_counts(spark, root, wh).collect()}
    assert counts["mart_combined_daily"] == combined.count()
