"""Physical plans: no cartesian products, no Python evaluation, filters and projections reach the scans."""

from __future__ import annotations

import contextlib
import io

import pytest

from airtide.plans import analysis, feeds, quality, tables, warehouse
from tests.conftest import scale_dir

LAZY_JOBS = [
    (analysis, n) for n in ("air_quality_spells", "weather_pollution_correlation", "forecast_accuracy")
] + [
    (quality, n) for n in (
        "rowcount_raw_vs_staged", "staged_fewer_than_raw", "combined_matches_weather_mart",
        "city_cardinality_weather_vs_aqi", "orphan_air_quality_cities", "hourly_gaps", "overlapping_reading_hours",
        "stale_stations", "denied_units", "duplicate_staged_weather_keys", "not_null_humidity", "repeated_fetch_ids",
        "unaccepted_pollutants", "humidity_out_of_range", "negative_precipitation", "readings_without_unit",
        "stuck_sensors", "blank_station_names", "humidity_null_share")
] + [
    (feeds, n) for n in (
        "flatten_weather_payloads", "clean_weather_readings", "flatten_pollutant_payloads",
        "clean_air_quality_readings", "api_failure_rates", "forecast_revision_spread", "station_distance_from_city",
        "request_url_parts", "union_landing_feeds")
] + [
    (warehouse, n) for n in ("stg_weather", "stg_air_quality", "serve_latest_first", "current_city_conditions")
] + [
    (tables, n) for n in (
        "raw_weather_measures_only", "blank_text_to_null", "unpivot_weather_measures", "pollutant_pivot_daily",
        "latest_reading_per_sensor", "pollutant_code_frequencies", "union_raw_tables", "weather_surrogate_keys",
        "normalized_city_names", "city_lag_behind_latest", "oxidant_total", "coarse_particulate",
        "pm25_to_pm10_ratio", "temperature_histogram", "missing_city_days")
]

FORBIDDEN = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython", "MapInArrow",
             "MapInPandas", "FlatMapGroupsInPandas")


def plan_text(df, mode: str = "formatted") -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode=mode)
    return buf.getvalue()


@pytest.mark.parametrize("module,name", LAZY_JOBS, ids=[n for _, n in LAZY_JOBS])
def test_plan_has_no_cross_join_or_python(spark, module, name):
    text = plan_text(getattr(module, name)(spark, scale_dir("sf0.01")))
    for op in FORBIDDEN:
        assert op not in text, f"{name} plans {op}"


def test_staging_filters_reach_the_scan(spark):
    text = plan_text(warehouse.stg_air_quality(spark, scale_dir("sf0.01")))
    assert "PushedFilters: [IsNotNull(timestamp), IsNotNull(value), GreaterThanOrEqual(value,0.0)]" in text
    text = plan_text(quality.not_null_humidity(spark, scale_dir("sf0.01")))
    assert "ReadSchema: struct<id:bigint,timestamp:timestamp_ntz,city:string,temperature:double,humidity:double>" in text


def test_combined_mart_joins_without_reshuffling(spark):
    text = plan_text(warehouse.combined_daily(spark, scale_dir("sf0.01")), "simple")
    # One shuffle per daily aggregate and none added for the join: either the small PM2.5
    # side is broadcast after a size check, or the two aggregates join on their partitioning.
    assert text.count("Exchange hashpartitioning") == 2
    assert "BroadcastHashJoin" in text or "SortMergeJoin" in text


def test_latest_reading_is_a_partial_aggregate(spark):
    text = plan_text(tables.latest_reading_per_sensor(spark, scale_dir("sf0.01")))
    assert "partial_max" in text and "Window" not in text


PARSES = {"flatten_weather_payloads": 1, "clean_weather_readings": 1, "flatten_pollutant_payloads": 1,
          "clean_air_quality_readings": 1, "api_failure_rates": 2, "forecast_revision_spread": 1,
          "station_distance_from_city": 1, "feed_hour_coverage": 1}


def parses(text: str) -> tuple[int, int]:
    """How often a plan reads replies, and how often it tests whether they are whole objects."""
    tests = text.count("from_json(ArrayType(")
    return text.count("from_json(") - tests, tests


@pytest.mark.parametrize("name", sorted(PARSES))
def test_each_reply_is_parsed_once(spark, name):
    # A filter on a parsed field pushed below the parse would evaluate from_json a second time.
    text = plan_text(getattr(feeds, name)(spark, scale_dir("sf0.01")), "simple")
    assert parses(text) == (PARSES[name], PARSES[name])


def test_payload_rejects_parses_once(spark):
    from airtide.operators import ingest
    w = spark.read.parquet(f"{scale_dir('sf0.01')}/weather_feed.parquet")
    a = spark.read.parquet(f"{scale_dir('sf0.01')}/aqi_feed.parquet")
    assert parses(plan_text(ingest.payload_rejects(w, a), "simple")) == (2, 2)


def test_ordered_checks_window_per_bucket(spark):
    for job in (quality.hourly_gaps, quality.overlapping_reading_hours):
        text = plan_text(job(spark, scale_dir("sf0.01")), "simple")
        windows = [line for line in text.splitlines() if "Window [" in line]
        # Within a bucket, within a group of buckets, or over one boundary of each group.
        assert windows and all("_bucket" in w or "_group" in w for w in windows)


def test_not_constant_needs_no_distinct_aggregation(spark):
    text = plan_text(quality.stuck_sensors(spark, scale_dir("sf0.01")), "simple")
    assert "Expand" not in text and "count(distinct" not in text.lower()


def test_new_ids_are_numbered_per_hash_bucket(spark):
    from airtide.operators.upsert import assign_dense_ids
    rows = spark.range(1000).selectExpr("id AS k", "id % 7 AS v")
    numbered = assign_dense_ids(rows, ["k"], 100, {b: 0 for b in range(8)}, 8, id_col="new_id")
    text = plan_text(numbered, "simple")
    assert "Exchange SinglePartition" not in text and "_bucket" in text


@pytest.mark.parametrize("layout_name", ["WEATHER_TABLE", "AIR_QUALITY_TABLE"])
def test_merge_join_reuses_the_batch_grouping(spark, layout_name):
    from pyspark.sql import functions as F

    from airtide.operators import upsert
    layout = getattr(upsert, layout_name)
    raw = "weather_hourly" if layout is upsert.WEATHER_TABLE else "air_quality"
    table = spark.read.parquet(f"{scale_dir('sf0.01')}/{raw}.parquet")
    batch = table.select(*layout.keys, *layout.update_cols, F.col("id").alias("fetch_id"), F.lit(1).alias("position"))
    winners = upsert.newest_per_key(batch, layout).alias("b")
    target = upsert.with_join_keys(table.withColumn("_version", F.lit(None)), layout).alias("t")
    keys = upsert.join_key_names(layout)
    joined = target.join(winners, [F.col(f"t.{k}") == F.col(f"b.{k}") for k in keys], "full_outer")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        text = plan_text(joined, "simple")
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    # One shuffle for the stored rows, one for the batch grouping, none added by the join.
    assert text.count("Exchange hashpartitioning") == 2
