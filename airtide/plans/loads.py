"""Loading landed replies into the raw tables, and the full daily run.

A load parses, cleans and checks one batch of replies, writes it once to a
scratch folder in the shared checkpoint area (so parsing is not repeated),
sends refused rows to a quarantine table and upserts the rest into the
day-partitioned raw table. Loads are idempotent: replaying a batch, or the
whole run, leaves the tables as they are.
"""

from __future__ import annotations

import datetime as dt
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airtide.operators import ingest, staging, suite
from airtide.operators.upsert import AIR_QUALITY_TABLE, WEATHER_TABLE, create_raw_table, raw_view, upsert
from airtide.plans.common import air_quality_raw, utc_now, warehouse_or_fresh, weather_raw
from airtide.plans.warehouse import gate_tables, refresh_marts
from airtide.sources.tables import fresh_dir, materialize_table, path_exists, read_table, remove_own_dir


def write_quarantine(rejected: DataFrame, path: str, keys: list[str]) -> None:
    """Add refused rows to a quarantine table; rows whose keys it already holds are not added again."""
    spark = rejected.sparkSession
    rejected = rejected.dropDuplicates(keys)
    if path_exists(spark, path):
        rejected = rejected.join(spark.read.parquet(path).select(*keys), keys, "left_anti").select(*rejected.columns)
    rejected.write.mode("append").parquet(path)


def load_weather(spark: SparkSession, feed: DataFrame, table: str, quarantine: str,
                 run_clock: dt.datetime | None = None) -> dict:
    """Parse, clean, quarantine and upsert one batch of forecast replies into the raw weather table.

    Redelivered copies need no de-duplication: the upsert keeps, per key,
    the reading of the newest fetch, then the later position in it.
    """
    typed = ingest.typed_weather(ingest.flatten_hourly(feed, distinct=False, with_city_name=True))
    scratch = fresh_dir(spark, "weather-batch")
    try:
        typed.write.parquet(scratch)
        staged = spark.read.parquet(scratch)
        rejected = staged.where(F.size(ingest.REASONS) > 0).select(
            "fetch_id", "position", F.col("raw_city").alias("city"), F.col("raw_time").alias("time"), ingest.REASONS)
        write_quarantine(rejected, quarantine, ["fetch_id", "position"])
        accepted = staged.where(F.size(ingest.REASONS) == 0).select(*ingest.WEATHER_READING_COLUMNS)
        return upsert(spark, table, accepted, WEATHER_TABLE, run_clock or utc_now())
    finally:
        remove_own_dir(spark, scratch)


def load_air_quality(spark: SparkSession, feed: DataFrame, table: str, quarantine: str,
                     run_clock: dt.datetime | None = None) -> dict:
    """Parse, clean, quarantine and upsert one batch of air-quality replies into the raw table."""
    typed = ingest.with_air_quality_reasons(ingest.clean_air_quality(ingest.flatten_pollutants(feed, distinct=False)))
    scratch = fresh_dir(spark, "aqi-batch")
    try:
        typed.write.parquet(scratch)
        staged = spark.read.parquet(scratch)
        accepted, rejected = ingest.split_rejects(staged)
        write_quarantine(rejected.select("fetch_id", "parameter", "city", "location", ingest.REASONS), quarantine,
                         ["fetch_id", "parameter"])
        return upsert(spark, table, accepted, AIR_QUALITY_TABLE, run_clock or utc_now())
    finally:
        remove_own_dir(spark, scratch)


def _prepare(spark: SparkSession, root: str, warehouse: str | None, label: str) -> str:
    return warehouse_or_fresh(spark, warehouse, label)


def ingest_weather(spark: SparkSession, root: str, warehouse: str | None = None,
                   run_clock: dt.datetime | None = None) -> DataFrame:
    """Load every landed forecast reply of ``root`` into the raw weather table and return the table.

    The warehouse's raw table is created on first use from the root's
    existing ``weather_hourly`` rows.
    """
    wh = _prepare(spark, root, warehouse, "ingest")
    table = f"{wh}/raw/weather_hourly"
    create_raw_table(spark, table, WEATHER_TABLE, adopt=weather_raw(spark, root))
    load_weather(spark, read_table(spark, root, "weather_feed"), table, f"{wh}/quarantine/weather_rejects", run_clock)
    return raw_view(spark, table, WEATHER_TABLE)


def ingest_air_quality(spark: SparkSession, root: str, warehouse: str | None = None,
                       run_clock: dt.datetime | None = None) -> DataFrame:
    """Load every landed air-quality reply of ``root`` into the raw table and return the table."""
    wh = _prepare(spark, root, warehouse, "ingest")
    table = f"{wh}/raw/air_quality"
    create_raw_table(spark, table, AIR_QUALITY_TABLE, adopt=air_quality_raw(spark, root))
    load_air_quality(spark, read_table(spark, root, "aqi_feed"), table, f"{wh}/quarantine/air_quality_rejects",
                     run_clock)
    return raw_view(spark, table, AIR_QUALITY_TABLE)


def daily_run(spark: SparkSession, root: str, warehouse: str | None = None,
              run_clock: dt.datetime | None = None) -> DataFrame:
    """The whole daily job; returns the rebuilt combined mart.

    Loads both feeds, stops when a raw table is empty, publishes the staging
    views, brings the days that the loads touched up to date in the three marts
    and writes the check report. Check failures are reported in that table, not
    raised.
    """
    clock = run_clock or utc_now()
    wh = _prepare(spark, root, warehouse, "daily")
    # The two loads touch different tables, so they run side by side and share the executors.
    with ThreadPoolExecutor(max_workers=2) as pool:
        weather_job = pool.submit(ingest_weather, spark, root, wh, clock)
        air_job = pool.submit(ingest_air_quality, spark, root, wh, clock)
        weather, air = weather_job.result(), air_job.result()
    gate_tables(spark, {"weather_hourly": weather, "air_quality": air}, 1)

    loaded_at = clock.replace(tzinfo=dt.timezone.utc)
    staging.publish_weather(spark, f"{wh}/raw/weather_hourly", loaded_at)
    staging.publish_air_quality(spark, f"{wh}/raw/air_quality", loaded_at)
    published = refresh_marts(spark, wh, loaded_at)
    materialize_table(suite.run_checks(published, suite.project_suite()), f"{wh}/reports/check_results")
    return published["mart_combined_daily"]
