"""Shared pieces of the named jobs.

A job reads the tables of a *root* folder (``<root>/<name>.parquet``) and,
when it publishes something, writes under a *warehouse* folder. Without an
explicit warehouse each call gets a fresh one in the cluster's shared
checkpoint area, so runs never see each other's tables.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from airtide.operators import marts, staging
from airtide.sources.tables import fresh_dir, read_table


def warehouse_or_fresh(spark: SparkSession, warehouse: str | None, label: str) -> str:
    return warehouse.rstrip("/") if warehouse else fresh_dir(spark, label)


def utc_now() -> dt.datetime:
    """The run clock as a wall-clock UTC time."""
    return dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)


def weather_raw(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "weather_hourly")


def air_quality_raw(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "air_quality")


def staged_weather(spark: SparkSession, root: str, loaded_at=None) -> DataFrame:
    return staging.stg_weather(weather_raw(spark, root), loaded_at)


def staged_air_quality(spark: SparkSession, root: str, loaded_at=None) -> DataFrame:
    return staging.stg_air_quality(air_quality_raw(spark, root), loaded_at)


def all_relations(weather: DataFrame, air_quality: DataFrame, loaded_at=None) -> dict[str, DataFrame]:
    """The two staging views and three marts over two raw tables, as lazy frames."""
    sw = staging.stg_weather(weather, loaded_at)
    sa = staging.stg_air_quality(air_quality, loaded_at)
    dw = marts.mart_daily_weather(sw)
    da = marts.mart_daily_aqi(sa)
    return {
        "stg_weather": sw,
        "stg_air_quality": sa,
        "mart_daily_weather": dw,
        "mart_daily_aqi": da,
        "mart_combined_daily": marts.mart_combined_daily(dw, marts.daily_pollutant(sa)),
    }
