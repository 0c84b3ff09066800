"""Staging: the raw tables renamed, normalized and typed, one row per raw row.

Nothing is deduplicated here; every filter is a plain predicate, so Catalyst
pushes it into the Parquet scan of the raw table. The rules are SQL text, so
the same ones make a lazy frame over any rows and a view over a stored table.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Raw weather rows with a time and a real temperature.
WEATHER_ROWS = "`timestamp` IS NOT NULL AND temperature IS NOT NULL AND NOT isnan(temperature)"
WEATHER_COLUMNS = (
    "id",
    "`timestamp` AS measured_at",
    "upper(trim(city)) AS city_name",
    "try_cast(temperature AS decimal(18,2)) AS temperature_celsius",
    "try_cast(humidity AS decimal(18,2)) AS humidity_pct",
    "try_cast(windspeed AS decimal(18,2)) AS windspeed_kmh",
    "try_cast(precipitation AS decimal(18,2)) AS precipitation_mm",
)

# Raw air-quality rows with a time and a finite value >= 0 (tested before rounding).
AIR_QUALITY_ROWS = "`timestamp` IS NOT NULL AND value IS NOT NULL AND NOT isnan(value) AND value >= 0"
# The pollutant code is upper-cased but not trimmed, so 'O3 ' stays its own code.
AIR_QUALITY_COLUMNS = (
    "id",
    "`timestamp` AS measured_at",
    "upper(trim(city)) AS city_name",
    "upper(parameter) AS pollutant_type",
    "try_cast(value AS decimal(18,2)) AS measurement_value",
    "unit",
    "trim(location) AS station_name",
)


def _clock(loaded_at) -> Column:
    if loaded_at is None:
        return F.current_timestamp()
    if isinstance(loaded_at, dt.datetime):
        return F.lit(loaded_at).cast("timestamp")
    return loaded_at


def stg_weather(raw: DataFrame, loaded_at=None) -> DataFrame:
    """Hourly weather with a time and a real temperature; measures as 2-place decimals.

    ``loaded_at`` is the run clock (a datetime or Column); it defaults to the
    query's current timestamp, one value for all rows.
    """
    return raw.where(WEATHER_ROWS).select(*map(F.expr, WEATHER_COLUMNS), _clock(loaded_at).alias("loaded_at"))


def stg_air_quality(raw: DataFrame, loaded_at=None) -> DataFrame:
    """Air-quality readings with a time and a finite value >= 0, under the staging names."""
    return raw.where(AIR_QUALITY_ROWS).select(*map(F.expr, AIR_QUALITY_COLUMNS), _clock(loaded_at).alias("loaded_at"))


def _publish(spark: SparkSession, name: str, path: str, columns, rows: str, loaded_at: dt.datetime | None) -> DataFrame:
    clock = "current_timestamp()" if loaded_at is None else f"timestamp_micros({round(loaded_at.timestamp() * 1e6)})"
    table = path.replace("`", "``")
    spark.sql(f"CREATE OR REPLACE TEMPORARY VIEW {name} AS SELECT {', '.join(columns)}, {clock} AS loaded_at "
              f"FROM parquet.`{table}` WHERE {rows}")
    return spark.table(name)


def publish_weather(spark: SparkSession, path: str, loaded_at: dt.datetime | None = None) -> DataFrame:
    """Publish ``stg_weather`` over the raw table stored at ``path``.

    The view is kept as SQL text, so every read lists the table's files anew
    and sees days that were loaded or rewritten since. ``loaded_at`` carries a zone.
    """
    return _publish(spark, "stg_weather", path, WEATHER_COLUMNS, WEATHER_ROWS, loaded_at)


def publish_air_quality(spark: SparkSession, path: str, loaded_at: dt.datetime | None = None) -> DataFrame:
    """Publish ``stg_air_quality`` over the raw table stored at ``path``, as ``publish_weather`` does."""
    return _publish(spark, "stg_air_quality", path, AIR_QUALITY_COLUMNS, AIR_QUALITY_ROWS, loaded_at)
