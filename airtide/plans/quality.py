"""Named data-quality checks over the raw tables, staging views, marts and landing feeds.

Each returns its violations as a frame; see ``airtide.operators.checks``
for the semantics of every check kind.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airtide.functions import normalize_name
from airtide.operators import checks, marts
from airtide.plans.common import air_quality_raw, staged_air_quality, staged_weather, weather_raw
from airtide.plans.warehouse import combined_daily
from airtide.schemas import ACCEPTED_POLLUTANTS
from airtide.sources.tables import read_table

# Units the raw air-quality table must not carry (readings are µg/m³).
DENIED_UNITS = ("ppb", "ppm")

_WEATHER_MART_COLUMNS = ("date", "city_name", "avg_temperature", "max_temperature", "min_temperature",
                         "total_precipitation", "avg_humidity", "avg_windspeed")


def rowcount_raw_vs_staged(spark: SparkSession, root: str) -> DataFrame:
    """Per normalized city: raw weather rows against staged rows, and their difference."""
    raw = weather_raw(spark, root).select(normalize_name("city").alias("city_name"))
    return checks.check_equal_rowcount(raw, staged_weather(spark, root).select("city_name"), ["city_name"])


def staged_fewer_than_raw(spark: SparkSession, root: str) -> DataFrame:
    """Per city: the air-quality staging view must hold fewer rows than the raw table."""
    raw = air_quality_raw(spark, root).select(normalize_name("city").alias("city_name"))
    return checks.check_fewer_rows_than(staged_air_quality(spark, root).select("city_name"), raw, ["city_name"])


def combined_matches_weather_mart(spark: SparkSession, root: str) -> DataFrame:
    """Set difference between the combined mart's weather columns and the weather mart."""
    daily = marts.mart_daily_weather(staged_weather(spark, root))
    return checks.check_equality(combined_daily(spark, root), daily, _WEATHER_MART_COLUMNS)


def city_cardinality_weather_vs_aqi(spark: SparkSession, root: str) -> DataFrame:
    """Cities whose count of weather days differs from their count of PM2.5 days."""
    daily = marts.mart_daily_weather(staged_weather(spark, root))
    pm25 = marts.mart_daily_aqi(staged_air_quality(spark, root)).where(F.col("pollutant_type") == "PM25")
    return checks.check_cardinality_equality(daily, "city_name", pm25, "city_name")


def orphan_air_quality_cities(spark: SparkSession, root: str) -> DataFrame:
    """Staged air-quality readings whose city is not a registered location name."""
    parent = read_table(spark, root, "locations").select(normalize_name("name").alias("name"))
    kids = staged_air_quality(spark, root).select("id", "city_name")
    return checks.check_relationships(kids, "city_name", parent, "name")


def hourly_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Staged readings not exactly one hour after their city's previous reading."""
    return checks.check_sequential_values(staged_weather(spark, root), "measured_at", 1, "hour", ["city_name"])


def overlapping_reading_hours(spark: SparkSession, root: str) -> DataFrame:
    """Hour ranges of one city that overlap the next, as a repeated hour does."""
    stg = staged_weather(spark, root)
    upper = F.timestamp_add("HOUR", F.lit(1), F.col("measured_at"))
    return checks.check_mutually_exclusive_ranges(stg, F.col("measured_at"), upper, ["city_name"], "allowed", False)


def stale_stations(spark: SparkSession, root: str) -> DataFrame:
    """Stations whose latest reading trails the table's newest reading by more than a day."""
    raw = air_quality_raw(spark, root)
    now = raw.agg(F.max("timestamp")).scalar()
    return checks.check_recency(raw, "timestamp", "hour", 24, ["city", "location"], now=now)


def denied_units(spark: SparkSession, root: str) -> DataFrame:
    """Units on the deny list that occur in the raw air-quality table."""
    return checks.check_not_accepted_values(air_quality_raw(spark, root), "unit", DENIED_UNITS)


def duplicate_staged_weather_keys(spark: SparkSession, root: str) -> DataFrame:
    """(measured_at, city_name) pairs staged more than once."""
    return checks.check_unique_combination(staged_weather(spark, root), ["measured_at", "city_name"])


def not_null_humidity(spark: SparkSession, root: str) -> DataFrame:
    """Staged weather readings without humidity."""
    return checks.check_not_null(staged_weather(spark, root), "humidity_pct").select("id", "measured_at", "city_name")


def repeated_fetch_ids(spark: SparkSession, root: str) -> DataFrame:
    """Weather fetch ids landed more than once."""
    return checks.check_unique(read_table(spark, root, "weather_feed"), "fetch_id")


def unaccepted_pollutants(spark: SparkSession, root: str) -> DataFrame:
    """Staged pollutant codes outside the accepted list, with their reading counts."""
    return checks.check_accepted_values(staged_air_quality(spark, root), "pollutant_type", ACCEPTED_POLLUTANTS)


def humidity_out_of_range(spark: SparkSession, root: str) -> DataFrame:
    """Staged humidity outside 0..100 inclusive."""
    out = checks.check_accepted_range(staged_weather(spark, root), "humidity_pct", 0, 100)
    return out.select("id", "measured_at", "city_name", "humidity_pct")


def negative_precipitation(spark: SparkSession, root: str) -> DataFrame:
    """Raw weather rows where 'precipitation >= 0' is false."""
    out = checks.check_expression(weather_raw(spark, root), "precipitation >= 0")
    return out.select("id", "timestamp", "city", "precipitation")


def readings_without_unit(spark: SparkSession, root: str) -> DataFrame:
    """Station and parameter series of the raw air-quality table that never carry a unit."""
    return checks.check_at_least_one(air_quality_raw(spark, root), "unit", ["city", "location", "parameter"])


def stuck_sensors(spark: SparkSession, root: str) -> DataFrame:
    """Staged station pollutant series with a single distinct reading."""
    return checks.check_not_constant(staged_air_quality(spark, root), "measurement_value",
                                     ["city_name", "station_name", "pollutant_type"])


def blank_station_names(spark: SparkSession, root: str) -> DataFrame:
    """Raw air-quality rows whose station name is blank after trimming spaces."""
    out = checks.check_not_empty_string(air_quality_raw(spark, root), "location", trim_whitespace=True)
    return out.select("id", "city", "location")


def humidity_null_share(spark: SparkSession, root: str) -> DataFrame:
    """Raw cities whose humidity is present in fewer than 95 percent of rows."""
    return checks.check_not_null_proportion(weather_raw(spark, root), "humidity", 0.95, 1.0, ["city"])
