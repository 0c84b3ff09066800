"""Daily marts.

Means are computed as ``sum / count`` on exact decimals and rounded once to
two places, half away from zero. Spark's decimal ``avg`` rounds to six places
first, which can round twice.

Every aggregate is algebraic, so Spark runs a partial aggregation before the
shuffle: a city holding a large share of all readings costs one partial row
per input partition, not a hot reducer.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airtide.functions import day_bucket

# Weather columns the combined mart carries over, in its column order.
COMBINED_WEATHER_COLUMNS = (
    "avg_temperature", "max_temperature", "min_temperature", "total_precipitation", "avg_humidity", "avg_windspeed",
)


def exact_mean(c) -> Column:
    """Mean of a decimal column to 2 places: exact sum over non-NULL count; NULL for no values."""
    c = F.col(c) if isinstance(c, str) else c
    return F.round(F.try_divide(F.sum(c), F.count(c)), 2).cast("decimal(18,2)")


def mart_daily_weather(stg: DataFrame) -> DataFrame:
    """Per wall-clock day and city: temperature mean and extremes, humidity and wind means,
    total precipitation (NULL when no value) and the number of staged rows."""
    return stg.groupBy(day_bucket("measured_at").alias("date"), "city_name").agg(
        exact_mean("temperature_celsius").alias("avg_temperature"),
        F.max("temperature_celsius").alias("max_temperature"),
        F.min("temperature_celsius").alias("min_temperature"),
        exact_mean("humidity_pct").alias("avg_humidity"),
        exact_mean("windspeed_kmh").alias("avg_windspeed"),
        F.sum("precipitation_mm").alias("total_precipitation"),
        F.count(F.lit(1)).alias("hourly_readings"),
    )


def mart_daily_aqi(stg: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Per day, city and pollutant code as staged: mean, extremes and number of readings.

    All stations of a city are pooled, each reading weighted equally, unless
    ``by`` names further columns to group on.
    """
    return stg.groupBy(day_bucket("measured_at").alias("date"), "city_name", "pollutant_type", *by).agg(
        exact_mean("measurement_value").alias("avg_value"),
        F.max("measurement_value").alias("max_value"),
        F.min("measurement_value").alias("min_value"),
        F.count(F.lit(1)).alias("reading_count"),
    )


def daily_pollutant(stg_aq: DataFrame, pollutant: str = "PM25") -> DataFrame:
    """The daily air-quality mart restricted to one pollutant code, keyed by (date, city_name).

    Filtering before grouping lets the filter reach the scan, and grouping
    only by (date, city_name) leaves the result hash-partitioned exactly as
    the weather mart, so the combined join needs no further shuffle.
    """
    return stg_aq.where(F.col("pollutant_type") == pollutant).groupBy(
        day_bucket("measured_at").alias("date"), "city_name"
    ).agg(exact_mean("measurement_value").alias("avg_value"), F.max("measurement_value").alias("max_value"))


def mart_combined_daily(daily_weather: DataFrame, daily_aqi: DataFrame, pollutant: str = "PM25") -> DataFrame:
    """Each weather day of a city with that day's mean and maximum of one pollutant.

    ``daily_aqi`` is either the daily air-quality mart or ``daily_pollutant``.
    The pollutant test belongs to the join, so weather days without it keep
    NULLs; air-quality days without weather are dropped.
    """
    if "pollutant_type" in daily_aqi.columns:
        daily_aqi = daily_aqi.where(F.col("pollutant_type") == pollutant)
    a = daily_aqi.select("date", "city_name", F.col("avg_value").alias("avg_pm25"), F.col("max_value").alias("max_pm25"))
    return daily_weather.select("date", "city_name", *COMBINED_WEATHER_COLUMNS).join(a, ["date", "city_name"], "left")


def latest_first(mart: DataFrame, then_by=()) -> DataFrame:
    """Serving order: newest day first (NULL dates last), then the given columns ascending, NULLs last."""
    return mart.orderBy(F.col("date").desc_nulls_last(), *[F.col(c).asc_nulls_last() for c in then_by])


def current_conditions(combined: DataFrame) -> DataFrame:
    """Each city's most recent day of the combined mart, found with one partial aggregation."""
    keep = ("date", "avg_temperature", "max_temperature", "min_temperature", "avg_pm25", "max_pm25")
    latest = combined.groupBy("city_name").agg(F.max_by(F.struct(*keep), F.col("date")).alias("r"))
    return latest.select("city_name", *[F.col("r")[k].alias(k) for k in keep])
