"""Questions across days: spells of polluted air, weather against pollution, and the accuracy of forecasts."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from airtide.operators import ingest, marts
from airtide.plans.common import staged_air_quality, staged_weather
from airtide.plans.feeds import weather_feed

# EPA categories of a daily PM2.5 mean, each with the highest value (one decimal) that belongs to it.
PM25_CATEGORIES = (("Good", 9.0), ("Moderate", 35.4), ("Unhealthy for Sensitive Groups", 55.4), ("Unhealthy", 125.4),
                   ("Very Unhealthy", 225.4))
PM25_WORST = "Hazardous"

DAILY_MEASURES = ("avg_temperature", "avg_humidity", "avg_windspeed", "total_precipitation")
HOURLY_MEASURES = ("temperature", "humidity", "windspeed", "precipitation")


def pm25_category(mean) -> Column:
    """EPA category of a daily mean, which is cut, not rounded, to one decimal; NULL for NULL."""
    tenths = F.floor(F.col(mean) * 10)
    named = reduce(lambda c, item: c.when(tenths <= round(item[1] * 10), item[0]), PM25_CATEGORIES, F)
    return F.when(tenths.isNotNull(), named.otherwise(PM25_WORST))


def air_quality_spells(spark: SparkSession, root: str) -> DataFrame:
    """Longest runs of consecutive days on which a city's PM2.5 mean stays in one EPA category.

    Consecutive days of one category share the difference between the day and its rank. The windows run over one
    row per city and day, never over readings.
    """
    days = marts.daily_pollutant(staged_air_quality(spark, root), "PM25").withColumn("category", pm25_category("avg_value"))
    rank = F.row_number().over(Window.partitionBy("city_name", "category").orderBy("date"))
    runs = days.withColumn("run", F.date_sub(F.col("date").cast("date"), rank))
    return runs.groupBy("city_name", "category", "run").agg(
        F.min("date").alias("start_date"), F.max("date").alias("end_date"), F.count(F.lit(1)).alias("n_days"),
        F.max("avg_value").alias("peak_pm25"),
    ).select("city_name", "start_date", "end_date", "category", "n_days", "peak_pm25")


def correlation(x: Column, y: Column) -> Column:
    """Pearson's correlation of two columns to 4 places; NULL when either side has fewer than two values."""
    both = x.isNotNull() & y.isNotNull()
    x, y = F.when(both, x), F.when(both, y)
    varies = (F.min(x) < F.max(x)) & (F.min(y) < F.max(y))
    x, y = x.cast("double"), y.cast("double")
    r = F.try_divide(F.covar_pop(x, y), F.stddev_pop(x) * F.stddev_pop(y))
    return F.when(varies, F.round(F.greatest(F.lit(-1.0), F.least(F.lit(1.0), r)), 4))


def weather_pollution_correlation(spark: SparkSession, root: str) -> DataFrame:
    """Per city, daily weather measure and pollutant: their correlation over the days that have both."""
    weather = marts.mart_daily_weather(staged_weather(spark, root))
    air = marts.mart_daily_aqi(staged_air_quality(spark, root)).select("date", "city_name", "pollutant_type", "avg_value")
    pairs = weather.join(air, ["date", "city_name"]).groupBy("city_name", "pollutant_type").agg(F.array(*[
        F.struct(F.lit(m).alias("measure"), F.count(m).alias("n_days"),
                 correlation(F.col(m), F.col("avg_value")).alias("correlation")) for m in DAILY_MEASURES]).alias("m"))
    return pairs.select("city_name", "pollutant_type", F.inline("m")).where("n_days > 0").select(
        "city_name", "measure", "pollutant_type", "n_days", "correlation")


def forecast_accuracy(spark: SparkSession, root: str) -> DataFrame:
    """Per city, measure and lead time in days: how far forecasts were off what later replies reported.

    An hour after the request's local time is a forecast, any other an observation. The newest observation of an hour
    is what its forecasts are held against. All readings of one city hour, one per reply that covers it, meet in one
    window, so replies are parsed once.
    """
    flat = ingest.flatten_hourly(weather_feed(spark, root), distinct=False, with_city_name=True, with_request_time=True)
    typed = ingest.typed_weather(flat).where(F.size(ingest.REASONS) == 0)
    # Redelivered copies, and an hour that one reply lists twice, count once.
    once = typed.groupBy("city", "timestamp", "fetch_id").agg(F.max(F.struct(
        "position", "requested_local", *[F.col(m).cast("decimal(18,2)").alias(m) for m in HOURLY_MEASURES])).alias("r"))
    hours = once.select("city", "timestamp", "fetch_id", "r.*")
    ahead = F.col("timestamp") > F.col("requested_local")
    same_hour = Window.partitionBy("city", "timestamp")

    def error(m: str) -> Column:
        seen = F.max(F.when(~ahead & F.col(m).isNotNull(), F.struct("fetch_id", m))).over(same_hour)
        return F.when(ahead, F.col(m) - seen[m])

    errors = hours.select(
        "city", F.datediff("timestamp", F.col("requested_local").cast("date")).alias("lead_days"),
        *[error(m).alias(m) for m in HOURLY_MEASURES])
    by_lead = errors.groupBy("city", "lead_days").agg(F.array(*[
        F.struct(F.lit(m).alias("measure"), F.count(m).alias("n_pairs"), marts.exact_mean(m).alias("bias"),
                 marts.exact_mean(F.abs(m)).alias("mean_abs_error")) for m in HOURLY_MEASURES]).alias("m"))
    return by_lead.select("city", "lead_days", F.inline("m")).where("n_pairs > 0").select(
        "city", "measure", "lead_days", "n_pairs", "bias", "mean_abs_error")
