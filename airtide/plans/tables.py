"""Table utilities and derived views over the raw tables.

Projections, unpivot and pivot, deduplication, code frequencies, unions,
surrogate keys, per-station pollutant combinations, a histogram and
calendar spines.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from airtide.functions import (
    day_bucket,
    normalize_name,
    normalize_slug,
    safe_add,
    safe_divide,
    safe_subtract,
    surrogate_key,
    width_bucket,
)
from airtide.operators import reshape
from airtide.plans.common import air_quality_raw, staged_air_quality, staged_weather, weather_raw
from airtide.schemas import ACCEPTED_POLLUTANTS


def raw_weather_measures_only(spark: SparkSession, root: str) -> DataFrame:
    """Raw weather without the audit columns id and created_at, in table order."""
    return reshape.select_except(weather_raw(spark, root), ["id", "created_at"])


def blank_text_to_null(spark: SparkSession, root: str) -> DataFrame:
    """Raw air quality with empty strings turned into NULL in every text column."""
    return reshape.blank_to_null(air_quality_raw(spark, root))


def unpivot_weather_measures(spark: SparkSession, root: str) -> DataFrame:
    """Four rows per raw weather row: (field_name, value) for each measure, NULLs kept."""
    return reshape.unpivot(weather_raw(spark, root), cast_to="double", exclude=["id", "timestamp", "city"],
                           remove=["created_at"], field_name="field_name", value_name="value")


def pollutant_pivot_daily(spark: SparkSession, root: str) -> DataFrame:
    """Per day and city, one reading-count column per accepted pollutant (0 when absent)."""
    stg = staged_air_quality(spark, root).withColumn("date", day_bucket("measured_at"))
    return reshape.pivot(stg, ["date", "city_name"], "pollutant_type", ACCEPTED_POLLUTANTS)


def latest_per_key(df: DataFrame, keys, order_desc) -> DataFrame:
    """The row that comes first when ordered by ``order_desc`` descending (NULLs last), per key.

    Done as ``max`` of a struct led by the ordering columns: an algebraic
    aggregate that Spark pre-aggregates before the shuffle, so even a key
    holding a large share of the rows sends one row per input partition.
    """
    rest = [c for c in df.columns if c not in keys and c not in order_desc]
    best = df.groupBy(*keys).agg(F.max(F.struct(*order_desc, *rest)).alias("_r"))
    return best.select(*[F.col(c) if c in keys else F.col("_r")[c].alias(c) for c in df.columns])


def latest_reading_per_sensor(spark: SparkSession, root: str) -> DataFrame:
    """Latest raw air-quality row of each (city, location, parameter), ties by created_at then id."""
    return latest_per_key(air_quality_raw(spark, root), ["city", "location", "parameter"],
                          ["timestamp", "created_at", "id"])


def pollutant_code_frequencies(spark: SparkSession, root: str) -> DataFrame:
    """Raw parameter codes with row counts and their rank, most frequent first.

    The ranking window sees only the distinct codes (one row each), never the readings.
    """
    counted = reshape.column_values(air_quality_raw(spark, root), "parameter")
    order = Window.orderBy(F.col("n_records").desc(), F.col("value").asc_nulls_last())
    return counted.withColumn("rank", F.row_number().over(order))


def union_raw_tables(spark: SparkSession, root: str) -> DataFrame:
    """Both raw tables as one, by column name over the superset of columns, tagged with the source."""
    named = [("weather_hourly", weather_raw(spark, root)), ("air_quality", air_quality_raw(spark, root))]
    return reshape.union_relations(named, source_column_name="source_relation")


def weather_surrogate_keys(spark: SparkSession, root: str) -> DataFrame:
    """MD5 of '<timestamp yyyy-MM-dd HH:mm:ss>-<city>' for every raw weather row."""
    raw = weather_raw(spark, root)
    key = surrogate_key([F.date_format("timestamp", "yyyy-MM-dd HH:mm:ss"), F.col("city")])
    return raw.select("id", key.alias("surrogate_key"))


def normalized_city_names(spark: SparkSession, root: str) -> DataFrame:
    """Every raw city spelling of both raw tables, its normalized name and its row count."""
    cities = weather_raw(spark, root).select("city").unionByName(air_quality_raw(spark, root).select("city"))
    counted = cities.groupBy(F.col("city").alias("raw_city")).agg(F.count(F.lit(1)).alias("n_rows"))
    return counted.select("raw_city", normalize_slug("raw_city").alias("city_name"), "n_rows")


def city_lag_behind_latest(spark: SparkSession, root: str) -> DataFrame:
    """Hours each city's newest reading trails the newest reading of the whole table."""
    raw = weather_raw(spark, root)
    latest = raw.agg(F.max("timestamp")).scalar()
    per_city = raw.groupBy(normalize_name("city").alias("city_name")).agg(
        F.max("timestamp").alias("latest_measured_at"))
    return per_city.select(
        "city_name", "latest_measured_at", latest.alias("table_latest"),
        F.timestamp_diff("HOUR", F.col("latest_measured_at"), latest).alias("hours_behind"),
    )


def station_hours(stg: DataFrame, codes) -> DataFrame:
    """Per (measured_at, city_name, station_name): the largest reading of each listed code.

    Only rows with a listed code are read, and a station-hour appears when
    at least one of them has a value.
    """
    pt, mv = F.col("pollutant_type"), F.col("measurement_value")
    wide = stg.where(pt.isin(list(codes))).groupBy("measured_at", "city_name", "station_name").agg(
        *[F.max(F.when(pt == c, mv)).alias(c) for c in codes])
    return wide.where(F.coalesce(*[F.col(c) for c in codes]).isNotNull())


def _per_station_hour(spark: SparkSession, root: str, codes, value: Column, name: str) -> DataFrame:
    wide = station_hours(staged_air_quality(spark, root), codes)
    return wide.select("measured_at", "city_name", "station_name", value.cast("double").alias(name))


def oxidant_total(spark: SparkSession, root: str) -> DataFrame:
    """Ozone plus nitrogen dioxide per station-hour, a missing value counting as zero."""
    return _per_station_hour(spark, root, ("O3", "NO2"), safe_add(["O3", "NO2"]), "oxidant")


def coarse_particulate(spark: SparkSession, root: str) -> DataFrame:
    """PM10 minus PM2.5 per station-hour, a missing value counting as zero."""
    return _per_station_hour(spark, root, ("PM10", "PM25"), safe_subtract(["PM10", "PM25"]), "coarse")


def pm25_to_pm10_ratio(spark: SparkSession, root: str) -> DataFrame:
    """PM2.5 over PM10 per station-hour; NULL when either is missing or PM10 is 0."""
    ratio = safe_divide(F.col("PM25").cast("double"), F.col("PM10").cast("double"))
    return _per_station_hour(spark, root, ("PM10", "PM25"), ratio, "ratio")


def temperature_histogram(spark: SparkSession, root: str) -> DataFrame:
    """Staged temperatures in 15 buckets of 5 degrees over [-30, 45), plus underflow 0 and overflow 16."""
    bucket = width_bucket("temperature_celsius", -30, 45, 15).cast("int")
    return staged_weather(spark, root).groupBy(bucket.alias("bucket")).agg(F.count(F.lit(1)).alias("n_readings"))


def weather_hour_spine(spark: SparkSession, root: str) -> DataFrame:
    """Every wall-clock hour from the first to the last hour of the raw weather table."""
    lo, hi = weather_raw(spark, root).agg(F.min("timestamp"), F.max("timestamp")).first()
    if lo is None:
        return reshape.date_spine(spark, "hour", dt.datetime(1970, 1, 1), dt.datetime(1970, 1, 1))
    start = lo.replace(minute=0, second=0, microsecond=0)
    end = hi.replace(minute=0, second=0, microsecond=0) + dt.timedelta(hours=1)
    return reshape.date_spine(spark, "hour", start, end)


def missing_city_days(spark: SparkSession, root: str) -> DataFrame:
    """City days on the table's daily spine without any staged reading of that city.

    Instead of crossing all cities with all days, each city's present days
    are ordered and only the days inside the gaps (and before its first or
    after its last present day) are generated, so the work grows with the
    answer, not with cities times days.
    """
    stg = staged_weather(spark, root)
    day = F.col("measured_at").cast("date")
    bounds = stg.agg(F.struct(F.min(day).alias("lo"), F.max(day).alias("hi"))).scalar()
    present = stg.where(F.col("city_name").isNotNull()).select("city_name", day.alias("d")).distinct()
    w = Window.partitionBy("city_name").orderBy("d")
    edges = present.select(
        "city_name", "d",
        F.lag("d").over(w).alias("prev"),
        F.lead("d").over(w).alias("next"),
    )

    def days_between(first: Column, last: Column) -> Column:
        return F.when(first <= last, F.sequence(first, last, F.expr("INTERVAL 1 DAY")))

    before = days_between(F.coalesce(F.date_add("prev", 1), bounds["lo"]), F.date_sub("d", 1))
    after = F.when(F.col("next").isNull(), days_between(F.date_add("d", 1), bounds["hi"]))
    none = F.array().cast("array<date>")
    gaps = edges.select("city_name", F.explode(F.concat(F.coalesce(before, none), F.coalesce(after, none)))
                        .alias("missing"))
    return gaps.select("city_name", F.col("missing").cast("timestamp_ntz").alias("date"))
