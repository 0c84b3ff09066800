"""Hourly series put to use: gaps filled, stations compared with their neighbours, the daily air quality index."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from airtide.functions.time import day_bucket
from airtide.plans.common import staged_air_quality, staged_weather
from airtide.schemas import AQI_UNIT

#: Measures of a filled series, each with its staged column, and those that lie on a line between two hours.
MEASURES = {"temperature": "temperature_celsius", "humidity": "humidity_pct", "windspeed": "windspeed_kmh",
            "precipitation": "precipitation_mm"}
INTERPOLATED = ("temperature", "humidity", "windspeed")

#: US air quality index: where the bands of index values start and end.
INDEX_BANDS = ((0, 50), (51, 100), (101, 150), (151, 200), (201, 300), (301, 500))
#: Highest concentration of each band: PM2.5 in tenths of a µg/m³, PM10 in µg/m³, gases in ppb. O3 has no last band.
BAND_ENDS = {
    "PM25": (90, 354, 554, 1254, 2254, 3254),
    "PM10": (54, 154, 254, 354, 424, 604),
    "O3": (54, 70, 85, 105, 200),
    "NO2": (53, 100, 360, 649, 1249, 2049),
}


def _div(a: Column, b: Column) -> Column:
    return F.call_function("div", a, b)


def _hundredths(value: str) -> Column:
    return (F.col(value) * 100).cast("decimal(20,0)")


def fill_weather_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Every hour of every city from its first to its last reading, missing values interpolated and marked.

    Lines are drawn in whole hundredths, so results are exact. Rain is never interpolated. Windows run over the hours of
    one city.
    """
    staged = staged_weather(spark, root).withColumn(
        "hour", day_bucket("measured_at") + F.make_dt_interval(hours=F.hour("measured_at")))
    latest = staged.groupBy("city_name", "hour").agg(F.max_by(F.struct(*MEASURES.values()), "id").alias("row"))
    read = latest.select("city_name", "hour", *[F.col(f"row.{c}").alias(m) for m, c in MEASURES.items()])
    span = read.groupBy("city_name").agg(F.min("hour").alias("first"), F.max("hour").alias("last"))
    hours = span.select("city_name", F.posexplode(F.expr("sequence(first, last, INTERVAL '1' HOUR)")).alias("at", "hour"))
    series = hours.join(read, ["city_name", "hour"], "left")

    by_hour = Window.partitionBy("city_name").orderBy("at")
    before, after = by_hour.rowsBetween(Window.unboundedPreceding, 0), by_hour.rowsBetween(0, Window.unboundedFollowing)
    for m in INTERPOLATED:
        known = F.when(F.col(m).isNotNull(), F.struct("at", _hundredths(m).alias("value")))
        series = series.withColumn(f"{m}_before", F.last(known, True).over(before)).withColumn(
            f"{m}_after", F.first(known, True).over(after))

    def filled(m: str) -> Column:
        a, b = F.col(f"{m}_before"), F.col(f"{m}_after")
        apart = b["at"] - a["at"]
        sum_ = a["value"] * (b["at"] - F.col("at")) + b["value"] * (F.col("at") - a["at"])
        whole = _div(2 * F.abs(sum_) + apart, 2 * apart) * F.signum(sum_).cast("int")
        return F.coalesce(F.col(m), F.when(apart > 0, (whole.cast("decimal(20,0)") / 100).cast("decimal(18,2)")))

    marks = [F.when(F.col(m).isNull() & filled(m).isNotNull(), F.lit(m)) for m in INTERPOLATED]
    return series.select("city_name", "hour", *[filled(m).alias(m) for m in INTERPOLATED], "precipitation",
                         F.array_compact(F.array(*marks)).alias("interpolated"))


def station_bias(spark: SparkSession, root: str) -> DataFrame:
    """How each station's readings compare with those of the city's other stations at the same times.

    One shuffle by city, pollutant, unit and time serves both the means and the comparison, and spreads a large city
    over its hours.
    """
    same_time = ["city_name", "pollutant_type", "unit", "measured_at"]
    staged = staged_air_quality(spark, root).where("pollutant_type IS NOT NULL AND unit IS NOT NULL")
    readings = staged.repartition(*same_time).groupBy(*same_time, "station_name").agg(
        F.avg(F.col("measurement_value").cast("double")).alias("reading")).where("reading IS NOT NULL")
    there = Window.partitionBy(*same_time)
    others = F.count("*").over(there) - 1
    compared = readings.withColumn("others", others).withColumn(
        "peers", (F.sum("reading").over(there) - F.col("reading")) / F.nullif("others", F.lit(0))).where("others > 0")
    return compared.groupBy("city_name", "station_name", "pollutant_type", "unit").agg(
        F.count("*").alias("n_hours"), F.avg("reading").alias("mean_reading"), F.avg("peers").alias("mean_peers")).withColumn(
        "ratio", F.col("mean_reading") / F.nullif("mean_peers", F.lit(0.0)))


def _index(pollutant: str, amount: Column) -> Column:
    """Index of a truncated concentration: a straight line within each band, rounded half up."""
    bands, low = [], 0
    for (first, last), high in zip(INDEX_BANDS, BAND_ENDS[pollutant]):
        bands.append((high, first + _div(2 * (last - first) * (amount - low) + (high - low), F.lit(2 * (high - low)))))
        low, highest = high + 1, last
    return reduce(lambda c, band: c.when(amount <= band[0], band[1]), bands, F).otherwise(highest).cast("int")


def daily_aqi_index(spark: SparkSession, root: str) -> DataFrame:
    """US air quality index of each city and day, that of its worst station, and the pollutant behind it.

    Particles count by their daily mean, NO2 by its highest reading and O3 by its highest mean of eight hours. Sums are
    kept in whole numbers, so that cutting a concentration never depends on rounding.
    """
    gas = F.col("pollutant_type").isin("O3", "NO2")
    staged = staged_air_quality(spark, root).where(
        F.col("pollutant_type").isin(*BAND_ENDS) & ((F.col("unit") == AQI_UNIT) | (gas & (F.col("unit") == "ppb"))))
    staged = staged.where("measurement_value IS NOT NULL").select(
        "city_name", "station_name", "pollutant_type", "unit", "measured_at", day_bucket("measured_at").alias("date"),
        _hundredths("measurement_value").alias("value"))
    by_station = ["date", "city_name", "station_name"]
    kind = lambda p: staged.where(F.col("pollutant_type") == p)
    ppb = F.col("unit") == "ppb"

    particles = lambda p, unit: kind(p).groupBy(*by_station).agg(_div(F.sum("value"), F.count("*") * unit).alias("amount"))
    no2 = kind("NO2").groupBy(*by_station).agg(F.max(_div(F.col("value"), F.when(ppb, 100).otherwise(188))).alias("amount"))
    # 1 ppb of ozone is 1.96 µg/m³, so 4900 parts of a ppb are whole in both units.
    parts = kind("O3").withColumn("parts", F.col("value") * F.when(ppb, 49).otherwise(25))
    recent = "OVER (PARTITION BY city_name, station_name ORDER BY measured_at " \
             "RANGE BETWEEN INTERVAL '0 07:59:59.999999' DAY TO SECOND PRECEDING AND CURRENT ROW)"
    means = parts.select(*by_station, _div(F.expr(f"sum(parts) {recent}"), F.expr(f"count(*) {recent}") * 4900).alias("mean"))
    amounts = {"PM25": particles("PM25", 10), "PM10": particles("PM10", 100),
               "O3": means.groupBy(*by_station).agg(F.max("mean").alias("amount")), "NO2": no2}

    indexed = [df.select("date", "city_name", _index(p, F.col("amount")).alias("aqi"), F.lit(-k).alias("order"),
                         F.lit(p).alias("main_pollutant")) for k, (p, df) in enumerate(amounts.items())]
    worst = reduce(DataFrame.unionByName, indexed).groupBy("date", "city_name").agg(
        F.max(F.struct("aqi", "order", "main_pollutant")).alias("worst"))
    return worst.select("date", "city_name", "worst.aqi", "worst.main_pollutant")
