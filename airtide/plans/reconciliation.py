"""What became of every reading that was received.

An operator who misses a value in a raw table can see here whether it was dropped for lack of a measurement, refused,
replaced by a newer fetch, or loaded. Each feed is parsed once; the newest reading of a key is found with a window over
that key, whose readings are few, and refused readings are spread by their fetch.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from airtide.functions import parse_weather_time
from airtide.operators import ingest
from airtide.operators.upsert import AIR_QUALITY_TABLE, WEATHER_TABLE, RawTable, join_key_names, with_join_keys
from airtide.plans.common import air_quality_raw, weather_raw
from airtide.sources.payloads import distinct_fetches
from airtide.sources.tables import read_table

OUTCOMES = ("dropped", "rejected", "superseded", "updated", "inserted")


def weather_readings(feed: DataFrame) -> DataFrame:
    """Every reported hour with its key and version; ``outcome`` is set where the load drops or refuses it."""
    flat = ingest.flatten_hourly(feed, with_city_name=True)
    keyed = flat.select("fetch_id", "position", "temperature", parse_weather_time("time").alias("timestamp"),
                        F.col("city_name").alias("city"))
    reasons = ingest.weather_reasons(F.col("timestamp"), F.col("city"))
    return keyed.withColumn("outcome", _outcome(F.col("temperature").isNotNull(), reasons))


def air_quality_readings(feed: DataFrame) -> DataFrame:
    """Every reported pollutant reading, as ``weather_readings`` gives the hours."""
    typed = ingest.with_air_quality_reasons(ingest.typed_air_quality(ingest.flatten_pollutants(feed)))
    return typed.withColumn("outcome", _outcome(F.expr(ingest.USABLE_AIR_QUALITY), F.col(ingest.REASONS)))


def _outcome(usable: Column, reasons: Column) -> Column:
    return F.when(~usable, "dropped").when(F.size(reasons) > 0, "rejected")


def account(feed: DataFrame, readings: DataFrame, raw: DataFrame, layout: RawTable) -> DataFrame:
    """One row per UTC request day: fetches, readings, and how many readings had each outcome.

    A reading without an ``outcome`` is superseded if another one of its key has a greater version. Otherwise it updates
    a row of ``raw`` if one has its key, and is inserted if none has.
    """
    keys, refused = join_key_names(layout), F.col("outcome").isNotNull()
    rows = with_join_keys(readings, layout).withColumn("version", F.when(~refused, F.struct(*layout.version)))
    same_key = Window.partitionBy(*keys, F.when(refused, F.col("fetch_id")))
    rows = rows.withColumn("newest", F.max("version").over(same_key))
    stored = with_join_keys(raw, layout).select(*keys).distinct().withColumn("stored", F.lit(True))
    loaded = F.when(F.col("version") < F.col("newest"), "superseded").when(F.col("stored"), "updated").otherwise("inserted")
    outcome = F.coalesce("outcome", loaded)
    per_fetch = rows.join(stored, keys, "left").groupBy("fetch_id").agg(
        F.count("*").alias("n_readings"), *[F.count_if(outcome == o).alias(f"n_{o}") for o in OUTCOMES])

    counts = ["n_readings", *[f"n_{o}" for o in OUTCOMES]]
    fetches = distinct_fetches(feed.select("fetch_id", ingest.request_day("requested_at").alias("day")))
    return fetches.join(per_fetch, "fetch_id", "left").groupBy("day").agg(
        F.count("*").alias("n_fetches"), *[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in counts])


def load_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Per feed and request day, what loading all landed replies of ``root`` does with their readings."""
    weather, air = read_table(spark, root, "weather_feed"), read_table(spark, root, "aqi_feed")
    parts = {"weather_feed": account(weather, weather_readings(weather), weather_raw(spark, root), WEATHER_TABLE),
             "aqi_feed": account(air, air_quality_readings(air), air_quality_raw(spark, root), AIR_QUALITY_TABLE)}
    first, second = (df.select(F.lit(name).alias("feed"), *df.columns) for name, df in parts.items())
    return first.unionByName(second)
