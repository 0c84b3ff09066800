"""Jobs over the landing feeds ``weather_feed`` and ``aqi_feed``.

Replies are parsed on the executors under declared schemas; quarantine
jobs write the rows they reject to a table in the warehouse.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airtide.functions import day_bucket, haversine_distance, json_number, slug_from_feed_city, url_host, url_parameter, url_path
from airtide.operators import ingest, reshape
from airtide.plans.common import warehouse_or_fresh
from airtide.schemas import AQI_PAYLOAD, WEATHER_PAYLOAD
from airtide.sources.payloads import parse_body
from airtide.sources.tables import materialize_table, read_table, table_names


def weather_feed(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "weather_feed")


def aqi_feed(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "aqi_feed")


def flatten_weather_payloads(spark: SparkSession, root: str) -> DataFrame:
    """One row per reported hour of every good forecast reply, arrays aligned by position."""
    return ingest.flatten_hourly(weather_feed(spark, root))


def clean_weather_readings(spark: SparkSession, root: str) -> DataFrame:
    """Typed hourly weather readings that the raw table accepts."""
    return ingest.clean_weather(ingest.flatten_hourly(weather_feed(spark, root), with_city_name=True))


def weather_rejects(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Flattened hours the raw weather table would refuse, written to the quarantine table."""
    rejected = ingest.weather_rejects(ingest.flatten_hourly(weather_feed(spark, root), with_city_name=True))
    wh = warehouse_or_fresh(spark, warehouse, "quarantine")
    return materialize_table(rejected, f"{wh}/quarantine/weather_rejects")


def flatten_pollutant_payloads(spark: SparkSession, root: str) -> DataFrame:
    """One row per reported PM2.5, PM10, O3 and NO2 reading of every good air-quality reply."""
    return ingest.flatten_pollutants(aqi_feed(spark, root))


def clean_air_quality_readings(spark: SparkSession, root: str) -> DataFrame:
    """Typed, filtered air-quality readings under the raw table's column names."""
    return ingest.clean_air_quality(ingest.flatten_pollutants(aqi_feed(spark, root)))


def air_quality_rejects(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Cleaned readings the raw air-quality table would refuse, written to the quarantine table."""
    clean = ingest.clean_air_quality(ingest.flatten_pollutants(aqi_feed(spark, root)))
    wh = warehouse_or_fresh(spark, warehouse, "quarantine")
    return materialize_table(ingest.air_quality_rejects(clean), f"{wh}/quarantine/air_quality_rejects")


def payload_rejects(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Landed replies of both feeds that yield no readings, written to the quarantine table."""
    rejected = ingest.payload_rejects(weather_feed(spark, root), aqi_feed(spark, root))
    wh = warehouse_or_fresh(spark, warehouse, "quarantine")
    return materialize_table(rejected, f"{wh}/quarantine/payload_rejects")


def api_failure_rates(spark: SparkSession, root: str) -> DataFrame:
    """Per feed and UTC request day: requests, failures and failure share."""
    return ingest.api_failure_rates(weather_feed(spark, root), aqi_feed(spark, root))


def late_landing_replies(spark: SparkSession, root: str, late_after_seconds: int = 3600) -> DataFrame:
    """Per feed and UTC request day: replies, those that landed late, and the longest lag in seconds.

    A reply delivered several times counts once.
    """
    both = None
    for name, feed in (("weather_feed", weather_feed(spark, root)), ("aqi_feed", aqi_feed(spark, root))):
        replies = feed.select("fetch_id", "requested_at", "landed_at").dropDuplicates(["fetch_id"]).select(
            F.lit(name).alias("feed"),
            F.date_from_unix_date(F.floor(F.unix_micros("requested_at") / 86_400_000_000).cast("int")).alias("day"),
            (F.unix_micros("landed_at") - F.unix_micros("requested_at")).alias("lag"))
        both = replies if both is None else both.unionByName(replies)
    return both.groupBy("feed", "day").agg(
        F.count(F.lit(1)).alias("n_requests"), F.count_if(F.col("lag") > late_after_seconds * 1_000_000).alias("n_late"),
        (F.max("lag") / 1_000_000).alias("max_lag_seconds"))


def forecast_revision_spread(spark: SparkSession, root: str) -> DataFrame:
    """For each city hour reported by several replies: first and last temperature and the revision.

    One aggregation per (city, timestamp): the first reading is the lowest
    fetch, and within it the later position; the last is the highest fetch
    and position. Spark plans the distinct count with a partial aggregation
    and a single shuffle on (city, timestamp).
    """
    # Redelivered copies of a reply carry the same fetch id, so they change neither
    # the distinct count nor the first and last readings; no de-duplication is needed.
    readings = ingest.clean_weather(ingest.flatten_hourly(weather_feed(spark, root), distinct=False, with_city_name=True))
    earliest = F.struct("fetch_id", (-F.col("position")).alias("later_first"))
    latest = F.struct("fetch_id", "position")
    spread = readings.groupBy("city", "timestamp").agg(
        F.count_distinct("fetch_id").alias("n_payloads"),
        F.min_by("temperature", earliest).alias("first_temperature"),
        F.max_by("temperature", latest).alias("last_temperature"),
    ).where(F.col("n_payloads") >= 2)
    return spread.withColumn("revision", F.col("last_temperature") - F.col("first_temperature"))


def feed_hour_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Per city and wall-clock day: how many forecast replies reported it and how many distinct hours they cover.

    A day whose replies cover fewer than 24 distinct hours cannot be complete
    in the raw table, whatever the loads do. Columns: city, date, n_replies,
    n_hours, complete.
    """
    readings = ingest.clean_weather(ingest.flatten_hourly(weather_feed(spark, root), distinct=False, with_city_name=True))
    per_day = readings.groupBy("city", day_bucket("timestamp").alias("date")).agg(
        F.count_distinct("fetch_id").alias("n_replies"), F.count_distinct("timestamp").alias("n_hours"))
    return per_day.withColumn("complete", F.col("n_hours") >= 24)


def station_distance_from_city(spark: SparkSession, root: str) -> DataFrame:
    """Distance in km from each station's reported position to its city's registered centre."""
    p = F.col("p")
    geo = p["data"]["city"]["geo"]
    lat, lon = json_number(F.get(geo, 0)), json_number(F.get(geo, 1))
    replies = aqi_feed(spark, root).where(F.col("http_status") == 200).select(
        "fetch_id", "city", parse_body("body", AQI_PAYLOAD).alias("p"))
    located = ((p["status"] == "ok") & p["data"]["idx"].isNotNull() & (F.size(geo) == 2)
               & lat.isNotNull() & lon.isNotNull())
    # The position test sits inside the aggregate (rows failing it have no ordering value)
    # and the result is filtered on a count, not on the key, so no filter on parsed fields
    # is pushed below the parse.
    newest = replies.groupBy(p["data"]["idx"].alias("station_idx")).agg(
        F.max_by(F.struct(slug_from_feed_city("city").alias("city_slug"), lat.alias("lat"), lon.alias("lon")),
                 F.when(located, F.col("fetch_id"))).alias("s"),
        F.count_if(located).alias("n"))
    stations = newest.where(F.col("n") > 0).select("station_idx", "s.*")
    centres = read_table(spark, root, "locations").groupBy("slug").agg(
        F.min_by(F.struct("latitude", "longitude"), "location_id").alias("c")).select("slug", "c.*")
    joined = stations.join(centres, stations["city_slug"] == centres["slug"])
    return joined.select("station_idx", "city_slug",
                         haversine_distance("lat", "lon", "latitude", "longitude", unit="km").alias("distance_km"))


def request_url_parts(spark: SparkSession, root: str) -> DataFrame:
    """Requests per (host, path, latitude parameter) over both feeds; tokens never leave the URL."""
    urls = weather_feed(spark, root).select("request_url").unionByName(aqi_feed(spark, root).select("request_url"))
    u = F.col("request_url")
    return urls.groupBy(url_host(u).alias("host"), url_path(u).alias("path"),
                        url_parameter(u, "latitude").alias("latitude")).agg(F.count(F.lit(1)).alias("n_requests"))


def hour_offsets(spark: SparkSession, root: str) -> DataFrame:
    """Positions 1..n, n being the longest hourly time array of any forecast reply."""
    p = parse_body("body", WEATHER_PAYLOAD)
    longest = weather_feed(spark, root).select(F.size(p["hourly"]["time"]).alias("n")).agg(F.max("n")).first()[0]
    if longest is None or longest <= 0:
        raise ValueError("no forecast reply holds an hourly time array")
    return reshape.generate_series(spark, int(longest))


def union_landing_feeds(spark: SparkSession, root: str) -> DataFrame:
    """Every landing table of the root named like '%_feed', read as one table tagged with its source."""
    named = [(n, read_table(spark, root, n)) for n in table_names(spark, root) if n.lower().endswith("_feed")]
    return reshape.union_relations(named, source_column_name="source_relation")
