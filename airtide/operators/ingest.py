"""From landed replies to typed hourly readings.

The weather reply is column-shaped: five parallel arrays, one element per
hour. The air-quality reply is one object per station and hour holding a
pollutant-to-reading map. Both are flattened with array and struct
functions on the executors (``arrays_zip``, ``posexplode``, ``inline``), never with Python.

Rows the raw tables would refuse are not dropped silently and do not abort a
batch: each gets a list of reasons, and the jobs send them to a quarantine
table (``split_rejects``).
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from airtide.functions import (
    json_number,
    normalize_slug,
    parse_aqi_time,
    parse_weather_time,
    round_measure,
    trim_whitespace,
)
from airtide.schemas import (
    AIR_QUALITY_MAX_LENGTHS,
    AQI_PAYLOAD,
    AQI_UNIT,
    POLLUTANT_KEYS,
    WEATHER_ARRAYS,
    WEATHER_CITY_MAX_LENGTH,
    WEATHER_PAYLOAD,
)
from airtide.sources.payloads import distinct_fetches, json_text, parse_body

REASONS = "reasons"

# Output column of each forecast array, in reply order.
_MEASURES = {
    "temperature_2m": "temperature",
    "relative_humidity_2m": "humidity",
    "windspeed_10m": "windspeed",
    "precipitation": "precipitation",
}


def _good_replies(feed: DataFrame) -> DataFrame:
    return feed.where(F.col("http_status") == 200)


def flatten_hourly(feed: DataFrame, distinct: bool = True, with_city_name: bool = False,
                   with_request_time: bool = False) -> DataFrame:
    """One row per reported hour of every good forecast reply.

    Position ``i`` (1-based) gives a row only while it lies within all five
    arrays, so a ragged reply stops at its shortest array and a reply missing
    an array gives no rows. Measures are lenient JSON numbers; NaN becomes
    NULL. With ``distinct`` the redelivered copies of a reply count once:
    copies are identical, so their small flattened rows are de-duplicated
    rather than their bodies. Loads that keep the newest reading per key can
    skip that shuffle.

    The arrays are zipped, cut to the shortest and exploded by a generator;
    every per-hour conversion is then a plain column expression, so it runs
    in whole-stage generated code rather than inside a lambda.

    With ``with_city_name`` the normalized city is added as ``city_name``,
    computed once per reply rather than once per hour. With
    ``with_request_time`` the city's wall-clock time of the request is added as
    ``requested_local``, NULL when the reply gives no offset from UTC.

    Columns: fetch_id, city, position, time, temperature, humidity, windspeed, precipitation.
    """
    keep = ["fetch_id", "city"] + (["city_name"] if with_city_name else [])
    per_reply = ["fetch_id", "city"] + ([normalize_slug("city").alias("city_name")] if with_city_name else [])
    payload = WEATHER_PAYLOAD
    if with_request_time:
        payload = T.StructType([*WEATHER_PAYLOAD.fields, T.StructField("utc_offset_seconds", T.DoubleType())])
    replies = _good_replies(feed).select(*per_reply, "requested_at", parse_body("body", payload).alias("p"))
    if with_request_time:
        seconds = F.unix_micros("requested_at") / 1_000_000 + F.col("p.utc_offset_seconds")
        local = F.lit("1970-01-01").cast("timestamp_ntz") + F.make_dt_interval(secs=seconds.cast("decimal(18,6)"))
        replies, keep = replies.withColumn("requested_local", local), [*keep, "requested_local"]
    arrays = (
        replies
        .select(*keep, *[F.col(f"p.hourly.{a}").alias(a) for a in WEATHER_ARRAYS])
    )
    cols = [F.col(a) for a in WEATHER_ARRAYS]
    all_present = reduce(lambda x, y: x & y, [c.isNotNull() for c in cols])
    n = F.least(*[F.size(c) for c in cols])
    hours = F.when(all_present, F.slice(F.arrays_zip(*cols), 1, n))
    exploded = arrays.select(*keep, F.posexplode(hours).alias("i", "h"))
    rows = exploded.select(
        *keep,
        (F.col("i") + 1).cast("int").alias("position"),
        F.col("h")["time"].alias("time"),
        *[json_number(F.col("h")[a]).alias(out) for a, out in _MEASURES.items()],
    )
    return rows.dropDuplicates(["fetch_id", "position"]) if distinct else rows


def weather_reasons(timestamp: Column, city: Column) -> Column:
    """Why the raw weather table would refuse a reading, in rule order; empty when it is fine."""
    return F.array_compact(F.array(
        F.when(timestamp.isNull(), F.lit("null_timestamp")),
        F.when(city.isNull() | (city == ""), F.lit("null_city")),
        F.when(F.char_length(city) > WEATHER_CITY_MAX_LENGTH, F.lit("city_too_long")),
    ))


def typed_weather(flat: DataFrame, city: str | None = None) -> DataFrame:
    """Typed readings of flattened hours that have a temperature, each with its refusal reasons.

    ``city`` names one fixed city for every reading (a feed requested for a
    single configured place); by default the request city is used.

    Columns: fetch_id, position, timestamp, city, temperature, humidity,
    windspeed, precipitation, reasons, plus the reply's ``raw_city`` and ``raw_time``
    (and ``requested_local`` if the hours carry it).
    """
    if city is not None:
        city = normalize_slug(F.lit(city))
    else:
        city = F.col("city_name") if "city_name" in flat.columns else normalize_slug("city")
    request_time = [c for c in flat.columns if c == "requested_local"]
    typed = flat.where(F.col("temperature").isNotNull()).select(
        "fetch_id",
        "position",
        parse_weather_time("time").alias("timestamp"),
        city.alias("_city"),
        *[round_measure(m).alias(m) for m in _MEASURES.values()],
        F.col("city").alias("raw_city"),
        F.col("time").alias("raw_time"),
        *request_time,
    )
    # Reasons refer to the computed columns, so the parsing is not repeated for them.
    return typed.select(
        "fetch_id", "position", "timestamp", F.col("_city").alias("city"), *_MEASURES.values(),
        weather_reasons(F.col("timestamp"), F.col("_city")).alias(REASONS), "raw_city", "raw_time", *request_time,
    )


WEATHER_READING_COLUMNS = ("fetch_id", "position", "timestamp", "city", "temperature", "humidity", "windspeed", "precipitation")


def clean_weather(flat: DataFrame, city: str | None = None) -> DataFrame:
    """Readings the raw weather table accepts: parsed time, normalized city, measures to 2 places."""
    typed = typed_weather(flat, city)
    return typed.where(F.size(REASONS) == 0).select(*WEATHER_READING_COLUMNS)


def weather_rejects(flat: DataFrame) -> DataFrame:
    """Flattened hours with a temperature that the raw table would refuse, with every reason."""
    typed = typed_weather(flat)
    return typed.where(F.size(REASONS) > 0).select(
        "fetch_id", "position", F.col("raw_city").alias("city"), F.col("raw_time").alias("time"), REASONS
    )


def flatten_pollutants(feed: DataFrame, distinct: bool = True, keys=POLLUTANT_KEYS) -> DataFrame:
    """One row per reported pollutant reading of every good air-quality reply.

    A reply counts when its status is exactly 'ok' and it carries a time
    text. Only the listed lower-case keys are read; others (co, so2, weather
    codes) are ignored. City is the request slug as a name; the station
    falls back to it when the reply names none. With ``distinct`` the
    readings of redelivered copies count once.

    Columns: fetch_id, timestamp (text), value, pollutant_type, city_name, station_name, unit.
    """
    p = F.col("p")
    parsed = _good_replies(feed).select(
        "fetch_id", normalize_slug("city").alias("city_name"), parse_body("body", AQI_PAYLOAD).alias("p"))
    time = json_text(p["data"]["time"]["s"])
    usable = (p["status"] == "ok") & time.isNotNull()
    station = F.coalesce(p["data"]["city"]["name"], F.col("city_name"))
    # Everything read from the reply travels inside the generated rows, so no later
    # filter can be pushed below the generator and make Spark parse the body twice.
    readings = F.when(usable, F.array(*[
        F.struct(time.alias("timestamp"), F.lit(k.upper()).alias("pollutant_type"),
                 p["data"]["iaqi"][k]["v"].alias("v"), station.alias("station_name"))
        for k in keys]))
    rows = (
        parsed.select("fetch_id", "city_name", F.inline(readings))
        .where(F.col("v").isNotNull())
        .select(
            "fetch_id",
            "timestamp",
            json_number("v", keep_nan=True).alias("value"),
            "pollutant_type",
            "city_name",
            "station_name",
            F.lit(AQI_UNIT).alias("unit"),
        )
    )
    return rows.dropDuplicates(["fetch_id", "pollutant_type"]) if distinct else rows


AIR_QUALITY_READING_COLUMNS = ("fetch_id", "timestamp", "city", "location", "parameter", "value", "unit")


def typed_air_quality(flat: DataFrame) -> DataFrame:
    """Typed readings: strict time pattern, trimmed names, values as read. Not all of them are usable."""
    return flat.select(
        "fetch_id",
        parse_aqi_time("timestamp").alias("timestamp"),
        F.upper(trim_whitespace("city_name")).alias("city"),
        trim_whitespace("station_name").alias("location"),
        F.upper(trim_whitespace("pollutant_type")).alias("parameter"),
        "value",
        "unit",
    )


#: Typed air-quality readings that are kept: a valid time and a finite value of 0 or more.
USABLE_AIR_QUALITY = "timestamp IS NOT NULL AND value IS NOT NULL AND NOT isnan(value) AND value >= 0"


def clean_air_quality(flat: DataFrame) -> DataFrame:
    """Typed readings with a valid time and a finite value of 0 or more (not rounded)."""
    return typed_air_quality(flat).where(USABLE_AIR_QUALITY)


def air_quality_reasons(city: Column, location: Column, parameter: Column, unit: Column) -> Column:
    """Why the raw air-quality table would refuse a reading, in rule order; lengths in characters."""
    limits = AIR_QUALITY_MAX_LENGTHS
    return F.array_compact(F.array(
        F.when(city.isNull() | (city == ""), F.lit("null_city")),
        F.when(F.char_length(city) > limits["city"], F.lit("city_too_long")),
        F.when(F.char_length(location) > limits["location"], F.lit("location_too_long")),
        F.when(F.char_length(parameter) > limits["parameter"], F.lit("parameter_too_long")),
        F.when(F.char_length(unit) > limits["unit"], F.lit("unit_too_long")),
    ))


def with_air_quality_reasons(clean: DataFrame) -> DataFrame:
    c = F.col
    return clean.withColumn(REASONS, air_quality_reasons(c("city"), c("location"), c("parameter"), c("unit")))


def split_rejects(df: DataFrame, reasons: str = REASONS) -> tuple[DataFrame, DataFrame]:
    """Accepted rows (reason column dropped) and rejected rows (with it). Together they are the input."""
    accepted = df.where(F.size(reasons) == 0).drop(reasons)
    rejected = df.where(F.size(reasons) > 0)
    return accepted, rejected


def air_quality_rejects(clean: DataFrame) -> DataFrame:
    """Cleaned readings the raw table would refuse, with every reason."""
    _, rejected = split_rejects(with_air_quality_reasons(clean))
    return rejected.select("fetch_id", "parameter", "city", "location", REASONS)


def payload_rejects(weather_feed: DataFrame, aqi_feed: DataFrame) -> DataFrame:
    """Landed replies of both feeds that yield no readings, with the first reason that applies.

    Columns: feed, fetch_id, city, http_status, reason.
    """
    def common(feed: DataFrame, schema) -> tuple[DataFrame, Column, Column]:
        parsed = feed.withColumn("p", parse_body("body", schema))
        body = F.col("body")
        first = (
            F.when(F.col("http_status").isNull() | (F.col("http_status") != 200), F.lit("http_error"))
            .when(body.isNull() | (body == ""), F.lit("no_body"))
            .when(F.col("p").isNull(), F.lit("malformed_body"))
        )
        return parsed, first, F.col("p")

    w, reason, p = common(weather_feed, WEATHER_PAYLOAD)
    missing = reduce(lambda a, b: a | b, [p["hourly"][a].isNull() for a in WEATHER_ARRAYS])
    weather = w.select(F.lit("weather_feed").alias("feed"), "fetch_id", "city", "http_status",
                       reason.when(missing, F.lit("missing_array")).alias("reason"))

    a, reason, p = common(aqi_feed, AQI_PAYLOAD)
    iaqi, time = p["data"]["iaqi"], p["data"]["time"]["s"]
    no_readings = ~reduce(lambda x, y: x | y, [iaqi[k]["v"].isNotNull() for k in POLLUTANT_KEYS])
    aqi = a.select(
        F.lit("aqi_feed").alias("feed"), "fetch_id", "city", "http_status",
        reason.when(p["status"].isNull() | (p["status"] != "ok"), F.lit("error_status"))
        .when(time.isNull() | F.is_variant_null(time), F.lit("missing_time"))
        .when(F.coalesce(no_readings, F.lit(True)), F.lit("no_readings"))
        .alias("reason"),
    )
    # Redelivered copies are identical, so their one-line outcomes are de-duplicated, not their
    # bodies. Keeping the outcome filter above that aggregation also stops Spark from pushing it
    # below the parse, which would parse every body twice.
    outcomes = distinct_fetches(weather).unionByName(distinct_fetches(aqi))
    return outcomes.where(F.col("reason").isNotNull())


def request_day(requested_at) -> Column:
    """UTC calendar date of an instant, independent of the session time zone."""
    c = F.col(requested_at) if isinstance(requested_at, str) else requested_at
    return F.date_from_unix_date(F.floor(F.unix_micros(c) / F.lit(86_400_000_000)).cast("int"))


def api_failure_rates(weather_feed: DataFrame, aqi_feed: DataFrame) -> DataFrame:
    """Per feed and UTC request day: requests, failed requests and their share.

    A fetch failed on a non-200 status, a missing or non-object body, or
    (air quality) a reply whose status is not exactly 'ok'.
    """
    def rates(feed: DataFrame, name: str, schema, check_status: bool) -> DataFrame:
        parsed = feed.withColumn("p", parse_body("body", schema))
        failed = (F.col("http_status").isNull() | (F.col("http_status") != 200)
                  | F.col("p").isNull())
        if check_status:
            failed = failed | F.col("p")["status"].isNull() | (F.col("p")["status"] != "ok")
        outcomes = distinct_fetches(parsed.select(
            "fetch_id", request_day("requested_at").alias("day"), F.coalesce(failed, F.lit(True)).alias("failed")))
        return outcomes.groupBy(F.lit(name).alias("feed"), "day").agg(
            F.count(F.lit(1)).alias("n_requests"), F.count_if("failed").alias("n_failed"))

    out = rates(weather_feed, "weather_feed", _STATUS_ONLY, False).unionByName(
        rates(aqi_feed, "aqi_feed", _STATUS_ONLY, True)
    )
    return out.withColumn("failure_rate", F.col("n_failed") / F.col("n_requests"))


# Only the reply status is read to assess a reply's health; the parser skips everything else,
# and a body that is not a JSON object is still flagged as unreadable.
_STATUS_ONLY = T.StructType([T.StructField("status", T.StringType(), True)])
