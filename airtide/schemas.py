"""Declared schemas. Nothing in the library infers a schema from data."""

from __future__ import annotations

from pyspark.sql import types as T

_S, _D, _L, _I = T.StringType(), T.DoubleType(), T.LongType(), T.IntegerType()
_NTZ, _TS = T.TimestampNTZType(), T.TimestampType()


def _struct(*fields) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


# Raw hourly weather, as loaded.
WEATHER_HOURLY = _struct(
    ("id", _L), ("timestamp", _NTZ), ("city", _S), ("temperature", _D), ("humidity", _D),
    ("windspeed", _D), ("precipitation", _D), ("created_at", _NTZ),
)

# Raw hourly air-quality readings, as loaded.
AIR_QUALITY = _struct(
    ("id", _L), ("timestamp", _NTZ), ("city", _S), ("location", _S), ("parameter", _S),
    ("value", _D), ("unit", _S), ("created_at", _NTZ),
)

# One landed reply of either web service.
FEED = _struct(
    ("fetch_id", _L), ("city", _S), ("requested_at", _TS), ("landed_at", _TS),
    ("request_url", _S), ("http_status", _I), ("body", _S),
)

# City registry.
LOCATIONS = _struct(
    ("location_id", _L), ("slug", _S), ("name", _S), ("country", _S), ("latitude", _D),
    ("longitude", _D), ("timezone", _S), ("elevation_m", _D), ("added_at", _TS),
)

# The five parallel hourly arrays of a forecast reply. Elements are read as
# text and converted one by one, so a quoted number cannot null a whole array.
WEATHER_ARRAYS = ("time", "temperature_2m", "relative_humidity_2m", "windspeed_10m", "precipitation")
WEATHER_PAYLOAD = T.StructType([
    T.StructField("hourly", T.StructType([T.StructField(a, T.ArrayType(_S), True) for a in WEATHER_ARRAYS]), True),
])

# Pollutants read from an air-quality reply, by their lower-case reply key.
POLLUTANT_KEYS = ("pm25", "pm10", "o3", "no2")
_READING = _struct(("v", _S))
AQI_PAYLOAD = T.StructType([
    T.StructField("status", _S, True),
    T.StructField("data", T.StructType([
        T.StructField("idx", _L, True),
        T.StructField("city", _struct(("name", _S), ("geo", T.ArrayType(_S))), True),
        T.StructField("iaqi", T.StructType([T.StructField(k, _READING, True) for k in POLLUTANT_KEYS]), True),
        # A declared text would also take a number, so this field keeps the type it has in the reply.
        T.StructField("time", _struct(("s", T.VariantType())), True),
    ]), True),
])

# Pollutant codes the project accepts.
ACCEPTED_POLLUTANTS = ("PM25", "PM10", "O3", "NO2", "CO", "SO2")

# Longest text the raw air-quality table stores per column.
AIR_QUALITY_MAX_LENGTHS = {"city": 100, "location": 200, "parameter": 50, "unit": 20}
# Longest city name the raw weather table stores.
WEATHER_CITY_MAX_LENGTH = 100

# Unit written for every air-quality reading.
AQI_UNIT = "µg/m³"
