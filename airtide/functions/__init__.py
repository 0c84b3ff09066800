"""Column expressions shared by every job.

Each function takes and returns a ``pyspark.sql.Column`` built only from
Spark's built-in functions, so it stays inside whole-stage code generation
and never leaves the JVM.
"""

from airtide.functions.geo import haversine_distance
from airtide.functions.keys import surrogate_key
from airtide.functions.numeric import (
    json_number,
    round_measure,
    safe_add,
    safe_divide,
    safe_subtract,
    to_decimal2,
    width_bucket,
)
from airtide.functions.text import normalize_name, normalize_slug, slug_from_feed_city, trim_spaces, trim_whitespace
from airtide.functions.time import day_bucket, parse_aqi_time, parse_timestamp, parse_weather_time
from airtide.functions.web import url_host, url_parameter, url_path

__all__ = [
    "day_bucket",
    "haversine_distance",
    "json_number",
    "normalize_name",
    "normalize_slug",
    "parse_aqi_time",
    "parse_timestamp",
    "parse_weather_time",
    "round_measure",
    "safe_add",
    "safe_divide",
    "safe_subtract",
    "slug_from_feed_city",
    "surrogate_key",
    "to_decimal2",
    "trim_spaces",
    "trim_whitespace",
    "url_host",
    "url_parameter",
    "url_path",
    "width_bucket",
]
