"""Wall-clock time handling.

All reading times are local wall-clock times without a zone
(``timestamp_ntz``), so the day of a reading is its local calendar day and no
session time zone can shift it. Parsing goes through ``try_cast`` behind an
exact pattern guard: a malformed or impossible time becomes NULL instead of
failing the job under ANSI mode.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from airtide.functions._util import as_col

# Forecast replies: 'yyyy-MM-ddTHH:mm', optionally followed by ':ss'.
WEATHER_TIME_PATTERN = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}(:\d{2})?\z"
# Air-quality replies: exactly 'yyyy-MM-dd HH:mm:ss'.
AQI_TIME_PATTERN = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\z"


def _guarded_ntz(c: Column, pattern: str) -> Column:
    return F.when(c.rlike(pattern), c.try_cast("timestamp_ntz"))


def parse_weather_time(c) -> Column:
    """Forecast hour text to a wall-clock timestamp; anything else is NULL."""
    return _guarded_ntz(as_col(c), WEATHER_TIME_PATTERN)


def parse_aqi_time(c) -> Column:
    """Air-quality time text, strict pattern, to a wall-clock timestamp; anything else is NULL."""
    return _guarded_ntz(as_col(c), AQI_TIME_PATTERN)


def parse_timestamp(c, strict: bool = False) -> Column:
    """Lenient forecast-style parse, or (``strict``) exactly 'yyyy-MM-dd HH:mm:ss'; bad text is NULL."""
    return parse_aqi_time(c) if strict else parse_weather_time(c)


def day_bucket(c) -> Column:
    """Midnight of the wall-clock day, still as ``timestamp_ntz``.

    ``date_trunc`` would return a zoned timestamp, so the value goes through
    a DATE instead.
    """
    return as_col(c).cast("date").cast("timestamp_ntz")
