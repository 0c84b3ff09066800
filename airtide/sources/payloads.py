"""Parsing landed web-service replies under declared schemas.

Every landed reply is one feed row (fetch id, request city, times, URL,
HTTP status and body text). Bodies are parsed with ``from_json`` on the
executors, so no reply passes through the Spark driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: A text is followed by this object in an array. Only one whole object gives an array of two, not a cut one, nor two
#: in a row, nor one with other text after it.
_FOLLOWED = "array<struct<status: string>>"


def is_json_object(body) -> Column:
    """True when the text is one JSON object and nothing else; false for NULL."""
    body = F.col(body) if isinstance(body, str) else body
    both = F.from_json(F.concat(F.lit("["), body, F.lit(",{}]")), _FOLLOWED)
    return F.coalesce(F.size(both) == 2, F.lit(False))


def parse_body(body, schema: T.StructType) -> Column:
    """Parse reply text under ``schema`` (all fields nullable).

    NULL unless the text is a JSON object. A field that holds something else
    than the schema describes is NULL.
    """
    body = F.col(body) if isinstance(body, str) else body
    return F.when(is_json_object(body), F.from_json(body, schema))


def json_text(value: Column) -> Column:
    """The text of a field declared as ``variant``; NULL when the reply holds no JSON string there."""
    return F.when(F.schema_of_variant(value) == "STRING", F.try_variant_get(value, "$", "string"))


def read_payloads(feed: DataFrame, schema: T.StructType, body: str = "body", alias: str = "payload") -> DataFrame:
    """Add the parsed reply as a struct column ``alias``; an empty feed gives an empty typed frame."""
    return feed.withColumn(alias, parse_body(body, schema))


def distinct_fetches(feed: DataFrame) -> DataFrame:
    """One row per fetch id. Redelivered replies are identical copies, so any copy will do.

    Partial aggregation collapses copies inside each input partition before
    the shuffle, so a fetch delivered very many times does not overload one task.
    """
    return feed.dropDuplicates(["fetch_id"])

