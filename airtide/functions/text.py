"""Name normalization.

Two trims are in use. SQL-style ``trim`` removes only the space character;
that is what the staging layer applies to stored city and station names.
Ingest strips every kind of white space (tabs, newlines) from the text that
arrives in a reply, and turns the hyphens of request slugs into spaces.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from airtide.functions._util import as_col

# Every character that Unicode counts as white space.
WHITESPACE = "".join(c for c in map(chr, range(0x3001)) if c.isspace())


def trim_spaces(c) -> Column:
    """Remove leading and trailing spaces only (SQL ``TRIM``)."""
    return F.trim(as_col(c))


def trim_whitespace(c) -> Column:
    """Remove leading and trailing white space of any kind."""
    return F.btrim(as_col(c), F.lit(WHITESPACE))


def normalize_name(c) -> Column:
    """Stored city name as the marts group it: spaces trimmed, upper case."""
    return F.upper(trim_spaces(c))


def normalize_slug(c) -> Column:
    """City text from a request slug: hyphens become spaces, white space trimmed, upper case.

    ``'calder-reach '`` and ``'CALDER-REACH'`` both give ``'CALDER REACH'``.
    Inner runs of spaces are kept as they are.
    """
    return F.upper(trim_whitespace(F.translate(as_col(c), "-", " ")))


def slug_from_feed_city(c) -> Column:
    """Registry slug of a feed city: white space trimmed, lower case, spaces become hyphens."""
    return F.translate(F.lower(trim_whitespace(c)), " ", "-")
