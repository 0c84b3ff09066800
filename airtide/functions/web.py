"""URL parts, done with plain string functions.

``parse_url`` is not used: it needs a scheme, drops the port and keeps the
path's leading slash, while landing-feed reports want the host with its port,
schemeless URLs accepted and paths without a leading slash.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from airtide.functions._util import as_col

# Scheme prefixes removed before the host is cut out.
HOST_PREFIXES = ("android-app://", "http://", "https://")


def _strip(c: Column, prefixes) -> Column:
    for p in prefixes:
        c = F.replace(c, F.lit(p), F.lit(""))
    return c


def url_host(c) -> Column:
    """Host (and port) of a URL, with or without a scheme."""
    bare = _strip(as_col(c), HOST_PREFIXES)
    return F.split_part(F.split_part(bare, F.lit("/"), F.lit(1)), F.lit("?"), F.lit(1))


def url_path(c) -> Column:
    """Path after the host, without the leading slash and the query; a fragment stays.

    A bare host gives the host itself; a host followed only by a query gives ''.
    """
    bare_host = F.regexp_extract(as_col(c), r"^(?:[A-Za-z][A-Za-z0-9+.-]*://)?([^/?]+)\z", 1)
    path = F.regexp_extract(as_col(c), r"^(?:[A-Za-z][A-Za-z0-9+.-]*://)?[^/?]*/?([^?]*)", 1)
    return F.when(bare_host != "", bare_host).otherwise(path)


def url_parameter(c, name: str) -> Column:
    """Raw text between the first '<name>=' and the next '&'; NULL when absent or empty.

    It is a substring match, so 'id' also matches 'user_id=', and nothing is decoded.
    """
    after = F.split_part(as_col(c), F.lit(f"{name}="), F.lit(2))
    return F.nullif(F.split_part(after, F.lit("&"), F.lit(1)), F.lit(""))
