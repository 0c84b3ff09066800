"""Surrogate keys: a stable hash of a row's natural key."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from airtide.functions._util import as_col

# Text that stands for a NULL field inside the hashed string, so that NULL and
# the empty string hash differently.
DEFAULT_NULL_TEXT = "_surrogate_key_null_"


def surrogate_key(cols, null_text: str | None = DEFAULT_NULL_TEXT) -> Column:
    """MD5 (32 lower-case hex digits) of the fields as text, joined by '-'.

    Fields are cast to string; callers format timestamps and doubles
    explicitly when the text must be stable across engines. With
    ``null_text=None`` a NULL field contributes the empty string.
    """
    filler = F.lit("" if null_text is None else null_text)
    parts = [F.coalesce(as_col(c).cast("string"), filler) for c in cols]
    return F.md5(F.concat_ws("-", *parts))
