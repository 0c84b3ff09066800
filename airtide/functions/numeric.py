"""Numeric helpers: lenient JSON numbers, rounding, NULL-safe arithmetic, histograms."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from airtide.functions._util import as_col

# A decimal number, optionally signed, with an optional exponent; surrounding
# white space is allowed (' 2.5 ' counts).
DECIMAL_TEXT = r"^\s*[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\s*$"

# Spark renders a bare JSON NaN token, read into a string field, as the quoted
# text '"NaN"'; a JSON string "NaN" arrives as plain 'NaN'.
_BARE_NAN = '"NaN"'


def json_number(c, keep_nan: bool = False) -> Column:
    """Element text of a JSON array or object read as ``string``, to a double.

    JSON numbers and strings holding a decimal number become that double.
    A bare ``NaN`` token becomes NaN when ``keep_nan`` is set and NULL
    otherwise. Every other value (``"n/a"``, ``"-"``, nested objects, NULL)
    becomes NULL. Reading elements as text first keeps one quoted number
    from nulling a whole ``array<double>``.
    """
    c = as_col(c)
    number = F.when(c.rlike(DECIMAL_TEXT), F.trim(c).try_cast("double"))
    if keep_nan:
        return F.when(c == F.lit(_BARE_NAN), F.lit(float("nan"))).otherwise(number)
    return number


def round_measure(c, scale: int = 2) -> Column:
    """Round a double half away from zero (1.005 gives 1.01)."""
    return F.round(as_col(c), scale)


def to_decimal2(c) -> Column:
    """Two-place decimal, rounded half away from zero; NULL, NaN or overflow give NULL."""
    return as_col(c).try_cast("decimal(18,2)")


def safe_add(cols) -> Column:
    """Sum with NULL taken as 0, so an all-NULL row sums to 0."""
    return reduce(lambda a, b: a + b, [F.coalesce(as_col(c), F.lit(0)) for c in cols])


def safe_subtract(cols) -> Column:
    """Left-to-right difference with NULL taken as 0."""
    return reduce(lambda a, b: a - b, [F.coalesce(as_col(c), F.lit(0)) for c in cols])


def safe_divide(numerator, denominator) -> Column:
    """True division that is NULL when the denominator is 0 or either side is NULL."""
    return F.try_divide(as_col(numerator), as_col(denominator))


def width_bucket(expr, min_value, max_value, num_buckets) -> Column:
    """Equal-width bucket: 1..n inside [min, max), 0 below, n + 1 at or above max.

    A value on an inner edge belongs to the upper bucket.
    """
    return F.width_bucket(as_col(expr), _value(min_value), _value(max_value), _value(num_buckets))


def _value(v) -> Column:
    return v if isinstance(v, Column) else F.lit(v)
