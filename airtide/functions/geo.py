"""Great-circle distance."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from airtide.functions._util import as_col

# Earth radius in miles, and miles-to-kilometres factor, as the dashboards use them.
EARTH_RADIUS_MILES = 3961.0
KM_PER_MILE = 1.60934


def haversine_distance(lat1, lon1, lat2, lon2, unit: str = "mi") -> Column:
    """Haversine distance between two points given in degrees, in miles or kilometres."""
    if unit not in ("mi", "km"):
        raise ValueError(f"unit must be 'mi' or 'km', not {unit!r}")
    p1, p2 = F.radians(as_col(lat1)), F.radians(as_col(lat2))
    half_dlat = (p2 - p1) / 2
    half_dlon = F.radians(as_col(lon2) - as_col(lon1)) / 2
    h = F.pow(F.sin(half_dlat), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(half_dlon), 2)
    miles = 2 * EARTH_RADIUS_MILES * F.asin(F.sqrt(h))
    return miles * KM_PER_MILE if unit == "km" else miles
