"""Column functions: WGS84 geodesy and UTC time helpers, all built from Spark SQL functions."""

from dockflow.functions.geodesy import (
    geodesic,
    geodesic_distance,
    valid_point,
)
from dockflow.functions.timecols import (
    hour_of_day,
    minutes_between,
    utc_day,
    utc_hour,
)

__all__ = [
    "geodesic", "geodesic_distance", "hour_of_day", "minutes_between", "utc_day",
    "utc_hour", "valid_point",
]
