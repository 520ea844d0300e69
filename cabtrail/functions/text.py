"""Text forms of numbers and points, as the stores and search documents hold them."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def double_text(x: Column) -> Column:
    """Shortest round-trip decimal text with at least one fractional digit.

    Spark's cast gives the JVM's text: ``90.0``, ``1.0E-4``, ``1.0E7``, ``NaN``. Some values
    with an exponent get digits too many there (1e23 as ``9.999999999999999E22``); the first
    of their roundings to 15, 16 and 17 digits that reads back exactly takes their place.
    """
    text = x.cast("string")
    shortest = F.when(~text.contains("E") | (F.length(text) <= 17), text)
    for digits in (15, 16, 17):
        rounded = F.regexp_replace(F.format_string(f"%.{digits - 1}e", x), r"^(-?\d\.\d+?)0*e\+?(-?)0*(\d+)$", "$1E$2$3")
        shortest = shortest.when(rounded.try_cast("double") == x, rounded)
    return shortest.otherwise(text)


def point_line(taxi_id, time, lon, lat, direction, speed, passenger, utc) -> Column:
    """Eight-field CSV line with epoch milliseconds last; it parses back to the same point."""
    c = [F.col(x) if isinstance(x, str) else x
         for x in (taxi_id, time, lon, lat, direction, speed, passenger, utc)]
    return F.concat_ws(",", c[0], c[1], double_text(c[2]), double_text(c[3]),
                       double_text(c[4]), double_text(c[5]), c[6].cast("string"),
                       c[7].cast("string"))


def location_text(lat, lon) -> Column:
    """``lat,lon`` as the search documents write it."""
    lat = F.col(lat) if isinstance(lat, str) else lat
    lon = F.col(lon) if isinstance(lon, str) else lon
    return F.concat(double_text(lat), F.lit(","), double_text(lon))
