"""Parsing of position lines into typed columns.

A line is ``taxi_id,time,lon,lat,direction,speed,passenger,status``.
Trailing commas are removed before splitting, and exactly eight tokens
are required. Each check below is a column expression so the whole parse
stays inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Java's notion of whitespace around a number token.
_WS = r"[ \t\n\x0B\f\r]"
# Exactly zero-padded yyyy-MM-dd HH:mm:ss.
TIME_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$"
# A decimal number: optional sign, digits with optional fraction, optional exponent, or NaN.
DECIMAL_PATTERN = rf"^{_WS}*[+-]?(NaN|([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?){_WS}*$"
# A whole number with optional sign.
INTEGER_PATTERN = rf"^{_WS}*[+-]?[0-9]+{_WS}*$"

REASONS = ("field_count", "bad_time", "bad_number", "bad_coordinate")


def tokens(value: Column) -> Column:
    """Tokens of a line after all trailing commas are removed."""
    return F.split(F.regexp_replace(value, r",+\z", ""), ",", -1)


def parse_double(tok: Column) -> Column:
    """A decimal token as double, or null when it is not a decimal number.

    The pattern admits only ASCII whitespace around the number, which the
    cast trims itself.
    """
    return F.when(tok.rlike(DECIMAL_PATTERN), tok.try_cast("double"))


def parse_int(tok: Column) -> Column:
    """A whole-number token as int, or null when it is not one or overflows."""
    return F.when(tok.rlike(INTEGER_PATTERN), tok.try_cast("int"))


def parse_time_utc_millis(tok: Column, tz: str = "UTC") -> Column:
    """Epoch milliseconds of a zone-less ``yyyy-MM-dd HH:mm:ss`` wall clock in ``tz``.

    Null unless the text is a real calendar date-time in exactly that form:
    no roll-over of invalid days, no missing padding, no ``T``.
    The result does not depend on the session time zone.
    """
    as_utc = F.try_to_timestamp(F.concat(tok, F.lit("Z")), F.lit("yyyy-MM-dd HH:mm:ssX"))
    instant = as_utc if tz in ("UTC", "Z", "+00:00") else F.to_utc_timestamp(as_utc, tz)
    return F.when(tok.rlike(TIME_PATTERN), F.unix_millis(instant))


def field_columns(tok: Column, tz: str = "UTC") -> dict[str, Column]:
    """Typed fields of a token array (null where a token does not parse)."""
    n_ok = tok.isNotNull() & (F.size(tok) == 8)

    def at(i: int) -> Column:
        return F.when(n_ok, F.get(tok, i))

    time = at(1)
    return {
        "_n_ok": n_ok, "taxi_id": at(0), "time": time,
        "lon": parse_double(at(2)), "lat": parse_double(at(3)),
        "direction": parse_double(at(4)), "speed": parse_double(at(5)),
        "passenger": parse_int(at(6)), "utc": parse_time_utc_millis(time, tz),
    }


def reject_reason() -> Column:
    """First failing check over the columns of :func:`field_columns`."""
    lon, lat = F.col("lon"), F.col("lat")
    numbers_ok = (lon.isNotNull() & lat.isNotNull() & F.col("direction").isNotNull()
                  & F.col("speed").isNotNull() & F.col("passenger").isNotNull())
    coords_ok = (~F.isnan(lon) & ~F.isnan(lat) & lon.between(-180.0, 180.0)
                 & lat.between(-90.0, 90.0))
    return (F.when(~F.col("_n_ok"), F.lit("field_count"))
            .when(F.col("utc").isNull(), F.lit("bad_time"))
            .when(~numbers_ok, F.lit("bad_number"))
            .when(~coords_ok, F.lit("bad_coordinate")))
