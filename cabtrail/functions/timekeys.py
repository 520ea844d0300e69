"""Time labels and storage keys.

Epoch milliseconds are formatted through ``TIMESTAMP_NTZ`` arithmetic so
the labels never depend on the session time zone; a ``tz`` argument
shifts the wall clock where a caller needs local labels.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


SECOND_FORMAT = "yyyyMMddHHmmss"
MINUTE_FORMAT = "yyyyMMddHHmm"
HOUR_FORMAT = "yyyyMMddHH"
DAY_FORMAT = "yyyyMMdd"
LINE_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"

HALF_HOUR_MS = 30 * 60 * 1000
MINUTE_MS = 60 * 1000
DAY_MS = 24 * 60 * 60 * 1000


def _c(x) -> Column:
    return F.col(x) if isinstance(x, str) else x


def wall_clock(utc: Column | str, tz: str = "UTC") -> Column:
    """``TIMESTAMP_NTZ`` wall clock of epoch milliseconds in ``tz``."""
    utc = _c(utc)
    days = F.floor(utc / F.lit(DAY_MS))
    rest = utc - days * F.lit(DAY_MS)
    ntz = F.expr("TIMESTAMP_NTZ'1970-01-01 00:00:00'") + F.make_dt_interval(
        days.cast("int"), F.lit(0), F.lit(0), (rest.cast("decimal(18,3)") / F.lit(1000)))
    if tz not in ("UTC", "Z", "+00:00"):
        ntz = F.convert_timezone(F.lit("UTC"), F.lit(tz), ntz)
    return ntz


def format_millis(utc: Column | str, pattern: str, tz: str = "UTC") -> Column:
    """Epoch milliseconds formatted with a datetime pattern in ``tz``."""
    return F.date_format(wall_clock(utc, tz), pattern)


def time_label(utc: Column | str, pattern: str, tz: str = "UTC") -> Column:
    """Like :func:`format_millis`, but 0 (an unparsed time) gives the empty string."""
    utc = _c(utc)
    return F.when(utc == 0, F.lit("")).otherwise(format_millis(utc, pattern, tz))


def window_start(utc: Column | str, size_ms: int) -> Column:
    """Start of the epoch-aligned window of ``size_ms`` that holds ``utc``."""
    utc = _c(utc)
    return utc - F.pmod(utc, F.lit(size_ms))


def segment_code(utc: Column | str, cell: Column | str, size_ms: int = HALF_HOUR_MS) -> Column:
    """Window start as ``yyyyMMddHHmmss`` followed by the cell."""
    return F.concat(format_millis(window_start(utc, size_ms), SECOND_FORMAT), _c(cell))


def big_endian_long(x: Column | str) -> Column:
    """A long as its 8 big-endian bytes."""
    return F.unhex(F.lpad(F.hex(_c(x).cast("long")), 16, "0"))


def minute_key(cell, utc) -> Column:
    return F.concat(_c(cell), format_millis(utc, MINUTE_FORMAT))


def taxi_time_qualifier(taxi_id, utc) -> Column:
    return F.concat(_c(taxi_id), _c(utc).cast("string"))


def day_key(taxi_id, utc) -> Column:
    return F.concat(format_millis(utc, DAY_FORMAT), F.lit("-"), _c(taxi_id))
