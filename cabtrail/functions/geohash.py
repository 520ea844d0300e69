"""Geohash cells as native column expressions.

The standard geohash bisects longitude over [-180, 180] and latitude over
[-90, 90], alternating and starting with longitude; a value on a
midpoint takes the upper half. Instead of bisecting bit by bit, each axis
index is computed with ``floor`` and then corrected against the exact
cell edges (edges are dyadic fractions of the span, so the comparisons
are exact in double precision). The two indexes are interleaved with the
usual bit-spreading masks and cut into 5-bit characters.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The geohash base-32 alphabet, in digit order.
BASE32 = "0123456789bcdefghjkmnpqrstuvwxyz"

MAX_PRECISION = 12


def _raw_index(v: Column, half_span: float, bits: int) -> Column:
    n = 1 << bits
    raw = F.floor((v + F.lit(half_span)) / F.lit(2.0 * half_span) * F.lit(float(n)))
    return F.least(F.greatest(raw, F.lit(0)), F.lit(n - 1))


def _corrected_index(v: Column, i0: Column, half_span: float, bits: int) -> Column:
    """Moves the floor estimate across a cell edge it missed through rounding."""
    n = 1 << bits
    step = 2.0 * half_span / n
    lower = i0.cast("double") * F.lit(step) - F.lit(half_span)
    upper = (i0 + 1).cast("double") * F.lit(step) - F.lit(half_span)
    return (F.when(v < lower, i0 - 1)
            .when((i0 < n - 1) & (v >= upper), i0 + 1)
            .otherwise(i0)).cast("long")


def _bit(x: Column, k: int) -> Column:
    return F.shiftright(x, k).bitwiseAND(F.lit(1))


def _chars(lon_i: Column, lat_i: Column, precision: int) -> list[Column]:
    """Base-32 characters of the interleaved bits, longitude first."""
    total = 5 * precision
    lon_bits = (total + 1) // 2
    lat_bits = total // 2
    alphabet = F.lit(BASE32)
    chars = []
    for k in range(precision):
        value = None
        for j in range(5 * k, 5 * k + 5):
            bit = _bit(lon_i, lon_bits - 1 - j // 2) if j % 2 == 0 else _bit(lat_i, lat_bits - 1 - j // 2)
            term = F.shiftleft(bit, 5 * k + 4 - j)
            value = term if value is None else value.bitwiseOR(term)
        chars.append(F.substr(alphabet, value + 1, F.lit(1)))
    return chars


def with_geohash(df: DataFrame, out: str, precision: int, lat: str = "lat",
                 lon: str = "lon") -> DataFrame:
    """Adds ``out``, the ``precision``-character geohash of (lat, lon).

    Null when either coordinate is null or NaN; values beyond the range
    fall in the first or last cell. The index estimate, its correction and
    the characters are separate projections, so each intermediate value is
    computed once per row and the generated code stays small.
    """
    if not 1 <= precision <= MAX_PRECISION:
        raise ValueError(f"precision must be 1..{MAX_PRECISION}")
    total = 5 * precision
    lon_bits, lat_bits = (total + 1) // 2, total // 2
    la, lo = F.col(lat), F.col(lon)
    valid = la.isNotNull() & lo.isNotNull() & ~F.isnan(la) & ~F.isnan(lo)
    staged = (df.withColumn("_gh_lo0", _raw_index(lo, 180.0, lon_bits))
              .withColumn("_gh_la0", _raw_index(la, 90.0, lat_bits))
              .withColumn("_gh_lo", _corrected_index(lo, F.col("_gh_lo0"), 180.0, lon_bits))
              .withColumn("_gh_la", _corrected_index(la, F.col("_gh_la0"), 90.0, lat_bits)))
    code = F.when(valid, F.concat(*_chars(F.col("_gh_lo"), F.col("_gh_la"), precision)))
    return staged.withColumn(out, code).drop("_gh_lo0", "_gh_la0", "_gh_lo", "_gh_la")


def cell_text(lon_index: str, lat_index: str, precision: int) -> Column:
    """The cells at places of the grid that ``precision`` characters span."""
    return F.concat(*_chars(F.col(lon_index), F.col(lat_index), precision))


def cell_name(lon_index: int, lat_index: int, precision: int) -> str:
    """The cell at a place of the grid that ``precision`` characters span."""
    bits, lon_bits = 5 * precision, (5 * precision + 1) // 2
    number = 0
    for at in range(bits):  # longitude and latitude take turns, longitude first
        index, left = (lon_index, lon_bits - 1 - at // 2) if at % 2 == 0 else (lat_index, bits // 2 - 1 - at // 2)
        number = number << 1 | index >> left & 1
    return "".join(BASE32[number >> 5 * k & 31] for k in reversed(range(precision)))


def grid_span(low: float, high: float, half_span: float, bits: int) -> range:
    """Indexes of the grid's rows or columns that a span of degrees touches."""
    cells = 1 << bits
    index = lambda v: min(cells - 1, max(0, int((v + half_span) / (2 * half_span) * cells)))
    return range(index(low), index(high) + 1)


def covering_cells(min_lon: float, max_lon: float, min_lat: float, max_lat: float, most: int = 64) -> list[str]:
    """At most ``most`` cells that cover an area, as small as that allows. All cells (``""``) if one character is too fine."""
    found = [""]
    for precision in range(1, MAX_PRECISION + 1):
        bits = 5 * precision
        columns, rows = grid_span(min_lon, max_lon, 180.0, (bits + 1) // 2), grid_span(min_lat, max_lat, 90.0, bits // 2)
        if len(columns) * len(rows) > most:
            break
        found = [cell_name(x, y, precision) for x in columns for y in rows]
    return found
