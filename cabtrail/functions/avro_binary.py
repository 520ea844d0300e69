"""Bare Avro binary encoding (no container header, no framing) as column expressions.

Per the Avro specification: ``int`` and ``long`` are zig-zag varints,
``double`` is 8 bytes little-endian IEEE 754, ``string`` is a zig-zag
varint byte length followed by UTF-8, an array is written as one block
(item count, items, then a zero count), and a record is its fields in
schema order. Each helper returns upper-case hex text; :func:`payload`
turns the concatenation into ``binary``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(x) -> Column:
    return F.col(x) if isinstance(x, str) else x


def _byte_hex(b: Column) -> Column:
    return F.lpad(F.hex(b), 2, "0")


def zigzag(n: Column) -> Column:
    """Zig-zag map of a signed long (the result is read as unsigned)."""
    n = n.cast("long")
    return F.shiftleft(n, 1).bitwiseXOR(F.shiftright(n, 63))


def varint_hex(unsigned: Column) -> Column:
    """Little-endian base-128 varint of an unsigned 64-bit value."""
    parts = []
    for k in range(10):
        rest = F.shiftrightunsigned(unsigned, 7 * k)
        if k < 9:
            more = F.shiftrightunsigned(unsigned, 7 * (k + 1)) != 0
            byte = rest.bitwiseAND(F.lit(127)).bitwiseOR(F.when(more, F.lit(128)).otherwise(F.lit(0)))
        else:
            byte = rest
        h = _byte_hex(byte)
        parts.append(h if k == 0 else F.when(rest != 0, h).otherwise(F.lit("")))
    return F.concat(*parts)


def long_hex(x) -> Column:
    """Avro ``long`` (and ``int``, whose encoding is the same for the same value)."""
    return varint_hex(zigzag(_c(x)))


def double_bits(x) -> Column:
    """IEEE 754 bits of a double as a long, computed arithmetically so it stays in generated code.

    Finite values: exponent from ``log2`` corrected against exact powers of
    two, mantissa by exact scaling; subnormals scale by 2^1074 in two exact
    steps. NaN gives the canonical quiet NaN; the sign is read from the
    value's text so that -0.0 keeps its sign.
    """
    x = _c(x).cast("double")
    a = F.abs(x)
    e0 = F.floor(F.log2(a))
    e = (F.when(F.pow(F.lit(2.0), e0) > a, e0 - 1)
         .when(F.pow(F.lit(2.0), e0 + 1) <= a, e0 + 1).otherwise(e0))
    normal = (F.shiftleft((e + 1023).cast("long"), 52)
              + ((a / F.pow(F.lit(2.0), e) - 1.0) * F.lit(2.0 ** 52)).cast("long"))
    subnormal = (a * F.lit(2.0 ** 1022) * F.lit(2.0 ** 52)).cast("long")
    magnitude = (F.when(F.isnan(x), F.lit(0x7FF8000000000000))
                 .when(a == float("inf"), F.lit(0x7FF0000000000000))
                 .when(a == 0.0, F.lit(0))
                 .when(a < F.lit(2.0 ** -1022), subnormal)
                 .otherwise(normal))
    negative = x.cast("string").startswith("-")
    return F.when(negative, magnitude.bitwiseOR(F.lit(-(1 << 63)))).otherwise(magnitude)


def double_hex(x) -> Column:
    """Avro ``double``: the raw IEEE 754 bits, least significant byte first."""
    big_endian = F.lpad(F.hex(double_bits(x)), 16, "0")
    # Reversing the text reverses the nibbles; swapping each pair back gives the bytes reversed.
    return F.regexp_replace(F.reverse(big_endian), "(.)(.)", "$2$1")


def string_hex(s) -> Column:
    """Avro ``string``: byte length, then the UTF-8 bytes."""
    s = _c(s)
    return F.concat(long_hex(F.octet_length(s)), F.hex(s))


def point_record_hex(taxi_id, time, lon, lat, direction, speed, passenger, utc, cell_id) -> Column:
    """The stored point record: taxiId, time, lon, lat, direction, speed, passenger, utc, cellID."""
    return F.concat(string_hex(taxi_id), string_hex(time), double_hex(lon), double_hex(lat),
                    double_hex(direction), double_hex(speed), long_hex(passenger),
                    long_hex(utc), string_hex(cell_id))


def simple_point_record_hex(traj_id, lon, lat, utc) -> Column:
    """The slim point record: trajId, lon, lat, utc."""
    return F.concat(string_hex(traj_id), double_hex(lon), double_hex(lat), long_hex(utc))


def segment_record_hex(points, code, taxi_id) -> Column:
    """The segment record: points (one array block), code, taxiID."""
    points = _c(points)
    items = F.array_join(F.transform(points, lambda p: point_record_hex(
        p["taxi_id"], p["time"], p["lon"], p["lat"], p["direction"], p["speed"],
        p["passenger"], p["utc"], p["cell_id"])), "")
    block = F.when(F.size(points) > 0,
                   F.concat(long_hex(F.size(points)), items, F.lit("00"))).otherwise(F.lit("00"))
    return F.concat(block, string_hex(code), string_hex(taxi_id))


def payload(hex_text: Column) -> Column:
    return F.unhex(hex_text)
