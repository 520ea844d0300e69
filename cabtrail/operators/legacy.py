"""The lenient parser that wrote the older point and segment stores, reproduced to compare with them.

Differences from :mod:`cabtrail.operators.ingest`, all deliberate:

* a number that does not parse leaves it and every later field at the
  record default (0, and no cell), so the record is half filled;
* numbers follow Java's ``Double.valueOf`` (surrounding control characters
  and spaces, ``Infinity``, a ``d``/``f`` suffix) and ``Integer.valueOf``
  (no spaces, no fraction);
* the time is read leniently: unpadded fields are accepted, out-of-range
  months, days, hours, minutes and seconds roll over (30 February is
  1 March), text after the seconds is ignored, and a time that cannot be
  read gives ``utc`` 0;
* the cell is left empty when a coordinate is out of range.

A line with a wrong token count or no text stopped that parser's job;
here it gives a row with ``error = 'invalid_record'`` and empty fields.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cabtrail.functions.geohash import with_geohash
from cabtrail.functions.parsing import tokens

_JAVA_WS = r"[\x00-\x20]"
JAVA_DOUBLE = (rf"^{_JAVA_WS}*[+-]?(NaN|Infinity|(([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?)[fFdD]?)"
               rf"{_JAVA_WS}*$")
JAVA_INT = r"^[+-]?[0-9]+$"
# Greatest month, day, hour, minute and second that are read: each spans about 10,000 years.
MOST = (120_000, 3_650_000, 90_000_000, 5_000_000_000, 300_000_000_000)
LENIENT_TIME = r"^[ \t]*([0-9]+-[0-9]+-[0-9]+ [0-9]+:[0-9]+:[0-9]+)"
# Nearly every number looks like this, and needs no further cleaning.
PLAIN_DOUBLE = r"^-?[0-9]+(\.[0-9]+)?\z"
NUMBERS = ("lon", "lat", "direction", "speed", "passenger")


def _java_double(tok: Column) -> Column:
    cleaned = F.regexp_replace(F.regexp_replace(tok, rf"^{_JAVA_WS}+|{_JAVA_WS}+$", ""), "[fFdD]$", "")
    return F.when(tok.rlike(PLAIN_DOUBLE), tok.try_cast("double")).when(tok.rlike(JAVA_DOUBLE), cleaned.try_cast("double"))


def _java_int(tok: Column) -> Column:
    return F.when(tok.rlike(JAVA_INT), tok.try_cast("int"))


def with_lenient_millis(df: DataFrame, out: str, text: str, tz: str = "UTC") -> DataFrame:
    """Adds ``out``, epoch milliseconds of ``y-M-d H:m:s`` with calendar roll-over; 0 when unreadable or out of range.

    The split, the numbers and their check are separate projections, so each is computed once per row.
    """
    names = [f"_{out}_{i}" for i in range(6)]
    y, mo, d, h, mi, s = part = [F.col(n) for n in names]
    ok = F.coalesce(y.between(1, 9999), F.lit(False))
    for x, most in zip(part[1:], MOST):
        ok = ok & F.coalesce(x <= most, F.lit(False))
    staged = (df.withColumn(f"_{out}", F.split(F.regexp_extract(text, LENIENT_TIME, 1), "[- :]"))
              .select(*df.columns, *[F.get(f"_{out}", F.lit(i)).try_cast("long").alias(n) for i, n in enumerate(names)])
              .withColumn(f"_{out}_ok", ok))
    ok = F.col(f"_{out}_ok")
    first = F.make_date(F.when(ok, y).otherwise(F.lit(1970)).cast("int"), F.lit(1), F.lit(1))
    date = F.date_add(F.add_months(first, F.when(ok, mo - 1).otherwise(F.lit(0)).cast("int")),
                      F.when(ok, d - 1).otherwise(F.lit(0)).cast("int"))
    h, mi, s = (F.when(ok, x).otherwise(F.lit(0)) for x in (h, mi, s))
    millis = (F.unix_date(date).cast("long") * 86400 + h * 3600 + mi * 60 + s) * 1000
    if tz not in ("UTC", "Z", "+00:00"):
        millis = F.unix_millis(F.to_utc_timestamp(F.timestamp_millis(millis), tz))
    return staged.select(*df.columns, F.when(ok, millis).otherwise(F.lit(0)).cast("long").alias(out))


def legacy_parse(lines: DataFrame, tz: str = "UTC") -> DataFrame:
    """Half-filled records as the lenient parser produced them, one row per line.

    Each step is a projection of its own: a token is read once, however many later fields depend on it.
    """
    tok = F.col("_tok")
    valid = tok.isNotNull() & (F.size(tok) == 8)
    parsed = (lines.select("seq", tokens(F.col("value")).alias("_tok"))
              .select("seq", F.when(valid, tok).alias("_tok"))
              .select("seq", tok.isNotNull().alias("_valid"), F.get(tok, F.lit(0)).alias("taxi_id"), F.get(tok, F.lit(1)).alias("time"),
                      *[(_java_int if n == "passenger" else _java_double)(F.get(tok, F.lit(i))).alias(f"_{n}") for i, n in enumerate(NUMBERS, 2)]))
    timed = with_lenient_millis(parsed, "_utc", "time", tz)
    # A number counts only if all numbers before it were read.
    cols, read = [], F.lit(True)
    for n in NUMBERS:
        read = read & F.col(f"_{n}").isNotNull()
        default = F.lit(0) if n == "passenger" else F.lit(0.0)
        cols.append(F.when(F.col("_valid"), F.when(read, F.col(f"_{n}")).otherwise(default)).alias(n))
    staged = timed.select("seq", "taxi_id", "time", *cols,
                          F.when(F.col("_valid"), F.when(read, F.col("_utc")).otherwise(F.lit(0))).cast("long").alias("utc"),
                          (F.col("_valid") & read).alias("_full"),
                          F.when(~F.col("_valid"), F.lit("invalid_record")).alias("error"))
    # NaN coordinates bisect to the lowest cell in the lenient parser; out-of-range ones get no cell.
    in_range = (F.abs("lat") <= 90) & (F.abs("lon") <= 180) | F.isnan("lat") | F.isnan("lon")
    staged = (staged.withColumn("_glat", F.when(F.isnan("lat"), F.lit(-90.0)).otherwise(F.col("lat")))
              .withColumn("_glon", F.when(F.isnan("lon"), F.lit(-180.0)).otherwise(F.col("lon"))))
    coded = with_geohash(staged, "_cell", 4, lat="_glat", lon="_glon")
    return coded.select("seq", "taxi_id", "time", "lon", "lat", "direction", "speed", "passenger", "utc",
                        F.when(F.col("_full") & in_range, F.col("_cell")).alias("cell_id"), "error")
