"""From text lines to typed points, rejects and feed-quality counts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabtrail.functions.geohash import with_geohash
from cabtrail.functions.parsing import field_columns, parse_time_utc_millis, reject_reason, tokens
from cabtrail.schemas import POINT_COLUMNS, POINT_FIELDS, POINT_WITH_CELL_COLUMNS

COARSE_PRECISION = 4
FINE_PRECISION = 8


def parse_lines(lines: DataFrame, tz: str = "UTC", keep: Sequence[str] = ()) -> DataFrame:
    """Every line with its typed fields and ``reject_reason`` (null when it parses), plus the columns ``keep``.

    Reject reasons, first failing check wins: ``field_count`` (null value
    or not eight tokens once trailing commas are removed), ``bad_time``
    (not a real zero-padded ``yyyy-MM-dd HH:mm:ss``), ``bad_number`` (a
    token 2-6 not a number of its kind), ``bad_coordinate`` (longitude or
    latitude out of range or NaN).

    The split, each field and the reason are separate projections, so
    each is computed once per row. The one-row ``inline`` at the end keeps
    later filters on ``reject_reason`` from being pushed below it, which
    would copy the whole parse into the filter condition.
    """
    fields = field_columns(F.col("_tok"), tz)
    staged = (lines.select("seq", "value", *keep, tokens(F.col("value")).alias("_tok"))
              .select("seq", "value", *keep, *[c.alias(n) for n, c in fields.items()])
              .withColumn("reject_reason", reject_reason()))
    cols = ["seq", "value", *keep, *POINT_FIELDS, "reject_reason"]
    return staged.select(F.inline(F.array(F.struct(*cols))))


def accepted(parsed: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    return parsed.filter(F.col("reject_reason").isNull()).select(*POINT_COLUMNS, *keep)


def rejected(parsed: DataFrame) -> DataFrame:
    return parsed.filter(F.col("reject_reason").isNotNull()).select("seq", "value", "reject_reason")


def parse_to_keep(lines: DataFrame, tz: str = "UTC") -> DataFrame:
    """Every parsed line with its cell, to be stored or cached and then split by :func:`accepted` and :func:`rejected`.

    Only rejected lines keep their text; the fields of the others hold all of theirs.
    """
    text = F.when(F.col("reject_reason").isNotNull(), F.col("value"))
    return with_cell(parse_lines(lines, tz)).withColumn("value", text)


def ingest_points(lines: DataFrame, tz: str = "UTC") -> DataFrame:
    """Typed points of the lines that parse; one row per input row."""
    return accepted(parse_lines(lines, tz))


def with_cell(points: DataFrame, precision: int = COARSE_PRECISION,
              name: str = "cell_id") -> DataFrame:
    """Adds the geohash cell of each point."""
    return with_geohash(points, name, precision)


def ingest_points_with_cell(lines: DataFrame, tz: str = "UTC") -> DataFrame:
    """Typed points plus their 4-character cell: the record every later job uses."""
    return with_cell(ingest_points(lines, tz)).select(*POINT_WITH_CELL_COLUMNS)


def ingest_rejects(lines: DataFrame, tz: str = "UTC") -> DataFrame:
    """Lines that cannot become points, verbatim, with the first reason they fail."""
    return rejected(parse_lines(lines, tz))


def line_quality_report(lines: DataFrame, tz: str = "UTC") -> DataFrame:
    """Messages per outcome (``ok`` or a reject reason); distinct taxis on the ``ok`` row.

    One pass over the lines; the aggregate is partial on the map side so
    only a handful of rows per task reach the shuffle.
    """
    parsed = parse_lines(lines, tz)
    outcome = F.coalesce(F.col("reject_reason"), F.lit("ok"))
    return (parsed.select(outcome.alias("outcome"),
                          F.when(F.col("reject_reason").isNull(), F.col("taxi_id")).alias("_taxi"))
            .groupBy("outcome")
            .agg(F.count(F.lit(1)).alias("n_messages"),
                 F.when(F.col("outcome") == "ok", F.count_distinct("_taxi")).alias("n_taxis")))


def with_event_time(lines: DataFrame, tz: str = "UTC") -> DataFrame:
    """``time`` text of each line, its epoch milliseconds read in ``tz`` and the instant.

    ``utc`` is null unless the text is an exact, real date-time.
    """
    tok = tokens(F.col("value"))
    time = F.when(F.size(tok) >= 2, F.get(tok, 1))
    return (lines.select("seq", time.alias("time"))
            .withColumn("utc", parse_time_utc_millis(F.col("time"), tz))
            .withColumn("event_time", F.timestamp_millis(F.col("utc"))))
