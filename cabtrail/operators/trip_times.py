"""How long an occupied trip takes, learned from past trips.

The model is a table of median minutes by distance and by the pace of the taxi id. The pace tells
ordinary taxis from ids that many units share, whose "trips" jump across the city in seconds.
Medians keep trips with wrong clocks from counting for more than others. Where too few trips are
alike, the distance alone decides, then the median of all trips.

Every trip belongs to one of a few parts. There is a model learned without each part, by which its
own trips are estimated, and one of all trips for new ones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabtrail.functions.distance import great_circle_m

PARTS = 5
#: Names the model that has learned from every part.
ALL = -1
#: Fewer trips than this say nothing about others of their kind.
LEAST_TRIPS = 5
#: Pace of an id without any trip that moved.
UNKNOWN = -1


def _described(trips: DataFrame) -> DataFrame:
    metres = great_circle_m("start_lat", "start_lon", "end_lat", "end_lon")
    return trips.withColumn("metres", metres).withColumn("span", F.round(3 * F.log(F.col("metres") + 10)).cast("int"))


def own_part() -> F.Column:
    return F.pmod(F.xxhash64("start_seq"), F.lit(PARTS)).cast("int")


def with_minutes(trips: DataFrame) -> DataFrame:
    return trips.withColumn("minutes", (F.col("end_utc") - F.col("start_utc")) / 60_000)


def learn_paces(trips: DataFrame) -> DataFrame:
    """``without, taxi_id, pace``: how fast an id's trips are, as a power of two in km/h, for the model without each part."""
    kmh = F.col("metres") * 0.06 / F.col("minutes")
    return (_for_each_model(trips).filter("minutes > 0 and metres > 0").groupBy("without", "taxi_id")
            .agg(F.greatest(F.lit(0), F.round(F.log2(F.percentile_approx(kmh, 0.5))).cast("int")).alias("pace")))


def _for_each_model(trips: DataFrame) -> DataFrame:
    models = F.filter(F.array(*[F.lit(m) for m in (ALL, *range(PARTS))]), lambda m: m != own_part())
    return _described(with_minutes(trips)).withColumn("without", F.explode(models))


def learn_durations(trips: DataFrame, paces: DataFrame) -> DataFrame:
    """``without, span, pace, minutes``: medians by distance and pace, by distance (null pace), and of all (null span)."""
    known = _for_each_model(trips).join(paces, ["without", "taxi_id"], "left").fillna(UNKNOWN, ["pace"])
    return (known.rollup("without", "span", "pace")
            .agg(F.percentile_approx("minutes", 0.5, 10_000).alias("minutes"), F.count(F.lit(1)).alias("n_trips"))
            .filter(F.col("without").isNotNull() & (F.col("span").isNull() | (F.col("n_trips") >= LEAST_TRIPS)))
            .select("without", "span", "pace", "minutes"))


def estimate(trips: DataFrame, paces: DataFrame, durations: DataFrame, without: F.Column | None = None) -> DataFrame:
    """Adds ``minutes_est`` from the taxi id and the positions of start and end; 0 if the model has learned nothing.

    ``without`` names the part whose trips the model must not have seen, by default none.
    """
    asked = (_described(trips).withColumn("without", F.lit(ALL) if without is None else without)
             .join(paces, ["without", "taxi_id"], "left").fillna(UNKNOWN, ["pace"]))
    alike = durations.filter("pace is not null").withColumnRenamed("minutes", "_alike")
    as_far = durations.filter("pace is null and span is not null").select("without", "span", F.col("minutes").alias("_as_far"))
    any_trip = durations.filter("span is null").select("without", F.col("minutes").alias("_any"))
    return (asked.join(alike, ["without", "span", "pace"], "left").join(as_far, ["without", "span"], "left").join(any_trip, "without", "left")
            .withColumn("minutes_est", F.coalesce("_alike", "_as_far", "_any", F.lit(0.0)))
            .select(*trips.columns, "minutes_est"))


def errors(estimated: DataFrame) -> DataFrame:
    """One row: mean error of the estimates on a log scale, beside that of giving every trip the median."""
    median = estimated.agg(F.percentile_approx("minutes", 0.5, 10_000).alias("median"))
    off = lambda guess: F.avg(F.abs(F.log1p(guess) - F.log1p("minutes")))
    return (estimated.join(F.broadcast(median)).agg(F.count(F.lit(1)).alias("n_trips"), off("minutes_est").alias("error"), off("median").alias("median_error")))
