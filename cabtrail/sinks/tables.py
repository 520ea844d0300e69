"""Keyed Parquet tables: what each stores, how it is written and how it is read back.

Every table has a unique key and keeps one row per key, the greatest
``seq`` winning. Batch jobs compute a table from their whole input and
write it partitioned by day (``overwrite`` replaces it whole, ``ignore``
keeps an existing one, ``append`` adds a version that readers resolve).
Streams add one ``batch_id=N`` folder per micro-batch, overwritten on
replay, and readers resolve the key across folders, so a replayed or
resumed batch changes nothing.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cabtrail.functions.geohash import with_geohash
from cabtrail.functions.text import point_line
from cabtrail.functions.timekeys import DAY_FORMAT, big_endian_long, format_millis
from cabtrail.operators.ingest import FINE_PRECISION
from cabtrail.schemas import SEGMENT_POINT


@dataclass(frozen=True)
class TableSpec:
    """Layout of a stored table: columns in order, unique key, sort order inside files.

    Of the rows of a key, the greatest in ``order`` counts.
    """
    name: str
    schema: T.StructType
    key: tuple[str, ...]
    sort: tuple[str, ...]
    partition: str | None = "day"
    order: tuple[str, ...] = ("seq",)

    @property
    def columns(self) -> list[str]:
        return [f.name for f in self.schema.fields]


_TYPES = {"string": T.StringType(), "bigint": T.LongType(), "int": T.IntegerType(),
          "double": T.DoubleType(), "binary": T.BinaryType()}


def _schema(ddl: str) -> T.StructType:
    """``name type, ...`` with flat types, built without a running session."""
    fields = []
    for part in ddl.split(","):
        name, typ = part.split()
        fields.append(T.StructField(name, _TYPES[typ]))
    return T.StructType(fields)


POINT_TABLE = TableSpec(
    "point_table",
    _schema("day string, cell8 string, utc bigint, taxi_id string, row_key string, seq bigint, line string"),
    key=("cell8", "utc", "taxi_id"), sort=("cell8", "utc"))
SEGMENT_TABLE = TableSpec(
    "segment_table",
    T.StructType(_schema("day string, code string, taxi_id string, n_points int").fields
                 + [T.StructField("points", T.ArrayType(SEGMENT_POINT))]),
    key=("code", "taxi_id"), sort=("code", "taxi_id"))
#: Segments with only the points that tell their path; ``pos`` is a point's place in the whole segment.
THINNED_SEGMENTS = TableSpec(
    "thinned_segments",
    T.StructType(SEGMENT_TABLE.schema.fields[:-1]
                 + [T.StructField("points", T.ArrayType(T.StructType([T.StructField("pos", T.IntegerType()), *SEGMENT_POINT.fields])))]),
    key=("code", "taxi_id"), sort=("code", "taxi_id"))
CELL_MINUTE_TABLE = TableSpec(
    "cell_minute_table",
    _schema("day string, row_key string, qualifier string, seq bigint, traj_id string, lon double, lat double, utc bigint"),
    key=("row_key", "qualifier"), sort=("row_key", "qualifier"))
DAILY_TRAJECTORY_TABLE = TableSpec(
    "daily_trajectory_table",
    _schema("row_key string, qualifier binary, day string, taxi_id string, utc bigint, seq bigint, "
            "time string, lon double, lat double, direction double, speed double, passenger int, cell_id string"),
    key=("row_key", "qualifier"), sort=("taxi_id", "utc"))
FIRST_POINT_SAMPLE = TableSpec(
    "first_point_sample",
    _schema("day string, row_key string, taxi_id string, seq bigint, traj_id string, lon double, lat double, utc bigint"),
    key=("row_key", "taxi_id"), sort=("row_key", "taxi_id"))

FLEET_STATUS = TableSpec(
    "fleet_status",
    _schema("vehicle_id string, taxi_id string, seq bigint, utc bigint, lon double, lat double, speed double, passenger int, cell_id string"),
    key=("vehicle_id",), sort=("vehicle_id",), partition=None, order=("utc", "seq"))


def latest_by_seq(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """One row per key, the one with the greatest ``seq`` (map-side partial aggregate)."""
    others = [c for c in df.columns if c not in key]
    best = F.max_by(F.struct(*others), F.col("seq")).alias("_b")
    return df.groupBy(*key).agg(best).select(*key, *[F.col(f"_b.{c}").alias(c) for c in others])


def point_table_rows(points: DataFrame) -> DataFrame:
    """Open-fence points keyed by (cell8, utc, taxi_id), the last arrival winning."""
    keyed = with_geohash(points, "cell8", FINE_PRECISION)
    fields = ["seq", "time", "lon", "lat", "direction", "speed", "passenger"]
    best = latest_by_seq(keyed.select("cell8", "utc", "taxi_id", *fields), ["cell8", "utc", "taxi_id"])
    return best.select(
        format_millis("utc", DAY_FORMAT).alias("day"), "cell8", "utc", "taxi_id",
        F.concat(F.col("cell8"), F.col("utc").cast("string")).alias("row_key"), "seq",
        point_line("taxi_id", "time", "lon", "lat", "direction", "speed", "passenger", "utc").alias("line"))


def cell_minute_rows(slim: DataFrame) -> DataFrame:
    """Slim points (with ``taxi_id``) keyed by (row_key, taxi id + utc)."""
    keyed = slim.withColumn("qualifier", F.concat(F.col("taxi_id"), F.col("utc").cast("string")))
    best = latest_by_seq(keyed.select("row_key", "qualifier", "seq", "traj_id", "lon", "lat", "utc"),
                         ["row_key", "qualifier"])
    return best.select(format_millis("utc", DAY_FORMAT).alias("day"), *CELL_MINUTE_TABLE.columns[1:])


def daily_trajectory_rows(points: DataFrame) -> DataFrame:
    """One stored point per (day, taxi_id, utc); row key ``day-taxi``, qualifier big-endian utc."""
    keyed = points.withColumn("day", format_millis("utc", DAY_FORMAT))
    fields = ["seq", "time", "lon", "lat", "direction", "speed", "passenger", "cell_id"]
    best = latest_by_seq(keyed.select("day", "taxi_id", "utc", *fields), ["day", "taxi_id", "utc"])
    return best.select(F.concat(F.col("day"), F.lit("-"), F.col("taxi_id")).alias("row_key"),
                       big_endian_long(F.col("utc")).alias("qualifier"), "day", "taxi_id", "utc",
                       *fields)


def first_point_sample_rows(sample: DataFrame) -> DataFrame:
    return sample.select(format_millis("utc", DAY_FORMAT).alias("day"), *FIRST_POINT_SAMPLE.columns[1:])


def write_table(df: DataFrame, spec: TableSpec, path: str, mode: str = "overwrite") -> None:
    """Write a table partitioned by day, rows sorted by the table's key inside each file.

    Sorting within partitions by (day, key) makes each task write one
    sorted file per day, without a global sort or an extra shuffle.
    """
    if mode not in ("overwrite", "append", "ignore", "error", "errorifexists"):
        raise ValueError(f"unknown write mode {mode!r}")
    folders = [spec.partition] if spec.partition else []
    (df.select(*spec.columns).sortWithinPartitions(*folders, *spec.sort)
     .write.mode(mode).partitionBy(*folders).parquet(path))


def read_table(spark: SparkSession, spec: TableSpec, path: str, resolve: bool = False) -> DataFrame:
    """Read a stored table with its fixed schema.

    With ``resolve`` the key is resolved to the greatest ``seq`` first, as
    needed after appends or per-batch stream writes. Rows without a ``seq``,
    which hold a whole group, resolve to the latest written file.
    """
    df = spark.read.schema(spec.schema).parquet(path)
    if resolve and "seq" not in spec.columns:
        df = df.select(*spec.columns, F.struct("_metadata.file_modification_time", "_metadata.file_name").alias("seq"))
    return latest_by_seq(df, list(spec.key)).select(*spec.columns) if resolve else df.select(*spec.columns)
