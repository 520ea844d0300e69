from pyspark.sql import functions as F

from cabtrail.operators.ingest import ingest_points, line_quality_report, parse_lines, with_event_time
from cabtrail.operators.legacy import legacy_parse

BASE = "T1,2024-01-01 08:00:00,114.36,30.53,90,30,1,x"


def _reasons(spark, values):
    rows = [(i, v) for i, v in enumerate(values)]
    df = parse_lines(spark.createDataFrame(rows, "seq long, value string"))
    return {r.seq: r.reject_reason for r in df.collect()}


def test_base_line_parses(spark):
    df = ingest_points(spark.createDataFrame([(1, BASE)], "seq long, value string"))
    r = df.collect()[0]
    assert (r.taxi_id, r.time, r.lon, r.lat, r.direction, r.speed, r.passenger, r.utc) == \
        ("T1", "2024-01-01 08:00:00", 114.36, 30.53, 90.0, 30.0, 1, 1704096000000)


def test_reject_reasons_first_failing_check(spark):
    values = [
        BASE,                                          # ok
        BASE + ",",                                    # trailing comma removed
        BASE + ",,,",                                  # several trailing commas
        BASE[:-2],                                     # 7 tokens
        BASE + ",y",                                   # 9 tokens
        "garbage",                                     # one token
        None,                                          # empty message
        "taxi_id,time,lon,lat,direction,speed,passenger,status",   # header line
        BASE.replace("2024-01-01 08:00:00", "2024-02-30 08:00:00"),
        BASE.replace("2024-01-01 08:00:00", "2024-1-1 8:0:0"),
        BASE.replace("2024-01-01 08:00:00", "2024-01-01T08:00:00"),
        BASE.replace("114.36", "abc"),
        BASE.replace(",1,x", ",1.0,x"),
        BASE.replace(",1,x", ", 1,x"),                 # leading space allowed
        BASE.replace(",30,1", ",NaN,1"),               # NaN speed is a number
        BASE.replace("30.53", "95"),
        BASE.replace("114.36", "NaN"),
        BASE.replace(",1,x", ",99999999999,x"),        # passenger overflows int
        BASE.replace("2024-01-01 08:00:00", "2024-02-30 08:00:00").replace("114.36", "abc"),
        "﻿T1,2024-01-01 08:00:00,114.36,30.53,90,30,1,x",   # byte-order mark kept in the id
    ]
    got = _reasons(spark, values)
    expected = [None, None, None, "field_count", "field_count", "field_count", "field_count",
                "bad_time", "bad_time", "bad_time", "bad_time", "bad_number", "bad_number", None,
                None, "bad_coordinate", "bad_coordinate", "bad_number", "bad_time", None]
    assert [got[i] for i in range(len(values))] == expected


def test_event_time_zone(spark):
    df = spark.createDataFrame([(1, BASE), (2, "x")], "seq long, value string")
    utc = {r.seq: r.utc for r in with_event_time(df).collect()}
    shanghai = {r.seq: r.utc for r in with_event_time(df, "Asia/Shanghai").collect()}
    assert utc[1] - shanghai[1] == 28_800_000
    assert utc[2] is None


def test_quality_report_sums_to_distinct_seq(spark, small_dir):
    from cabtrail.sources.lines import read_lines
    lines = read_lines(spark, f"{small_dir}/gps_lines.parquet")
    report = line_quality_report(lines).collect()
    assert sum(r.n_messages for r in report) == lines.count()
    assert all((r.n_taxis is None) == (r.outcome != "ok") for r in report)


def test_legacy_parse_half_fills(spark):
    rows = [(1, BASE.replace(",30,1", ",abc,1")), (2, BASE.replace("2024-01-01", "2024-02-30")),
            (3, BASE.replace("2024-01-01 08:00:00", "2024-1-1 8:0:0")), (4, "garbage")]
    got = {r.seq: r for r in legacy_parse(spark.createDataFrame(rows, "seq long, value string")).collect()}
    assert (got[1].direction, got[1].speed, got[1].passenger, got[1].utc, got[1].cell_id) == (90.0, 0.0, 0, 0, None)
    # 30 February rolls over to 1 March.
    assert got[2].utc == 1709280000000 and got[2].cell_id == "wt3m"
    assert got[3].utc == 1704096000000
    assert got[4].error == "invalid_record"


def test_legacy_agrees_on_clean_lines(spark, odd_dir):
    from cabtrail.operators.ingest import ingest_points_with_cell
    from cabtrail.sources.lines import read_lines
    lines = read_lines(spark, f"{odd_dir}/gps_lines.parquet")
    legacy = legacy_parse(lines)
    assert legacy.count() == lines.count()
    strict = ingest_points_with_cell(lines)
    # Passenger tokens with spaces are accepted by the strict parser only; leave them out.
    raw = lines.select("seq", F.col("value").alias("_raw"))
    clean = strict.join(raw, "seq").filter(~F.col("_raw").rlike(",[ \t]+[0-9]+,[^,]*,*$")).drop("_raw")
    cols = ["seq", "taxi_id", "time", "lon", "lat", "direction", "speed", "passenger", "utc", "cell_id"]
    diff = clean.select(*cols).exceptAll(legacy.select(*cols))
    assert diff.count() == 0


def test_lenient_parser_reads_each_token_once(spark):
    """Repeated patterns made a line cost many times what the strict parser needs."""
    lines = spark.createDataFrame([(1, BASE)], "seq long, value string")
    plan = legacy_parse(lines)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("regexp_extract(") == 1
    assert plan.count("[fFdD]$") == 4
