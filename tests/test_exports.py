"""Avro payload bytes, CSV round trip, search documents."""

from pyspark.sql import functions as F

from cabtrail.operators.ingest import ingest_points, ingest_points_with_cell
from cabtrail.operators.sampling import simple_points
from cabtrail.operators.segments import segment_rows
from cabtrail.sinks import exports
from cabtrail.sinks.documents import document_json, documents
from cabtrail.sources.avro import read_avro
from cabtrail.schemas import point_avro_schema

BASE = "T1,2024-01-01 08:00:00,114.36,30.53,90,30,1,x"
POINT_HEX = ("04543126323032342d30312d30312030383a30303a3030d7a3703d0a975c4048e17a14ae873e40000000"
             "00008056400000000000003e400280a0cbc09863087774336d")
SIMPLE_HEX = "1632303234303130312d5431d7a3703d0a975c4048e17a14ae873e4080a0cbc09863"
SEGMENT_TAIL = "002432303234303130313038303030307774336d045431"


def _base(spark):
    return ingest_points_with_cell(spark.createDataFrame([(1, BASE)], "seq long, value string"))


def test_point_payload(spark):
    got = exports.point_payloads(_base(spark)).collect()[0].payload
    assert bytes(got).hex() == POINT_HEX and len(got) == 67


def test_simple_point_payload(spark):
    got = exports.simple_point_payloads(simple_points(_base(spark))).collect()[0].payload
    assert bytes(got).hex() == SIMPLE_HEX and len(got) == 34


def test_segment_payload(spark):
    seg = segment_rows(_base(spark))
    got = bytes(exports.segment_payloads(seg).collect()[0].payload).hex()
    # The segment's points carry no seq in the record, so the point bytes are those above.
    assert got == "02" + POINT_HEX + SEGMENT_TAIL


def test_signed_and_large_values(spark):
    import struct
    df = spark.createDataFrame([(-1, -2.5, 2**40), (0, 0.0, -(2**62))], "p int, d double, u long")
    row = df.select(F.unhex(F.concat(exports.ab.long_hex("p"), exports.ab.double_hex("d"),
                                     exports.ab.long_hex("u"))).alias("b")).collect()

    def zz(n):
        z = (n << 1) ^ (n >> 63)
        out = b""
        while True:
            b = z & 0x7F
            z >>= 7
            if z:
                out += bytes([b | 0x80])
            else:
                return out + bytes([b])
    expect = [zz(-1) + struct.pack("<d", -2.5) + zz(2**40), zz(0) + struct.pack("<d", 0.0) + zz(-(2**62))]
    assert [bytes(r.b) for r in row] == expect


def test_avro_files_round_trip(spark, tmp_path):
    pts = _base(spark)
    path = str(tmp_path / "points")
    exports.write_point_avro(pts, path)
    back = read_avro(spark, path, point_avro_schema()).collect()[0]
    assert (back.taxiId, back.utc, back.cellID) == ("T1", 1704096000000, "wt3m")


def test_csv_lines_parse_back(spark, small_dir):
    from cabtrail.sources.lines import read_lines
    pts = ingest_points(read_lines(spark, f"{small_dir}/gps_lines.parquet"))
    lines = exports.csv_lines(pts).select("seq", F.col("line").alias("value"))
    again = ingest_points(lines)
    assert again.count() == pts.count()
    assert again.exceptAll(pts).count() == 0


def test_documents(spark):
    df = spark.createDataFrame([(1704096000000, 30.53, 114.36), (1, 1.0e-4, 90.0)], "utc long, lat double, lon double")
    got = [r.json for r in document_json(documents(df)).collect()]
    assert got == ['{"time":"1704096000000","location":"30.53,114.36"}', '{"time":"1","location":"1.0E-4,90.0"}']


def test_double_text_is_shortest(spark):
    from cabtrail.functions.text import double_text
    want = {1e23: "1.0E23", -8.41e21: "-8.41E21", 1.2345678901234567e-5: "1.2345678901234568E-5", 114.36: "114.36",
            1e7: "1.0E7", 1e-4: "1.0E-4", 0.0: "0.0", float("inf"): "Infinity"}
    rows = spark.createDataFrame([(x,) for x in [*want, None]], "x double").select("x", double_text(F.col("x")).alias("t")).collect()
    assert {r.x: r.t for r in rows} == {**want, None: None}
