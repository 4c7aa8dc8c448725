"""Scalar functions on small rows built here, odd values included."""

import math
import random
import struct
from datetime import datetime, timedelta

from pyspark.sql import functions as F

from faena.functions import json_values, scalars


def one(spark, expr, value, schema="s string"):
    return spark.createDataFrame([(value,)], schema).select(expr.alias("r")).first().r


def test_parse_utc(spark):
    c = F.col("s")
    assert one(spark, scalars.parse_utc(c), "2024-03-01T00:30:00.000+0100") == datetime(2024, 2, 29, 23, 30)
    assert one(spark, scalars.parse_utc(c), "2024-03-01T00:30:00+01:00") == datetime(2024, 2, 29, 23, 30)
    assert one(spark, scalars.parse_utc(c), "2024-03-01") == datetime(2024, 3, 1)
    for bad in ("2024-02-30", "2025-02-30", "junk", "31/12/2025", "pendiente", "", " 2024-03-01", "2024-3-1", "2024", "2024-03-01\n", None):
        assert one(spark, scalars.parse_utc(c), bad) is None, bad


def test_work_code(spark):
    c = F.col("s")
    assert one(spark, scalars.work_code(c), "mc-PRE-a-1.2#x") == "MC-PRE-A-1.2"
    assert one(spark, scalars.work_code(c), "mc-PRE-a-1") is None
    assert one(spark, scalars.work_code(c), " mc-PRE-a-1#x") is None
    assert one(spark, scalars.work_code(c), "MTF-CON-NEH-１９７#x") == "MTF-CON-NEH-１９７"
    assert one(spark, scalars.work_code(c), None) is None


def test_phase_of(spark):
    c = F.col("s")
    assert one(spark, scalars.phase_of(c), "mc-pre-a-5#x") == "pre"
    assert one(spark, scalars.phase_of(c), "sin codigo") is None
    assert one(spark, scalars.phase_of(c), "a--b") == ""
    assert one(spark, scalars.phase_of(c), None) is None


def test_project_and_site(spark):
    assert one(spark, scalars.project_of(F.col("s")), "ALFA-12") == "ALFA"
    assert one(spark, scalars.project_of(F.col("s")), "NOKEY") == "NOKEY"
    df = spark.createDataFrame([("H1", "X-1"), (None, "X-1"), ("H1", None)], "a string, b string")
    assert [r.r for r in df.select(scalars.site_code(F.col("a"), F.col("b")).alias("r")).collect()] == ["H1_X-1", None, None]


def test_duration_days(spark):
    df = spark.createDataFrame(
        [(datetime(2024, 1, 1, 23), datetime(2024, 1, 2, 1)),
         (datetime(2024, 1, 1, 12), datetime(2024, 1, 1, 6)),
         (datetime(2024, 1, 1), datetime(2024, 1, 20)),
         (datetime(2024, 1, 1), None)],
        "a timestamp_ntz, b timestamp_ntz",
    )
    got = [r.r for r in df.select(scalars.duration_days(F.col("a"), F.col("b")).alias("r")).collect()]
    assert got == [0, -1, 19, None]


def test_status_group(spark):
    df = spark.createDataFrame([("Abierta",), ("Cerrada",), ("Pdte. Información",), ("Resuelta",), (None,), ("cerrada",)], "s string")
    got = [r.r for r in df.select(scalars.status_group(F.col("s")).alias("r")).collect()]
    assert got == ["BACKLOG", "CERRADA", "BLOQUEADA", "EN_CURSO", "EN_CURSO", "EN_CURSO"]


def test_normalise_value(spark):
    cases = [
        ('{"name":"n","value":"v"}', "n"),
        ('{"name":null,"value":"v","id":"1"}', None),
        ('{"value":"v","id":"1"}', "v"),
        ('{"id":"1"}', "1"),
        ('[{"value":"H1"},{"value":"H2"}]', "H1, H2"),
        ('[{"value":"H1"},null,{"value":"H2"}]', "H1, H2"),
        ("[]", None),
        ('""', None),
        ('"  "', "  "),
        ("70200", "70200"),
        ("null", None),
        ('["G1","G2"]', "G1, G2"),
    ]
    df = spark.createDataFrame([(j,) for j, _ in cases], "j string")
    got = [r.r for r in df.select(json_values.normalise_value(F.try_parse_json("j")).alias("r")).collect()]
    assert got == [e for _, e in cases]
    absent = spark.createDataFrame([('{"a":1}',)], "j string").select(
        json_values.normalise_value(json_values.value_at(F.try_parse_json("j"), "zz")).alias("r")
    ).first().r
    assert absent is None
