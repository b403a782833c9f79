"""Report text: Java-style doubles, line layouts and staged tables."""

import random

from tests.helpers import assert_same_rows
from tradestat.functions.text import double_text, java_double_repr
from tradestat.plans.files import STAGE_SCHEMA
from tradestat.sources.lines import parse_trade_lines
from tradestat.sources.staging import read_stage, write_stage


def test_java_double_repr():
    cases = [
        (8.0, "8.0"),
        (3.04665312e8, "3.04665312E8"),
        (3242714.076923077, "3242714.076923077"),
        (5.0e-4, "5.0E-4"),
        (0.001, "0.001"),
        (1e7, "1.0E7"),
        (9999999.999, "9999999.999"),
        (0.0, "0.0"),
        (-0.0, "0.0"),
        (1e23, "1.0E23"),
        (2.0e7, "2.0E7"),
        (625000106.25, "6.2500010625E8"),
        (-12.5, "-12.5"),
        (123.0, "123.0"),
        (0.1, "0.1"),
        (1234567.0, "1234567.0"),
    ]
    for value, text in cases:
        assert java_double_repr(value) == text, value


def test_java_double_repr_round_trips():
    rng = random.Random(7)
    for _ in range(2000):
        x = rng.randint(1, 10**12) / rng.randint(1, 97)
        text = java_double_repr(x)
        assert float(text) == x
        mantissa = text.split("E")[0]
        assert "." in mantissa and mantissa.split(".")[1] != ""


def test_double_text_column(spark):
    df = spark.createDataFrame([(1.0,), (None,), (float("nan"),), (3.04665312e8,)], "v double")
    got = [r[0] for r in df.select(double_text(df["v"])).collect()]
    assert got == ["1.0", None, "NaN", "3.04665312E8"]


def test_stage_round_trip(spark, work):
    rows = [("010111", "Export", 30), (None, "Import", None), ("x", "Export\r", 5), ("y", None, -2)]
    df = spark.createDataFrame(rows, STAGE_SCHEMA)
    write_stage(df, f"{work}/stage")
    assert_same_rows(read_stage(spark, f"{work}/stage", STAGE_SCHEMA).collect(), rows)
