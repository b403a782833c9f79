"""The number rules of delivered lines, against a plain Python statement of them."""

import re

from hypothesis import given, settings
from hypothesis import strategies as st

from tradestat.functions.numbers import is_invalid, parse_decimal, parse_integer

WS = "[ \\t\\n\\x0b\\f\\r]"
INTEGER = re.compile(f"{WS}*([+-]?[0-9]+){WS}*")
DECIMAL = re.compile(f"{WS}*([+-]?(?:[0-9]+\\.?[0-9]*|\\.[0-9]+)(?:[eE][+-]?[0-9]+)?){WS}*")


def expected_integer(text, bits):
    if text is None or text == "":
        return None
    m = INTEGER.fullmatch(text)
    if not m:
        return None
    value = int(m.group(1))
    return value if -(2 ** (bits - 1)) <= value < 2 ** (bits - 1) else None


def expected_decimal(text):
    if text is None or text == "":
        return None
    m = DECIMAL.fullmatch(text)
    return float(m.group(1)) if m else None


fields = st.lists(
    st.one_of(
        st.none(),
        st.text(alphabet="0123456789+-.eE ,\t\rxO", max_size=14),
        st.integers(min_value=-(2**70), max_value=2**70).map(str),
        st.floats(allow_nan=False, allow_infinity=False).map(repr),
    ),
    min_size=1,
    max_size=60,
)


@settings(max_examples=15, deadline=None)
@given(fields)
def test_number_rules(spark, values):
    from pyspark.sql import functions as F

    df = spark.createDataFrame([(v,) for v in values], "t string")
    t = F.col("t")
    rows = df.select(
        "t",
        parse_integer(t, "int").alias("i"),
        parse_integer(t, "bigint").alias("l"),
        parse_decimal(t).alias("d"),
        is_invalid(t, parse_decimal(t)).alias("bad_d"),
    ).collect()
    for r in rows:
        assert r["i"] == expected_integer(r["t"], 32), r["t"]
        assert r["l"] == expected_integer(r["t"], 64), r["t"]
        assert r["d"] == expected_decimal(r["t"]), r["t"]
        assert r["bad_d"] == (r["t"] not in (None, "") and expected_decimal(r["t"]) is None), r["t"]


@settings(max_examples=500, deadline=None)
@given(st.floats(allow_nan=False, allow_infinity=False))
def test_java_double_text_rules(x):
    from tradestat.functions.text import java_double_repr

    text = java_double_repr(x)
    assert float(text) == x
    mantissa, _, exponent = text.partition("E")
    digits = mantissa.lstrip("-").replace(".", "").lstrip("0").rstrip("0") or "0"
    shortest = repr(abs(x)).split("e")[0].replace(".", "").lstrip("0").rstrip("0") or "0"
    assert len(digits) <= max(len(shortest), 1)
    whole, _, fraction = mantissa.lstrip("-").partition(".")
    assert fraction != ""
    if x != 0 and 1e-3 <= abs(x) < 1e7:
        assert exponent == ""
    elif x != 0:
        assert exponent != "" and len(whole) == 1 and whole != "0"
