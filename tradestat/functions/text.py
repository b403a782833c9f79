"""Rendering values as report text.

Reports print counts as plain digits and doubles the way Java's
``Double.toString`` specifies them: the shortest decimal that reads back to
the same double, with at least one digit after the point; plain notation for
magnitudes from 0.001 up to below 10^7, otherwise ``d.dddE<exponent>``.
Spark's own cast on Java 17 does not always give the shortest digits, so the
double rendering is a vectorised Pandas UDF; it only ever runs on aggregated
report rows.
"""

from __future__ import annotations

import math
from decimal import Decimal

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def java_double_repr(x: float) -> str:
    """Java-style text of one double (shortest round-trip digits); negative zero prints as zero."""
    if math.isnan(x):
        return "NaN"
    if math.isinf(x):
        return "Infinity" if x > 0 else "-Infinity"
    if x == 0.0:
        return "0.0"
    sign = "-" if x < 0 else ""
    _, digits, exponent = Decimal(repr(abs(x))).as_tuple()
    text = "".join(str(d) for d in digits).rstrip("0") or "0"
    # value = 0.<text> * 10^point, i.e. first digit has weight 10^(point-1)
    point = len(digits) + exponent
    magnitude = abs(x)
    if 1e-3 <= magnitude < 1e7:
        if point <= 0:
            return f"{sign}0.{'0' * (-point)}{text}"
        whole = text[:point].ljust(point, "0")
        fraction = text[point:] or "0"
        return f"{sign}{whole}.{fraction}"
    mantissa = f"{text[0]}.{text[1:] or '0'}"
    return f"{sign}{mantissa}E{point - 1}"


@F.pandas_udf(T.StringType())
def _java_double_text(values: pd.Series) -> pd.Series:
    return values.map(lambda v: None if v is None or pd.isna(v) else java_double_repr(float(v)))


def double_text(value: Column) -> Column:
    """Java-style text of a double column; NULL stays NULL, NaN prints ``NaN``."""
    return (
        F.when(value.isNull(), F.lit(None).cast("string"))
        .when(F.isnan(value), F.lit("NaN"))
        .otherwise(_java_double_text(value))
    )


def field_text(value: Column) -> Column:
    """Text of a key field in a report line: NULL prints as empty text."""
    return F.coalesce(value.cast("string"), F.lit(""))
