"""The building blocks the reports are made of, usable on their own.

Most are a single DataFrame call with a name a trade analyst recognises;
the reports in ``tradestat.plans`` compose them. Filters match text exactly;
aggregations treat a NULL key as a group of its own and skip NULL measures.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradestat.functions.text import double_text, field_text
from tradestat.operators.aggregates import exact_mean, finite_max


def project_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Keep only the named columns (the scan then reads only those)."""
    return df.select(*columns)


def filter_country(df: DataFrame, country: str | None) -> DataFrame:
    """Rows whose country equals ``country`` exactly (case-sensitive, untrimmed)."""
    return df.where(F.col("country") == F.lit(country))


def filter_flow(df: DataFrame, flow: str | None) -> DataFrame:
    """Rows whose flow equals ``flow`` exactly, so ``Export`` excludes ``Re-Export``."""
    return df.where(F.col("flow") == F.lit(flow))


def filter_year(df: DataFrame, year: int | None) -> DataFrame:
    return df.where(F.col("year") == F.lit(year))


def count_by(df: DataFrame, keys: Sequence[str], name: str = "n_transactions") -> DataFrame:
    """Rows per group."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def filter_groups(grouped: DataFrame, key: str, value) -> DataFrame:
    """Keep the group whose key equals ``value``, after grouping (the filter
    still reaches the scan, since grouping keeps the key column)."""
    return grouped.where(F.col(key) == F.lit(value))


def sum_by(df: DataFrame, keys: Sequence[str], column: str, name: str | None = None) -> DataFrame:
    """64-bit integer sum per group; overflow is an error, all-NULL groups give NULL."""
    return df.groupBy(*keys).agg(F.sum(column).alias(name or f"total_{column}"))


def avg_by(df: DataFrame, keys: Sequence[str], column: str, name: str | None = None) -> DataFrame:
    """Exact mean per group, rounded once to a double."""
    return df.groupBy(*keys).agg(exact_mean(F.col(column)).alias(name or f"avg_{column}"))


def max_by_key(df: DataFrame, keys: Sequence[str], column: str, name: str | None = None) -> DataFrame:
    """Largest value per group, NaN counting as NULL."""
    return df.groupBy(*keys).agg(finite_max(F.col(column)).alias(name or f"max_{column}"))


def group_by_composite(df: DataFrame, keys: Sequence[str], aggregates: Sequence[Column]) -> DataFrame:
    """Group on the real values of several columns (never on a combination of
    their hashes, which could merge different keys)."""
    return df.groupBy(*keys).agg(*aggregates)


def sort_by_key(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows in ascending key order (NULL keys first), as reports are written."""
    return df.orderBy(*keys)


def split_fields(lines: DataFrame, column: str, separator: str, names: Sequence[str]) -> DataFrame:
    """Split a text column on every ``separator`` and name the fields by position.

    Missing fields are NULL and extra fields are ignored; the separator is
    literal text, not a pattern.
    """
    parts = F.split(F.col(column), _literal_pattern(separator), -1)
    return lines.select(*[F.get(parts, i).alias(n) for i, n in enumerate(names)])


def _literal_pattern(separator: str) -> str:
    return "".join("\\" + c if not c.isalnum() else c for c in separator)


def format_key(columns: Sequence[Column], separator: str) -> Column:
    """Key fields joined by ``separator``; a NULL field prints as empty text."""
    return F.concat_ws(separator, *[field_text(c) for c in columns])


def format_value(value: Column, is_double: bool) -> Column:
    """A report value as text: counts in plain digits, doubles in Java's style."""
    return double_text(value) if is_double else value.cast("string")
