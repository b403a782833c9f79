"""The seven trade reports, plus the two reports as their descriptions read.

Each function takes a ``trades`` DataFrame with the ten trade columns and
returns the report lazily. Text keys match exactly (case, white space and
Unicode form count) and a NULL key is a group of its own. Each ``*_SQL``
constant states the same report in SQL over a ``trade_records`` view; the
tests run it on DuckDB and compare.

Plan shape: scan with pruned columns and pushed filters, partial aggregate,
one exchange on the group keys, final aggregate. Winners over aggregates add
a partial ``WindowGroupLimit`` before their second exchange; the priciest
row per group is found by a maximum and a join back, without sorting rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradestat.functions.numbers import not_nan
from tradestat.operators.aggregates import exact_mean, finite_max
from tradestat.operators.ranking import holders_of_max, top_per_group

DEFAULT_COUNTRY = "Brazil"
DEFAULT_FLOW = "Export"
DEFAULT_YEAR = 2016


def country_transaction_count(trades: DataFrame, country: str | None = DEFAULT_COUNTRY) -> DataFrame:
    """Rows of one reporting country; no row at all when it has none."""
    return (
        trades.where(F.col("country") == F.lit(country))
        .groupBy("country")
        .agg(F.count(F.lit(1)).alias("n_transactions"))
    )


COUNTRY_TRANSACTION_COUNT_SQL = """
SELECT country, count(*) AS n_transactions
FROM trade_records WHERE country = 'Brazil' GROUP BY country
"""


def transactions_per_year(trades: DataFrame) -> DataFrame:
    """Rows per year, repeated rows once per copy."""
    return trades.groupBy("year").agg(F.count(F.lit(1)).alias("n_transactions"))


TRANSACTIONS_PER_YEAR_SQL = """
SELECT year, count(*) AS n_transactions FROM trade_records GROUP BY year
"""


def commodity_flow_totals(trades: DataFrame, year: int = DEFAULT_YEAR) -> DataFrame:
    """Summed amount per (commodity_code, flow) in one year; NULL when all amounts are NULL."""
    return (
        trades.where(F.col("year") == F.lit(year))
        .groupBy("commodity_code", "flow")
        .agg(F.sum("amount").alias("total_amount"))
    )


def top_from_totals(totals: DataFrame, k: int = 1) -> DataFrame:
    """Per flow, the ``k`` largest totals; ties to the smaller code, NULL code last."""
    ranked = top_per_group(
        totals.where(F.col("total_amount").isNotNull()),
        ["flow"],
        [F.col("total_amount").desc(), F.col("commodity_code").asc_nulls_last()],
        k=k,
        rank_col="rank" if k > 1 else None,
    )
    return ranked


def top_commodity_per_flow(trades: DataFrame, year: int = DEFAULT_YEAR) -> DataFrame:
    """For one year, the commodity code with the largest summed amount per flow."""
    return top_from_totals(commodity_flow_totals(trades, year)).select("flow", "commodity_code", "total_amount")


TOP_COMMODITY_PER_FLOW_SQL = """
SELECT flow, commodity_code, total_amount FROM (
  SELECT *, row_number() OVER (PARTITION BY flow
         ORDER BY total_amount DESC, commodity_code ASC NULLS LAST) AS rn
  FROM (SELECT flow, commodity_code, CAST(sum(amount) AS BIGINT) AS total_amount
        FROM trade_records WHERE year = 2016 GROUP BY flow, commodity_code) t
  WHERE total_amount IS NOT NULL) r
WHERE rn = 1
"""


def avg_price_per_year_commodity(trades: DataFrame) -> DataFrame:
    """Mean price per (year, commodity description), not weighted by amount."""
    return trades.groupBy("year", "commodity").agg(exact_mean(F.col("price")).alias("avg_price"))


AVG_PRICE_PER_YEAR_COMMODITY_SQL = """
SELECT year, commodity, avg(price) AS avg_price FROM trade_records GROUP BY year, commodity
"""


def avg_price_per_year(trades: DataFrame) -> DataFrame:
    """Mean price over all rows of a year (not the mean of per-commodity means)."""
    return trades.groupBy("year").agg(exact_mean(F.col("price")).alias("avg_price"))


AVG_PRICE_PER_YEAR_SQL = """
SELECT year, avg(price) AS avg_price FROM trade_records GROUP BY year
"""


def avg_price_per_category_year_unit(
    trades: DataFrame, country: str | None = DEFAULT_COUNTRY, flow: str | None = DEFAULT_FLOW
) -> DataFrame:
    """Mean price per (category, year, unit) for one country and flow, matched exactly."""
    return (
        trades.where((F.col("country") == F.lit(country)) & (F.col("flow") == F.lit(flow)))
        .groupBy("category", "year", "unit")
        .agg(exact_mean(F.col("price")).alias("avg_price"))
    )


AVG_PRICE_PER_CATEGORY_YEAR_UNIT_SQL = """
SELECT category, year, unit, avg(price) AS avg_price FROM trade_records
WHERE country = 'Brazil' AND flow = 'Export' GROUP BY category, year, unit
"""


def max_price_per_year_unit(trades: DataFrame) -> DataFrame:
    """Highest price per (year, unit); NaN counts as NULL."""
    return trades.groupBy("year", "unit").agg(finite_max(F.col("price")).alias("max_price"))


MAX_PRICE_PER_YEAR_UNIT_SQL = """
SELECT year, unit, max(price) AS max_price FROM trade_records GROUP BY year, unit
"""


def priciest_commodity_per_year_unit(trades: DataFrame) -> DataFrame:
    """The row holding the highest price per (year, unit), with its commodity.

    Ties go to the smaller commodity_code, then the smaller commodity, NULLs last.
    """
    priced = trades.select(
        "year", "unit", "commodity_code", "commodity", not_nan(F.col("price")).alias("max_price")
    ).where(F.col("max_price").isNotNull())
    return holders_of_max(
        priced,
        ["year", "unit"],
        "max_price",
        [F.col("commodity_code").asc_nulls_last(), F.col("commodity").asc_nulls_last()],
    ).select("year", "unit", "commodity_code", "commodity", "max_price")


PRICIEST_COMMODITY_PER_YEAR_UNIT_SQL = """
SELECT year, unit, commodity_code, commodity, price AS max_price FROM (
  SELECT *, row_number() OVER (PARTITION BY year, unit
         ORDER BY price DESC, commodity_code ASC NULLS LAST, commodity ASC NULLS LAST) AS rn
  FROM trade_records WHERE price IS NOT NULL AND NOT isnan(price)) r
WHERE rn = 1
"""


def transactions_per_year_flow(trades: DataFrame) -> DataFrame:
    """Rows per (year, flow); absent pairs are not filled in."""
    return trades.groupBy("year", "flow").agg(F.count(F.lit(1)).alias("n_transactions"))


TRANSACTIONS_PER_YEAR_FLOW_SQL = """
SELECT year, flow, count(*) AS n_transactions FROM trade_records GROUP BY year, flow
"""
