"""Price distributions, heavy hitters and sampling over the typed trade table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradestat.operators.heavy_hitters import heavy_hitters
from tradestat.operators.quantiles import quantiles_by_group
from tradestat.operators.trimming import trimmed_mean
from tradestat.plans.reports import DEFAULT_YEAR


def median_price_per_year_unit(trades: DataFrame) -> DataFrame:
    """Exact quartiles and median of price per (year, unit), linear interpolation."""
    return quantiles_by_group(
        trades,
        ["year", "unit"],
        "price",
        {"q1": 0.25, "median": 0.5, "q3": 0.75},
        count_col="n_prices",
    ).select("year", "unit", "n_prices", "q1", "median", "q3")


MEDIAN_PRICE_PER_YEAR_UNIT_SQL = """
SELECT year, unit, count(price) AS n_prices,
       quantile_cont(price, 0.25) AS q1, quantile_cont(price, 0.5) AS median,
       quantile_cont(price, 0.75) AS q3
FROM trade_records WHERE price IS NOT NULL GROUP BY year, unit
"""


def trimmed_mean_price_per_year_unit(trades: DataFrame) -> DataFrame:
    """Mean price per (year, unit) after repeatedly removing prices beyond three sigma."""
    return trimmed_mean(trades, ["year", "unit"], "price")


def heavy_hitter_commodities_per_flow(
    trades: DataFrame, year: int = DEFAULT_YEAR, threshold: float = 0.01
) -> DataFrame:
    """For one year, codes holding at least ``threshold`` of their flow's summed amount."""
    rows = trades.where((F.col("year") == F.lit(year)) & F.col("amount").isNotNull())
    found = heavy_hitters(rows, "flow", "commodity_code", "amount", threshold)
    return found.select(
        "flow",
        "commodity_code",
        F.col("estimate").alias("amount_estimate"),
        F.col("total").alias("flow_total"),
    )


def stratified_trade_sample(trades: DataFrame, fraction: float = 0.01, seed: int = 17) -> DataFrame:
    """Each row (every copy separately) kept independently with probability ``fraction``.

    ``trades`` numbers its rows in the column ``row_key`` (see
    ``numbered_trade_records``). A hash of seed and number decides, which keeps
    the fraction within every (year, flow) stratum without a shuffle and gives
    the same sample however the table is split into tasks.
    """
    drawn = F.pmod(F.xxhash64(F.lit(seed), F.col("row_key")), F.lit(1 << 40))
    return trades.where(drawn < F.lit(int(fraction * (1 << 40)))).drop("row_key")
