"""Laws that tie the reports together, on the shared tables."""

import os

import pytest
from pyspark.sql import functions as F

from tradestat.plans import analytics, reports
from tradestat.sources.tables import trade_records


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def trades(request, spark, data_dir):
    return trade_records(spark, os.path.join(data_dir, request.param))


def test_year_flow_rolls_up_to_year(trades):
    by_year = {r["year"]: r["n_transactions"] for r in reports.transactions_per_year(trades).collect()}
    rolled = {}
    for r in reports.transactions_per_year_flow(trades).collect():
        rolled[r["year"]] = rolled.get(r["year"], 0) + r["n_transactions"]
    assert rolled == by_year
    assert sum(by_year.values()) == trades.count()


def test_priciest_prices_equal_maxima(trades):
    maxima = {(r["year"], r["unit"]): r["max_price"] for r in reports.max_price_per_year_unit(trades).collect()}
    winners = {(r["year"], r["unit"]): r["max_price"] for r in reports.priciest_commodity_per_year_unit(trades).collect()}
    assert winners == {k: v for k, v in maxima.items() if v is not None}


def test_one_winner_per_flow(trades):
    rows = reports.top_commodity_per_flow(trades).collect()
    assert len(rows) == len({r["flow"] for r in rows})
    top3 = analytics.top_k_commodities_per_flow(trades).where(F.col("rank") == 1).collect()
    assert sorted((r["flow"], r["commodity_code"], r["total_amount"]) for r in top3) == sorted(
        (r["flow"], r["commodity_code"], r["total_amount"]) for r in rows
    )


def test_country_counts_agree(trades):
    counts = {r["country"]: r["n_transactions"] for r in analytics.transactions_per_country(trades).collect()}
    for country in [c for c in counts if c is not None][:5]:
        got = reports.country_transaction_count(trades, country).collect()
        assert got[0]["n_transactions"] == counts[country]


def test_rollup_levels_sum_to_row_count(trades):
    total = trades.count()
    levels = {}
    for r in analytics.counts_rollup_year_flow(trades).collect():
        levels[r["level"]] = levels.get(r["level"], 0) + r["n_transactions"]
    assert levels == {"year_flow": total, "year": total, "all": total}


def test_shares_sum_to_one(trades):
    sums = {}
    for r in analytics.category_share_of_exports(trades).collect():
        if r["share"] is not None:
            key = (r["country"], r["year"])
            sums[key] = sums.get(key, 0.0) + r["share"]
    assert all(abs(v - 1.0) < 1e-9 for v in sums.values())
