"""The reports on the hand-made ten-row file, and against SQL on the shared tables."""

import os

import pytest

from tests.helpers import TEN_ROWS, assert_same_rows, duck, lines_frame
from tradestat.plans import analytics, quality, report_lines, reports, statistics
from tradestat.sources.lines import parse_trade_lines
from tradestat.sources.tables import trade_records


@pytest.fixture(scope="module")
def trades(spark):
    return parse_trade_lines(lines_frame(spark, TEN_ROWS)).drop("file_name", "byte_offset").cache()


def test_country_count(trades):
    assert_same_rows(reports.country_transaction_count(trades).collect(), [("Brazil", 6)])
    assert reports.country_transaction_count(trades, "Peru").collect() == []
    assert reports.country_transaction_count(trades, None).collect() == []


def test_transactions_per_year(trades):
    assert_same_rows(reports.transactions_per_year(trades).collect(), [(2015, 2), (2016, 8)])


def test_top_commodity_per_flow(trades):
    expected = [("Export", "010111", 30), ("Import", "100110", 40), ("Re-Import", "950200", 2)]
    assert_same_rows(reports.top_commodity_per_flow(trades).collect(), expected)


def test_avg_price_per_year_commodity(trades):
    expected = [
        (2015, "Item B", 10.0), (2015, "Maize", 2.0e7), (2016, "All goods", 5.0e9),
        (2016, "Cattle", 300.0), (2016, "Horses", 200.0), (2016, "Item A", 30.0),
        (2016, "Maize", 70.0), (2016, 'Pipe 5" wide', 0.0), (2016, "Wheat, durum", 50.0),
    ]
    assert_same_rows(reports.avg_price_per_year_commodity(trades).collect(), expected)


def test_avg_price_per_year(trades):
    assert_same_rows(reports.avg_price_per_year(trades).collect(), [(2015, 10000005.0), (2016, 625000106.25)])


def test_avg_price_per_category_year_unit(trades):
    expected = [
        ("01_live_animals", 2016, "Number of items", 200.0),
        ("10_cereals", 2015, "Weight in kilograms", 2.0e7),
        ("all_commodities", 2016, "No Quantity", 5.0e9),
    ]
    assert_same_rows(reports.avg_price_per_category_year_unit(trades).collect(), expected)


def test_max_price_per_year_unit(trades):
    expected = [
        (2015, "Number of items", 10.0), (2015, "Weight in kilograms", 2.0e7),
        (2016, "Length in metres", 0.0), (2016, "No Quantity", 5.0e9),
        (2016, "Number of items", 300.0), (2016, "Weight in kilograms", 70.0),
    ]
    assert_same_rows(reports.max_price_per_year_unit(trades).collect(), expected)


def test_priciest_commodity_per_year_unit(trades):
    expected = [
        (2015, "Number of items", "950100", "Item B", 10.0),
        (2015, "Weight in kilograms", "100510", "Maize", 2.0e7),
        (2016, "Length in metres", "730410", 'Pipe 5" wide', 0.0),
        (2016, "No Quantity", "TOTAL", "All goods", 5.0e9),
        (2016, "Number of items", "010111", "Horses", 300.0),
        (2016, "Weight in kilograms", "100510", "Maize", 70.0),
    ]
    assert_same_rows(reports.priciest_commodity_per_year_unit(trades).collect(), expected)


def test_transactions_per_year_flow(trades):
    expected = [
        (2015, "Export", 1), (2015, "Re-Import", 1), (2016, "Export", 4),
        (2016, "Import", 2), (2016, "Re-Export", 1), (2016, "Re-Import", 1),
    ]
    assert_same_rows(reports.transactions_per_year_flow(trades).collect(), expected)


def test_reports_do_not_depend_on_partitioning(trades):
    for n in (1, 3, 7):
        spread = trades.repartition(n)
        assert_same_rows(reports.top_commodity_per_flow(spread).collect(), reports.top_commodity_per_flow(trades).collect())
        assert_same_rows(
            reports.priciest_commodity_per_year_unit(spread).collect(),
            reports.priciest_commodity_per_year_unit(trades).collect(),
        )


WITH_SQL = [
    (reports.country_transaction_count, reports.COUNTRY_TRANSACTION_COUNT_SQL),
    (reports.transactions_per_year, reports.TRANSACTIONS_PER_YEAR_SQL),
    (reports.top_commodity_per_flow, reports.TOP_COMMODITY_PER_FLOW_SQL),
    (reports.avg_price_per_year_commodity, reports.AVG_PRICE_PER_YEAR_COMMODITY_SQL),
    (reports.avg_price_per_year, reports.AVG_PRICE_PER_YEAR_SQL),
    (reports.avg_price_per_category_year_unit, reports.AVG_PRICE_PER_CATEGORY_YEAR_UNIT_SQL),
    (reports.max_price_per_year_unit, reports.MAX_PRICE_PER_YEAR_UNIT_SQL),
    (reports.priciest_commodity_per_year_unit, reports.PRICIEST_COMMODITY_PER_YEAR_UNIT_SQL),
    (reports.transactions_per_year_flow, reports.TRANSACTIONS_PER_YEAR_FLOW_SQL),
    (analytics.transactions_per_country, analytics.TRANSACTIONS_PER_COUNTRY_SQL),
    (analytics.trade_value_per_country_year_flow, analytics.TRADE_VALUE_PER_COUNTRY_YEAR_FLOW_SQL),
    (analytics.trade_balance_per_country_year, analytics.TRADE_BALANCE_PER_COUNTRY_YEAR_SQL),
    (analytics.top_k_commodities_per_flow, analytics.TOP_K_COMMODITIES_PER_FLOW_SQL),
    (analytics.top_k_exporters_per_year, analytics.TOP_K_EXPORTERS_PER_YEAR_SQL),
    (analytics.leading_export_commodity_per_country_year, analytics.LEADING_EXPORT_COMMODITY_PER_COUNTRY_YEAR_SQL),
    (analytics.unit_value_per_commodity_year_unit, analytics.UNIT_VALUE_PER_COMMODITY_YEAR_UNIT_SQL),
    (analytics.value_change_per_flow_year, analytics.VALUE_CHANGE_PER_FLOW_YEAR_SQL),
    (analytics.category_share_of_exports, analytics.CATEGORY_SHARE_OF_EXPORTS_SQL),
    (analytics.counts_rollup_year_flow, analytics.COUNTS_ROLLUP_YEAR_FLOW_SQL),
    (analytics.cumulative_exports_per_country, analytics.CUMULATIVE_EXPORTS_PER_COUNTRY_SQL),
    (analytics.flow_mix_per_year, analytics.FLOW_MIX_PER_YEAR_SQL),
    (analytics.distinct_commodities_per_country_year, analytics.DISTINCT_COMMODITIES_PER_COUNTRY_YEAR_SQL),
    (statistics.median_price_per_year_unit, statistics.MEDIAN_PRICE_PER_YEAR_UNIT_SQL),
    (quality.subtotal_reconciliation, quality.SUBTOTAL_RECONCILIATION_SQL),
    (quality.code_description_conflicts, quality.CODE_DESCRIPTION_CONFLICTS_SQL),
    (quality.country_year_coverage, quality.COUNTRY_YEAR_COVERAGE_SQL),
    (quality.dedup_trade_records, quality.DEDUP_TRADE_RECORDS_SQL),
    (quality.conflicting_key_figures, quality.CONFLICTING_KEY_FIGURES_SQL),
    (report_lines.year_flow_report_lines, report_lines.YEAR_FLOW_REPORT_LINES_SQL),
    (quality.country_name_variants, quality.COUNTRY_NAME_VARIANTS_SQL),
    (quality.unit_value_outliers_per_commodity, quality.UNIT_VALUE_OUTLIERS_PER_COMMODITY_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("query,sql", WITH_SQL, ids=[q.__name__ for q, _ in WITH_SQL])
def test_matches_sql(spark, data_dir, scale, query, sql):
    folder = os.path.join(data_dir, scale)
    actual = query(trade_records(spark, folder)).collect()
    expected = duck(folder).execute(sql).fetchall()
    assert_same_rows(actual, expected)


def test_country_parameter_on_real_names(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    trades = trade_records(spark, folder)
    got = reports.avg_price_per_category_year_unit(trades, "Quessaland", "Export").collect()
    expected = duck(folder).execute(
        reports.AVG_PRICE_PER_CATEGORY_YEAR_UNIT_SQL.replace("'Brazil'", "'Quessaland'")
    ).fetchall()
    assert len(expected) > 0
    assert_same_rows(got, expected)
