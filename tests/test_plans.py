"""Physical plans: pruned scans, pushed filters, partial aggregation, no Python on hot paths."""

import contextlib
import io
import os

import pytest

from tradestat.operators.ranking import group_maxima
from tradestat.plans import analytics, quality, reports
from tradestat.sources.lines import parse_trade_lines
from tradestat.sources.tables import trade_records, trade_text


def plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


@pytest.fixture(scope="module")
def trades(spark, data_dir):
    return trade_records(spark, os.path.join(data_dir, "sf0.001"))


def test_count_reads_one_column_and_aggregates_partially(trades):
    text = plan(reports.transactions_per_year(trades))
    assert "ReadSchema: struct<year:int>" in text
    assert text.count("HashAggregate") >= 2 and "Exchange" in text


def test_filters_reach_the_scan(trades):
    text = plan(reports.avg_price_per_category_year_unit(trades, "Quessaland", "Export"))
    assert "PushedFilters: [IsNotNull(country), IsNotNull(flow), EqualTo(country,Quessaland), EqualTo(flow,Export)]" in text
    text = plan(reports.top_commodity_per_flow(trades))
    assert "EqualTo(year,2016)" in text


def test_top_k_limits_before_the_shuffle(trades):
    text = plan(analytics.top_k_commodities_per_flow(trades))
    assert "WindowGroupLimit" in text and "Partial" in text


def test_priciest_joins_back_to_broadcast_maxima(trades):
    df = reports.priciest_commodity_per_year_unit(trades)
    df.collect()
    text = plan(df)
    assert "isFinalPlan=true" in text
    assert "BroadcastHashJoin" in text
    # the maxima are aggregated by a job of their own
    maxima = plan(group_maxima(trades, ["year", "unit"], "price"))
    assert maxima.count("HashAggregate") >= 2 and "SortAggregate" not in maxima


def test_priciest_shuffles_no_raw_rows(spark, data_dir):
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "1m")
    try:
        df = reports.priciest_commodity_per_year_unit(trade_records(spark, os.path.join(data_dir, "sf0.1")))
        df.collect()
        text = plan(df)
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    assert "BroadcastHashJoin" in text and "SortMergeJoin" not in text


def test_conflicts_are_found_without_shuffling_texts(trades):
    shuffled = [text.split("Arguments:")[0] for text in plan(quality.conflicting_key_figures(trades)).split(") Exchange\n")[1:]]
    assert any("commodity_code#" in text for text in shuffled) and not any("commodity#" in text for text in shuffled)


@pytest.mark.parametrize(
    "query",
    [
        reports.transactions_per_year,
        reports.top_commodity_per_flow,
        reports.avg_price_per_year_commodity,
        reports.avg_price_per_category_year_unit,
        reports.max_price_per_year_unit,
        reports.priciest_commodity_per_year_unit,
        reports.transactions_per_year_flow,
    ],
)
def test_reports_stay_in_the_jvm(trades, query):
    text = plan(query(trades))
    assert "EvalPython" not in text and "PythonUDF" not in text


def test_line_parsing_is_one_jvm_projection(spark, data_dir):
    text = plan(parse_trade_lines(trade_text(spark, os.path.join(data_dir, "sf0.001"))))
    assert "Exchange" not in text and "EvalPython" not in text
    assert "ReadSchema: struct<file_name:string,byte_offset:bigint,line:string>" in text
