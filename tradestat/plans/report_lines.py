"""Report text lines exactly as the report files hold them."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tradestat.plans import files, reports
from tradestat.sources.report_text import report_lines


def export_price_report_lines(
    trades: DataFrame, country: str | None = reports.DEFAULT_COUNTRY, flow: str | None = reports.DEFAULT_FLOW
) -> DataFrame:
    """Lines of report 5: ``category year unit<TAB>avg_price``, doubles in Java style."""
    return report_lines(reports.avg_price_per_category_year_unit(trades, country, flow), files.EXPORT_PRICE.layout)


def year_flow_report_lines(trades: DataFrame) -> DataFrame:
    """Lines of report 7: ``year  flow<TAB>n_transactions``."""
    return report_lines(reports.transactions_per_year_flow(trades), files.YEAR_FLOW_COUNT.layout)


YEAR_FLOW_REPORT_LINES_SQL = """
SELECT coalesce(CAST(year AS VARCHAR), '') || '  ' || coalesce(flow, '') || chr(9) || CAST(count(*) AS VARCHAR) AS line
FROM trade_records GROUP BY year, flow
"""
