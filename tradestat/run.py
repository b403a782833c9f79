"""Every query bound to a data folder: ``f(spark, folder) -> DataFrame``.

``folder`` holds the Parquet tables (``trade_records.parquet``,
``trade_text.parquet``, ``trade_revisions.parquet``). Parameters take their
documented defaults; call the functions in ``tradestat.plans`` for others.
Jobs that write (reports, staged tables, loaded tables) write below a fresh
folder inside the session's shared checkpoint folder and return what they
wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradestat.functions import numbers
from tradestat.operators import basic, revisions
from tradestat.plans import analytics, curation, files, loading, models, quality, report_lines, reports, specialisation, statistics
from tradestat.schema import TRADE_SCHEMA
from tradestat.session import new_work_folder
from tradestat.sources import lines, report_text, staging, yearly
from tradestat.sources.tables import (
    TRADE_RECORDS,
    numbered_trade_records,
    read_in_small_parts,
    trade_records,
    trade_revisions,
    trade_text,
)

#: Country that the filtering building blocks keep.
FILTERED_COUNTRY = "Quessaland"


def country_transaction_count(spark: SparkSession, folder: str) -> DataFrame:
    """Rows of one reporting country (default Brazil); no row when it has none."""
    return reports.country_transaction_count(trade_records(spark, folder))


def transactions_per_year(spark: SparkSession, folder: str) -> DataFrame:
    """Rows per year."""
    return reports.transactions_per_year(trade_records(spark, folder))


def top_commodity_per_flow(spark: SparkSession, folder: str) -> DataFrame:
    """For one year (default 2016), the code with the largest summed amount per flow."""
    return reports.top_commodity_per_flow(trade_records(spark, folder))


def avg_price_per_year_commodity(spark: SparkSession, folder: str) -> DataFrame:
    """Mean price per (year, commodity description)."""
    return reports.avg_price_per_year_commodity(trade_records(spark, folder))


def avg_price_per_year(spark: SparkSession, folder: str) -> DataFrame:
    """Mean price over all rows of each year."""
    return reports.avg_price_per_year(trade_records(spark, folder))


def avg_price_per_category_year_unit(spark: SparkSession, folder: str) -> DataFrame:
    """Mean price per (category, year, unit) for one country and flow (default Brazil, Export)."""
    return reports.avg_price_per_category_year_unit(trade_records(spark, folder))


def max_price_per_year_unit(spark: SparkSession, folder: str) -> DataFrame:
    """Highest price per (year, unit)."""
    return reports.max_price_per_year_unit(trade_records(spark, folder))


def priciest_commodity_per_year_unit(spark: SparkSession, folder: str) -> DataFrame:
    """The commodity holding the highest price per (year, unit)."""
    return reports.priciest_commodity_per_year_unit(trade_records(spark, folder))


def transactions_per_year_flow(spark: SparkSession, folder: str) -> DataFrame:
    """Rows per (year, flow)."""
    return reports.transactions_per_year_flow(trade_records(spark, folder))


# --- jobs over delivered files ------------------------------------------------


def parse_trade_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Delivered lines parsed leniently into typed rows with file name and byte offset."""
    return lines.parse_trade_lines(trade_text(spark, folder))


def strict_trade_read(spark: SparkSession, folder: str) -> DataFrame:
    """Delivered lines parsed strictly: the first invalid number fails the read."""
    return loading.strict_read(trade_text(spark, folder))


def quarantine_bad_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Bad delivered lines with their reason, after writing good ones to a clean table."""
    work = new_work_folder(spark, "quarantine")
    loading.split_good_and_bad(spark, trade_text(spark, folder), f"{work}/clean", f"{work}/quarantine")
    return spark.read.parquet(f"{work}/quarantine").select("file_name", "byte_offset", "line", "reason")


def load_trade_table(spark: SparkSession, folder: str) -> DataFrame:
    """Delivered files loaded exactly once into a year-partitioned table; returns its rows."""
    table = new_work_folder(spark, "trade_table")
    loading.load_trade_files(spark, trade_text(spark, folder), table)
    return loading.read_loaded_table(spark, table)


def _report_job(spark: SparkSession, folder: str, report: files.Report) -> DataFrame:
    output = new_work_folder(spark, report.name)
    return files.run_report_job(spark, trade_text(spark, folder), report, output)


def country_count_from_files(spark: SparkSession, folder: str) -> DataFrame:
    """Report 1 from the delivered files, written as text; returns its rows."""
    return _report_job(spark, folder, files.COUNTRY_COUNT)


def year_count_from_files(spark: SparkSession, folder: str) -> DataFrame:
    """Report 2 from the delivered files, written as text; returns its rows."""
    return _report_job(spark, folder, files.YEAR_COUNT)


def commodity_price_from_files(spark: SparkSession, folder: str) -> DataFrame:
    """Report 4 from the delivered files, written as text; returns its rows."""
    return _report_job(spark, folder, files.COMMODITY_PRICE)


def export_price_from_files(spark: SparkSession, folder: str) -> DataFrame:
    """Report 5 from the delivered files, written as text; returns its rows."""
    return _report_job(spark, folder, files.EXPORT_PRICE)


def unit_max_price_from_files(spark: SparkSession, folder: str) -> DataFrame:
    """Report 6 from the delivered files, written as text; returns its rows."""
    return _report_job(spark, folder, files.UNIT_MAX_PRICE)


def year_flow_count_from_files(spark: SparkSession, folder: str) -> DataFrame:
    """Report 7 from the delivered files, written as text; returns its rows."""
    return _report_job(spark, folder, files.YEAR_FLOW_COUNT)


def top_commodity_from_files(spark: SparkSession, folder: str) -> DataFrame:
    """Report 3 from the delivered files in two stages through a staging folder; returns its rows."""
    work = new_work_folder(spark, "top_commodity")
    return files.top_commodity_job(spark, trade_text(spark, folder), f"{work}/stage", f"{work}/report")


def stage_commodity_flow_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Stage 1 of report 3: per-(code, flow) totals written as a staging folder and read back."""
    work = new_work_folder(spark, "stage_commodity_flow_totals")
    return files.stage_commodity_flow_totals(spark, trade_text(spark, folder), f"{work}/stage")


def all_reports_run(spark: SparkSession, folder: str) -> DataFrame:
    """All nine reports from one parse of the delivered files; returns each report's row count."""
    work = new_work_folder(spark, "all_reports")
    result = files.run_all_reports(spark, trade_text(spark, folder), f"{work}/reports", f"{work}/parsed")
    if not result.ok:
        raise RuntimeError(f"reports failed: {result.errors}")
    return spark.createDataFrame(result.rows, "report string, n_rows bigint")


def strict_reports_run(spark: SparkSession, folder: str) -> DataFrame:
    """The seven classic reports from the delivered files; one fails when a number that it parses is invalid."""
    work = new_work_folder(spark, "strict_reports")
    result = files.run_all_reports(
        spark, trade_text(spark, folder), f"{work}/reports", f"{work}/parsed", chosen=files.SEVEN_REPORTS, strict=True
    )
    rows = [(name, name not in result.errors, None if name in result.errors else n) for name, n in result.rows]
    return spark.createDataFrame(rows, "report string, succeeded boolean, n_rows bigint")


def late_file_report_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Rows each late-arriving delivered file adds to report 7, per (year, flow)."""
    return files.late_file_report_changes(trade_text(spark, folder))


# --- analytics over the trade table ------------------------------------------


def transactions_per_country(spark: SparkSession, folder: str) -> DataFrame:
    """Rows per country text."""
    return analytics.transactions_per_country(trade_records(spark, folder))


def trade_value_per_country_year_flow(spark: SparkSession, folder: str) -> DataFrame:
    """Total value and rows per (country, year, flow), subtotals left out."""
    return analytics.trade_value_per_country_year_flow(trade_records(spark, folder))


def trade_balance_per_country_year(spark: SparkSession, folder: str) -> DataFrame:
    """Export value, import value and balance per (country, year)."""
    return analytics.trade_balance_per_country_year(trade_records(spark, folder))


def top_k_commodities_per_flow(spark: SparkSession, folder: str) -> DataFrame:
    """For one year, the three codes with the largest summed amount per flow."""
    return analytics.top_k_commodities_per_flow(trade_records(spark, folder))


def top_k_exporters_per_year(spark: SparkSession, folder: str) -> DataFrame:
    """For each year, the ten countries with the largest export value."""
    return analytics.top_k_exporters_per_year(trade_records(spark, folder))


def leading_export_commodity_per_country_year(spark: SparkSession, folder: str) -> DataFrame:
    """The code with the largest export value per (country, year), with its share."""
    return analytics.leading_export_commodity_per_country_year(trade_records(spark, folder))


def unit_value_per_commodity_year_unit(spark: SparkSession, folder: str) -> DataFrame:
    """Summed value over summed amount per (code, year, unit)."""
    return analytics.unit_value_per_commodity_year_unit(trade_records(spark, folder))


def value_change_per_flow_year(spark: SparkSession, folder: str) -> DataFrame:
    """Total value per (flow, year) and its change from the year before."""
    return analytics.value_change_per_flow_year(trade_records(spark, folder))


def category_share_of_exports(spark: SparkSession, folder: str) -> DataFrame:
    """Each category's share of its (country, year) export value."""
    return analytics.category_share_of_exports(trade_records(spark, folder))


def counts_rollup_year_flow(spark: SparkSession, folder: str) -> DataFrame:
    """Row counts per (year, flow), per year and in total."""
    return analytics.counts_rollup_year_flow(trade_records(spark, folder))


def cumulative_exports_per_country(spark: SparkSession, folder: str) -> DataFrame:
    """Export value per (country, year) with its running total."""
    return analytics.cumulative_exports_per_country(trade_records(spark, folder))


def flow_mix_per_year(spark: SparkSession, folder: str) -> DataFrame:
    """Rows per year split by flow, with the export share."""
    return analytics.flow_mix_per_year(trade_records(spark, folder))


def distinct_commodities_per_country_year(spark: SparkSession, folder: str) -> DataFrame:
    """Exact distinct codes per (country, year, flow)."""
    return analytics.distinct_commodities_per_country_year(trade_records(spark, folder))


def approx_distinct_commodities_per_country_year(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct codes per (country, year, flow), within 5%."""
    return analytics.approx_distinct_commodities_per_country_year(trade_records(spark, folder))


def approx_median_price_per_year_unit(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median price per (year, unit), within 1% in rank."""
    return analytics.approx_median_price_per_year_unit(trade_records(spark, folder))


def median_price_per_year_unit(spark: SparkSession, folder: str) -> DataFrame:
    """Exact quartiles and median price per (year, unit)."""
    return statistics.median_price_per_year_unit(trade_records(spark, folder))


def trimmed_mean_price_per_year_unit(spark: SparkSession, folder: str) -> DataFrame:
    """Mean price per (year, unit) after repeated three-sigma trimming."""
    return statistics.trimmed_mean_price_per_year_unit(trade_records(spark, folder))


def heavy_hitter_commodities_per_flow(spark: SparkSession, folder: str) -> DataFrame:
    """For one year, codes holding at least 1% of their flow's summed amount, in one pass."""
    return statistics.heavy_hitter_commodities_per_flow(trade_records(spark, folder))


def stratified_trade_sample(spark: SparkSession, folder: str) -> DataFrame:
    """A 1% Bernoulli sample of the rows, the same fraction in every (year, flow)."""
    return statistics.stratified_trade_sample(numbered_trade_records(spark, folder))


def revision_impact_per_country_year(spark: SparkSession, folder: str) -> DataFrame:
    """Change in each (country, year)'s export and import value from the corrections feed."""
    return analytics.revision_impact_per_country_year(trade_records(spark, folder), trade_revisions(spark, folder))


def unit_value_index_per_commodity(spark: SparkSession, folder: str) -> DataFrame:
    """Unit value per (code, unit) and year, as an index chained from year to year."""
    return analytics.unit_value_index_per_commodity(trade_records(spark, folder))


def revealed_comparative_advantage(spark: SparkSession, folder: str) -> DataFrame:
    """How strongly each country specialises in each commodity code, per year."""
    return specialisation.revealed_comparative_advantage(trade_records(spark, folder))


def economic_fitness_and_complexity(spark: SparkSession, folder: str) -> DataFrame:
    """Fitness of countries and complexity of commodity codes in 2016."""
    return specialisation.economic_fitness_and_complexity(trade_records(spark, folder))


# --- data quality ---------------------------------------------------------------


def subtotal_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Stored subtotals against the sum of the detail per (country, year, flow)."""
    return quality.subtotal_reconciliation(trade_records(spark, folder))


def code_description_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Codes with two or more description texts."""
    return quality.code_description_conflicts(trade_records(spark, folder))


def country_name_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Country spellings that differ only in case, outer white space or Unicode form."""
    return quality.country_name_variants(trade_records(spark, folder))


def country_year_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Per country: first and last year and the missing years between."""
    return quality.country_year_coverage(trade_records(spark, folder))


def reporter_completeness_per_year(spark: SparkSession, folder: str) -> DataFrame:
    """Share of its usual commodity chapters that each country reports per year."""
    return quality.reporter_completeness_per_year(trade_records(spark, folder))


def conflicting_key_figures(spark: SparkSession, folder: str) -> DataFrame:
    """Natural keys whose rows carry more than one distinct figure, written as a table; returns its rows."""
    table = new_work_folder(spark, "conflicting_key_figures")
    with read_in_small_parts(spark, folder, TRADE_RECORDS):
        quality.conflicting_key_figures(trade_records(spark, folder)).write.mode("errorifexists").parquet(table)
    return spark.read.parquet(table)


def dedup_trade_records(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct rows with copy counts, written as a table; returns its rows."""
    table = new_work_folder(spark, "dedup_trade_records")
    with read_in_small_parts(spark, folder, TRADE_RECORDS):
        quality.dedup_trade_records(trade_records(spark, folder)).write.mode("errorifexists").parquet(table)
    return spark.read.parquet(table)


def merge_trade_revisions(spark: SparkSession, folder: str) -> DataFrame:
    """A stored trade table, corrected in place by the latest revision per key."""
    table = new_work_folder(spark, "trade_table")
    yearly.replace_years(trade_records(spark, folder), table, None, "first load")
    revisions.apply_in_place(trade_revisions(spark, folder), table)
    return yearly.read_years(spark, table, TRADE_SCHEMA)


def trade_figure_history(spark: SparkSession, folder: str) -> DataFrame:
    """Every version of each trade figure with its period of validity, written as a table."""
    table = new_work_folder(spark, "figure_history")
    revisions.figure_history(trade_records(spark, folder), trade_revisions(spark, folder)).write.parquet(table)
    return spark.read.parquet(table)


def curated_trade_table_from_files(spark: SparkSession, folder: str) -> DataFrame:
    """One clean trade table from the delivered files: uniform spellings, each record once."""
    work = new_work_folder(spark, "curated")
    return curation.curate_delivered_lines(spark, trade_text(spark, folder), f"{work}/table", f"{work}/quarantine")


def delivered_file_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Per delivered file, what its lines are and which earlier file it repeats."""
    return curation.delivered_file_audit(trade_text(spark, folder))


def unit_value_outliers_per_commodity(spark: SparkSession, folder: str) -> DataFrame:
    """Rows whose unit value is ten times off their group's median."""
    return quality.unit_value_outliers_per_commodity(trade_records(spark, folder))


# --- report text lines ----------------------------------------------------------


def export_price_report_lines(spark: SparkSession, folder: str) -> DataFrame:
    """The text lines of report 5."""
    return report_lines.export_price_report_lines(trade_records(spark, folder))


def year_flow_report_lines(spark: SparkSession, folder: str) -> DataFrame:
    """The text lines of report 7."""
    return report_lines.year_flow_report_lines(trade_records(spark, folder))


# --- learning tasks -------------------------------------------------------------


def commodity_category_classifier(spark: SparkSession, folder: str) -> DataFrame:
    """Category predicted from the description, with train, test and unlabelled splits."""
    return models.commodity_category_classifier(trade_records(spark, folder))


def export_value_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Each country's export value for the year after its last, from a linear trend."""
    return models.export_value_forecast(trade_records(spark, folder))


def country_export_profile_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Countries in five clusters by the category mix of their exports."""
    return models.country_export_profile_clusters(trade_records(spark, folder))


# --- building blocks over the tables --------------------------------------------


def read_trades(spark: SparkSession, folder: str) -> DataFrame:
    """Delivered lines read into typed trade rows."""
    return lines.parse_trade_lines(trade_text(spark, folder)).select(*TRADE_SCHEMA.fieldNames())


def write_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report 2 written as a text file and read back line by line."""
    output = new_work_folder(spark, "write_report")
    report = reports.transactions_per_year(trade_records(spark, folder))
    report_text.write_report(spark, report, files.YEAR_COUNT.layout, output)
    return report_text.read_report_lines(spark, output)


def write_stage(spark: SparkSession, folder: str) -> DataFrame:
    """Per-(code, flow) totals written as a tab-separated staging folder and read back."""
    stage = new_work_folder(spark, "write_stage")
    staging.write_stage(reports.commodity_flow_totals(trade_records(spark, folder)), stage)
    return staging.read_stage(spark, stage, files.STAGE_SCHEMA)


def read_stage(spark: SparkSession, folder: str) -> DataFrame:
    """A staging folder written from the delivered files, read back typed."""
    stage = new_work_folder(spark, "read_stage")
    files.stage_commodity_flow_totals(spark, trade_text(spark, folder), stage)
    return staging.read_stage(spark, stage, files.STAGE_SCHEMA)


def drop_header_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Delivered lines without their header lines."""
    return lines.drop_header_rows(trade_text(spark, folder))


def project_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Year, flow and price of every row."""
    return basic.project_columns(trade_records(spark, folder), ["year", "flow", "price"])


def filter_country(spark: SparkSession, folder: str) -> DataFrame:
    """Rows of one country (Quessaland), matched exactly."""
    return basic.filter_country(trade_records(spark, folder), FILTERED_COUNTRY)


def filter_flow(spark: SparkSession, folder: str) -> DataFrame:
    """Rows of flow Export, matched exactly."""
    return basic.filter_flow(trade_records(spark, folder), reports.DEFAULT_FLOW)


def filter_year(spark: SparkSession, folder: str) -> DataFrame:
    """Rows of year 2016."""
    return basic.filter_year(trade_records(spark, folder), reports.DEFAULT_YEAR)


def filter_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Rows per country, keeping the group of one country (Quessaland)."""
    counts = basic.count_by(trade_records(spark, folder), ["country"])
    return basic.filter_groups(counts, "country", FILTERED_COUNTRY)


def count_by(spark: SparkSession, folder: str) -> DataFrame:
    """Rows per (year, flow)."""
    return basic.count_by(trade_records(spark, folder), ["year", "flow"])


def sum_by(spark: SparkSession, folder: str) -> DataFrame:
    """Summed amount per (code, flow)."""
    return basic.sum_by(trade_records(spark, folder), ["commodity_code", "flow"], "amount")


def avg_by(spark: SparkSession, folder: str) -> DataFrame:
    """Exact mean price per (year, commodity)."""
    return basic.avg_by(trade_records(spark, folder), ["year", "commodity"], "price")


def max_by_key(spark: SparkSession, folder: str) -> DataFrame:
    """Highest price per (year, unit)."""
    return basic.max_by_key(trade_records(spark, folder), ["year", "unit"], "price")


def group_by_composite(spark: SparkSession, folder: str) -> DataFrame:
    """Rows and highest price per (category, year, unit)."""
    return basic.group_by_composite(
        trade_records(spark, folder),
        ["category", "year", "unit"],
        [F.count(F.lit(1)).alias("n_rows"), F.max("price").alias("max_price")],
    )


def top_per_group(spark: SparkSession, folder: str) -> DataFrame:
    """The top code per flow by summed amount in 2016."""
    totals = reports.commodity_flow_totals(trade_records(spark, folder))
    return reports.top_from_totals(totals).select("flow", "commodity_code", "total_amount")


def sort_by_key(spark: SparkSession, folder: str) -> DataFrame:
    """Rows per (year, flow) in key order."""
    return basic.sort_by_key(reports.transactions_per_year_flow(trade_records(spark, folder)), ["year", "flow"])


def split_fields(spark: SparkSession, folder: str) -> DataFrame:
    """Kept delivered lines split into their ten text fields."""
    kept = lines.kept_lines(trade_text(spark, folder))
    return basic.split_fields(kept, "line", ";", TRADE_SCHEMA.fieldNames())


def parse_double(spark: SparkSession, folder: str) -> DataFrame:
    """Price text of every kept line and the double it parses to."""
    fields = split_fields(spark, folder)
    return fields.select(F.col("price").alias("price_text"), numbers.parse_decimal(F.col("price")).alias("price"))


def parse_long(spark: SparkSession, folder: str) -> DataFrame:
    """Amount text of every kept line and the integer it parses to."""
    fields = split_fields(spark, folder)
    return fields.select(F.col("amount").alias("amount_text"), numbers.parse_integer(F.col("amount")).alias("amount"))


def format_key(spark: SparkSession, folder: str) -> DataFrame:
    """Report 7 keys printed as text."""
    report = reports.transactions_per_year_flow(trade_records(spark, folder))
    return report.select(basic.format_key([F.col("year"), F.col("flow")], "  ").alias("key"))


def format_value(spark: SparkSession, folder: str) -> DataFrame:
    """Report 4b means printed as Java-style text."""
    report = reports.avg_price_per_year(trade_records(spark, folder))
    return report.select("year", basic.format_value(F.col("avg_price"), is_double=True).alias("value"))


# SQL statements of the building-block queries above, over views named after the tables.
PROJECT_COLUMNS_SQL = "SELECT year, flow, price FROM trade_records"
FILTER_COUNTRY_SQL = f"SELECT * FROM trade_records WHERE country = '{FILTERED_COUNTRY}'"
FILTER_FLOW_SQL = "SELECT * FROM trade_records WHERE flow = 'Export'"
FILTER_YEAR_SQL = "SELECT * FROM trade_records WHERE year = 2016"
FILTER_GROUPS_SQL = (
    f"SELECT country, count(*) AS n_transactions FROM trade_records WHERE country = '{FILTERED_COUNTRY}' GROUP BY country"
)
COUNT_BY_SQL = "SELECT year, flow, count(*) AS n_transactions FROM trade_records GROUP BY year, flow"
SUM_BY_SQL = (
    "SELECT commodity_code, flow, CAST(sum(amount) AS BIGINT) AS total_amount FROM trade_records "
    "GROUP BY commodity_code, flow"
)
AVG_BY_SQL = "SELECT year, commodity, avg(price) AS avg_price FROM trade_records GROUP BY year, commodity"
MAX_BY_KEY_SQL = "SELECT year, unit, max(price) AS max_price FROM trade_records GROUP BY year, unit"
GROUP_BY_COMPOSITE_SQL = (
    "SELECT category, year, unit, count(*) AS n_rows, max(price) AS max_price FROM trade_records "
    "GROUP BY category, year, unit"
)
SORT_BY_KEY_SQL = "SELECT year, flow, count(*) AS n_transactions FROM trade_records GROUP BY year, flow"
FORMAT_KEY_SQL = (
    "SELECT coalesce(CAST(year AS VARCHAR), '') || '  ' || coalesce(flow, '') AS key "
    "FROM trade_records GROUP BY year, flow"
)
READ_TRADES_SQL = (
    "SELECT country, year, commodity_code, commodity, flow, price, weight, unit, amount, category "
    f"FROM ({lines.PARSE_TRADE_LINES_SQL}) p"
)
SPLIT_FIELDS_SQL = r"""
SELECT f[1] AS country, f[2] AS year, f[3] AS commodity_code, f[4] AS commodity, f[5] AS flow,
       f[6] AS price, f[7] AS weight, f[8] AS unit, f[9] AS amount, f[10] AS category
FROM (SELECT string_split(line, ';') AS f FROM trade_text
      WHERE NOT regexp_full_match(line, '\s*') AND NOT starts_with(line, 'country_or_area')) s
"""
PARSE_DOUBLE_SQL = rf"""
SELECT price_text, CASE WHEN regexp_full_match(price_text,
         '\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*')
       THEN TRY_CAST(trim(price_text, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS DOUBLE) END AS price
FROM (SELECT string_split(line, ';')[6] AS price_text FROM trade_text
      WHERE NOT regexp_full_match(line, '\s*') AND NOT starts_with(line, 'country_or_area')) s
"""
PARSE_LONG_SQL = rf"""
SELECT amount_text, CASE WHEN regexp_full_match(amount_text, '\s*[+-]?[0-9]+\s*')
       THEN TRY_CAST(trim(amount_text, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS BIGINT) END AS amount
FROM (SELECT string_split(line, ';')[9] AS amount_text FROM trade_text
      WHERE NOT regexp_full_match(line, '\s*') AND NOT starts_with(line, 'country_or_area')) s
"""
WRITE_REPORT_SQL = (
    "SELECT coalesce(CAST(year AS VARCHAR), '') || chr(9) || CAST(count(*) AS VARCHAR) AS line "
    "FROM trade_records GROUP BY year"
)
WRITE_STAGE_SQL = (
    "SELECT commodity_code, flow, CAST(sum(amount) AS BIGINT) AS total_amount FROM trade_records "
    "WHERE year = 2016 GROUP BY commodity_code, flow"
)
