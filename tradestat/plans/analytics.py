"""Trade-value analytics over the typed trade table.

Value measures sum prices exactly (``tradestat.operators.aggregates``).
Subtotal rows (category exactly ``all_commodities``) are left out wherever a
measure adds values across commodities, since they would count the detail
twice. NULL keys are groups of their own and text keys match exactly.

Every query aggregates first and ranks, shares or runs totals over the
aggregated rows, so windows see one row per group, never the input rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tradestat.functions.numbers import finite
from tradestat.operators.aggregates import exact_sum, is_subtotal
from tradestat.operators.ranking import top_per_group
from tradestat.operators.revisions import MERGE_REVISIONS_SQL, merge_revisions
from tradestat.plans.reports import DEFAULT_YEAR, commodity_flow_totals
from tradestat.schema import EXPORT, IMPORT, RE_EXPORT, RE_IMPORT

_DETAIL_SQL = "(category IS NULL OR category <> 'all_commodities')"


def detail_rows(trades: DataFrame) -> DataFrame:
    return trades.where(~is_subtotal(F.col("category")))


def exports(trades: DataFrame) -> DataFrame:
    """Detail rows with flow exactly ``Export``."""
    return detail_rows(trades).where(F.col("flow") == F.lit(EXPORT))


def transactions_per_country(trades: DataFrame) -> DataFrame:
    """Rows per exact country text (report 1 for every country at once)."""
    return trades.groupBy("country").agg(F.count(F.lit(1)).alias("n_transactions"))


TRANSACTIONS_PER_COUNTRY_SQL = """
SELECT country, count(*) AS n_transactions FROM trade_records GROUP BY country
"""


def trade_value_per_country_year_flow(trades: DataFrame) -> DataFrame:
    """Total value and row count per (country, year, flow), subtotals left out."""
    return (
        detail_rows(trades)
        .groupBy("country", "year", "flow")
        .agg(exact_sum(F.col("price")).alias("total_value"), F.count(F.lit(1)).alias("n_rows"))
    )


TRADE_VALUE_PER_COUNTRY_YEAR_FLOW_SQL = f"""
SELECT country, year, flow, sum(price) AS total_value, count(*) AS n_rows
FROM trade_records WHERE {_DETAIL_SQL} GROUP BY country, year, flow
"""


def trade_balance_per_country_year(trades: DataFrame) -> DataFrame:
    """Export value (Export, Re-Export), import value (Import, Re-Import) and balance."""
    flow = F.col("flow")
    is_export = flow.isin(EXPORT, RE_EXPORT)
    sides = detail_rows(trades).where(flow.isin(EXPORT, RE_EXPORT, IMPORT, RE_IMPORT))
    return (
        sides.groupBy("country", "year")
        .agg(
            F.coalesce(exact_sum(F.when(is_export, F.col("price"))), F.lit(0.0)).alias("export_value"),
            F.coalesce(exact_sum(F.when(~is_export, F.col("price"))), F.lit(0.0)).alias("import_value"),
        )
        .withColumn("balance", F.col("export_value") - F.col("import_value"))
    )


TRADE_BALANCE_PER_COUNTRY_YEAR_SQL = f"""
SELECT country, year, export_value, import_value, export_value - import_value AS balance FROM (
  SELECT country, year,
         coalesce(sum(price) FILTER (WHERE flow IN ('Export', 'Re-Export')), 0.0) AS export_value,
         coalesce(sum(price) FILTER (WHERE flow IN ('Import', 'Re-Import')), 0.0) AS import_value
  FROM trade_records
  WHERE {_DETAIL_SQL} AND flow IN ('Export', 'Re-Export', 'Import', 'Re-Import')
  GROUP BY country, year) t
"""


def top_k_commodities_per_flow(trades: DataFrame, year: int = DEFAULT_YEAR, k: int = 3) -> DataFrame:
    """For one year, the ``k`` codes with the largest summed amount in each flow."""
    ranked = top_per_group(
        commodity_flow_totals(trades, year).where(F.col("total_amount").isNotNull()),
        ["flow"],
        [F.col("total_amount").desc(), F.col("commodity_code").asc_nulls_last()],
        k=k,
        rank_col="rank",
    )
    return ranked.select("flow", "rank", "commodity_code", "total_amount")


TOP_K_COMMODITIES_PER_FLOW_SQL = """
SELECT flow, CAST(rn AS INTEGER) AS rank, commodity_code, total_amount FROM (
  SELECT *, row_number() OVER (PARTITION BY flow
         ORDER BY total_amount DESC, commodity_code ASC NULLS LAST) AS rn
  FROM (SELECT flow, commodity_code, CAST(sum(amount) AS BIGINT) AS total_amount
        FROM trade_records WHERE year = 2016 GROUP BY flow, commodity_code) t
  WHERE total_amount IS NOT NULL) r
WHERE rn <= 3
"""


def top_k_exporters_per_year(trades: DataFrame, k: int = 10) -> DataFrame:
    """For each year, the ``k`` countries with the largest export value."""
    values = (
        exports(trades)
        .groupBy("year", "country")
        .agg(exact_sum(F.col("price")).alias("export_value"))
        .where(F.col("export_value").isNotNull())
    )
    ranked = top_per_group(
        values,
        ["year"],
        [F.col("export_value").desc(), F.col("country").asc_nulls_last()],
        k=k,
        rank_col="rank",
    )
    return ranked.select("year", "rank", "country", "export_value")


TOP_K_EXPORTERS_PER_YEAR_SQL = f"""
SELECT year, CAST(rn AS INTEGER) AS rank, country, export_value FROM (
  SELECT *, row_number() OVER (PARTITION BY year
         ORDER BY export_value DESC, country ASC NULLS LAST) AS rn
  FROM (SELECT year, country, sum(price) AS export_value FROM trade_records
        WHERE {_DETAIL_SQL} AND flow = 'Export' GROUP BY year, country) t
  WHERE export_value IS NOT NULL) r
WHERE rn <= 10
"""


def leading_export_commodity_per_country_year(trades: DataFrame) -> DataFrame:
    """Per (country, year), the commodity code with the largest export value and its share."""
    values = (
        exports(trades)
        .groupBy("country", "year", "commodity_code")
        .agg(exact_sum(F.col("price")).alias("export_value"))
        .where(F.col("export_value").isNotNull())
    )
    # the (country, year) totals come from their own aggregate and a join on
    # the keys, so no task has to hold every code of a large country-year
    totals = values.groupBy("country", "year").agg(exact_sum(F.col("export_value")).alias("_total"))
    top = top_per_group(
        values,
        ["country", "year"],
        [F.col("export_value").desc(), F.col("commodity_code").asc_nulls_last()],
    )
    t = totals.select(F.col("country").alias("_c"), F.col("year").alias("_y"), "_total")
    joined = top.join(t, top["country"].eqNullSafe(t["_c"]) & top["year"].eqNullSafe(t["_y"]))
    return joined.select(
        "country",
        "year",
        "commodity_code",
        "export_value",
        F.when(F.col("_total") != 0, F.col("export_value") / F.col("_total")).alias("share"),
    )


LEADING_EXPORT_COMMODITY_PER_COUNTRY_YEAR_SQL = f"""
SELECT country, year, commodity_code, export_value,
       CASE WHEN total <> 0 THEN export_value / total END AS share FROM (
  SELECT *, row_number() OVER (PARTITION BY country, year
         ORDER BY export_value DESC, commodity_code ASC NULLS LAST) AS rn,
         sum(export_value) OVER (PARTITION BY country, year) AS total
  FROM (SELECT country, year, commodity_code, sum(price) AS export_value FROM trade_records
        WHERE {_DETAIL_SQL} AND flow = 'Export' GROUP BY country, year, commodity_code) t
  WHERE export_value IS NOT NULL) r
WHERE rn = 1
"""


def unit_value_per_commodity_year_unit(trades: DataFrame) -> DataFrame:
    """Value per unit of quantity: summed price over summed amount (a ratio of sums)."""
    qualifying = trades.where(F.col("price").isNotNull() & (F.col("amount") > 0))
    return (
        qualifying.groupBy("commodity_code", "year", "unit")
        .agg(exact_sum(F.col("price")).alias("total_value"), F.sum("amount").alias("total_amount"))
        .withColumn("unit_value", F.col("total_value") / F.col("total_amount"))
    )


UNIT_VALUE_PER_COMMODITY_YEAR_UNIT_SQL = """
SELECT commodity_code, year, unit, total_value, total_amount, total_value / total_amount AS unit_value FROM (
  SELECT commodity_code, year, unit, sum(price) AS total_value, CAST(sum(amount) AS BIGINT) AS total_amount
  FROM trade_records WHERE price IS NOT NULL AND amount > 0 GROUP BY commodity_code, year, unit) t
"""


def unit_value_index_per_commodity(trades: DataFrame) -> DataFrame:
    """Unit value of each (commodity code, unit) per year, chained to an index that starts at 100.

    Each year is compared with the latest earlier one that has a unit value, so a
    gap does not break the chain, and the product of the links is the year's unit
    value over the first one.
    """
    rows = detail_rows(trades).where(finite(F.col("price")).isNotNull() & (F.col("amount") > 0))
    amount = F.sum(F.col("amount").cast("decimal(38,0)")).cast("double")
    years = rows.groupBy("commodity_code", "unit", "year").agg((exact_sum(F.col("price")) / amount).alias("unit_value"))
    by_year = Window.partitionBy("commodity_code", "unit").orderBy("year")
    value = F.col("unit_value")
    return years.where(value > 0).select(
        "commodity_code",
        "unit",
        "year",
        "unit_value",
        (value / F.lag(value).over(by_year)).alias("link"),
        (100 * (value / F.first(value).over(by_year))).alias("index_value"),
    )


UNIT_VALUE_INDEX_PER_COMMODITY_SQL = f"""
SELECT commodity_code, unit, year, unit_value, unit_value / lag(unit_value) OVER w AS link,
       100 * unit_value / first_value(unit_value) OVER w AS index_value
FROM (SELECT commodity_code, unit, year, sum(price) / sum(amount) AS unit_value FROM trade_records
      WHERE {_DETAIL_SQL} AND isfinite(price) AND amount > 0 GROUP BY ALL) t
WHERE unit_value > 0 WINDOW w AS (PARTITION BY commodity_code, unit ORDER BY year)
"""


def value_change_per_flow_year(trades: DataFrame) -> DataFrame:
    """Total value per (flow, year) and its change from the same flow's year before.

    The previous value is read with a range frame of exactly one year back, so
    a gap year gives NULL rather than an older year's value.
    """
    totals = (
        detail_rows(trades)
        .groupBy("flow", "year")
        .agg(F.coalesce(exact_sum(F.col("price")), F.lit(0.0)).alias("total_value"))
    )
    previous = Window.partitionBy("flow").orderBy("year").rangeBetween(-1, -1)
    return (
        totals.withColumn("prev_value", F.max("total_value").over(previous))
        .withColumn(
            "change_ratio",
            F.when(F.col("prev_value") != 0, F.col("total_value") / F.col("prev_value") - 1),
        )
        .select("flow", "year", "total_value", "prev_value", "change_ratio")
    )


VALUE_CHANGE_PER_FLOW_YEAR_SQL = f"""
WITH t AS (SELECT flow, year, coalesce(sum(price), 0.0) AS total_value
           FROM trade_records WHERE {_DETAIL_SQL} GROUP BY flow, year)
SELECT a.flow, a.year, a.total_value, b.total_value AS prev_value,
       CASE WHEN b.total_value <> 0 THEN a.total_value / b.total_value - 1 END AS change_ratio
FROM t a LEFT JOIN t b ON a.flow IS NOT DISTINCT FROM b.flow AND b.year = a.year - 1
"""


def category_share_of_exports(trades: DataFrame) -> DataFrame:
    """Each category's share of its (country, year) export value."""
    values = (
        exports(trades)
        .groupBy("country", "year", "category")
        .agg(F.coalesce(exact_sum(F.col("price")), F.lit(0.0)).alias("export_value"))
    )
    total = F.sum("export_value").over(Window.partitionBy("country", "year"))
    return values.withColumn("_total", total).select(
        "country",
        "year",
        "category",
        "export_value",
        F.when(F.col("_total") != 0, F.col("export_value") / F.col("_total")).alias("share"),
    )


CATEGORY_SHARE_OF_EXPORTS_SQL = f"""
SELECT country, year, category, export_value,
       CASE WHEN total <> 0 THEN export_value / total END AS share FROM (
  SELECT *, sum(export_value) OVER (PARTITION BY country, year) AS total FROM (
    SELECT country, year, category, coalesce(sum(price), 0.0) AS export_value FROM trade_records
    WHERE {_DETAIL_SQL} AND flow = 'Export' GROUP BY country, year, category) t) s
"""


def counts_rollup_year_flow(trades: DataFrame) -> DataFrame:
    """Row counts per (year, flow), per year and in total, told apart by ``level``."""
    level = (
        F.when(F.grouping_id("year", "flow") == 0, F.lit("year_flow"))
        .when(F.grouping_id("year", "flow") == 1, F.lit("year"))
        .otherwise(F.lit("all"))
    )
    counts = trades.groupBy("year", "flow").agg(F.count(F.lit(1)).alias("_n"))  # so that only groups are tripled, not rows
    return (
        counts.rollup("year", "flow")
        .agg(F.sum("_n").alias("n_transactions"), level.alias("level"))
        .select("level", "year", "flow", "n_transactions")
    )


COUNTS_ROLLUP_YEAR_FLOW_SQL = """
SELECT CASE grouping(year, flow) WHEN 0 THEN 'year_flow' WHEN 1 THEN 'year' ELSE 'all' END AS level,
       year, flow, count(*) AS n_transactions
FROM trade_records GROUP BY ROLLUP (year, flow)
"""


def cumulative_exports_per_country(trades: DataFrame) -> DataFrame:
    """Export value per (country, year) and its running total over the country's years."""
    values = (
        exports(trades)
        .where(F.col("year").isNotNull())
        .groupBy("country", "year")
        .agg(F.coalesce(exact_sum(F.col("price")), F.lit(0.0)).alias("export_value"))
    )
    running = Window.partitionBy("country").orderBy("year").rowsBetween(Window.unboundedPreceding, 0)
    return values.withColumn("cumulative_value", F.sum("export_value").over(running))


CUMULATIVE_EXPORTS_PER_COUNTRY_SQL = f"""
SELECT country, year, export_value,
       sum(export_value) OVER (PARTITION BY country ORDER BY year
                               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cumulative_value
FROM (SELECT country, year, coalesce(sum(price), 0.0) AS export_value FROM trade_records
      WHERE {_DETAIL_SQL} AND flow = 'Export' AND year IS NOT NULL GROUP BY country, year) t
"""


def flow_mix_per_year(trades: DataFrame) -> DataFrame:
    """Rows per year split by flow, one column per published flow, plus the export share."""
    flow = F.col("flow")
    known = flow.isin(IMPORT, EXPORT, RE_EXPORT, RE_IMPORT)
    return (
        trades.groupBy("year")
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.count_if(flow == IMPORT).alias("n_import"),
            F.count_if(flow == EXPORT).alias("n_export"),
            F.count_if(flow == RE_EXPORT).alias("n_reexport"),
            F.count_if(flow == RE_IMPORT).alias("n_reimport"),
            F.count_if(~F.coalesce(known, F.lit(False))).alias("n_other"),
        )
        .withColumn("share_export", F.col("n_export") / F.col("n_rows"))
    )


FLOW_MIX_PER_YEAR_SQL = """
SELECT year, count(*) AS n_rows,
       count(*) FILTER (WHERE flow = 'Import') AS n_import,
       count(*) FILTER (WHERE flow = 'Export') AS n_export,
       count(*) FILTER (WHERE flow = 'Re-Export') AS n_reexport,
       count(*) FILTER (WHERE flow = 'Re-Import') AS n_reimport,
       count(*) FILTER (WHERE flow IS NULL OR flow NOT IN ('Import', 'Export', 'Re-Export', 'Re-Import')) AS n_other,
       count(*) FILTER (WHERE flow = 'Export') / count(*) AS share_export
FROM trade_records GROUP BY year
"""


def distinct_commodities_per_country_year(trades: DataFrame) -> DataFrame:
    """Exact number of distinct codes per (country, year, flow), and the row count.

    Two aggregations: rows collapse to one per (group, code) with map-side
    combining, then codes are counted per group, so no group's codes are ever
    gathered in one place.
    """
    per_code = trades.groupBy("country", "year", "flow", "commodity_code").agg(F.count(F.lit(1)).alias("_n"))
    return per_code.groupBy("country", "year", "flow").agg(
        F.count("commodity_code").alias("n_codes"), F.sum("_n").alias("n_rows")
    )


DISTINCT_COMMODITIES_PER_COUNTRY_YEAR_SQL = """
SELECT country, year, flow, count(DISTINCT commodity_code) AS n_codes, count(*) AS n_rows
FROM trade_records GROUP BY country, year, flow
"""

#: Binary logarithm of the HyperLogLog sketch's size; the standard error of 0.8%
#: keeps every group's estimate within 5% (six standard errors) of the exact count.
DISTINCT_LOG2_SIZE = 14


def approx_distinct_commodities_per_country_year(trades: DataFrame, log2_size: int = DISTINCT_LOG2_SIZE) -> DataFrame:
    """Estimated distinct codes per (country, year, flow) in one pass (HyperLogLog, small for small groups)."""
    code = F.when(F.col("commodity_code").isNotNull(), F.xxhash64("commodity_code"))
    return trades.groupBy("country", "year", "flow").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg(code, log2_size)).alias("n_codes_estimate"),
        F.count(F.lit(1)).alias("n_rows"),
    )


#: Rank accuracy of the approximate median: ranks are off by at most n / 1000.
MEDIAN_ACCURACY = 1000


def approx_median_price_per_year_unit(trades: DataFrame, accuracy: int = MEDIAN_ACCURACY) -> DataFrame:
    """Approximate median price per (year, unit) with a bounded-memory quantile sketch."""
    priced = trades.where(F.col("price").isNotNull() & ~F.isnan("price"))
    return priced.groupBy("year", "unit").agg(
        F.percentile_approx("price", 0.5, accuracy).alias("median_estimate"),
        F.count(F.lit(1)).alias("n_prices"),
    )


def revision_impact_per_country_year(trades: DataFrame, revisions: DataFrame) -> DataFrame:
    """How the corrections feed changes each country's yearly export and import value.

    Compares the trade balance (detail rows, exports Export and Re-Export,
    imports Import and Re-Import) before and after applying the latest
    revision per key. One row per (country, year) whose export or import
    value changes, or that appears or disappears; values of an absent side
    are 0.0.
    """
    before = trade_balance_per_country_year(trades).select(
        F.col("country").alias("_bc"), F.col("year").alias("_by"),
        F.col("export_value").alias("export_before"), F.col("import_value").alias("import_before"),
    )
    after = trade_balance_per_country_year(merge_revisions(trades, revisions)).select(
        F.col("country").alias("_ac"), F.col("year").alias("_ay"),
        F.col("export_value").alias("export_after"), F.col("import_value").alias("import_after"),
    )
    same = before["_bc"].eqNullSafe(after["_ac"]) & before["_by"].eqNullSafe(after["_ay"])
    both = before.join(after, same, "full_outer")
    zero = F.lit(0.0)
    out = both.select(
        F.when(F.col("_by").isNotNull(), F.col("_bc")).otherwise(F.col("_ac")).alias("country"),
        F.coalesce(F.col("_by"), F.col("_ay")).alias("year"),
        F.coalesce(F.col("export_before"), zero).alias("export_before"),
        F.coalesce(F.col("export_after"), zero).alias("export_after"),
        F.coalesce(F.col("import_before"), zero).alias("import_before"),
        F.coalesce(F.col("import_after"), zero).alias("import_after"),
        (F.col("_by").isNull() | F.col("_ay").isNull()).alias("_presence_changed"),
    )
    out = out.withColumn("export_change", F.col("export_after") - F.col("export_before")).withColumn(
        "import_change", F.col("import_after") - F.col("import_before")
    )
    changed = (F.col("export_change") != 0) | (F.col("import_change") != 0) | F.col("_presence_changed")
    return out.where(changed).drop("_presence_changed")


def _balance_sql(table: str) -> str:
    return TRADE_BALANCE_PER_COUNTRY_YEAR_SQL.replace("FROM trade_records", f"FROM {table}")


REVISION_IMPACT_PER_COUNTRY_YEAR_SQL = f"""
WITH merged AS ({MERGE_REVISIONS_SQL}),
before AS ({_balance_sql("trade_records")}),
after AS ({_balance_sql("merged")}),
both_sides AS (
  SELECT CASE WHEN b.year IS NOT NULL THEN b.country ELSE a.country END AS country,
         coalesce(b.year, a.year) AS year,
         coalesce(b.export_value, 0.0) AS export_before, coalesce(a.export_value, 0.0) AS export_after,
         coalesce(b.import_value, 0.0) AS import_before, coalesce(a.import_value, 0.0) AS import_after,
         (b.year IS NULL OR a.year IS NULL) AS presence_changed
  FROM before b FULL OUTER JOIN after a
    ON b.country IS NOT DISTINCT FROM a.country AND b.year IS NOT DISTINCT FROM a.year)
SELECT country, year, export_before, export_after, import_before, import_after,
       export_after - export_before AS export_change, import_after - import_before AS import_change
FROM both_sides
WHERE export_after - export_before <> 0 OR import_after - import_before <> 0 OR presence_changed
"""
