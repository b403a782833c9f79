"""The report jobs over delivered trade files.

Each job reads the lines of the delivered files, keeps and parses them
leniently (``tradestat.sources.lines``), computes its report and writes it as
text to a new output folder, failing before any work when that folder exists.
Lines count once per physical line, so a file delivered twice counts twice.

Job 3 runs in two stages joined by a staging folder: stage 1 writes the
summed amount per (commodity_code, flow) for the year as tab-separated text,
stage 2 reads only that folder and keeps the top code per flow. A rerun
reuses a complete staging attempt and redoes stage 1 when none is complete.

``run_all_reports`` parses the files once into a columnar table and writes
all nine reports from it.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tradestat.operators.ranking import top_per_group
from tradestat.plans import reports
from tradestat.plans.loading import InvalidNumberError, line_place, strict_read
from tradestat.sources.fs import require_absent
from tradestat.sources.lines import PARSE_TRADE_LINES_SQL, invalid_numbers, parse_trade_lines
from tradestat.sources.report_text import Layout, read_report_lines, write_report
from tradestat.sources.staging import completed_attempt, new_attempt, read_stage, write_stage

STAGE_SCHEMA = T.StructType(
    [
        T.StructField("commodity_code", T.StringType(), True),
        T.StructField("flow", T.StringType(), True),
        T.StructField("total_amount", T.LongType(), True),
    ]
)


@dataclass(frozen=True)
class Report:
    name: str
    compute: Callable[..., DataFrame]
    layout: Layout
    params: tuple[str, ...] = ()
    #: The number field that the report parses; a strict run fails when one is invalid.
    number: str | None = None


COUNTRY_COUNT = Report(
    "country_count",
    reports.country_transaction_count,
    Layout(keys=["country"], key_separators=[], values=["n_transactions"]),
    ("country",),
)
YEAR_COUNT = Report(
    "year_count",
    reports.transactions_per_year,
    Layout(keys=["year"], key_separators=[], values=["n_transactions"]),
)
TOP_COMMODITY = Report(
    "top_commodity",
    reports.top_commodity_per_flow,
    Layout(keys=["flow"], key_separators=[], values=["commodity_code", "total_amount"]),
    ("year",),
    number="amount",
)
COMMODITY_PRICE = Report(
    "commodity_price",
    reports.avg_price_per_year_commodity,
    Layout(keys=["year", "commodity"], key_separators=["  "], values=["avg_price"], doubles=["avg_price"]),
    number="price",
)
YEAR_PRICE = Report(
    "year_price",
    reports.avg_price_per_year,
    Layout(keys=["year"], key_separators=[], values=["avg_price"], doubles=["avg_price"]),
)
EXPORT_PRICE = Report(
    "export_price",
    reports.avg_price_per_category_year_unit,
    Layout(
        keys=["category", "year", "unit"], key_separators=[" ", " "], values=["avg_price"], doubles=["avg_price"]
    ),
    ("country", "flow"),
    number="price",
)
UNIT_MAX_PRICE = Report(
    "unit_max_price",
    reports.max_price_per_year_unit,
    Layout(keys=["year", "unit"], key_separators=["  "], values=["max_price"], doubles=["max_price"]),
    number="price",
)
PRICIEST_COMMODITY = Report(
    "priciest_commodity",
    reports.priciest_commodity_per_year_unit,
    Layout(
        keys=["year", "unit"],
        key_separators=["  "],
        values=["commodity_code", "commodity", "max_price"],
        doubles=["max_price"],
    ),
)
YEAR_FLOW_COUNT = Report(
    "year_flow_count",
    reports.transactions_per_year_flow,
    Layout(keys=["year", "flow"], key_separators=["  "], values=["n_transactions"]),
)

#: The nine reports in the order the all-reports run writes them.
ALL_REPORTS = [
    COUNTRY_COUNT,
    YEAR_COUNT,
    TOP_COMMODITY,
    COMMODITY_PRICE,
    YEAR_PRICE,
    EXPORT_PRICE,
    UNIT_MAX_PRICE,
    PRICIEST_COMMODITY,
    YEAR_FLOW_COUNT,
]

#: The reports of the classic job set, one for each job.
SEVEN_REPORTS = [r for r in ALL_REPORTS if r not in (YEAR_PRICE, PRICIEST_COMMODITY)]


def _compute(report: Report, parsed: DataFrame, params: dict) -> DataFrame:
    kwargs = {k: params[k] for k in report.params if k in params}
    return report.compute(parsed, **kwargs)


def run_report_job(
    spark: SparkSession, lines: DataFrame, report: Report, output: str, strict: bool = False, **params
) -> DataFrame:
    """Parse the lines, compute one report, write it to ``output`` and return it.

    With ``strict`` a line with an invalid number stops the job before it
    writes anything; otherwise such a number counts as missing.
    The report is checkpointed once so that writing it and returning it do not
    scan the files twice.
    """
    require_absent(spark, output)
    parsed = strict_read(lines) if strict else parse_trade_lines(lines)
    result = _compute(report, parsed, params).checkpoint(eager=True)
    write_report(spark, result, report.layout, output)
    return result


def stage_commodity_flow_totals(
    spark: SparkSession, lines: DataFrame, stage_path: str, year: int = reports.DEFAULT_YEAR
) -> DataFrame:
    """Stage 1 of job 3: write per-(commodity_code, flow) totals of one year to ``stage_path``.

    Returns the staged table as read back from the folder.
    """
    totals = reports.commodity_flow_totals(parse_trade_lines(lines), year)
    write_stage(totals.select("commodity_code", "flow", "total_amount"), stage_path)
    return read_stage(spark, stage_path, STAGE_SCHEMA)


def _input_key(lines: DataFrame, year: int) -> str:
    """Names a year and the set of delivered files; a further or newer file gives another name."""
    files = lines.select("file_name", "arrived_at").distinct()
    count, digest = files.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("file_name", "arrived_at"))).first()
    return f"{year}-{count}-{(digest or 0) & (2**64 - 1):016x}"


def top_commodity_job(
    spark: SparkSession,
    lines: DataFrame,
    stage_root: str,
    output: str | None,
    year: int = reports.DEFAULT_YEAR,
    stop_after_stage_1: bool = False,
) -> DataFrame | None:
    """Job 3 in two stages, resumable between them.

    Stage 1 runs only when ``stage_root`` holds no complete attempt for the same
    year and the same delivered files; stage 2 reads the staged totals, never
    the files. With ``stop_after_stage_1`` the
    job ends once the staging folder is complete and returns None.
    """
    if output is not None:
        require_absent(spark, output)
    key = _input_key(lines, year)
    staged = completed_attempt(spark, stage_root, key)
    if staged is None:
        staged = new_attempt(stage_root, key)
        stage_commodity_flow_totals(spark, lines, staged, year)
    if stop_after_stage_1:
        return None
    totals = read_stage(spark, staged, STAGE_SCHEMA)
    top = reports.top_from_totals(totals).select("flow", "commodity_code", "total_amount").checkpoint(eager=True)
    if output is not None:
        write_report(spark, top, TOP_COMMODITY.layout, output)
    return top


@dataclass
class AllReportsResult:
    ok: bool
    rows: list[tuple[str, int]]
    errors: dict[str, str]


def run_all_reports(
    spark: SparkSession,
    lines: DataFrame,
    output_root: str,
    parsed_path: str,
    country: str | None = reports.DEFAULT_COUNTRY,
    flow: str | None = reports.DEFAULT_FLOW,
    year: int = reports.DEFAULT_YEAR,
    max_parallel: int = 4,
    chosen: Sequence[Report] = ALL_REPORTS,
    strict: bool = False,
) -> AllReportsResult:
    """Write all nine reports, or the ``chosen`` ones, below ``output_root``, parsing the files once.

    The parsed rows go to a columnar table at ``parsed_path``; every report
    then scans only the columns it needs, up to ``max_parallel`` reports at
    a time as concurrent Spark jobs. Fails before writing when any report
    folder exists. A report that fails is recorded and the others still run;
    ``ok`` is False when any failed. With ``strict`` a report fails, and writes
    nothing, when a line holds an invalid number in the field that it parses; its
    error names one such line.
    """
    targets = {r.name: f"{output_root.rstrip('/')}/{r.name}" for r in chosen}
    require_absent(spark, *targets.values())
    numbers = {r.number for r in chosen if r.number and strict}
    invalid = {name: row for name in numbers if (row := invalid_numbers(lines, name).first())}
    parse_trade_lines(lines).write.mode("errorifexists").parquet(parsed_path)
    parsed = spark.read.parquet(parsed_path)
    params = {"country": country, "flow": flow, "year": year}

    def write_one(report: Report) -> int:
        if report.number in invalid:
            raise InvalidNumberError(f"invalid {report.number} in {line_place(invalid[report.number])}")
        write_report(spark, _compute(report, parsed, params), report.layout, targets[report.name])
        # one line per report row, so the written lines give the row count
        return read_report_lines(spark, targets[report.name]).count()

    rows: list[tuple[str, int]] = []
    errors: dict[str, str] = {}
    # independent reports run as concurrent Spark jobs, sharing the cluster
    with ThreadPoolExecutor(max_workers=max_parallel) as pool:
        futures = [(report, pool.submit(write_one, report)) for report in chosen]
        for report, future in futures:
            try:
                rows.append((report.name, future.result()))
            except Exception as exc:
                errors[report.name] = f"{type(exc).__name__}: {exc}"
                rows.append((report.name, 0))
    return AllReportsResult(ok=not errors, rows=rows, errors=errors)


def _over_parsed(select: str) -> str:
    return f"WITH parsed AS ({PARSE_TRADE_LINES_SQL}) {select}"


#: The file jobs' reports in SQL over a ``trade_text`` view, with default parameters.
COUNTRY_COUNT_FROM_FILES_SQL = _over_parsed(
    "SELECT country, count(*) AS n_transactions FROM parsed WHERE country = 'Brazil' GROUP BY country"
)
YEAR_COUNT_FROM_FILES_SQL = _over_parsed("SELECT year, count(*) AS n_transactions FROM parsed GROUP BY year")
COMMODITY_PRICE_FROM_FILES_SQL = _over_parsed(
    "SELECT year, commodity, avg(price) AS avg_price FROM parsed GROUP BY year, commodity"
)
EXPORT_PRICE_FROM_FILES_SQL = _over_parsed(
    "SELECT category, year, unit, avg(price) AS avg_price FROM parsed "
    "WHERE country = 'Brazil' AND flow = 'Export' GROUP BY category, year, unit"
)
UNIT_MAX_PRICE_FROM_FILES_SQL = _over_parsed(
    "SELECT year, unit, max(price) AS max_price FROM parsed GROUP BY year, unit"
)
YEAR_FLOW_COUNT_FROM_FILES_SQL = _over_parsed(
    "SELECT year, flow, count(*) AS n_transactions FROM parsed GROUP BY year, flow"
)
STAGE_COMMODITY_FLOW_TOTALS_SQL = _over_parsed(
    "SELECT commodity_code, flow, CAST(sum(amount) AS BIGINT) AS total_amount FROM parsed "
    "WHERE year = 2016 GROUP BY commodity_code, flow"
)
TOP_COMMODITY_FROM_FILES_SQL = _over_parsed(
    "SELECT flow, commodity_code, total_amount FROM ("
    " SELECT *, row_number() OVER (PARTITION BY flow ORDER BY total_amount DESC, commodity_code ASC NULLS LAST) AS rn"
    " FROM (SELECT flow, commodity_code, CAST(sum(amount) AS BIGINT) AS total_amount FROM parsed"
    "       WHERE year = 2016 GROUP BY flow, commodity_code) t WHERE total_amount IS NOT NULL) r WHERE rn = 1"
)


#: Row counts of the nine reports over the parsed lines, with default parameters.
ALL_REPORTS_RUN_SQL = _over_parsed(
    """
SELECT 'country_count' AS report, count(*) AS n_rows
  FROM (SELECT country FROM parsed WHERE country = 'Brazil' GROUP BY country) r
UNION ALL SELECT 'year_count', count(*) FROM (SELECT year FROM parsed GROUP BY year) r
UNION ALL SELECT 'top_commodity', count(*) FROM (
  SELECT flow FROM parsed WHERE year = 2016 AND amount IS NOT NULL GROUP BY flow) r
UNION ALL SELECT 'commodity_price', count(*) FROM (SELECT year, commodity FROM parsed GROUP BY year, commodity) r
UNION ALL SELECT 'year_price', count(*) FROM (SELECT year FROM parsed GROUP BY year) r
UNION ALL SELECT 'export_price', count(*) FROM (
  SELECT category, year, unit FROM parsed WHERE country = 'Brazil' AND flow = 'Export'
  GROUP BY category, year, unit) r
UNION ALL SELECT 'unit_max_price', count(*) FROM (SELECT year, unit FROM parsed GROUP BY year, unit) r
UNION ALL SELECT 'priciest_commodity', count(*) FROM (
  SELECT year, unit FROM parsed WHERE price IS NOT NULL AND NOT isnan(price) GROUP BY year, unit) r
UNION ALL SELECT 'year_flow_count', count(*) FROM (SELECT year, flow FROM parsed GROUP BY year, flow) r
"""
)


def late_file_report_changes(lines: DataFrame) -> DataFrame:
    """Rows each late-arriving file adds to report 7 (rows per year and flow).

    A file's main year is the year most of its parsed lines carry (ties to
    the earlier year). A file is late when some file that arrived before it
    (earlier ``arrived_at``, ties by name) has a later main year. For every
    late file, one row per (year, flow) its lines touch: the rows it adds.
    The lines are aggregated once; the ordering window runs over a table with
    one row per main year, which holds that year's first arrival.
    """
    parsed = parse_trade_lines(lines, keep=("arrived_at",))
    added = parsed.groupBy("file_name", "year", "flow").agg(
        F.count(F.lit(1)).alias("n_added"), F.min("arrived_at").alias("arrived_at")
    )
    per_year = added.groupBy("file_name", "year").agg(F.sum("n_added").alias("_n"), F.min("arrived_at").alias("arrived_at"))
    main = top_per_group(
        per_year.where(F.col("year").isNotNull()),
        ["file_name"],
        [F.col("_n").desc(), F.col("year").asc()],
    ).select("file_name", F.col("year").alias("main_year"), F.struct("arrived_at", "file_name").alias("_arrival"))
    later_years = Window.orderBy(F.col("main_year").desc()).rowsBetween(Window.unboundedPreceding, -1)
    overtaken = (
        main.groupBy("main_year")
        .agg(F.min("_arrival").alias("_first"))
        .select("main_year", F.min("_first").over(later_years).alias("_overtaken"))
    )
    late = main.join(overtaken, "main_year").where(F.col("_arrival") > F.col("_overtaken")).select("file_name", "main_year")
    return added.join(late, "file_name").select("file_name", "main_year", "year", "flow", "n_added")


LATE_FILE_REPORT_CHANGES_SQL = _over_parsed(
    """
, per_year AS (SELECT p.file_name, p.year, count(*) AS n FROM parsed p WHERE p.year IS NOT NULL GROUP BY 1, 2),
arrivals AS (SELECT file_name, min(arrived_at) AS arrived_at FROM trade_text GROUP BY file_name),
main AS (SELECT file_name, year AS main_year FROM (
           SELECT *, row_number() OVER (PARTITION BY file_name ORDER BY n DESC, year) AS rn FROM per_year) r
         WHERE rn = 1),
ordered AS (SELECT m.file_name, m.main_year, a.arrived_at,
                   max(m.main_year) OVER (ORDER BY a.arrived_at, m.file_name
                                          ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS latest_before
            FROM main m JOIN arrivals a ON a.file_name = m.file_name),
late AS (SELECT * FROM ordered WHERE main_year < latest_before)
SELECT l.file_name, l.main_year, p.year, p.flow, count(*) AS n_added
FROM parsed p JOIN late l ON l.file_name = p.file_name
GROUP BY l.file_name, l.main_year, p.year, p.flow
"""
)
