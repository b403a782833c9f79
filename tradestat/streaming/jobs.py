"""The streaming jobs.

Each ``start_*`` function starts a query and returns its ``StreamingQuery``;
``trigger`` is passed to ``DataStreamWriter.trigger`` (for example
``{"processingTime": "1 minute"}`` in production or ``{"availableNow": True}``
to process what has landed and stop). Each ``*_result`` function reads what
the query has published so far.

State kept per job, all in the checkpoint:

* report streams: the per-group aggregate buffers (count; exact sum and
  count for means; maximum), emitted in update mode after every batch;
* dedup: per distinct record, its earliest (arrived_at, file_name,
  byte_offset), so a copy arriving later, or in the same batch, never wins;
* revisions: per natural key, the latest (revised_at, revision_id) revision
  applied, so an older revision arriving late cannot undo a newer one.

Every state is a commutative merge, so the result does not depend on how
files are cut into batches.
"""

from __future__ import annotations

import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tradestat.operators.revisions import apply_latest
from tradestat.plans import reports
from tradestat.plans.loading import read_loaded_table, record_loaded, write_validated
from tradestat.schema import NATURAL_KEY, PARSED_SCHEMA, TRADE_COLUMNS, TRADE_TYPES
from tradestat.session import RECOMMENDED_CONF
from tradestat.sources.lines import PARSE_TRADE_LINES_SQL, parse_trade_lines, validate_trade_lines
from tradestat.streaming.changelog import changelog_sink, current
from tradestat.streaming.sources import delivered_lines, revision_feed

DEFAULT_TRIGGER = {"processingTime": "1 minute"}

#: Most parts of a report's state. A report has few groups, and every part is committed in every batch.
REPORT_PARTITIONS = 8

#: Most parts per core of a state that grows with the records.
RECORD_PARTITIONS_PER_CORE = 4

PARTITIONS = "spark.sql.shuffle.partitions"
STATE_STORE = "spark.sql.streaming.stateStore.providerClass"


def _start(df: DataFrame, sink, checkpoint: str, mode: str, trigger: dict | None, name: str) -> StreamingQuery:
    writer = df.writeStream.outputMode(mode).option("checkpointLocation", checkpoint).foreachBatch(sink)
    return writer.trigger(**(trigger or DEFAULT_TRIGGER)).queryName(name).start()


def _start_stateful(
    df: DataFrame, output: str, checkpoint: str, trigger: dict | None, name: str, settings: dict[str, str]
) -> StreamingQuery:
    """Start a query that publishes its changed groups; it keeps the settings that the session has at this moment."""
    conf = df.sparkSession.conf
    usual = {key: conf.get(key) for key in settings}
    try:
        for key, value in settings.items():
            conf.set(key, value)
        return _start(df, changelog_sink(output), checkpoint, "update", trigger, name)
    finally:
        for key, value in usual.items():
            conf.set(key, value)


def _start_report(report: DataFrame, output: str, checkpoint: str, trigger: dict | None, name: str) -> StreamingQuery:
    """Start a running report."""
    parts = min(int(report.sparkSession.conf.get(PARTITIONS)), REPORT_PARTITIONS)
    return _start_stateful(report, output, checkpoint, trigger, name, {PARTITIONS: str(parts)})


def _start_records(records: DataFrame, output: str, checkpoint: str, trigger: dict | None, name: str) -> StreamingQuery:
    """Start a query whose state grows with the records: on local disk rather than on the heap, in a few parts per core."""
    spark = records.sparkSession
    parts = min(int(spark.conf.get(PARTITIONS)), RECORD_PARTITIONS_PER_CORE * spark.sparkContext.defaultParallelism)
    settings = {PARTITIONS: str(parts), STATE_STORE: RECOMMENDED_CONF[STATE_STORE]}
    return _start_stateful(records, output, checkpoint, trigger, name, settings)


def _schema(fields: list[tuple[str, T.DataType]]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


# --- running reports ----------------------------------------------------------

YEAR_FLOW_COUNTS = _schema([("year", T.IntegerType()), ("flow", T.StringType()), ("n_transactions", T.LongType())])
EXPORT_PRICE_AVERAGES = _schema(
    [("category", T.StringType()), ("year", T.IntegerType()), ("unit", T.StringType()), ("avg_price", T.DoubleType())]
)
MAX_PRICES = _schema([("year", T.IntegerType()), ("unit", T.StringType()), ("max_price", T.DoubleType())])


def start_year_flow_counts(
    spark: SparkSession, landing: str, output: str, checkpoint: str, trigger: dict | None = None, files_per_batch: int = 1
) -> StreamingQuery:
    """Report 7 (rows per year and flow), updated after every batch of files."""
    parsed = parse_trade_lines(delivered_lines(spark, landing, files_per_batch))
    counts = reports.transactions_per_year_flow(parsed)
    return _start_report(counts, output, checkpoint, trigger, "year_flow_counts")


def year_flow_counts_result(spark: SparkSession, output: str) -> DataFrame:
    return current(spark, output, ["year", "flow"], YEAR_FLOW_COUNTS)


def start_export_price_averages(
    spark: SparkSession,
    landing: str,
    output: str,
    checkpoint: str,
    country: str | None = reports.DEFAULT_COUNTRY,
    flow: str | None = reports.DEFAULT_FLOW,
    trigger: dict | None = None,
    files_per_batch: int = 1,
) -> StreamingQuery:
    """Report 5 (mean price per category, year and unit), over the whole stream."""
    parsed = parse_trade_lines(delivered_lines(spark, landing, files_per_batch))
    means = reports.avg_price_per_category_year_unit(parsed, country, flow)
    return _start_report(means, output, checkpoint, trigger, "export_price_averages")


def export_price_averages_result(spark: SparkSession, output: str) -> DataFrame:
    return current(spark, output, ["category", "year", "unit"], EXPORT_PRICE_AVERAGES)


def start_max_price_per_year_unit(
    spark: SparkSession, landing: str, output: str, checkpoint: str, trigger: dict | None = None, files_per_batch: int = 1
) -> StreamingQuery:
    """Report 6 (highest price per year and unit); a late file can raise an old year."""
    parsed = parse_trade_lines(delivered_lines(spark, landing, files_per_batch))
    maxima = reports.max_price_per_year_unit(parsed)
    return _start_report(maxima, output, checkpoint, trigger, "max_price_per_year_unit")


def max_price_per_year_unit_result(spark: SparkSession, output: str) -> DataFrame:
    return current(spark, output, ["year", "unit"], MAX_PRICES)


# --- ingestion ------------------------------------------------------------------


def _ingest_batch(table_root: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        load_id = f"batch-{batch_id:012d}-{uuid.uuid4().hex[:8]}"
        validated = validate_trade_lines(batch).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            write_validated(validated, table_root, load_id)
            record_loaded(validated, table_root, load_id)
        finally:
            validated.unpersist()

    return write


def start_ingest(
    spark: SparkSession, landing: str, table_root: str, checkpoint: str, trigger: dict | None = None, files_per_batch: int = 1
) -> StreamingQuery:
    """Append each batch of arriving files to the year-partitioned table, bad lines to quarantine.

    A batch writes under a fresh load id and then records its files in the
    ledger. Readers use each file's first recorded load, so a batch replayed
    after a restart (same files, new load id) adds no visible line twice.
    """
    lines = delivered_lines(spark, landing, files_per_batch)
    return _start(lines, _ingest_batch(table_root), checkpoint, "append", trigger, "ingest_trade_files")


def ingested_table(spark: SparkSession, table_root: str) -> DataFrame:
    return read_loaded_table(spark, table_root)


# --- deduplication --------------------------------------------------------------

DEDUP_SCHEMA = PARSED_SCHEMA


def start_dedup(
    spark: SparkSession, landing: str, output: str, checkpoint: str, trigger: dict | None = None, files_per_batch: int = 1
) -> StreamingQuery:
    """Distinct records over the whole stream, each with its first occurrence."""
    parsed = parse_trade_lines(delivered_lines(spark, landing, files_per_batch), keep=("arrived_at",))
    first = parsed.groupBy(*TRADE_COLUMNS).agg(
        F.min(F.struct("arrived_at", "file_name", "byte_offset")).alias("_first")
    )
    records = first.select(
        F.col("_first.file_name").alias("file_name"),
        F.col("_first.byte_offset").alias("byte_offset"),
        *TRADE_COLUMNS,
    )
    return _start_records(records, output, checkpoint, trigger, "dedup_trade_lines")


def dedup_result(spark: SparkSession, output: str) -> DataFrame:
    return current(spark, output, TRADE_COLUMNS, DEDUP_SCHEMA)


# --- corrections feed -------------------------------------------------------------

LATEST_REVISIONS = _schema(
    [(c, TRADE_TYPES[c]) for c in TRADE_COLUMNS]
    + [("action", T.StringType()), ("revised_at", T.TimestampType()), ("revision_id", T.LongType())]
)


def start_apply_revisions(
    spark: SparkSession, landing: str, output: str, checkpoint: str, trigger: dict | None = None, files_per_batch: int = 1
) -> StreamingQuery:
    """Keep the latest revision per natural key as revisions arrive.

    A re-sent revision or an older one arriving late does not change the
    kept maximum, so it can neither double nor undo anything.
    """
    feed = revision_feed(spark, landing, files_per_batch)
    values = [c for c in TRADE_COLUMNS if c not in NATURAL_KEY]
    latest = feed.groupBy(*NATURAL_KEY).agg(
        F.max(F.struct("revised_at", "revision_id", "action", *values)).alias("_latest")
    )
    flat = latest.select(
        *NATURAL_KEY,
        *[F.col(f"_latest.{c}").alias(c) for c in values],
        F.col("_latest.action").alias("action"),
        F.col("_latest.revised_at").alias("revised_at"),
        F.col("_latest.revision_id").alias("revision_id"),
    ).select(*LATEST_REVISIONS.fieldNames())
    return _start_records(flat, output, checkpoint, trigger, "apply_revisions")


def latest_revisions_result(spark: SparkSession, output: str) -> DataFrame:
    return current(spark, output, NATURAL_KEY, LATEST_REVISIONS)


def revised_trade_table(spark: SparkSession, base: DataFrame, output: str) -> DataFrame:
    """The trade table as of the last applied batch: base rows merged with the latest revisions."""
    return apply_latest(base, latest_revisions_result(spark, output))


#: Distinct records with their first occurrence, in SQL over a ``trade_text`` view.
FIRST_OCCURRENCES_SQL = f"""
WITH parsed AS ({PARSE_TRADE_LINES_SQL}),
timed AS (SELECT p.*, t.arrived_at FROM parsed p
          JOIN trade_text t ON t.file_name = p.file_name AND t.byte_offset = p.byte_offset)
SELECT file_name, byte_offset, country, year, commodity_code, commodity, flow, price, weight, unit, amount, category
FROM (SELECT *, row_number() OVER (PARTITION BY country, year, commodity_code, commodity, flow, price,
                                                weight, unit, amount, category
                                   ORDER BY arrived_at, file_name, byte_offset) AS rn FROM timed) r
WHERE rn = 1
"""
