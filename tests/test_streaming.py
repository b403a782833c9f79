"""Streaming jobs: restarts, late files and out-of-order revisions."""

import datetime
import pathlib

import pytest

from tests.helpers import TEN_ROWS, assert_same_rows, lines_frame
from tradestat.operators.revisions import merge_revisions
from tradestat.plans import loading, reports
from tradestat.schema import REVISIONS_SCHEMA, TRADE_SCHEMA
from tradestat.sources.lines import parse_trade_lines
from tradestat.streaming import jobs
from tradestat.streaming.sources import BACKLOG_BATCHES

NOW = {"availableNow": True}


def deliver(spark, landing, lines, name, arrived):
    frame = lines_frame(spark, lines, file_name=name, arrived_at=arrived)
    frame.coalesce(1).write.mode("append").parquet(landing)
    return frame


def test_report_streams_survive_restart_and_late_files(spark, work):
    landing = f"{work}/landing"
    a = deliver(spark, landing, TEN_ROWS[:6], "a.csv", "2017-01-01 00:00:00")
    b = deliver(spark, landing, TEN_ROWS[6:], "b.csv", "2017-02-01 00:00:00")
    args = (f"{work}/out", f"{work}/ckpt")
    jobs.start_year_flow_counts(spark, landing, *args, NOW).awaitTermination()
    first = jobs.year_flow_counts_result(spark, f"{work}/out").collect()
    assert_same_rows(first, reports.transactions_per_year_flow(parse_trade_lines(a.unionByName(b))).collect())
    # restart: nothing new, nothing counted twice
    jobs.start_year_flow_counts(spark, landing, *args, NOW).awaitTermination()
    assert_same_rows(jobs.year_flow_counts_result(spark, f"{work}/out").collect(), first)
    # a late file of an old year, and a copy of an earlier file under a new name
    late = deliver(spark, landing, ["Chile;1990;1;X;Export;7;1;U;5;C"], "late.csv", "2017-12-01 00:00:00")
    again = deliver(spark, landing, TEN_ROWS[:6], "a-copy.csv", "2017-12-02 00:00:00")
    jobs.start_year_flow_counts(spark, landing, *args, NOW).awaitTermination()
    everything = a.unionByName(b).unionByName(late).unionByName(again)
    assert_same_rows(
        jobs.year_flow_counts_result(spark, f"{work}/out").collect(),
        reports.transactions_per_year_flow(parse_trade_lines(everything)).collect(),
    )


@pytest.mark.parametrize(
    "start",
    [
        jobs.start_year_flow_counts,
        jobs.start_dedup,
        jobs.start_export_price_averages,
        jobs.start_max_price_per_year_unit,
        jobs.start_ingest,
    ],
)
def test_long_backlog_takes_few_batches(spark, work, start):
    landing = f"{work}/landing"
    lines = [f"Brazil;{1990 + i % 3};1;X;Export;{i};1;U;5;C" for i in range(16)]
    frame = lines_frame(spark, lines, file_name="a.csv", arrived_at="2017-01-01 00:00:00")
    frame.coalesce(1).write.option("maxRecordsPerFile", 1).parquet(landing)  # one file per line
    query = start(spark, landing, f"{work}/out", f"{work}/ckpt", trigger=NOW)
    query.awaitTermination()
    batches = [p["numInputRows"] for p in query.recentProgress if p["numInputRows"]]
    assert 2 <= len(batches) <= BACKLOG_BATCHES


@pytest.mark.parametrize(
    "start", [jobs.start_year_flow_counts, jobs.start_export_price_averages, jobs.start_max_price_per_year_unit]
)
def test_report_state_has_few_parts(spark, work, start):
    deliver(spark, f"{work}/landing", TEN_ROWS, "a.csv", "2017-01-01 00:00:00")
    usual = spark.conf.get(jobs.PARTITIONS)
    spark.conf.set(jobs.PARTITIONS, "20")
    try:
        query = start(spark, f"{work}/landing", f"{work}/out", f"{work}/ckpt", trigger=NOW)
        query.awaitTermination()
        assert spark.conf.get(jobs.PARTITIONS) == "20"
    finally:
        spark.conf.set(jobs.PARTITIONS, usual)
    parts = [s["numShufflePartitions"] for p in query.recentProgress for s in p["stateOperators"]]
    assert parts and max(parts) <= jobs.REPORT_PARTITIONS


def test_dedup_state_is_on_disk_in_a_few_parts_per_core(spark, work):
    deliver(spark, f"{work}/landing", TEN_ROWS, "a.csv", "2017-01-01 00:00:00")
    on_heap = "org.apache.spark.sql.execution.streaming.state.HDFSBackedStateStoreProvider"
    session = {jobs.PARTITIONS: "100", jobs.STATE_STORE: on_heap}
    usual = {key: spark.conf.get(key) for key in session}
    try:
        for key, value in session.items():
            spark.conf.set(key, value)
        query = jobs.start_dedup(spark, f"{work}/landing", f"{work}/out", f"{work}/ckpt", NOW)
        query.awaitTermination()
        assert {key: spark.conf.get(key) for key in session} == session
    finally:
        for key, value in usual.items():
            spark.conf.set(key, value)
    states = [s for p in query.recentProgress for s in p["stateOperators"]]
    assert states and all("rocksdbCommitFlushLatency" in s["customMetrics"] for s in states)
    most = jobs.RECORD_PARTITIONS_PER_CORE * spark.sparkContext.defaultParallelism
    assert max(s["numShufflePartitions"] for s in states) <= most


def test_max_and_mean_streams(spark, work):
    landing = f"{work}/landing"
    a = deliver(spark, landing, TEN_ROWS, "a.csv", "2017-01-01 00:00:00")
    late = deliver(spark, landing, ["Brazil;2015;9;Y;Export;30000000;1;Weight in kilograms;1;10_cereals"], "l.csv",
                   "2017-03-01 00:00:00")
    allrows = parse_trade_lines(a.unionByName(late))
    jobs.start_max_price_per_year_unit(spark, landing, f"{work}/max", f"{work}/c1", NOW).awaitTermination()
    assert_same_rows(
        jobs.max_price_per_year_unit_result(spark, f"{work}/max").collect(),
        reports.max_price_per_year_unit(allrows).collect(),
    )
    jobs.start_export_price_averages(spark, landing, f"{work}/avg", f"{work}/c2", trigger=NOW).awaitTermination()
    assert_same_rows(
        jobs.export_price_averages_result(spark, f"{work}/avg").collect(),
        reports.avg_price_per_category_year_unit(allrows).collect(),
    )


def test_ingest_stream_matches_batch_load(spark, work):
    landing = f"{work}/landing"
    a = deliver(spark, landing, TEN_ROWS, "a.csv", "2017-01-01 00:00:00")
    jobs.start_ingest(spark, landing, f"{work}/table", f"{work}/c", NOW).awaitTermination()
    b = deliver(spark, landing, ["Chile;2016;1;X;Export;abc;1;U;5;C", "Chile;2017;1;X;Export;5;1;U;5;C"], "b.csv",
                "2017-02-01 00:00:00")
    jobs.start_ingest(spark, landing, f"{work}/table", f"{work}/c", NOW).awaitTermination()
    loading.load_trade_files(spark, a.unionByName(b), f"{work}/batch")
    assert_same_rows(
        jobs.ingested_table(spark, f"{work}/table").collect(),
        loading.read_loaded_table(spark, f"{work}/batch").collect(),
    )
    assert loading.read_quarantine(spark, f"{work}/table").count() == 1


def test_dedup_stream_keeps_first_occurrence(spark, work):
    landing = f"{work}/landing"
    lines = TEN_ROWS[1:4]
    deliver(spark, landing, lines, "z-first.csv", "2017-01-01 00:00:00")
    deliver(spark, landing, lines + ["Chile;2016;1;X;Export;5;1;U;5;C"], "a-second.csv", "2017-02-01 00:00:00")
    jobs.start_dedup(spark, landing, f"{work}/out", f"{work}/c", NOW).awaitTermination()
    deliver(spark, landing, lines, "0-late-copy.csv", "2017-03-01 00:00:00")
    jobs.start_dedup(spark, landing, f"{work}/out", f"{work}/c", NOW).awaitTermination()
    got = jobs.dedup_result(spark, f"{work}/out").collect()
    assert len(got) == 4
    assert sorted({r["file_name"] for r in got}) == ["a-second.csv", "z-first.csv"]


def test_revision_stream_ignores_late_older_revisions(spark, work):
    base = spark.createDataFrame(
        [
            ("A", 2016, "1", "x", "Export", 1.0, None, "u", 1, "c"),
            ("A", 2016, "1", "x", "Export", 1.0, None, "u", 1, "c"),
            ("B", 2016, "2", "y", "Import", 2.0, None, "u", 2, "c"),
            (None, 2016, "3", "z", "Import", 3.0, None, "u", 3, "c"),
        ],
        TRADE_SCHEMA,
    )

    def rev(rid, country, code, action, price, day):
        ts = datetime.datetime(2017, 3, day)
        return (rid, country, 2016, code, "Export" if code == "1" else "Import", "u", "x", price, None, 1, "c", action, ts)

    newer = [rev(3, "A", "1", "upsert", 9.0, 5), rev(4, None, "3", "delete", None, 5), rev(5, "C", "4", "upsert", 4.0, 6)]
    older = [rev(1, "A", "1", "delete", None, 1), rev(2, None, "3", "upsert", 7.0, 2), rev(3, "A", "1", "upsert", 9.0, 5)]
    landing = f"{work}/landing"
    spark.createDataFrame(newer, REVISIONS_SCHEMA).coalesce(1).write.mode("append").parquet(landing)
    jobs.start_apply_revisions(spark, landing, f"{work}/out", f"{work}/c", NOW).awaitTermination()
    spark.createDataFrame(older, REVISIONS_SCHEMA).coalesce(1).write.mode("append").parquet(landing)
    jobs.start_apply_revisions(spark, landing, f"{work}/out", f"{work}/c", NOW).awaitTermination()
    got = jobs.revised_trade_table(spark, base, f"{work}/out").collect()
    batch = merge_revisions(base, spark.createDataFrame(newer + older, REVISIONS_SCHEMA)).collect()
    assert_same_rows(got, batch)
    assert sorted((r["country"] or "-", r["price"]) for r in got) == [("A", 9.0), ("B", 2.0), ("C", 4.0)]


def test_replayed_ingest_batch_adds_nothing(spark, work):
    from tradestat.streaming.jobs import _ingest_batch

    batch = lines_frame(spark, TEN_ROWS + ["Chile;2016;1;X;Export;abc;1;U;5;C"], "a.csv")
    write = _ingest_batch(f"{work}/table")
    write(batch, 0)
    first = jobs.ingested_table(spark, f"{work}/table").collect()
    write(batch, 0)
    assert_same_rows(jobs.ingested_table(spark, f"{work}/table").collect(), first)
    assert len(first) == 10 and loading.read_quarantine(spark, f"{work}/table").count() == 1


def test_ingest_batch_writes_few_files_a_year(spark, work):
    lines = [f"Chile;{2000 + i % 3};1;X;Export;{i};1;U;5;C" for i in range(300)]
    jobs._ingest_batch(f"{work}/table")(lines_frame(spark, lines, "a.csv").repartition(12), 0)
    files = list(pathlib.Path(work).glob("table/data/year=*/load_id=*/*.parquet"))
    assert len(files) == 3
    assert jobs.ingested_table(spark, f"{work}/table").count() == 300


def test_changelog_replay_keeps_one_value(spark, work):
    from tradestat.streaming.changelog import changelog_sink

    sink = changelog_sink(f"{work}/log")
    batch = spark.createDataFrame([(2016, "Export", 3)], jobs.YEAR_FLOW_COUNTS)
    sink(batch, 0)
    sink(batch, 0)
    sink(spark.createDataFrame([(2016, "Export", 5)], jobs.YEAR_FLOW_COUNTS), 1)
    assert_same_rows(jobs.year_flow_counts_result(spark, f"{work}/log").collect(), [(2016, "Export", 5)])
