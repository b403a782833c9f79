"""Reading the tables of a data folder."""

import pytest

from tests.helpers import TEN_ROWS, lines_frame
from tradestat import run
from tradestat.plans import quality
from tradestat.schema import TRADE_COLUMNS
from tradestat.sources import tables
from tradestat.sources.lines import parse_trade_lines


@pytest.mark.parametrize("name", ["dedup_trade_records", "conflicting_key_figures"])
def test_whole_rows_are_grouped_in_small_parts(spark, work, monkeypatch, name):
    rows = parse_trade_lines(lines_frame(spark, TEN_ROWS * 12, "a.csv")).select(*TRADE_COLUMNS)
    rows.repartition(12).write.parquet(f"{work}/trade_records.parquet")
    monkeypatch.setattr(tables, "PART_BYTES", 1024, raising=False)
    parts = []
    group = getattr(quality, name)

    def watched(trades):
        parts.append(trades.rdd.getNumPartitions())
        return group(trades)

    monkeypatch.setattr(quality, name, watched)
    usual = spark.conf.get("spark.sql.files.minPartitionNum", None)
    found = getattr(run, name)(spark, work)
    assert parts == [12]  # one for each file, which no read splits further
    assert spark.conf.get("spark.sql.files.minPartitionNum", None) == usual
    assert sorted(map(str, found.collect())) == sorted(map(str, group(tables.trade_records(spark, work)).collect()))
