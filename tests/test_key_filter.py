"""Rows that can have a match are found without missing any."""

import pytest

from tradestat.operators import key_filter

ON = ["country", "year"]


@pytest.mark.parametrize("bits", [key_filter.FILTER_BITS, 1 << 15])
def test_every_match_is_found(spark, monkeypatch, bits):
    monkeypatch.setattr(key_filter, "FILTER_BITS", bits)
    rows = spark.createDataFrame([(f"c{i % 100}", i, "x") for i in range(3000)] + [(None, 1, "y"), (None, None, None)] * 2, "country string, year int, text string")
    keys = rows.where("year % 3 = 0 or year is null").union(rows.where("country is null")).select(*ON)
    wanted = {(r["country"], r["year"]) for r in keys.collect()}
    marked, others = (df.collect() for df in key_filter.split_by_match(rows, keys, ON))
    assert sorted(map(str, marked + others)) == sorted(map(str, rows.collect()))
    assert not wanted & {(r["country"], r["year"]) for r in others}
    assert len(marked) < 1004 + 2000 * (0.001 if bits > 1 << 15 else 0.1)
    assert sorted(map(str, key_filter.possible_matches(rows, keys, ON).collect())) == sorted(map(str, marked))


def test_no_keys_match_nothing(spark):
    rows = spark.createDataFrame([("a", 1)], "country string, year int")
    marked, others = key_filter.split_by_match(rows, rows.limit(0), ON)
    assert marked.count() == 0 and others.count() == 1
