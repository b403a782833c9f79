"""Specialisation, fitness, indices and completeness against SQL and a plain version."""

import collections
import os

import pytest

from tests.helpers import assert_same_rows, duck
from tradestat.plans import analytics, curation, files, quality, specialisation
from tradestat.schema import TRADE_SCHEMA
from tradestat.sources.tables import trade_records, trade_text

QUERIES = [
    (specialisation.revealed_comparative_advantage, specialisation.REVEALED_COMPARATIVE_ADVANTAGE_SQL),
    (analytics.unit_value_index_per_commodity, analytics.UNIT_VALUE_INDEX_PER_COMMODITY_SQL),
    (quality.reporter_completeness_per_year, quality.REPORTER_COMPLETENESS_PER_YEAR_SQL),
]


@pytest.mark.parametrize("query,sql", QUERIES, ids=lambda x: getattr(x, "__name__", ""))
def test_equal_sql(spark, data_dir, query, sql):
    folder = os.path.join(data_dir, "odd")
    assert_same_rows(query(trade_records(spark, folder)).collect(), duck(folder).execute(sql).fetchall())


def plain_fitness(advantages, rounds):
    links = {(r["country"], r["commodity_code"]) for r in advantages if r["advantage"] >= 1}
    codes, countries = collections.defaultdict(list), collections.defaultdict(list)
    for country, code in links:
        codes[country].append(code)
        countries[code].append(country)
    fitness, complexity = dict.fromkeys(codes, 1.0), dict.fromkeys(countries, 1.0)
    for _ in range(rounds):
        new = {c: sum(complexity[x] for x in of) for c, of in codes.items()}, {x: 1 / sum(1 / fitness[c] for c in of) for x, of in countries.items()}
        fitness, complexity = ({k: v * len(scores) / sum(scores.values()) for k, v in scores.items()} for scores in new)
    yield from (("country", c, len(codes[c]), score) for c, score in fitness.items())
    yield from (("commodity", x, len(countries[x]), score) for x, score in complexity.items())


def test_fitness_equals_plain_version(spark, data_dir):
    trades = trade_records(spark, os.path.join(data_dir, "odd"))
    advantages = specialisation.revealed_comparative_advantage(trades.where("year = 2016")).collect()
    found = specialisation.economic_fitness_and_complexity(trades, rounds=4).collect()
    assert_same_rows(found, plain_fitness(advantages, 4))


def test_equal_shares_are_linked(spark):
    # made-up exports: both countries have the world's mix, and one name and one code are unknown
    rows = [(c, 2016, code, None, "Export", price * size, None, None, 1, None) for c, size in (("A", 1.0), (None, 3.0)) for code, price in (("1", 1.0), (None, 2.0))]
    trades = spark.createDataFrame(rows, TRADE_SCHEMA)
    found = specialisation.economic_fitness_and_complexity(trades, rounds=2).collect()
    assert {(r["kind"], r["name"]) for r in found} == {("country", "A"), ("country", None), ("commodity", "1"), ("commodity", None)}
    assert specialisation.economic_fitness_and_complexity(trades, year=1999, rounds=2).collect() == []


def test_curated_table_and_audit_equal_sql(spark, data_dir, work):
    folder = os.path.join(data_dir, "odd")
    lines = trade_text(spark, folder)
    table = curation.curate_delivered_lines(spark, lines, f"{work}/table", f"{work}/bad")
    assert_same_rows(table.collect(), duck(folder).execute(curation.CURATED_TRADES_SQL).fetchall())
    good = curation.delivered_file_audit(lines).selectExpr("sum(n_good)", "sum(n_bad)").first()
    assert tuple(good) == (table.selectExpr("sum(n_lines)").first()[0], spark.read.parquet(f"{work}/bad").count())
    with pytest.raises(FileExistsError):
        curation.curate_delivered_lines(spark, lines, f"{work}/table", f"{work}/other")


def test_audit_finds_repeated_files(spark):
    from tests.helpers import TEN_ROWS, lines_frame

    deliveries = [("b", TEN_ROWS, 2), ("a", TEN_ROWS, 2), ("c", TEN_ROWS, 1), ("d", TEN_ROWS[::-1], 1), ("e", ["", " \t", "x;y"], 1)]
    frames = [lines_frame(spark, lines, name, f"2017-01-0{day} 00:00:00") for name, lines, day in deliveries]
    found = curation.delivered_file_audit(frames[0].union(frames[1]).union(frames[2]).union(frames[3]).union(frames[4])).collect()
    n = len(TEN_ROWS)
    expected = [(name, n, 2, 0, 0, n - 2, "c" if name in "ab" else None) for name in "abcd"]
    assert_same_rows(found, [*expected, ("e", 3, 0, 2, 1, 0, None)])


def test_strict_reports_fail_only_on_their_own_numbers(spark, work):
    from tests.helpers import TEN_ROWS, lines_frame

    lines = lines_frame(spark, [*TEN_ROWS, "Chile;20x6;1;Oats;Export;5;1;U;1.5;C"])
    result = files.run_all_reports(spark, lines, f"{work}/reports", f"{work}/parsed", chosen=files.SEVEN_REPORTS, strict=True)
    assert not result.ok and list(result.errors) == ["top_commodity"] and "1.5" in result.errors["top_commodity"]
    assert sorted(os.listdir(f"{work}/reports")) == sorted(r.name for r in files.SEVEN_REPORTS if r.name != "top_commodity")
