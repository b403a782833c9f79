"""Operators checked against brute-force computations on rows the tests build."""

import math
import os
import random

import numpy as np
import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from tests.helpers import assert_same_rows
from tradestat.functions.names import normal_name_of
from tradestat.operators.aggregates import exact_mean, exact_sum
from tradestat.operators.basic import sort_by_key
from tradestat.operators.heavy_hitters import heavy_hitters
from tradestat.operators.quantiles import exact_quantiles, quantiles_by_group
from tradestat.operators.ranking import top_per_group
from tradestat.operators.revisions import merge_revisions
from tradestat.operators.trimming import trim_values, trimmed_mean, trimmed_mean_distributed
from tradestat.plans import analytics, quality, statistics
from tradestat.schema import NATURAL_KEY, TRADE_COLUMNS, TRADE_SCHEMA
from tradestat.sources.staging import read_stage, write_stage
from tradestat.sources.tables import numbered_trade_records, trade_records, trade_revisions


def skewed_values(seed=3):
    """One hot group with a third of the rows, duplicates, a NULL group and a one-value group."""
    rng = random.Random(seed)
    rows = []
    for _ in range(3000):
        rows.append(("hot", float(rng.choice([rng.randint(0, 50), rng.randint(0, 10**6)]))))
    for g in ("a", "b", None):
        for _ in range(rng.randint(50, 400)):
            rows.append((g, float(rng.gauss(100, 30))))
    rows.append(("single", 42.0))
    rows.append(("nulls", None))
    rows.append(("hot", float("nan")))
    rows.append(("a", 10_000.0))
    return rows


def brute_quantile(values, p):
    xs = sorted(values)
    h = p * (len(xs) - 1)
    j = math.floor(h)
    if h == j:
        return xs[j]
    return xs[j] + (h - j) * (xs[j + 1] - xs[j])


@pytest.mark.parametrize("partitions", [1, 3, 16])
def test_exact_quantiles(spark, partitions):
    rows = skewed_values()
    df = spark.createDataFrame(rows, "g string, v double")
    got = exact_quantiles(df, ["g"], "v", {"q1": 0.25, "median": 0.5, "q3": 0.75}, "n", partitions).collect()
    groups = {}
    for g, v in rows:
        if v is not None and not math.isnan(v):
            groups.setdefault(g, []).append(v)
    expected = [
        (g, len(vs), brute_quantile(vs, 0.25), brute_quantile(vs, 0.5), brute_quantile(vs, 0.75))
        for g, vs in groups.items()
    ]
    assert_same_rows(got, expected)


@pytest.mark.parametrize("limit", [0, 500, 10**6])
def test_quantiles_by_group_paths_agree(spark, limit):
    rows = skewed_values(9)
    df = spark.createDataFrame(rows, "g string, v double")
    probs = {"q1": 0.25, "median": 0.5, "q3": 0.75}
    got = quantiles_by_group(df, ["g"], "v", probs, "n", in_memory_limit=limit).collect()
    assert_same_rows(got, exact_quantiles(df, ["g"], "v", probs, "n").collect())


def test_trim_values_rule():
    values = np.array([1.0] * 50 + [2.0] * 50 + [1000.0])
    m, s, kept, removed, rounds = trim_values(values)
    assert (kept, removed, rounds) == (100, 1, 1) and m == 1.5 and s == 0.5


@pytest.mark.parametrize("distributed", [False, True])
def test_trimmed_mean(spark, distributed):
    rng = random.Random(5)
    rows = [("hot", float(x)) for x in [rng.gauss(0, 1) for _ in range(2000)] + [50.0, 80.0, 400.0, 3000.0]]
    rows += [(None, 1.0), (None, 2.0), ("one", 7.0), ("flat", 3.0), ("flat", 3.0)]
    rows += [("tail", float(10**k)) for k in range(12)] + [("tail", 1.0)] * 30
    df = spark.createDataFrame(rows, "g string, v double")
    if distributed:
        got = trimmed_mean_distributed(df, ["g"], "v").collect()
    else:
        got = trimmed_mean(df, ["g"], "v").collect()
    groups = {}
    for g, v in rows:
        groups.setdefault(g, []).append(v)
    expected = [(g, *trim_values(np.array(vs))) for g, vs in groups.items()]
    assert_same_rows(got, expected)
    tail = [r for r in got if r["g"] == "tail"][0]
    assert tail["n_rounds"] >= 2


def test_many_trimming_rounds_take_few_passes(spark, monkeypatch):
    rng = random.Random(3)
    values = [float(int(rng.lognormvariate(9, 2.5))) for _ in range(20_000)]
    df = spark.createDataFrame([("g", v) for v in values], "g string, v double")
    written = []
    write = DataFrameWriter.parquet
    monkeypatch.setattr(DataFrameWriter, "parquet", lambda self, path, *a, **b: written.append(path) or write(self, path, *a, **b))
    got = trimmed_mean_distributed(df, ["g"], "v").collect()
    assert_same_rows(got, [("g", *trim_values(np.array(values)))])
    assert got[0]["n_rounds"] > 20 and len(written) < 12


def test_equal_large_values_are_no_outliers(spark):
    df = spark.range(50_001).select(F.lit("g").alias("g"), F.lit(1234567890123.0).alias("v"))
    expected = [("g", 1234567890123.0, 0.0, 50_001, 0, 0)]
    assert_same_rows(trimmed_mean_distributed(df, ["g"], "v").collect(), expected)
    assert_same_rows(trimmed_mean(df, ["g"], "v").collect(), expected)


def test_sort_by_key_orders_rows(spark):
    rows = [(2001, "b"), (1999, "z"), (2001, "a"), (None, "c"), (2000, "a")]
    df = spark.createDataFrame(rows, "year int, flow string").repartition(3)
    got = [tuple(r) for r in sort_by_key(df, ["year", "flow"]).collect()]
    assert [r for r in got if r[0]] == [(1999, "z"), (2000, "a"), (2001, "a"), (2001, "b")]


def test_trimmed_mean_mixes_paths(spark):
    rows = [("big", float(i % 7)) for i in range(300)] + [("big", 1000.0), ("small", 1.0), ("small", 2.0)]
    df = spark.createDataFrame(rows, "g string, v double")
    got = trimmed_mean(df, ["g"], "v", in_memory_limit=10).collect()
    expected = [
        ("big", *trim_values(np.array([v for g, v in rows if g == "big"]))),
        ("small", *trim_values(np.array([1.0, 2.0]))),
    ]
    assert_same_rows(got, expected)


def test_heavy_hitters_bounds(spark):
    rng = random.Random(11)
    rows = []
    for flow in ("Import", "Export"):
        for i in range(6000):
            code = f"c{int(rng.paretovariate(1.2)) % 400}"
            rows.append((flow, code, rng.randint(1, 100)))
    rows += [("Import", None, 5000), ("Export", "c1", None)]
    df = spark.createDataFrame(rows, "flow string, code string, amount long").repartition(7)
    got = heavy_hitters(df, "flow", "code", "amount", threshold=0.01, counters=50).collect()
    totals, sums = {}, {}
    for f, c, a in rows:
        if a is None:
            continue
        totals[f] = totals.get(f, 0) + a
        sums[(f, c)] = sums.get((f, c), 0) + a
    slack = 1 / 51
    found = {(r["flow"], r["code"]): r for r in got}
    for (f, c), t in sums.items():
        if t >= 0.01 * totals[f]:
            assert (f, c) in found
        if t < (0.01 - slack) * totals[f]:
            assert (f, c) not in found
    for (f, c), r in found.items():
        assert r["total"] == totals[f]
        assert sums[(f, c)] - totals[f] * slack <= r["estimate"] <= sums[(f, c)]


def test_top_per_group_keeps_ties_deterministic(spark):
    from pyspark.sql import functions as F

    df = spark.createDataFrame(
        [("x", 5, "b"), ("x", 5, "a"), ("x", 5, None), ("x", 1, "c"), (None, 2, "z")], "g string, v int, c string"
    )
    got = top_per_group(df, ["g"], [F.col("v").desc(), F.col("c").asc_nulls_last()], k=2, rank_col="rank").collect()
    assert_same_rows(got, [("x", 5, "a", 1), ("x", 5, "b", 2), (None, 2, "z", 1)])


def brute_merge(records, revisions):
    seen = {}
    for r in revisions:
        seen[r["revision_id"]] = r
    latest = {}
    for r in seen.values():
        key = tuple(r[c] for c in NATURAL_KEY)
        if key not in latest or (r["revised_at"], r["revision_id"]) > (
            latest[key]["revised_at"],
            latest[key]["revision_id"],
        ):
            latest[key] = r
    out = [tuple(r[c] for c in TRADE_COLUMNS) for r in records if tuple(r[c] for c in NATURAL_KEY) not in latest]
    out += [tuple(r[c] for c in TRADE_COLUMNS) for r in latest.values() if r["action"] == "upsert"]
    return out


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_merge_revisions(spark, data_dir, scale):
    folder = os.path.join(data_dir, scale)
    records, revisions = trade_records(spark, folder), trade_revisions(spark, folder)
    got = merge_revisions(records, revisions).collect()
    assert_same_rows(got, brute_merge(records.collect(), revisions.collect()))
    again = merge_revisions(merge_revisions(records, revisions), revisions).collect()
    assert_same_rows(again, got)
    from tests.helpers import duck
    from tradestat.operators.revisions import MERGE_REVISIONS_SQL

    assert_same_rows(got, duck(folder).execute(MERGE_REVISIONS_SQL).fetchall())


def test_approx_distinct_within_bound(spark, data_dir):
    trades = trade_records(spark, os.path.join(data_dir, "odd"))
    est = {tuple(r[:3]): r for r in analytics.approx_distinct_commodities_per_country_year(trades).collect()}
    exact = {tuple(r[:3]): r for r in analytics.distinct_commodities_per_country_year(trades).collect()}
    assert est.keys() == exact.keys()
    for k, r in exact.items():
        assert abs(est[k]["n_codes_estimate"] - r["n_codes"]) <= max(1, 0.05 * r["n_codes"])
        assert est[k]["n_rows"] == r["n_rows"]


def test_approx_median_rank_bound(spark, data_dir):
    trades = trade_records(spark, os.path.join(data_dir, "sf0.01"))
    est = analytics.approx_median_price_per_year_unit(trades).collect()
    values = {}
    for r in trades.select("year", "unit", "price").collect():
        if r["price"] is not None:
            values.setdefault((r["year"], r["unit"]), []).append(r["price"])
    for r in est:
        xs = values[(r["year"], r["unit"])]
        n = len(xs)
        assert r["n_prices"] == n and r["median_estimate"] in xs
        below = sum(x < r["median_estimate"] for x in xs)
        at_or_below = sum(x <= r["median_estimate"] for x in xs)
        assert below <= math.ceil(0.51 * n) and at_or_below >= math.floor(0.49 * n)


def test_stratified_sample(spark, data_dir):
    trades = numbered_trade_records(spark, os.path.join(data_dir, "sf0.1"))
    sample = statistics.stratified_trade_sample(trades, 0.01, seed=3)
    first = sample.collect()
    assert_same_rows(statistics.stratified_trade_sample(trades, 0.01, seed=3).collect(), first)
    counts = {tuple(r[:2]): r[2] for r in trades.groupBy("year", "flow").count().collect()}
    kept = {}
    for r in first:
        kept[(r["year"], r["flow"])] = kept.get((r["year"], r["flow"]), 0) + 1
    for key, n in counts.items():
        bound = 4 * math.sqrt(n * 0.01 * 0.99) + 2
        assert abs(kept.get(key, 0) - n * 0.01) <= bound, key
    size = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "200k")
    try:
        again = numbered_trade_records(spark, os.path.join(data_dir, "sf0.1"))
        assert_same_rows(statistics.stratified_trade_sample(again, 0.01, seed=3).collect(), first)
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)


@pytest.mark.parametrize(
    ("values", "total", "mean"),
    [
        ([7.0, 7.0, 8.0], 22.0, 7.333333333333333),
        ([1e29, 5.0], 1e29, 5e28),
        ([4e-11, 4e-11], 8e-11, 4e-11),
        ([9e27] * 20, 1.8e29, 9e27),
        ([float("inf"), 1.0], float("inf"), float("inf")),
        ([None, float("nan")], None, None),
    ],
)
def test_sums_and_means_lose_no_value(spark, values, total, mean):
    rows = spark.createDataFrame([(v,) for v in values], "v double")
    found = rows.agg(exact_sum(F.col("v")), exact_mean(F.col("v"))).first()
    assert tuple(found) == pytest.approx((total, mean), rel=1e-15) if total is not None else tuple(found) == (None, None)


def test_staged_text_keeps_tabs_and_line_ends(spark, work):
    rows = [("a\tb", 1), ("50%09", 2), ("x\ny", 3), (None, 4)]
    frame = spark.createDataFrame(rows, "code string, n long")
    write_stage(frame, f"{work}/stage")
    assert_same_rows(read_stage(spark, f"{work}/stage", frame.schema).collect(), rows)

def test_country_name_variants(spark):
    # Made-up names: composed and decomposed accents, case and outer spaces.
    rows = [("Sãoterra",), ("Sãoterra",), ("sãoterra ",), ("São terra",), ("Other",), (None,), ("Sãoterra",)]
    trades = spark.createDataFrame(rows, "country string")
    got = quality.country_name_variants(trades).collect()
    assert len(got) == 1
    row = got[0]
    assert row["normal_name"] == normal_name_of("Sãoterra") and row["n_spellings"] == 3 and row["n_rows"] == 4
    assert row["spellings"] == sorted(["Sãoterra", "Sãoterra", "sãoterra "])


def test_revision_impact_matches_brute_force(spark, data_dir):
    folder = os.path.join(data_dir, "odd")
    records, revisions = trade_records(spark, folder), trade_revisions(spark, folder)
    got = analytics.revision_impact_per_country_year(records, revisions).collect()

    def balance(rows):
        out = {}
        for r in rows:
            cat, flow, price = r[9], r[4], r[5]
            if cat == "all_commodities" or flow not in ("Export", "Re-Export", "Import", "Re-Import"):
                continue
            side = 0 if flow in ("Export", "Re-Export") else 1
            entry = out.setdefault((r[0], r[1]), [0.0, 0.0])
            if price is not None:
                entry[side] += price
        return out

    before = balance([tuple(r) for r in records.collect()])
    after = balance(brute_merge(records.collect(), revisions.collect()))
    expected = []
    for key in set(before) | set(after):
        b, a = before.get(key, [0.0, 0.0]), after.get(key, [0.0, 0.0])
        if a[0] != b[0] or a[1] != b[1] or (key in before) != (key in after):
            expected.append((key[0], key[1], b[0], a[0], b[1], a[1], a[0] - b[0], a[1] - b[1]))
    assert_same_rows(got, expected)
    assert len(expected) > 0
    from tests.helpers import duck

    assert_same_rows(got, duck(folder).execute(analytics.REVISION_IMPACT_PER_COUNTRY_YEAR_SQL).fetchall())


def test_unit_value_outliers_match_brute_force(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    trades = trade_records(spark, folder)
    got = quality.unit_value_outliers_per_commodity(trades).collect()
    groups = {}
    rows = [r for r in trades.collect() if r["price"] is not None and r["amount"] is not None and r["amount"] > 0]
    for r in rows:
        groups.setdefault((r["commodity_code"], r["year"], r["unit"]), []).append(r["price"] / r["amount"])
    expected = []
    for r in rows:
        values = groups[(r["commodity_code"], r["year"], r["unit"])]
        if len(values) < 3:
            continue
        median = float(np.median(values))
        ratio = (r["price"] / r["amount"]) / median if median > 0 else None
        if ratio is not None and (ratio > 10 or ratio < 0.1):
            expected.append((r["country"], r["year"], r["commodity_code"], r["flow"], r["unit"], r["price"],
                             r["amount"], r["price"] / r["amount"], median, ratio, len(values)))
    assert_same_rows(got, expected)
    assert len(expected) > 0


def test_country_name_variants_match_brute_force(spark, data_dir):
    import unicodedata

    trades = trade_records(spark, os.path.join(data_dir, "odd"))
    got = quality.country_name_variants(trades).collect()
    rows_by_name = {}
    for r in trades.select("country").collect():
        if r["country"] is not None:
            rows_by_name[r["country"]] = rows_by_name.get(r["country"], 0) + 1
    groups = {}
    for name, n in rows_by_name.items():
        key = unicodedata.normalize("NFC", name).strip().lower()
        groups.setdefault(key, []).append((name, n))
    expected = [
        (key, len(items), sorted(n for n, _ in items), sum(c for _, c in items))
        for key, items in groups.items()
        if len(items) >= 2
    ]
    assert_same_rows([(r[0], r[1], sorted(r[2]), r[3]) for r in got], expected)
    assert len(expected) > 0


def test_nan_is_missing_and_infinity_is_a_value(spark):
    from pyspark.sql import functions as F

    from tradestat.operators.aggregates import exact_mean, exact_sum, finite_max

    inf, nan = float("inf"), float("nan")
    df = spark.createDataFrame(
        [("a", 1.0), ("a", nan), ("a", 3.0), ("b", inf), ("b", 1.0), ("c", nan), ("d", None)], "g string, v double"
    )
    got = {
        r["g"]: r
        for r in df.groupBy("g")
        .agg(exact_sum(F.col("v")).alias("s"), exact_mean(F.col("v")).alias("m"), finite_max(F.col("v")).alias("x"))
        .collect()
    }
    assert (got["a"]["s"], got["a"]["m"], got["a"]["x"]) == (4.0, 2.0, 3.0)
    assert (got["b"]["s"], got["b"]["m"], got["b"]["x"]) == (inf, inf, inf)
    assert (got["c"]["s"], got["c"]["m"], got["c"]["x"]) == (None, None, None)
    assert (got["d"]["s"], got["d"]["m"], got["d"]["x"]) == (None, None, None)


def test_conflicting_rows_differ_in_any_column(spark):
    # made-up figures: each key has two rows, and those of the last two are copies
    same = ("x", "Export", 1.0, "2", "u", 3, "c")
    pairs = [
        ((None, "Export", 1.0, "u", None, 3, "c"), (None, "Export", 1.0, None, "u", 3, "c")),
        (same, ("y", *same[1:])),
        (same, (*same[:5], None, "c")),
        (("x", "Export", None, *same[3:]), same),
        (same, same),
        (("x", "Export", 0.0, *same[3:]), ("x", "Export", -0.0, *same[3:])),
    ]
    rows = [(None, 2016, str(i), *row) for i, pair in enumerate(pairs) for row in pair]
    found = quality.conflicting_key_figures(spark.createDataFrame(rows, TRADE_SCHEMA)).collect()
    assert sorted((r["commodity_code"], r["n_rows"], r["n_distinct"], r["min_price"], r["max_price"]) for r in found) == [(str(i), 2, 2, 1.0, 1.0) for i in range(4)]
