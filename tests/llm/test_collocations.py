"""Phrase mining against a plain version that keeps every count in dictionaries."""

import collections
import random
import re

import pytest

from tradestat.llm import collocations as mining
from tradestat.llm.collocations import collocations, phrase_counts


def plain(rows, longest=3, least=10, percent=50, top=2000):
    counts, totals = collections.defaultdict(collections.Counter), collections.Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\x0a-\x0d]", text):
            words = re.findall("[^\x20\x09]+", piece)
            totals[lang] += len(words)
            for size in range(1, longest + 1):
                counts[lang].update(tuple(words[i : i + size]) for i in range(len(words) - size + 1))
    found = []
    for lang, f in counts.items():
        covered = collections.Counter()
        often = {p: a for p, a in f.items() if a >= least and len(p) > 1}
        for p, a in often.items():
            for size in range(2, len(p)):
                for i in range(len(p) - size + 1):
                    covered[p[i : i + size]] = max(covered[p[i : i + size]], a)
        scored = []
        for p, a in often.items():
            if 100 * covered[p] >= percent * a and covered[p]:
                continue
            score, k = min((10**6 * a * a // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
            scored.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        for rank, (score, a, p, left, right) in enumerate(sorted(scored)[:top], 1):
            found.append((lang, rank, p.decode(), -a, left, right, totals[lang], -score))
    return sorted(found)


@pytest.mark.parametrize("longest", [3, 4])
def test_equals_plain_version(spark, longest):
    rng = random.Random(3)
    rows = []
    for i in range(300):
        words = rng.choices("the The of New york city hall é\xa0x ÀB a\x00b -".split(" "), k=rng.randrange(60))
        text = "".join(w + rng.choice([" ", " ", "\t", "  ", ", ", ".", "\n", " \r"]) for w in words)
        rows.append((rng.choice(["en", "fr", None, "und", ""]), text + rng.choice(["", "new york city hall"])))
    rows += [("en", None), ("en", ""), ("xx", "?!"), *rows[:20]]
    docs = spark.createDataFrame([(*r, 1, 2) for r in rows], "lang string, text string, n int, phrase int").repartition(3)
    found = [tuple(r) for r in collocations(docs, longest, top=40).collect()]
    assert sorted(found) == plain(rows, longest, top=40)
    assert collocations(docs.limit(0)).collect() == []


def test_only_frequent_phrases_are_spelled_out(spark):
    rows = [("en", f"stone bridge rare{i}") for i in range(12)] + [("fr", "stone bridge")] * 9
    counts = phrase_counts(spark.createDataFrame(rows, "lang string, text string").repartition(5))
    assert sorted(tuple(r) for r in counts.where("size > 0").collect()) == [("en", "bridge", 1, 12), ("en", "stone", 1, 12), ("en", "stone bridge", 2, 12)]
    assert {r["lang"]: r["sum(n)"] for r in counts.where("size = 0").groupBy("lang").sum("n").collect()} == {"en": 36, "fr": 18}


def test_texts_of_many_chunks(spark, monkeypatch):
    monkeypatch.setattr(mining, "CHUNK_CHARS", 500)
    rng = random.Random(5)
    rows = [(rng.choice(["en", "fr"]), " ".join(rng.choices("the old stone bridge over a river".split(), k=30))) for _ in range(200)]
    docs = spark.createDataFrame(rows, "lang string, text string").coalesce(2)
    assert phrase_counts(docs).where("size = 0").count() > 40
    assert sorted(tuple(r) for r in collocations(docs, top=60).collect()) == plain(rows, top=60)


def test_products_beyond_64_bits(spark):
    from tradestat.llm.collocations import _score

    a, left, right = 3 * 10**11, 4 * 10**11 + 1, 5 * 10**11 + 3
    row = spark.createDataFrame([(a, left, right)], "a long, l long, r long")
    assert row.select(_score(row.a, row.l, row.r)).first()[0] == 10**6 * a * a // (left * right)
