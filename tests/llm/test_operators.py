"""Every operator on odd rows and an empty table, and against plain versions on small ones."""

import collections
import hashlib
import itertools
import math
import random
import zlib

import numpy as np
import pytest

from tests.llm.conftest import PASSAGE, texts
from tradestat.llm import near_copies as near_copy_module
from tradestat.llm.exact_copies import exact_copies, without_copies
from tradestat.llm.language_model import _score_sums, interpolated, language_scores, trigram_counts, word_statistics
from tradestat.llm.licence_texts import LICENCES, full_texts
from tradestat.llm.licences import licence_scan
from tradestat.llm.mixing import mixed, mixed_documents
from tradestat.llm.near_copies import near_copies, without_near_copies
from tradestat.llm.packing import packed, packing_plan
from tradestat.llm.personal_data import candidates, personal_data
from tradestat.llm.quality import documents_of_quality, quality_verdicts
from tradestat.llm.repeated_passages import repeated_passages
from tradestat.llm.url_filter import url_verdicts

PER_DOCUMENT = [exact_copies, language_scores, licence_scan, mixed, near_copies, personal_data, quality_verdicts, repeated_passages]
FILTERS = [documents_of_quality, without_copies, without_near_copies, mixed_documents]


@pytest.mark.parametrize("operator", PER_DOCUMENT, ids=lambda f: f.__name__)
def test_one_row_per_document(odd_documents, operator):
    found = collections.Counter(r["doc_id"] for r in operator(odd_documents).collect())
    assert found == collections.Counter(r["doc_id"] for r in odd_documents.collect())
    assert operator(odd_documents.limit(0)).collect() == []


@pytest.mark.parametrize("operator", FILTERS, ids=lambda f: f.__name__)
def test_filters_keep_columns(odd_documents, operator):
    found = operator(odd_documents)
    assert found.columns == odd_documents.columns
    assert {tuple(r) for r in found.collect()} <= {tuple(r) for r in odd_documents.collect()}
    assert operator(odd_documents.limit(0)).collect() == []


def test_exact_copies_keep_one_row(odd_documents):
    groups = collections.defaultdict(list)
    for r in exact_copies(odd_documents).collect():
        groups[r["text_sha256"]].append(r)
    for rows in groups.values():
        ids = [r["doc_id"] for r in rows if r["doc_id"] is not None]
        assert sum(r["kept"] for r in rows) == 1
        assert {(r["keep_id"], r["group_size"]) for r in rows} == {(min(ids), len(rows))}
    assert groups[hashlib.sha256(b"short text").hexdigest()][0]["doc_id"] == 7
    assert without_copies(odd_documents).count() == len(groups)


def test_needed_texts_come_once_each(spark):
    docs = spark.createDataFrame([(i, f"text {i}") for i in range(200)] * 3 + [(None, "no id"), (7, None)], "doc_id long, text string")
    wanted = docs.where("doc_id % 5 = 0 or doc_id is null").select(near_copy_module._text_key())
    found = near_copy_module._texts(docs, wanted).collect()
    assert sorted(x["text"] for x in found) == sorted(["no id", *(f"text {i}" for i in range(0, 200, 5))])


def test_near_copies_equal_brute_force(spark):
    rng = random.Random(5)
    base = [f"w{rng.randrange(400)}" for _ in range(120)]
    rows = []
    for i in range(150):
        words = list(base) if i % 3 else [f"v{rng.randrange(900)}" for _ in range(rng.randrange(1, 60))]
        for _ in range(rng.randrange(0, 9)):
            words[rng.randrange(len(words))] = f"new{rng.randrange(10**6)}"
        rows.append((i, " ".join(words)))
    sets = {i: set(itertools.pairwise(text.split())) or {text} for i, text in rows}
    root = {i: i for i in sets}
    for a, b in itertools.combinations(sets, 2):
        both = len(sets[a] & sets[b])
        if 100 * both >= 80 * (len(sets[a]) + len(sets[b]) - both):
            low, high = sorted((root[a], root[b]))
            root = {i: low if r == high else r for i, r in root.items()}
    found = near_copies(spark.createDataFrame(rows, "doc_id long, text string"), size=2).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in found} == {i: (len(sets[i]), root[i]) for i in sets}


def test_few_rows_without_a_match_are_joined(spark, monkeypatch):
    joined, find = {}, near_copy_module.possible_matches

    def watched(rows, keys, on):
        found = find(rows, keys, on)
        joined[on[0]] = rows.count(), found.count()
        return found

    monkeypatch.setattr(near_copy_module, "possible_matches", watched)
    texts = [" ".join(f"w{i}x{j}" for j in range(30)) for i in range(40)]
    rows = [*enumerate([*texts, texts[0] + " end", texts[1]]), (99, ""), (100, None)]
    found = {r["doc_id"]: r["component_id"] for r in near_copies(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert found == {i: {40: 0, 41: 1}.get(i, i) for i, _ in rows}
    assert joined["node"] == (41, 2)  # sketches
    assert joined["key"][0] > 800 and joined["key"][1] < 60  # entries of inverted lists


def test_blocks_count_what_sets_share(monkeypatch):
    monkeypatch.setattr(near_copy_module, "STEP", 7)
    rng = np.random.default_rng(3)
    sets = [np.unique(rng.integers(0, 60, n)).astype(np.uint64) for n in (40, 0, 30, 1, 50)]
    both = near_copy_module._shared(sets, np.array([0, 3]))
    for row, i in zip(both, (0, 3)):
        assert all(row[j] == len(np.intersect1d(sets[i], x)) for j, x in enumerate(sets) if i != j)


def test_blocks_join_chains_of_links():
    # 9 is like 4, and 7 is like both 4 and 2
    alike = np.array([[0, 1, 0, 0], [0, 1, 1, 0]], bool)
    assert near_copy_module._joined(alike, np.array([0, 3]), np.array([9, 4, 2, 7])).tolist() == [2, 2, 2, 2]


def test_passages_go_from_later_documents(odd_documents):
    found = {r["doc_id"]: r for r in repeated_passages(odd_documents).collect()}
    assert found[4]["kept_text"] == f"start one {PASSAGE} end one"
    # the word "end" follows the passage in both texts, so it belongs to what they share
    assert (found[5]["kept_text"], found[5]["n_removed"]) == ("start two two", 61)
    assert found[1]["kept_text"] == ""


def test_mix_meets_targets(spark):
    rows = [(i, "w " * (1 + i % 30), f"s{i % 4}" if i % 4 else None) for i in range(4000)]
    found = mixed(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()
    taken = collections.Counter()
    for r in found:
        assert r["taken"] in {0, r["size"], 2 * r["size"]}
        taken[r["source"]] += r["taken"]
    targets = {r["source"]: r["target"] for r in found}
    assert sum(targets.values()) == pytest.approx(1.5 * sum(r["size"] for r in found))
    assert all(taken[source] == pytest.approx(target, rel=0.01) for source, target in targets.items())


def test_pieces_fill_sequences(odd_documents):
    pieces = packed(odd_documents, window=64).collect()
    sequences = collections.defaultdict(list)
    for r in pieces:
        sequences[r["sequence_id"]].append((r["offset"], r["length"]))
    for parts in sequences.values():
        ends = list(itertools.accumulate(length for _, length in sorted(parts)))
        assert [offset for offset, _ in sorted(parts)] == [0, *ends[:-1]] and ends[-1] <= 64
    once = [(r["start"], r["length"], r["doc_tokens"]) for r in pieces if r["doc_id"] == 3]
    assert sum(length for _, length, _ in once) == once[0][2]


def test_plan_uses_the_whole_histogram():
    histogram = np.random.default_rng(1).integers(0, 500, 129)
    histogram[0] = 0
    used = np.zeros(129, int)
    for filling, times in packing_plan(histogram, 128):
        assert sum(filling) <= 128
        for length in filling:
            used[length] += times
    assert (used == histogram).all()


def test_frequent_words_fill_no_bucket(spark):
    docs = spark.createDataFrame([(i, "the of" if i else "the rare") for i in range(60)], "doc_id long, text string")
    docs = docs.withColumn("text_key", docs["doc_id"])
    spelling = interpolated(trigram_counts(docs))
    tokens, _, own, often = word_statistics(docs, spelling, 6, frequent=50)
    assert len(often[0]) == 3  # both words and the end
    assert [r["n_known"] for r in _score_sums(docs, spelling, 6, tokens, own, often[0]).collect()] == [1]


@pytest.mark.parametrize("frequent", [1, 60, 10**6])
def test_scores_equal_brute_force(spark, frequent):
    rows = [(i, " ".join(random.Random(i).choices("a b c dd ee the of".split(), k=i % 17))) for i in range(60)]
    tokens = {i: [*text.split(), None] for i, text in rows}
    held = {i: zlib.crc32(str(i).encode()) % 7 == 2 for i in tokens}
    counts = collections.Counter(t for i, own in tokens.items() if not held[i] for t in own)
    total, distinct = sum(counts.values()), len(counts)
    for r in language_scores(spark.createDataFrame(rows, "doc_id long, text string"), frequent).collect():
        own = tokens[r["doc_id"]]
        expected = sum(math.log10((counts[t] + 1) / (total + distinct + 1)) for t in own)
        assert (r["held_out"], r["n_tokens"], r["train_tokens"]) == (held[r["doc_id"]], len(own), total)
        assert r["n_known"] == sum(counts[t] > 0 for t in own)
        assert r["base_score"] == pytest.approx(expected) and r["score"] < 0


def test_personal_data(odd_documents):
    found = {r["doc_id"]: r for r in personal_data(odd_documents).collect()}
    assert [found[6][f"n_{kind}"] for kind in ("email", "ip", "card", "phone")] == [1, 1, 1, 1]
    text = texts()[6]
    kinds = {kind: text[int(low) : int(high)] for kind, low, high in (x.split(":") for x in found[6]["exact"].split(","))}
    assert kinds["email"] == "jo@mail.example.com" and kinds["phone"] == "+1 (017) 555-7713"
    assert found[7]["spans"] == ""


def test_long_secrets_are_covered_whole():
    # a made-up token
    token = "aB3dE5gH7k" * 49
    assert [(low, high) for low, _, high, _ in candidates(f"token: {token} end")] == [(7, 497)]


def test_licences(spark):
    title, body = LICENCES["MIT"]
    rows = [(1, f"{title}\nCopyright (c) 2020 Jo\n{body.upper()}"), (2, "Intro.\nReleased under the MIT License."), (3, body[:200])]
    found = licence_scan(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r["doc_id"]: (r["licence"], r["notices"]) for r in found} == {1: ("MIT", []), 2: (None, ["MIT"]), 3: (None, [])}


def test_licences_with_copyright_lines_without_a_year(spark):
    holders = ["Copyright (c) Microsoft Corporation.", "Copyright <YEAR> <COPYRIGHT HOLDER>", "Copyright © Jo", "Copyright [yyyy] [name of copyright owner]"]
    rows = [(name, f"{title}\n\n{line}\n{body}") for name, (title, body) in LICENCES.items() for line in holders]
    found = licence_scan(spark.createDataFrame(rows, "doc_id string, text string")).collect()
    assert len(found) == len(rows) and all(r["licence"] == r["doc_id"] for r in found)


def test_long_licences_and_standard_notices(spark):
    whole = dict(reversed(full_texts()))
    assert {"Apache-2.0", "GPL-2.0", "GPL-3.0", "LGPL-2.1", "LGPL-3.0", "MPL-2.0"} <= set(whole)
    rows = [(name, text.replace("https:", "http:")) for name, text in whole.items()]
    rows += [("no advice", whole["Apache-2.0"].partition("APPENDIX")[0])]
    notices = {
        "Apache-2.0": '# Licensed under the Apache License, Version 2.0 (the "License");\n# you may not use this file',
        "GPL-3.0": " * it under the terms of the GNU General Public License as published by\n * the Free Software Foundation, either version 3 of the License, or",
        "LGPL-2.1": "under the terms of the GNU Lesser General Public\nLicense as published by the Free Software Foundation; either\nversion 2.1 of the License, or",
        "GPL-2.0": "// SPDX-License-Identifier: GPL-2.0-or-later",
    }
    rows += [(f"notice {name}", text) for name, text in notices.items()]
    found = {r["doc_id"]: r for r in licence_scan(spark.createDataFrame(rows, "doc_id string, text string")).collect()}
    assert len(found) == len(rows)
    assert {name: found[name]["licence"] for name in whole} == {name: name for name in whole}
    assert found["no advice"]["licence"] == "Apache-2.0"
    assert {name: found[f"notice {name}"]["notices"] for name in notices} == {name: [name] for name in notices}


def test_quality(odd_documents):
    found = {r["doc_id"]: r for r in quality_verdicts(odd_documents).collect()}
    assert (found[11]["n_words"], found[11]["n_symbols"], found[11]["base_failed"]) == (200, 600, True)
    assert found[9]["n_words"] == 0 and not found[9]["kept"] and found[3]["kept"]
    assert found[10]["word_chars"] == 50_000


def test_quality_judges_by_the_own_language(spark):
    # made-up languages: each has its own few frequent words between rare ones
    rng = random.Random(2)

    def prose(lang):
        return " ".join(rng.choice([f"{lang}{rng.randrange(9)}", f"{lang}rare{rng.randrange(10**6)}"]) for _ in range(250))

    rows = [(i, prose(lang), lang) for i, lang in enumerate(["en"] * 30 + ["it"] * 30 + ["nl"] * 2 + [None])]
    rows += [(100, " ".join(f"{rng.randrange(10**9)}" for _ in range(250)), "it")]
    found = {r["doc_id"]: r["kept"] for r in quality_verdicts(spark.createDataFrame(rows, "doc_id long, text string, lang string")).collect()}
    assert [i for i, kept in found.items() if not kept] == [100]


def test_url_verdicts(spark):
    urls = ["http://WWW.Example.NET/en/1?x", "http://a.net/x", "http://a.org/fr/2#y", "http://a.net?q=/", "nothing", None, "http://best-casino-win.example.com/bonus"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id int, url string")
    found = {r["page_id"]: r for r in url_verdicts(pages).collect()}
    assert [found[i]["rule"] for i in range(7)] == ["example.net/en/", "net/", "org/fr/", None, None, None, None]
    assert (found[0]["host"], found[0]["path"], found[0]["verdict"]) == ("www.example.net", "/en/1", "allow")
    assert (found[3]["host"], found[3]["path"]) == ("a.net", "") and found[6]["verdict"] == "block"
    assert url_verdicts(pages.limit(0)).collect() == []
