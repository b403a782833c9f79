"""Token ids of packed documents against the plain tokenizer."""

import os
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from tradestat.llm.packing import default_tokenizer, packed
from tradestat.sources.tables import read_table

# made-up texts: the end marker in several places, and all kinds of white space
ODD = [
    "one<|endoftext|>two",
    "<|endoftext|>",
    "a <|endoftext|> b  <|endoftext|>\n<|endoftext|>c",
    "<|endoftext|",
    " lead and trail ",
    "tabs\tand\n\nlines  here  and  there",
    "it's 12345 o'clock... don't!",
    "one, two. three), four_, 5. , six , . seven., eight,, nine\x01, ten\x02. x² , y², é. e\u0301, end.",
    "one, two. three_3, four",
    ", starts with a mark, and ends with one. ",
    "½, a. b",
    "naïve 日本語 текст 👩‍👩‍👧",
    "",
    None,
]


def check(docs, window):
    plain = Tokenizer.from_file(default_tokenizer())
    texts = {r["doc_id"]: r["text"] for r in docs.select("doc_id", "text").collect()}
    found = {doc_id: {} for doc_id in texts}
    for r in packed(docs, window=window).collect():
        found[r["doc_id"]][r["start"]] = r
    for doc_id, text in texts.items():
        ids = np.array([*plain.encode(text or "", add_special_tokens=False).ids, 0], "<u4")
        pieces = [found[doc_id][start] for start in sorted(found[doc_id])]
        assert sum(r["length"] for r in pieces) == len(ids) == pieces[0]["doc_tokens"]
        for r in pieces:
            assert r["ids_crc32"] == zlib.crc32(ids[r["start"] : r["start"] + r["length"]].tobytes())


def test_odd_texts_have_the_tokenizers_ids(spark):
    check(spark.createDataFrame(list(enumerate(ODD)), "doc_id long, text string"), 8)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_documents_have_the_tokenizers_ids(spark, data_dir, scale):
    check(read_table(spark, os.path.join(data_dir, scale), "documents"), 1024)


def test_empty_table(spark):
    assert packed(spark.createDataFrame([], "doc_id long, text string")).collect() == []
