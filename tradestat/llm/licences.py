"""Licence scans: look up the digest of a text's canonical form among known licences.

The canonical form drops what differs between copies of one licence: capitals,
punctuation, line breaks, copyright lines and spellings that mean the same. Two
texts are the same licence when their canonical forms are equal as a whole, so
a lookup is one hash join with the small table of known digests.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tradestat.llm.licence_texts import IDENTIFIER_ENDS, IDENTIFIERS, LICENCES, NOTICES, SENTENCES, full_texts

#: Spellings that mean the same, and the one that the canonical form uses.
SPELLINGS = {
    "licence": "license",
    "licences": "licenses",
    "licenced": "licensed",
    "sub license": "sublicense",
    "non infringement": "noninfringement",
    "merchantibility": "merchantability",
    "favour": "favor",
    "organisation": "organization",
    "authorised": "authorized",
    "acknowledgement": "acknowledgment",
    "copyright holder": "copyright owner",
    "copyright holders": "copyright owners",
    "https": "http",
    # addresses of the Free Software Foundation, which its licences name
    "675 mass ave cambridge ma 02139": "51 franklin street fifth floor boston ma 02110 1301",
    "59 temple place suite 330 boston ma 02111 1307": "51 franklin street fifth floor boston ma 02110 1301",
    "51 franklin st fifth floor boston ma 02110 1301": "51 franklin street fifth floor boston ma 02110 1301",
}

#: A line that says who holds the copyright, or that all rights are reserved. Without a year, a sign or
#: the bracket of a template tells it from a sentence of the licence that goes on with this word.
COPYRIGHT_LINE = (
    r"(?m)^\W*(?:copyright\b|\(c\)|©)[^\n]*\d{4}[^\n]*$"
    r"|^\W*(?:copyright\s*(?:\(c\)|©|[<\[{])|©)[^\n]*$"
    r"|^\W*all rights reserved\W*$"
)


def canonical(text: Column) -> Column:
    """The text in lower case, without copyright lines and punctuation, words parted by one space."""
    bare = F.regexp_replace(F.lower(F.coalesce(text, F.lit(""))), COPYRIGHT_LINE, " ")
    words = F.concat(F.lit(" "), F.trim(F.regexp_replace(bare, r"[^\p{L}\p{N}]+", " ")), F.lit(" "))
    respelt = reduce(lambda out, pair: F.replace(out, F.lit(f" {pair[0]} "), F.lit(f" {pair[1]} ")), SPELLINGS.items(), words)
    return F.trim(respelt)


def _sha256(form: Column) -> Column:
    return F.sha2(form.cast("binary"), 256)


def digest(text: Column) -> Column:
    return _sha256(canonical(text))


def known_licences(spark: SparkSession) -> DataFrame:
    """``text_digest, licence`` of the known licence texts, with and without their titles."""
    rows = [(name, text) for name, (title, body) in LICENCES.items() for text in (body, f"{title}\n{body}")]
    rows += full_texts()
    known = spark.createDataFrame(rows, "licence string, text string")
    return known.select(digest(F.col("text")).alias("text_digest"), "licence").distinct()


def _notices(text: Column, form: Column) -> Column:
    """Names of the licences that a line of the text or a sentence of its canonical form is a known notice of, in order."""
    known = [(line, name) for name, lines in NOTICES.items() for line in lines]
    known += [(f"SPDX-License-Identifier: {name}{end}", name) for name in IDENTIFIERS for end in IDENTIFIER_ENDS]
    pairs = [(digest(F.lit(line)), F.lit(name)) for line, name in known]
    names = F.create_map(*(x for pair in pairs for x in pair))
    lines = F.filter(F.split(F.coalesce(text, F.lit("")), "\n"), lambda line: line.rlike("(?i)licen[cs]e"))
    padded = F.concat(F.lit(" "), form, F.lit(" "))
    said = [
        F.when(reduce(lambda a, b: a | b, (padded.contains(F.concat(F.lit(" "), canonical(F.lit(x)), F.lit(" "))) for x in sentences)), name)
        for name, sentences in ((F.lit(name), sentences) for name, sentences in SENTENCES.items())
    ]
    sentences = F.when(form.contains("license"), F.array(*said)).otherwise(F.array().cast("array<string>"))
    return F.array_sort(F.array_distinct(F.array_compact(F.concat(F.transform(lines, lambda line: names[digest(line)]), sentences))))


def licence_scan(docs: DataFrame, known: DataFrame | None = None) -> DataFrame:
    """One row per document: ``doc_id, text_digest, licence, notices``.

    ``licence`` names the licence that the whole text is, else null. ``notices``
    lists the licences that single lines or standard sentences of the text put
    it under; only lines that speak of a licence are looked up. ``known`` holds one ``licence`` for
    each ``text_digest`` and defaults to ``known_licences``. A null text is an
    empty text and matches nothing. Rows are looked up one by one, so null ids
    and repeated rows stay as they are; an empty table gives an empty result.
    """
    known = known_licences(docs.sparkSession) if known is None else known
    forms = docs.select("doc_id", "text", canonical(F.col("text")).alias("form"))
    scanned = forms.select("doc_id", _sha256(F.col("form")).alias("text_digest"), _notices(F.col("text"), F.col("form")).alias("notices"))
    return scanned.join(known, "text_digest", "left").select("doc_id", "text_digest", "licence", "notices")
