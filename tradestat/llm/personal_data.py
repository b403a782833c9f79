"""Personal data: exact patterns, and a span classifier trained from weak labels.

E-mail and IP addresses, card numbers and international phone numbers have a
form that settles the matter. Secrets, local phone numbers and names do not. For
these, three labelers vote on every candidate: its form, a list of known words,
and the words before it. No labeler is trusted beforehand: expectation-
maximisation over the votes of all candidates estimates how reliable each one is
and how likely each candidate is real, and a logistic regression trained on these
likelihoods takes the final decision.
"""

from __future__ import annotations

import re
import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: An e-mail address is a run of these characters, an at sign and a domain.
LOCAL_PART = string.ascii_letters + string.digits + "._%+-"
DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
KINDS = ("email", "ip", "card", "phone", "secret", "local-phone", "name")

_DIGIT = re.compile("[0-9]")
_CANDIDATES = {
    "secret": re.compile(r"""\b([A-Za-z_-]{3,20})["']?\s{0,3}[=:]\s{0,3}["']?([A-Za-z0-9+/_.-]{12,})"""),
    "local-phone": re.compile(r"(?<![\w.+-])\(?(0?[0-9]{2,4})\)?[ ./-]([0-9]{3,4}[ .-]?[0-9]{3,5})(?![\w-]|\.[0-9])"),
    "name": re.compile(r"\b([A-Z][a-z]{1,15}) ([A-Z][a-z]{1,20})\b"),
}
#: Words that speak for a candidate as its own first part, by kind.
KNOWN = {
    "secret": "token secret password passwd pwd key apikey api_key api-key access_key secret_key auth credential".split(),
    "local-phone": "020 030 040 069 089 0800 0900 212 310 415 555 617 800".split(),
    "name": "alice ana anna carlos carmen charles claire david elena emma hans jean john jose juan julia laura louis lucas luis maria marie martin mary michael paul peter pierre robert sarah sofia thomas".split(),
}
#: Words just before a candidate that speak for it.
CUES = {
    "secret": re.compile(r"\b(login|auth|bearer|credentials?|config|export|set)\W*$", re.I),
    "local-phone": re.compile(r"\b(tel|telefon|telephone|teléfono|téléphone|phone|call|mobile|fax|ruf)\W*$", re.I),
    "name": re.compile(r"\b(mr|mrs|ms|dr|herr|frau|monsieur|madame|señor|señora|name|by|von|author)\W*$", re.I),
}
#: Likelihood from which a candidate counts as personal data.
LIKELY = 0.5
#: Candidates differ for the classifier in kind, three votes (-1, 0, 1), and steps of length and share of digits.
FEATURES = "kind int, shape int, known int, context int, size int, digits int"


def passes_luhn(digits: str) -> bool:
    """The check sum of card numbers."""
    twice = [int(d) * 2 for d in digits[-2::-2]]
    return (sum(map(int, digits[::-2])) + sum(d - 9 * (d > 9) for d in twice)) % 10 == 0


def addresses(text: str) -> Iterator[tuple[int, int]]:
    """Start and end of all e-mail addresses, found from their at signs, so that long words cost nothing."""
    end, at = 0, text.find("@")
    while at >= 0:
        before = text[end:at]
        start = end + len(before.rstrip(LOCAL_PART))
        found = DOMAIN.match(text, at + 1) if start < at else None
        if found:
            yield start, found.end()
        end = found.end() if found else at + 1
        at = text.find("@", end)


def exact_spans(text: str) -> list[tuple[int, int, int]]:
    """``start, kind, end`` of what the exact patterns find, in order."""
    spans = [(start, 0, end) for start, end in addresses(text)]
    if _DIGIT.search(text):
        if text.count(".") > 2:
            spans += [(m.start(), 1, m.end()) for m in IP.finditer(text) if all(_at_most(x, 255) for x in m[0].split("."))]
        for m in CARD.finditer(text):
            if m.end() - m.start() >= 14:
                digits = m[0].replace(" ", "").replace("-", "")
                if 14 <= len(digits) <= 19 and passes_luhn(digits):
                    spans.append((m.start(), 2, m.end()))
        if "+" in text:
            spans += [(m.start(), 3, m.end()) for m in PHONE.finditer(text) if 10 <= len(_DIGIT.findall(m[0])) <= 15]
    return sorted(spans)


def _at_most(digits: str, most: int) -> bool:
    digits = digits.lstrip("0")
    return len(digits) <= len(str(most)) and int(digits or 0) <= most


def candidates(text: str) -> Iterator[tuple[int, int, int, tuple[int, ...]]]:
    """``start, kind, end`` and features of everything that might be personal data."""
    for name, pattern in _CANDIDATES.items():
        for m in pattern.finditer(text):
            low, high = (m.start(2), m.end(2)) if name == "secret" else m.span()
            body = text[low:high]
            digits = len(_DIGIT.findall(body))
            if name == "secret":
                shape = 1 if 0 < digits < len(body) and len(set(body)) > 9 else -1
            elif name == "local-phone":
                shape = 1 if 9 <= digits <= 12 else -1
            else:
                shape = 0
            known = 1 if m[1].lower() in KNOWN[name] else -1
            context = 1 if CUES[name].search(text, max(0, m.start() - 20), m.start()) else 0
            kind = KINDS.index(name)
            yield low, kind, high, (kind, shape, known, context, min(len(body) // 8, 5), 4 * digits // len(body))


def label_chances(votes: np.ndarray, counts: np.ndarray, rounds: int = 50) -> np.ndarray:
    """How likely each pattern of votes (-1, 0, 1) is a real case, by expectation-maximisation.

    Every labeler has a distribution of its votes for real cases and one for others.
    """
    real = 1 / (1 + np.exp(-2.0 * votes.sum(axis=1)))
    for _ in range(rounds):
        weights = np.stack([counts * (1 - real), counts * real])
        prior = (weights.sum(axis=1) + 1) / (counts.sum() + 2)
        chance = np.log(prior)[:, None] + np.zeros_like(weights)
        for vote in votes.T:
            table = np.stack([weights[:, vote == v].sum(axis=1) + 0.5 for v in (-1, 0, 1)], axis=1)
            chance += np.log(table / table.sum(axis=1, keepdims=True))[:, vote + 1]
        real = 1 / (1 + np.exp(np.clip(chance[0] - chance[1], -50, 50)))
    return real


def _design(rows: np.ndarray) -> np.ndarray:
    """Indicator columns of the features, and a constant."""
    parts = [rows[:, :1] == np.arange(4, 7), *(rows[:, i : i + 1] == np.arange(-1, 2) for i in (1, 2, 3))]
    return np.hstack([*parts, rows[:, 4:5] == np.arange(6), rows[:, 5:6] == np.arange(5), np.ones((len(rows), 1))]).astype(float)


def span_classifier(docs: DataFrame, steps: int = 500) -> np.ndarray:
    """Weights of the logistic regression, learned from the candidates of all documents.

    Candidates are counted by their features, of which there are a few thousand
    combinations at most, so that only counts leave the tasks.
    """

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [x.split()[0] for x in FEATURES.split(", ")]
        for batch in batches:
            found = [x[3] for text in batch.column("text") if text.is_valid for x in candidates(text.as_py())]
            if found:
                yield pa.RecordBatch.from_arrays([pa.array(x, pa.int32()) for x in zip(*found)], names)

    found = docs.select("text").mapInArrow(counted, FEATURES)
    names = found.columns
    rows = np.array([tuple(r) for r in found.groupBy(*names).agg(F.count("*")).orderBy(*names).collect()], np.int64).reshape(-1, 7)
    features, counts = rows[:, :6], rows[:, 6].astype(float)
    real = np.zeros(len(rows))
    for kind in np.unique(features[:, 0]):
        of = features[:, 0] == kind
        real[of] = label_chances(features[of, 1:4], counts[of])
    x, weights = _design(features), np.zeros(24)
    share = counts / max(counts.sum(), 1)
    for _ in range(steps):
        off = 1 / (1 + np.exp(-x @ weights)) - real
        weights -= 2 * (x.T @ (share * off) + 1e-4 * weights)
    return weights


def personal_data(docs: DataFrame) -> DataFrame:
    """One row per document: ``doc_id, n_email, n_ip, n_card, n_phone, exact, spans``.

    The counts and ``exact`` cover the exact patterns; ``spans`` adds what the
    classifier takes for secrets, local phone numbers and names where no exact
    span lies. Both list ``kind:start:end`` in the order of the text, in
    characters, with the end exclusive. Null texts count as empty; rows are
    searched one by one, so null ids and repeated rows stay as they are. An empty
    table gives an empty result.
    """
    weights = span_classifier(docs)
    fields = [*(f"n_{kind}" for kind in KINDS[:4]), "exact", "spans"]

    def written_out(spans: list[tuple[int, int, int]]) -> str:
        return ",".join(f"{KINDS[kind]}:{start}:{end}" for start, kind, end in spans)

    def searched(texts: pa.Array) -> pa.Array:
        rows = []
        for text in texts:
            text = text.as_py() or ""
            exact = exact_spans(text)
            more = list(candidates(text))
            if more:
                likely = 1 / (1 + np.exp(-_design(np.array([x[3] for x in more])) @ weights)) >= LIKELY
                free = [all(end <= low or high <= start for start, _, end in exact) for low, _, high, _ in more]
                more = [x[:3] for x, good, alone in zip(more, likely, free) if good and alone]
            kinds = [kind for _, kind, _ in exact]
            rows.append((*map(kinds.count, range(4)), written_out(exact), written_out(sorted(exact + more))))
        columns = zip(*rows) if rows else [()] * 6
        return pa.StructArray.from_arrays([pa.array(x, pa.int64() if i < 4 else pa.string()) for i, x in enumerate(columns)], fields)

    search = F.arrow_udf(searched, ", ".join(f"`{x}` {'long' if i < 4 else 'string'}" for i, x in enumerate(fields)))
    return docs.select("doc_id", search("text").alias("r")).select("doc_id", "r.*")
