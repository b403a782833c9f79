"""Exact spans against the plain patterns, and texts that make naive patterns slow."""

import random
import re
import time

import pytest

from tradestat.llm.personal_data import candidates, exact_spans, passes_luhn

EMAIL = r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+"
IP = r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)"
CARD = r"[0-9]([\x20-]?[0-9])+"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"


def plain(text):
    found = [(m.start(), 0, m.end()) for m in re.finditer(EMAIL, text)]
    found += [(m.start(), 1, m.end()) for m in re.finditer(IP, text) if all(int(x) < 256 for x in m[0].split("."))]
    for m in re.finditer(CARD, text):
        digits = re.sub("[^0-9]", "", m[0])
        if 14 <= len(digits) <= 19 and passes_luhn(digits):
            found.append((m.start(), 2, m.end()))
    found += [(m.start(), 3, m.end()) for m in re.finditer(PHONE, text) if 10 <= len(re.findall("[0-9]", m[0])) <= 15]
    return sorted(found)


def test_equal_the_plain_patterns():
    # made-up texts from the characters that matter
    rng = random.Random(4)
    for _ in range(20_000):
        text = "".join(rng.choices("aZ_@@..-+%1270 (é\n", k=rng.randrange(40)))
        assert exact_spans(text) == plain(text), text
        digits = "".join(rng.choices("0123456789 -.+", [9] * 10 + [5, 3, 2, 1], k=60))
        assert exact_spans(digits) == plain(digits), digits


@pytest.mark.parametrize("run", ["a", "7", "a.", "7.", "@", "a@", "-", "+1", "A b", "key=", "é"])
def test_long_runs_take_little_time(run):
    text = f"{run * (1_000_000 // len(run))} jo@example.com 10.0.0.1"
    start = time.process_time()
    spans = exact_spans(text)
    assert sum(1 for _ in candidates(text)) >= 0
    assert time.process_time() - start < 10  # quadratic time would be hours
    assert (len(text) - 8, 1, len(text)) in spans
