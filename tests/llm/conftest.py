import pytest

# Texts and ids made up for the tests: copies, near copies, a shared passage, and odd rows.
PROSE = " ".join(f"{a}{b}" for a in ("the of and to in a is that for it as was".split()) for b in ("", " river", " stone", " tall house", " gave, way."))
PASSAGE = " ".join(f"shared{i}" for i in range(60))


def texts():
    words = PROSE.split()
    return [
        PROSE,
        PROSE.replace(" ", " \n", 1),
        PROSE.replace("river", "lake", 1),
        " ".join(reversed(words)),
        f"start one {PASSAGE} end one",
        f"start two {PASSAGE} end two",
        "write to jo@mail.example.com or 10.0.0.1, card 4539 1488 0343 6467, call +1 (017) 555-7713",
        "short text",
        "",
        None,
        "x" * 50_000,
        "### $$$ " * 100,
    ]


@pytest.fixture(scope="session")
def odd_documents(spark):
    """Documents with columns whose names the operators use themselves, a null id and repeated rows."""
    rows = [(i, text, "en", f"s{i % 3}", 1, "mine", 0) for i, text in enumerate(texts())]
    rows += [(None, PROSE, None, None, 1, "mine", 0), rows[0], rows[0]]
    kept = "doc_id long, text string, lang string, source string, kept int, text_sha256 string, size int"
    return spark.createDataFrame(rows, kept).repartition(3).cache()
