"""Small corpora made up for the tests."""

from __future__ import annotations

import random

import pytest

DOCS = "doc_id long, text string, lang string, source string, n_chars long"
WORDS = [f"{a}{b}" for a in ("ka", "lo", "mi", "ru", "se", "to") for b in ("na", "pe", "vi", "xo", "da", "fu", "gi")]


def prose(seed: int, words: int) -> str:
    rng = random.Random(seed)
    return " ".join(rng.choice(WORDS) + rng.choice(WORDS) for _ in range(words))


@pytest.fixture(scope="session")
def rows():
    """Ordinary texts, copies, near copies, and odd rows: null, empty, blank, tiny, very long."""
    texts = {n: prose(n, 60 + n) for n in range(30)}
    texts |= {100 + n: texts[0] for n in range(12)}
    texts |= {200 + n: " ".join([*texts[1].split()[:-3], f"end{n}"]) for n in range(12)}
    texts |= {300: None, 301: "", 302: " \n ", 303: "One", 304: "one", 305: prose(7, 20_000), 306: "É ß!"}
    return [(k, t, "xx", None if k % 5 == 0 else f"s{k % 3}", len(t) if t else None) for k, t in texts.items()]


@pytest.fixture(scope="session")
def docs(spark, rows):
    return spark.createDataFrame(rows, DOCS)


@pytest.fixture(scope="session")
def odd_docs(spark, rows):
    """The rows again with a repeated row, a null id and a column with a name that jobs use inside."""
    more = [*rows, rows[3], (None, "no id here", None, None, None)]
    return spark.createDataFrame([(*r, 1) for r in more], DOCS + ", shard int")


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], DOCS)
