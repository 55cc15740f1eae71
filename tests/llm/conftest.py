"""Small invented documents, with everything that real ones may lack or repeat."""

from __future__ import annotations

import random

import pytest

SCHEMA = "doc_id bigint, text string, lang string, source string, key string, shard string, node int, mix int, part int"


def sentence(seed: int, words: int) -> str:
    """Invented words; the same ones for the same seed."""
    made = random.Random(seed)
    return " ".join("".join(made.choice("abcdefghij") for _ in range(made.randint(2, 8))) for _ in range(words))


@pytest.fixture(scope="session")
def odd_rows() -> list[tuple]:
    """Ordinary, missing, empty, very long, equal and nearly equal documents, and columns with common names."""
    rest = ("k", "s", 1, 2, 3)
    long = sentence(1, 20_000)
    rows = [(i, sentence(i, 60), "en" if i % 2 else "de", f"s{i % 3}", *rest) for i in range(10, 40)]
    rows += [(1, None, "en", "s1", *rest), (2, "", None, None, *rest), (3, " \n\t ", "en", "s2", *rest)]
    rows += [(4, long, "en", "s1", *rest), (5, long + " end", "en", "s2", *rest), (None, sentence(10, 60), None, "s0", *rest)]
    rows += [(6, "one two", "en", "s0", *rest)] * 3 + [(7, "One TWO", None, "s0", None, None, None, None, None)]
    return rows


@pytest.fixture(scope="session")
def make_sentence():
    return sentence


@pytest.fixture(scope="session")
def make_documents(spark):
    return lambda rows: spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="session")
def odd_documents(make_documents, odd_rows):
    return make_documents(odd_rows)


@pytest.fixture(scope="session")
def no_documents(make_documents):
    return make_documents([])
