"""Small document tables for the corpus operators."""

from __future__ import annotations

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, slot string, text_sha256 int, `_x` int"


def documents(spark, rows):
    """Documents with extra columns, some named like results of the operators."""
    rows = [(i, t, "en", s, None if t is None else len(t), "extra", 1, 2) for i, t, s in rows]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="session")
def odd_rows():
    """Invented texts with nulls, ties, repeated rows, odd white space and one very long text."""
    body = "the quick brown fox jumps over the lazy dog near the old river bank"
    return [
        (5, body, "a"), (3, body.replace(" ", "\t\n"), "a"), (9, body, None), (9, body, None),
        (4, body + " ", "b"), (None, "no id here", "a"), (None, body, "b"), (7, None, "a"), (8, "", "b"),
        (11, "   ", "b"), (12, " ", None), (13, "é ß İ 漢字 \U0001f600", "a"), (14, "word", "c"), (15, "word " * 30_000, "c"),
        (16, body + " tonight", "b"), (17, "WORD", "c"),
    ]


@pytest.fixture(scope="session")
def odd_documents(spark, odd_rows):
    return documents(spark, odd_rows)


@pytest.fixture(scope="session")
def no_documents(spark):
    return documents(spark, [])
