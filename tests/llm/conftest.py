"""Made-up documents with odd rows: nulls, empty and long texts, repeated rows, clashing columns."""

import pytest

LONG = "lorem ipsum dolor sit amet " * 8000
ROWS = [
    (1, "The cat sat on the mat and looked at the moon over the hill.", "en", "a", 60, 7),
    (2, None, None, None, None, None),
    (3, "", "en", "a", 0, 1),
    (4, " \t\n ", "en", "b", 4, 1),
    (5, LONG, "la", "b", len(LONG), 2),
    (6, "x  y\n\n z ▁ 😀 Ünï code ", "de", "c", 24, 3),
    (6, "x  y\n\n z ▁ 😀 Ünï code ", "de", "c", 24, 3),
    (None, "no id here but five words at least", "en", "c", 34, 4),
    (8, "The cat sat on the mat and looked at the moon over the hill.", "en", "a", 60, 5),
]


@pytest.fixture(scope="session")
def docs(spark):
    return spark.createDataFrame(ROWS, "doc_id long, text string, lang string, source string, n_chars long, score int")


@pytest.fixture(scope="session")
def texts():
    return [row[1] or "" for row in ROWS]
