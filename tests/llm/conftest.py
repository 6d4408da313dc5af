"""Small tables for the corpus operators. All texts are made up for the tests."""

from __future__ import annotations

import random

import pytest

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture
def documents(spark):
    """Builds a documents table from texts, or from (doc_id, text) or (doc_id, text, source) rows."""

    def build(rows):
        full = []
        for i, row in enumerate(rows):
            row = row if isinstance(row, tuple) else (i, row)
            source = row[2] if len(row) > 2 else "web"
            full.append((row[0], row[1], "en", source, len(row[1] or "")))
        return spark.createDataFrame(full, DOCUMENTS)

    return build


@pytest.fixture
def prose():
    """Made-up prose of a given number of words."""

    def write(n: int, seed: int, vocabulary: int = 400) -> str:
        rng = random.Random(seed)
        return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(n))

    return write
