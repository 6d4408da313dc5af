"""Phrases against counts taken in plain Python. All texts are made up for the tests."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from fareindex.llm import collocations as module
from fareindex.llm.collocations import collocations

LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})


def brute(rows, min_count, keep=2000):
    counts, n = defaultdict(Counter), Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        for piece in re.split("[.,;:!?\x0a-\x0d]", (text or "").translate(LOWER)):
            words = [w for w in re.split("[\x20\x09]+", piece) if w]
            n[lang] += len(words)
            for size in (1, 2, 3):
                counts[lang].update(zip(*[words[i:] for i in range(size)], strict=False))
    found = []
    for lang, f in counts.items():
        frequent = {p: a for p, a in f.items() if len(p) > 1 and a >= min_count}
        ranked = []
        for p, a in frequent.items():
            if any(len(q) > len(p) and p in (q[:2], q[1:]) and 100 * b >= 50 * a for q, b in frequent.items()):
                continue
            score, cut = min((1_000_000 * a * a // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
            ranked.append((-score, -a, " ".join(p).encode(), f[p[:cut]], f[p[cut:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(ranked)[:keep], 1):
            found.append((lang, rank, phrase.decode(), -a, left, right, n[lang], -score))
    return sorted(found)


@pytest.fixture
def rows():
    rng = random.Random(3)
    words = ["New", "york", "city", "the", "of", "é", "Été", "a|b", "É"]
    write = lambda: "".join(rng.choice(words) + rng.choice([" ", " ", "  ", "\t", ", ", "\n", "."]) for _ in range(60))
    rows = [(rng.choice(["en", "fr", None, ""]), write()) for _ in range(80)]
    return rows + rows[:9] + [("en", None), ("en", ""), (None, " ., "), ("en", "x" * 1_000_000), ("de", "in situ " * 3000)]


def frame(spark, rows):
    return spark.createDataFrame([(*r, 1, "x") for r in rows], "lang string, text string, n long, first string")


@pytest.mark.parametrize("min_count", [1, 10])
def test_phrases_equal_plain_counts(spark, rows, min_count):
    found = sorted(map(tuple, collocations(frame(spark, rows), min_count).collect()))
    assert found == brute(rows, min_count)
    assert len(found) > 20


def test_a_full_filter_changes_nothing_and_the_best_stay(spark, rows, monkeypatch):
    monkeypatch.setattr(module, "MOST_FILTER_BITS", 64)
    found = sorted(map(tuple, collocations(frame(spark, rows), 2, keep=5).collect()))
    assert found == brute(rows, 2, keep=5)


def test_pairs_have_stripes_only_of_frequent_triples():
    batch = pa.RecordBatch.from_arrays([pa.array(["a b c a b d"]), pa.array(["en"])], ["text", "lang"])
    every, none = ~np.zeros(1, np.uint64), np.zeros(1, np.uint64)
    listed = lambda triples: [r for b in module._stripes(every, triples)(iter([batch])) for r in b.to_pylist()]
    assert {r["first"] for r in listed(none)} == {*"abcd"}
    assert not [r for r in listed(none) if r["second"]]
    after = {(r["first"], r["second"]): dict(zip(r["followers"], r["counts"], strict=True)) for r in listed(every)}
    assert after["a", "b"] == {"c": 1, "d": 1} and after["a", ""] == {"b": 2}


def test_products_beyond_64_bits_are_exact(spark):
    row = spark.createDataFrame([(3_000_000_001, 4_000_000_007, 5_000_000_029)], "a long, l long, r long")
    a, left, right = row.first()
    assert row.select(module._score(row.a, row.l, row.r)).first()[0] == 1_000_000 * a * a // (left * right)


def test_empty_table(spark):
    assert collocations(spark.createDataFrame([], "lang string, text string")).count() == 0
