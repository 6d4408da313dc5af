"""Fingerprints against votes counted one by one, and the search against all pairs. Texts are made up for the tests."""

from __future__ import annotations

import random
import re
import struct

import xxhash
from pyspark.sql import functions as F

from fareindex.llm.fingerprints import likeness, simhash, within_radius

SIGN = 1 << 63


def brute_simhash(text):
    words = [w for w in re.split(r"[\x20\x09-\x0D]+", (text or "").lower()) if w] or [""]
    terms = [xxhash.xxh64(w.encode(), seed=42).intdigest() for w in words]
    if len(terms) > 1:
        pack = lambda x: struct.pack("<Q", x)
        terms = [xxhash.xxh64(pack(b), seed=xxhash.xxh64(pack(a), seed=42).intdigest()).intdigest() for a, b in zip(terms, terms[1:], strict=False)]
    bits = sum(1 << b for b in range(64) if 2 * sum(t >> b & 1 for t in terms) > len(terms))
    return bits - (1 << 64) if bits & SIGN else bits


def test_fingerprint_equals_counted_votes(spark, documents, prose):
    texts = [None, "", " \t\n", "one", "One  two", "ties here", prose(127, 1), prose(128, 2), prose(5000, 3, 50), "é ü ß x", "a" * 1_000_000]
    rows = documents(texts).select("text", simhash(F.col("text")).alias("f")).collect()
    assert [r.f for r in rows] == [brute_simhash(r.text) for r in rows]


def test_white_space_and_case_do_not_matter_and_likeness_falls_with_edits(spark, documents, prose):
    text = prose(300, 4)
    edited = [prose(200, 4) + " " + prose(100, seed) for seed in range(10, 30)]
    others = [prose(300, seed) for seed in range(30, 50)]
    df = documents([text, text.upper().replace(" ", "\n "), *edited, *others])
    prints = [r.f for r in df.select(simhash(F.col("text")).alias("f")).collect()]
    assert prints[0] == prints[1]
    pairs = spark.createDataFrame([(prints[0], p) for p in prints], "a long, b long")
    alike = [r[0] for r in pairs.select(likeness(F.col("a"), F.col("b"))).collect()]
    assert alike[:2] == [1.0, 1.0]
    assert sum(alike[2:22]) / 20 > 0.65 > 0.55 > sum(alike[22:]) / 20


def near_pairs(queries, values, radius):
    pairs = ((q, v, (q ^ v & (SIGN * 2 - 1) if q >= 0 else (q ^ v)) & (SIGN * 2 - 1)) for q in set(queries) for v in set(values))
    return sorted((q, v, x.bit_count()) for q, v, x in pairs if x.bit_count() <= radius)


def test_search_finds_every_fingerprint_within_the_radius(spark):
    rng = random.Random(7)
    signed = lambda x: x - 2 * SIGN if x & SIGN else x
    centres = [rng.getrandbits(64) for _ in range(20)]
    values = []
    for c in centres:
        for flips in range(6):
            values += [signed(c ^ sum(1 << b for b in rng.sample(range(64), flips))) for _ in range(5)]
    queries = [signed(c) for c in centres] + values[:10]
    table = spark.createDataFrame([(v, "x") for v in [*values, *values[:50]]] + [(None, None)], "fingerprint long, near string")
    asked = spark.createDataFrame([(q,) for q in queries] + [(None,)], "fingerprint long")
    for radius in (0, 3):
        expected = near_pairs(queries, values, radius)
        assert expected
        assert sorted(map(tuple, within_radius(asked, table, radius).collect())) == expected
    # Crowded blocks are searched by looking up every value within the radius.
    assert sorted(map(tuple, within_radius(asked, table, 2, most=3).collect())) == near_pairs(queries, values, 2)


def test_search_in_an_empty_table(spark):
    empty = spark.createDataFrame([], "fingerprint long")
    assert within_radius(spark.createDataFrame([(5,)], "fingerprint long"), empty).count() == 0
