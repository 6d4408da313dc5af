"""Very long words, addresses and URLs, made up for the tests: they must neither fail nor stall an operator."""

from __future__ import annotations

import time

from fareindex.llm import token_counts
from fareindex.llm.surrogates import replace_personal_data
from fareindex.llm.token_counts import UnigramCounter
from fareindex.llm.url_filter import judge_urls


def test_long_words_count_as_through_the_trie(monkeypatch):
    counter = UnigramCounter(["a", "ab", "b", "bab", "▁", "▁a", "é"])
    words = ["▁" + "abébb"[i % 5 :] * (i + 1) for i in range(60)] + ["x", ""]
    through_trie = counter.counts(words).tolist()
    monkeypatch.setattr(token_counts, "SHARED", 3)
    assert counter.counts(words).tolist() == through_trie
    start = time.monotonic()
    assert counter.counts(["ab" * 500_000])[0] > 0
    assert time.monotonic() - start < 30


def test_address_with_very_many_labels_is_replaced(documents):
    address = "x@a" + ".b" * 50_000
    text = replace_personal_data(documents([f"write to {address} today"]), "made-up key").first().text
    assert text.startswith("write to ") and text.endswith(" today")
    assert address not in text


def test_long_urls_are_judged_whole(spark):
    path = "/".join(["en", *["p"] * 50_000])
    rows = [(1, f"https://{'a.' * 5000}example.com/{path}"), (2, f"https://example.com/x/{path}"), (3, "https://other.org")]
    rules = spark.createDataFrame([("example.com", "/en/", "block"), ("example.com", "/x/en/p/", "block")], "host string, path string, verdict string")
    start = time.monotonic()
    found = {r.page_id: (r.rule, r.verdict) for r in judge_urls(spark.createDataFrame(rows, "page_id long, url string"), rules).collect()}
    assert found == {1: ("example.com/en/", "block"), 2: ("example.com/x/en/p/", "block"), 3: (None, "allow")}
    assert time.monotonic() - start < 60
