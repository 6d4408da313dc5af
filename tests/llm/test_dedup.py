"""Exact and near deduplication, and repeated passages, against brute force on small tables."""

from __future__ import annotations

import hashlib
import itertools
import re
from collections import defaultdict

from pyspark.sql import functions as F

from fareindex.llm.components import components, linked
from fareindex.llm.exact_dedup import drop_copies, exact_groups
from fareindex.llm.near_dedup import drop_near_duplicates, near_duplicates
from fareindex.llm.repeated_passages import without_repeated_passages

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def brute_exact(rows):
    normal = {i: re.sub(r"[\x20\x09-\x0D]+", " ", t or "") for i, t in rows}
    groups = defaultdict(list)
    for i, t in normal.items():
        groups[t].append(i)
    return {
        (i, min(groups[t]), len(groups[t]), i == min(groups[t]), hashlib.sha256(t.encode()).hexdigest())
        for i, t in normal.items()
    }


ODD_TEXTS = ["a b", "a\t\nb", None, "", " ", "a  b ", "a\xa0b", "é" * 5, "long " * 50_000, "a b"]


def test_exact_groups_equal_brute_force(documents):
    rows = list(enumerate(ODD_TEXTS))
    assert {tuple(r) for r in exact_groups(documents(rows)).collect()} == brute_exact(rows)


def test_exact_groups_compare_text_where_digests_clash(documents):
    """With a digest that is the same for all texts, only the full text tells them apart."""
    found = exact_groups(documents(ODD_TEXTS), digest=lambda text: F.lit("same")).collect()
    expected = {(i, keep, size) for i, keep, size, *_ in brute_exact(list(enumerate(ODD_TEXTS)))}
    assert {(r.doc_id, r.keep_id, r.group_size) for r in found} == expected


def test_drop_copies_keeps_all_columns_and_clashing_names(documents):
    table = documents(["x", "x", "y", None]).withColumns({"keep_id": F.lit("mine"), "row": F.lit(1), "digest": F.lit(2)})
    kept = drop_copies(table)
    assert kept.columns == table.columns
    assert sorted(r.doc_id for r in kept.collect()) == [0, 2, 3]
    assert {r.keep_id for r in kept.collect()} == {"mine"}


def test_drop_copies_keeps_one_of_repeated_rows(documents):
    rows = [(1, "a b"), (1, "a b"), (1, "a\nb"), (2, "a b"), (None, "c"), (None, "c"), (3, "d"), (None, "d"), (4, "e")]
    kept = drop_copies(documents(rows)).collect()
    assert sorted((" ".join(r.text.split()), r.doc_id) for r in kept) == [("a b", 1), ("c", None), ("d", 3), ("e", 4)]
    assert sorted(map(str, kept)) == sorted(map(str, drop_copies(documents(rows[::-1])).collect()))


def shingles(text, n):
    words = [re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in WORD.findall(text or "")]
    return {tuple(words[i : i + n]) for i in range(len(words) - n + 1)} if len(words) >= n else {tuple(words)} - {()}


def brute_near(rows, n, percent):
    sets = {i: shingles(t, n) for i, t in rows}
    label = {i: i for i in sets}
    for a, b in itertools.combinations(sorted(sets), 2):
        both = len(sets[a] & sets[b])
        if both and 100 * both >= percent * len(sets[a] | sets[b]):
            low, high = sorted((label[a], label[b]))
            label = {i: low if x == high else x for i, x in label.items()}
    return {(i, len(sets[i]), label[i], label[i] == i) for i in sets}


def test_near_duplicates_equal_brute_force(documents, prose):
    rows = [None, "", "one", "ONE", "two words", "a b c", "a b c d"]
    for seed in range(6):
        words = prose(120, seed).split()
        for edits in range(6):  # chains: each version differs a little more from the first
            changed = [f"e{seed}" if i < edits * 2 else w for i, w in enumerate(words)]
            rows.append(" ".join(changed))
    rows = list(enumerate(rows))[::-1]
    found = near_duplicates(documents(rows), words=4, percent=80)
    assert {tuple(r) for r in found.collect()} == brute_near(rows, 4, 80)


def test_near_duplicates_of_odd_rows(documents):
    table = documents([(1, "a b c d e f"), (1, "a b c d e f"), (None, "a b c d e f"), (2, "a b c d e f")])
    found = sorted(map(tuple, near_duplicates(table).collect()), key=str)
    assert found == sorted([(1, 2, 1, True), (1, 2, 1, True), (None, 2, None, True), (2, 2, 1, False)], key=str)
    assert near_duplicates(table.limit(0)).count() == 0


def test_drop_near_duplicates_keeps_columns(documents, prose):
    text = prose(100, 1)
    table = documents([text, text + " more", "else", None]).withColumn("dropped_id", F.lit(7))
    kept = drop_near_duplicates(table)
    assert kept.columns == table.columns
    assert sorted(r.doc_id for r in kept.collect()) == [0, 2, 3]


def test_text_that_shares_the_id_of_a_near_copy_stays(documents, prose):
    text, other = prose(100, 1), prose(100, 2)
    kept = drop_near_duplicates(documents([(1, text), (2, text + " more"), (2, other)])).collect()
    assert sorted((r.doc_id, r.text) for r in kept) == [(1, text), (2, other)]


def test_large_groups_are_linked_across_blocks(spark):
    """Numbers match when they differ by at most 3: two long chains, far larger than a block."""
    ids = [*range(0, 300, 2), *range(1000, 1300, 3)]
    members = spark.createDataFrame([(1, i) for i in ids], "group long, id long")
    payloads = members.select("id", F.col("id").cast("string").cast("binary").alias("payload"))

    def matcher(values):
        import numpy as np

        numbers = np.array([int(v) for v in values])
        return lambda one, others: abs(numbers[others] - numbers[one]) <= 3

    found = components(linked(members, payloads, matcher, block=20, anchors=5)).collect()
    assert {(r.id, r.component) for r in found} == {(i, 0 if i < 1000 else 1000) for i in ids}


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(100)] + [(200, 300)], "a long, b long")
    found = {r.id: r.component for r in components(links).collect()}
    assert found == {i: 0 for i in range(101)} | {200: 200, 300: 200}


def brute_passages(rows, size):
    first = {}
    for i, t in sorted(rows):
        words = WORD.findall(t or "")
        for j in range(len(words) - size + 1):
            first.setdefault(tuple(words[j : j + size]), i)
    found = set()
    for i, t in rows:
        words = WORD.findall(t or "")
        gone = set()
        for j in range(len(words) - size + 1):
            if first[tuple(words[j : j + size])] < i:
                gone.update(range(j, j + size))
        kept = " ".join(w for j, w in enumerate(words) if j not in gone)
        found.add((i, len(words), len(gone), hashlib.sha256(kept.encode()).hexdigest(), kept))
    return found


def test_repeated_passages_equal_brute_force(documents, prose):
    shared = prose(15, 99)
    rows = [(i, f"{prose(20 + i, i)} {shared}\n{prose(5, 50 + i)}") for i in range(12)]
    rows += [(20, shared), (21, rows[0][1]), (22, None), (23, ""), (24, "few words"), (25, f"{shared} {shared}")]
    found = without_repeated_passages(documents(rows[::-1]), size=10)
    assert {tuple(r) for r in found.collect()} == brute_passages(rows, 10)


def test_repeated_passages_of_rows_with_equal_or_no_id(documents, prose):
    text = prose(30, 3)
    found = without_repeated_passages(documents([(1, text), (1, text), (None, text), (2, text)]), size=10).collect()
    assert sorted((str(r.doc_id), r.n_removed) for r in found) == [("1", 0), ("1", 0), ("2", 30), ("None", 0)]
