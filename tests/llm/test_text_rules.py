"""Quality rules, language identification and token counts against brute force and held-out texts."""

from __future__ import annotations

import math
import os
import re
from collections import Counter

import pyarrow as pa
from pyspark.sql import functions as F

from fareindex.llm.language import fit_languages, identify_languages
from fareindex.llm.quality import keep_good, measure, quality_report
from fareindex.llm.token_counts import UnigramCounter, count_tokens
from fareindex.llm.words import hash_spans, text_buffer, word_spans

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def longest_repeat(words):
    best = 0
    for i in range(len(words)):
        for j in range(i + 1, len(words)):
            n = 0
            while j + n < len(words) and words[i + n] == words[j + n]:
                n += 1
            best = max(best, n)
    return best


def brute_quality(text):
    text = text or ""
    words = WORD.findall(text)
    seen = Counter(tuple(words[i : i + 8]) for i in range(len(words) - 7))
    covered = {i + k for i in range(len(words) - 7) if seen[tuple(words[i : i + 8])] > 1 for k in range(8)}
    lines = [x for x in text.split("\n") if WORD.search(x)]
    longest = longest_repeat(words)
    return [len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)),
            len(covered), longest if longest >= 8 else 0]


def test_statistics_equal_brute_force(prose):
    block = prose(12, 5)
    texts = [None, "", "\n \n", "a\na\n a\nb|#", "é ñ\x85x\x1cy", prose(60, 1), f"{block} x {block} y {block}",
             "same " * 40, "a b c " * 30, prose(80, 2, vocabulary=3), f"{prose(30, 6)}\n{prose(30, 6)}\n"]
    found = measure(pa.array([t or "" for t in texts]))
    columns = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "longest_repeat"]
    assert [[int(found[c][i]) for c in columns] for i in range(len(texts))] == [brute_quality(t) for t in texts]


def test_good_documents_stay(documents, prose):
    table = documents([prose(100, 1), "too short", None, prose(30, 2) + " " + prose(30, 2)]).withColumn("kept", F.lit("x"))
    assert [r.doc_id for r in quality_report(table).filter("kept").collect()] == [0]
    kept = keep_good(table)
    assert kept.columns == table.columns and [r.doc_id for r in kept.collect()] == [0]


def test_word_longer_than_a_hash_block():
    texts = pa.array(["x" * 200_000 + " y", "x" * 200_000, "x" * 199_999 + "y"])
    hashes = hash_spans(*(lambda data, offsets: (data, *word_spans(data, offsets)[:2]))(*text_buffer(texts)))
    assert hashes[0] == hashes[2] and len(set(hashes.tolist())) == 3


def test_languages_of_held_out_documents(spark, data_root):
    table = spark.read.parquet(os.path.join(data_root, "sf0.001", "documents.parquet"))
    held = F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(3)) == 1
    found = identify_languages(table.filter(held), fit_languages(table.filter(~held)))
    right = found.join(table, "doc_id").select(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0]
    assert right >= 0.95


def test_languages_of_odd_texts(spark, documents):
    labelled = spark.createDataFrame([("the cat", "en"), ("die Katze", "de"), (None, "de"), ("x", None)], "text string, lang string")
    model = fit_languages(labelled)
    found = identify_languages(documents(["The cat", "Katzen", None, "", "12 ²!", "猫"]), model).collect()
    assert [r.lang_pred for r in found][:5] == ["en", "de", "und", "und", "und"]
    assert found[5].lang_pred in ("de", "en") and all(0 <= r.score <= 1 for r in found)
    nothing = fit_languages(labelled.filter("lang = 'none'"))
    assert {r.lang_pred for r in identify_languages(documents(["The cat"]), nothing).collect()} == {"und"}


def best_split(counter, pieces, word):
    """Fewest tokens among the most probable splits, without a trie."""
    norm = math.log(sum(1 / (i + 1) for i in range(len(pieces))))
    score = {p: -math.log(i + 1) - norm for i, p in enumerate(pieces)}
    best = [(0.0, 0)]
    for end in range(1, len(word) + 1):
        width = len(word[end - 1].encode())
        ways = [(best[end - 1][0] + counter.unknown * width, best[end - 1][1] + width)]
        ways += [(best[i][0] + score[word[i:end]], best[i][1] + 1) for i in range(end) if word[i:end] in score]
        top = max(s for s, _ in ways)
        best.append(min((w for w in ways if w[0] > top - 1e-9), key=lambda w: w[1]))
    return best[-1][1]


def test_token_counts_equal_a_plain_search():
    pieces = ["a", "ab", "b", "abc", "c", "bc", "▁a", "▁", "ca", "abca"]
    counter = UnigramCounter(pieces)
    words = ["", "▁abcabca", "▁a", "abcx", "ébc", "日本a", "▁abcab", "c" * 70, "▁abcabcab"]
    assert counter.counts(words).tolist() == [best_split(counter, pieces, w) for w in words]


def test_token_counts_of_odd_texts(documents):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    found = count_tokens(documents([None, "", "the", "the the\nthe"]), path).collect()
    assert [(r.n_words, r.n_tokens) for r in found] == [(0, 0), (0, 0), (1, 1), (3, 3)]
