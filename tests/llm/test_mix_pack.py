"""URL rules, surrogates, source mixing, packing, and the whole pipeline."""

from __future__ import annotations

import os
import re
import zlib
from collections import defaultdict

import numpy as np
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from fareindex.llm.mixing import capped_shares, mix_sources, mixed_documents
from fareindex.llm.packing import pack_documents, plan_packing
from fareindex.llm.queries import URL_RULES, tokenizer_file
from fareindex.llm.queries import surrogate_texts
from fareindex.llm.surrogates import assign_surrogates, replace_personal_data
from fareindex.llm.url_filter import judge_urls


def test_url_rules(spark):
    cases = {
        "http://a.example.com/en/1?x#y": ("example.com/en/", "block"),
        "http://WWW.example.COM/en/1": ("www.example.com/en/", "allow"),
        "http://m.www.example.com/en/": ("www.example.com/en/", "allow"),
        "http://www.example.com/EN/": ("com/", "allow"),
        "https://example.net/es/a": ("net/es/", "block"),
        "https://example.net/es": (None, "allow"),
        "https://notexample.com/en/": ("com/", "allow"),
        "https://x.com": (None, "allow"),
        "x.com/en/": (None, "allow"),
        "": (None, "allow"),
    }
    pages = spark.createDataFrame([*enumerate(cases), (99, None), (0, "http://a.example.com/en/1?x#y")], "page_id long, url string")
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    found = judge_urls(pages.withColumn("host", F.lit("other")), rules).collect()
    expected = dict(enumerate(cases.values())) | {99: (None, "allow")}
    assert len(found) == 12 and all((r.rule, r.verdict) == expected[r.page_id] for r in found)
    hosts = {r.page_id: (r.host, r.path) for r in found}
    assert hosts[1] == ("www.example.com", "/en/1") and hosts[7] == ("x.com", "") and hosts[8] == hosts[99] == ("", "")


def test_surrogates_keep_type_format_and_identity(documents):
    """All names, numbers and credentials are made up for the test."""
    rows = documents([
        "Mail bo@corp.test or BO@corp.test, +1 (988) 555-2485 or 988-555-2485; 10.1.2.3.",
        "Mrs. Anna Smith met Mr. Smith. password=b7db7aa4a5 4111 1111 1111 1111",
        None, "", "Clean text of 2024-01-02 and 12.5 million",
    ])
    found = {r.doc_id: r for r in replace_personal_data(rows, "key").collect()}
    first, second = found[0].text.split(), found[1].text
    assert first[1] == first[3].rstrip(",") and "@" in first[1] and "bo@" not in first[1]
    assert first[4] == "+1" and "988" not in found[0].text
    assert f"{first[5].strip('()')}-{first[6]}" == first[8].rstrip(";")
    assert "10.1.2.3" not in found[0].text and found[0].n_replaced == 5
    assert "Smith" not in second and second.split()[2] == second.split()[5].rstrip(".") and "b7db" not in second
    digits = [int(c) for c in second[-19:].replace(" ", "")]
    assert sum(d if i % 2 else sum(divmod(2 * d, 10)) for i, d in enumerate(digits)) % 10 == 0
    assert found[2].text is None and found[3].text == "" and found[4].text.startswith("Clean text of 2024-01-02")


def test_surrogates_of_values_without_latin_letters(documents):
    """All addresses and credentials are made up for the test."""
    masked = ["Password: ********", "Token: ......", 'secret="######".', "password: [******]."]
    changed = ["password = пароль", "write to __@example.com", "password=!?%&/+", "token: 密码密码密码"]
    digits = [f"write to {i}@example.com" for i in range(10)]  # every address of one digit is taken
    found = {r.doc_id: r for r in replace_personal_data(documents(masked + changed + digits), "key").collect()}
    texts = [found[i].text for i in range(len(found))]
    assert texts[:4] == masked and [found[i].n_replaced for i in range(4)] == [0] * 4
    assert not set(texts[4:]) & set(changed + digits) and len(set(texts)) == 18
    assert re.fullmatch("password = [а-я]{6}", texts[4]) and re.fullmatch(r"write to \w+@example\.com", texts[5])


def test_only_numbers_with_a_valid_check_digit_are_cards(documents):
    """All card numbers are made up for the test or published for testing."""
    cards = ["4111-1111-1111-1111", "2223 0031 2200 3222", "3782 822463 10005", "378282246310005", "3056 930902 5904"]
    plain = ["4111-1111-1111-1112", "part 3141592653589793 of pi", "3782 822463 10006"]
    found = {r.doc_id: r for r in replace_personal_data(documents(cards + plain + [f"{cards[0]} {plain[0]}"]), "key").collect()}
    for i, card in enumerate(cards):
        assert found[i].text != card and found[i].text[:2] == card[:2] and found[i].n_replaced == 1
        assert re.sub(r"\d", "0", found[i].text) == re.sub(r"\d", "0", card)
    assert [(found[i].text, found[i].n_replaced) for i in (5, 6, 7)] == [(text, 0) for text in plain]
    assert found[8].text == f"{found[0].text} {plain[0]}" and found[8].n_replaced == 1


def test_whole_names_are_replaced_with_and_without_title(documents):
    """All persons and what is said of them are made up for the test."""
    texts = [
        "Mr. John F. Kennedy spoke. Kennedy's car came; JOHN F. KENNEDY left.", "Mrs Mary Ann Smith", "Mr McDonald and Mr. O'Brien",
        "Prof. Dr. Jan van der Berg, then Miss Rossi-Bianchi", "Mrs. Anna Smith came. Later Anna Smith met Dr. Smith and Smithson.",
        "Dr. Anna Smith", "Anna Smith without a title anywhere",
    ]
    found = {r.doc_id: r.text for r in replace_personal_data(documents(texts), "key").collect()}
    real = r"(?i)kennedy|john|mary|\bann\b|smith\b|donald|brien|\bjan\b|berg|rossi|bianchi|anna\b"
    assert not [found[i] for i in range(6) if re.search(real, found[i])] and found[6] == texts[6]
    first = re.fullmatch(r"Mr\. (\w+) ([A-Z])\. (\w+) spoke\. (\w+)'s car came; (\w+) ([A-Z])\. (\w+) left\.", found[0])
    given, initial, surname, *later = first.groups()
    assert initial != "F" and later == [surname, given.upper(), initial, surname.upper()]
    anna = re.fullmatch(r"Mrs\. (\w+ (\w+)) came\. Later (\w+ \w+) met Dr\. (\w+) and Smithson\.", found[4]).groups()
    assert anna[0] == anna[2] and anna[1] == anna[3] and found[5] == f"Dr. {anna[0]}"
    assert re.fullmatch(r"Prof\. Dr\. \w+ van der \w+, then Miss \w+", found[3])


def test_surrogates_stay_distinct(spark):
    """Far more values than there are short names, so many first choices clash."""
    values = spark.range(6000).select(F.lit("female latin").alias("kind"), F.concat(F.lit("N"), "id").alias("value"))
    found = assign_surrogates(values, "key")
    assert found.select("surrogate").distinct().count() == 6000


def test_surrogates_without_a_key_differ_from_run_to_run(spark, documents, tmp_path, monkeypatch):
    # A made-up address.
    documents(["write to anna.smith@example.com today"]).write.parquet(str(tmp_path / "documents.parquet"))
    run = lambda: surrogate_texts(spark, str(tmp_path)).first().text
    monkeypatch.delenv("SURROGATE_KEY", raising=False)
    assert len({run(), run(), run()}) == 3
    monkeypatch.setenv("SURROGATE_KEY", "made-up key")
    assert run() == run()


def test_shares_are_capped_and_add_up():
    share = capped_shares({"a": 10, "b": 100, "c": 100, None: 0}, {"a": 5, "b": 2, "c": 1, None: 5}, 315)
    assert share["a"] == 20 and abs(sum(share.values()) - 315) < 1e-9 and share[None] == 0
    assert share["b"] <= 200 and share["c"] <= 200


def test_mix_meets_its_targets(documents, prose):
    rows = [(i, prose(1 + i % 40, i), ["a", "b", "c", None][i % 7 % 4]) for i in range(300)] + [(900, None, "a"), (901, "", "d")]
    table = documents(rows)
    found = mix_sources(table).collect()
    by = defaultdict(list)
    for r in found:
        assert 0 <= r.taken <= 2 * r.size
        by[r.source_size, r.target].append(r.taken)
    assert len(found) == 302 and all(abs(sum(t) - target) <= 1 for (_, target), t in by.items())
    assert sorted(found) == sorted(mix_sources(table.repartition(7)).collect())
    taken = mixed_documents(table)
    assert taken.columns == table.columns
    assert sum(len(r.text.split()) for r in taken.collect()) == sum(r.taken for r in found)


def test_whole_documents_in_the_mix(documents, prose):
    rows = [(i, prose(5 + i % 40, i).replace(" ", "\n"), "ab"[i % 2]) for i in range(101)]
    table = documents(rows)
    budget = {r.doc_id: r.taken for r in mix_sources(table).collect()}
    taken = mixed_documents(table, whole=True).collect()
    assert {r.text for r in taken} <= {text for _, text, _ in rows}
    for source in "ab":
        words = sum(len(r.text.split()) for r in taken if r.source == source)
        assert abs(words - sum(budget[i] for i, _, s in rows if s == source)) <= 22


def test_plan_uses_every_piece_once():
    rng = np.random.default_rng(1)
    histogram = np.bincount(rng.integers(1, 65, 5000), minlength=65)
    plan = plan_packing(histogram)
    filled = defaultdict(list)
    for length, n in enumerate(histogram):
        sequences, offsets = plan.place(np.full(n, length), np.arange(n))
        for s, o in zip(sequences.tolist(), offsets.tolist(), strict=True):
            filled[s].append((o, length))
    for pieces in filled.values():
        ends = [0, *(o + n for o, n in sorted(pieces))]
        assert [o for o, _ in sorted(pieces)] == ends[:-1] and ends[-1] <= 64
    total = int(histogram @ np.arange(65))
    assert len(filled) == plan.n_sequences <= 1.005 * total / 64 + 1


def test_packed_ids_are_those_of_the_tokenizer(documents, prose):
    path = tokenizer_file("word_bpe_49k.json")
    texts = [None, "", "It's ÀÉ, don't!! x.y", "<|endoftext|> <|ENDOFTEXT|>,", "Σας, İx ½", prose(300, 1), "end.", "end ."]
    found = pack_documents(documents(texts), path, full=64).collect()
    expected = set()
    for i, t in enumerate(texts):
        ids = np.array([*Tokenizer.from_file(path).encode(t or "", add_special_tokens=False).ids, 0], "<u4")
        expected |= {(i, j, 64 * j, len(x), zlib.crc32(x.tobytes())) for j in range(-(-len(ids) // 64)) if len(x := ids[64 * j : 64 * j + 64])}
    assert {(r.doc_id, r.piece, r.start, r.length, r.ids_crc32) for r in found} == expected


def test_packed_sequences_hold_the_token_ids(documents, prose):
    path = tokenizer_file("word_bpe_49k.json")
    texts = [prose(5 + 9 * i, i) for i in range(12)] + [None, prose(40, 3)]
    sequences, of = defaultdict(list), defaultdict(list)
    for r in sorted(pack_documents(documents(texts), path, full=64).collect(), key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == len(sequences[r.sequence_id]) and len(r.ids) == r.length
        sequences[r.sequence_id] += r.ids
        of[r.doc_id].append((r.piece, r.ids))
    assert max(map(len, sequences.values())) <= 64
    for i, text in enumerate(texts):
        ids = Tokenizer.from_file(path).encode(text or "", add_special_tokens=False).ids
        assert [x for _, piece in sorted(of[i]) for x in piece] == [*ids, 0]


def test_pipeline_runs_on_odd_tables(spark, data_root):
    packed = corpus_pipeline.run(spark, os.path.join(data_root, "odd"))
    assert packed.count() > 500 and packed.agg(F.max("length")).first()[0] <= 2048
    empty = spark.read.parquet(os.path.join(data_root, "odd", "documents.parquet")).limit(0)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, empty, data_root).count() == 0
