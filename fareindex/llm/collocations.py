"""Phrases of two or three words that occur together more often than their parts would by chance, for each language.

Counts are kept as stripes: a prefix of one or two words holds a counter of the words that follow it. A single word's
stripe also has an entry for all other occurrences, so its sum is the count of the word; a pair is counted by its entry in
the stripe of its first word. Stripes of different tasks are merged entry by entry. The merged stripes answer every
question: an entry is the count of a longer phrase, and the largest one tells whether a longer phrase covers the prefix.

A phrase is no more frequent than its parts. So a first pass counts hashes of words and of pairs, and a second one hashes
of three words whose pairs may both be frequent. Stripes then name a following word only where the longer phrase may be
frequent, and leave the rest to the entry for all others. What is frequent enters a filter of limited size. A hash shared
by several phrases lets more through, never less, and the counts themselves are taken over the words as written.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fareindex.llm.tables import spread_join, stored
from fareindex.llm.words import hash_spans, mix, text_buffer, text_chunks, word_spans

MOST_FILTER_BITS = 1 << 28  # 32 MB
COUNTED_BITS = np.uint64((1 << 40) - 1)  # of a hash; more than the filter tells apart, and fewer bytes to shuffle
CHUNK_BYTES = 1 << 20  # text counted at once; the arrays for it take some forty times as much
TASK_WORDS = 16_000_000  # words whose phrases one task may merge before the shuffle, some 100 MB of text

_PIECE_END = np.zeros(256, bool)
_PIECE_END[[*b".,;:!?", *range(0x0A, 0x0E)]] = True
_BLANK = _PIECE_END.copy()
_BLANK[[0x20, 0x09]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32

Batches = Iterator[pa.RecordBatch]


class _Words:
    """The words of a batch of documents as numbers of a dictionary, and what follows them."""

    def __init__(self, batch: pa.RecordBatch):
        data, offsets = text_buffer(batch.column("text"))
        data = _LOWER[data]
        starts, ends, first = word_spans(data, offsets, _BLANK)
        ink = np.append(0, np.cumsum(ends - starts))
        kind = pa.large_string()
        buffers = [None, pa.py_buffer(ink.astype(np.int64)), pa.py_buffer(data[~_BLANK[data]])]
        encoded = pa.Array.from_buffers(kind, len(starts), buffers).dictionary_encode()
        self.words = encoded.dictionary
        self.word = encoded.indices.to_numpy(zero_copy_only=False).astype(np.int64)
        langs = batch.column("lang").dictionary_encode()
        self.langs = langs.dictionary
        self.lang = np.repeat(langs.indices.to_numpy(zero_copy_only=False).astype(np.int64), np.diff(first))
        # A word is followed by the next one unless a piece or the text ends between them.
        pieces = np.append(0, np.cumsum(_PIECE_END[data]))
        self.followed = np.zeros(len(starts), bool)
        self.followed[:-1] = pieces[starts[1:]] == pieces[ends[:-1]]
        lasts = first[1:] - 1
        self.followed[lasts[np.diff(first) > 0]] = False

    def hashes(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Hash of each word with its language, and those of the pairs and triples that begin with it."""
        word = _string_hashes(self.words)[self.word]
        one = mix(word + mix(_string_hashes(self.langs))[self.lang])
        two, three = np.zeros_like(one), np.zeros_like(one)
        two[:-1] = mix(one[:-1] * np.uint64(3) + word[1:])
        three[:-2] = mix(two[:-2] * np.uint64(5) + word[2:])
        return one, two, three


def _string_hashes(strings: pa.Array) -> np.ndarray:
    data, offsets = text_buffer(strings.cast(pa.large_string()))
    return hash_spans(data, offsets[:-1], offsets[1:])


def _chunks(batches: Batches) -> Iterator[_Words]:
    for batch in batches:
        for chunk in text_chunks(batch, "text", CHUNK_BYTES):
            words = _Words(chunk)
            if len(words.word):
                yield words


def _listed(frequent: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Whether the filter has the bit of each hash."""
    place = hashes & np.uint64(64 * len(frequent) - 1)
    return (frequent[place >> np.uint64(6)] >> (place & np.uint64(63)) & np.uint64(1)).astype(bool)


def _triples(words: _Words, two: np.ndarray, frequent: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where a pair that may be frequent begins, and where it is followed by another one."""
    pair = words.followed & _listed(frequent, two)
    return pair, pair & np.append(pair[1:], False)


def _frequent_filter(documents: DataFrame, min_count: int, pairs: np.ndarray | None = None) -> np.ndarray:
    """Bits of all hashes that occur often enough, one for each: of words and pairs, or of triples given the pairs' filter."""

    def hash_counts(batches: Batches) -> Batches:
        for words in _chunks(batches):
            one, two, three = words.hashes()
            hashes = np.concatenate([one, two[words.followed]]) if pairs is None else three[_triples(words, two, pairs)[1]]
            hashes, n = np.unique(hashes & COUNTED_BITS, return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(hashes.view(np.int64)), pa.array(n)], ["hash", "n"])

    counts = documents.mapInArrow(hash_counts, "hash long, n long").groupBy("hash").agg(F.sum("n").alias("n"))
    frequent = stored(counts.filter(F.col("n") >= min_count).select("hash"))
    size = 1 << 16
    while size < min(16 * frequent.count(), MOST_FILTER_BITS):
        size *= 2
    place = F.col("hash").bitwiseAND(F.lit(size - 1))
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), place.bitwiseAND(F.lit(63)).cast("int"))
    filled = frequent.groupBy(F.shiftright(place, 6).alias("at")).agg(F.bit_or(bit).alias("bits")).toArrow()
    table = np.zeros(size // 64, np.int64)
    table[filled["at"].to_numpy()] = filled["bits"].to_numpy()
    return table.view(np.uint64)


def _stripes(frequent: np.ndarray, triples: np.ndarray) -> Callable[[Batches], Batches]:
    """Stripes of each chunk of text: ``followers`` and ``counts`` of a prefix; a null follower stands for all others."""

    def stripes(words: _Words, lang: np.ndarray, prefix: list[np.ndarray], follower: np.ndarray) -> pa.RecordBatch:
        """Counts the followers (-1 for others) of equal prefixes."""
        key = lang
        for part in [*prefix, follower + 1]:
            # Numbered anew at each step, so the combined number stays small.
            key = np.unique(key, return_inverse=True)[1] * (len(words.words) + 1) + part
        _, at, n = np.unique(key, return_index=True, return_counts=True)
        changed = np.ones(len(at), bool)
        changed[1:] = np.any([c[at[1:]] != c[at[:-1]] for c in [lang, *prefix]], axis=0)
        begins = np.flatnonzero(changed)
        lists = pa.array(np.append(begins, len(at)), pa.int32())
        text = lambda numbers: words.words.take(pa.array(numbers)).cast(pa.string())
        names = text(np.maximum(follower[at], 0))
        names = pc.if_else(pa.array(follower[at] >= 0), names, pa.scalar(None, pa.string()))
        heads = [text(part[at[begins]]) for part in prefix]
        if len(heads) == 1:
            heads.append(pa.array([""] * len(begins), pa.string()))
        columns = [words.langs.take(pa.array(lang[at[begins]])), *heads]
        columns += [pa.ListArray.from_arrays(lists, names), pa.ListArray.from_arrays(lists, pa.array(n))]
        return pa.RecordBatch.from_arrays(columns, ["lang", "first", "second", "followers", "counts"])

    def run(batches: Batches) -> Batches:
        for words in _chunks(batches):
            one, two, three = words.hashes()
            pair, triple = _triples(words, two, frequent)
            triple &= _listed(triples, three)
            following = np.append(words.word[1:], -1)
            common = np.flatnonzero(_listed(frequent, one))
            if len(common):
                yield stripes(words, words.lang[common], [words.word[common]], np.where(pair, following, -1)[common])
            pairs = np.flatnonzero(triple)
            if len(pairs):
                yield stripes(words, words.lang[pairs], [words.word[pairs], following[pairs]], following[pairs + 1])

    return run


def _word_totals(batches: Batches) -> Batches:
    for words in _chunks(batches):
        n = np.bincount(words.lang, minlength=len(words.langs))
        yield pa.RecordBatch.from_arrays([words.langs, pa.array(n)], ["lang", "n"])


def _score(a: Column, left: Column, right: Column) -> Column:
    """Millionths of a * a / (left * right), rounded down; exact in decimals, as products may pass 64 bits."""
    wide = lambda c: c.cast("decimal(15,0)")
    return F.call_function("div", F.lit(1_000_000).cast("decimal(7,0)") * wide(a) * wide(a), wide(left) * wide(right))


def collocations(documents: DataFrame, min_count: int = 10, covered_percent: int = 50, keep: int = 2000) -> DataFrame:
    """The ``keep`` best phrases of each language.

    Texts are lower-cased (A-Z) and cut into pieces at punctuation and line breaks; phrases lie within a piece. Their
    score is a * a / (l * r) for ``a`` occurrences and those of the two parts, at the cut where it is lowest. Phrases
    with fewer than ``min_count`` occurrences are left out, and so are those found at least ``covered_percent`` of the
    time inside one longer phrase that has as many.

    Returns ``lang``, ``rank``, ``phrase``, ``a``, ``l``, ``r``, ``n`` (words of the language) and ``score`` in
    millionths. A null ``lang`` counts as ``und``, a null text as empty. Texts may have any length, repeated rows count
    each time, other columns are ignored, and an empty table gives an empty result.
    """
    texts = documents.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text")
    totals = stored(texts.mapInArrow(_word_totals, "lang string, n long").groupBy("lang").agg(F.sum("n").alias("n")))
    frequent = _frequent_filter(texts, min_count)
    # Frequent phrases recur, so fewer tasks with more text each leave fewer counts to shuffle.
    n_words = totals.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    texts = texts.coalesce(max(2 * documents.sparkSession.sparkContext.defaultParallelism, n_words // TASK_WORDS))
    triples = _frequent_filter(texts, min_count, frequent)
    schema = "lang string, first string, second string, followers array<string>, counts array<long>"
    entries = texts.mapInArrow(_stripes(frequent, triples), schema).select(
        "lang", "first", "second", F.inline(F.arrays_zip(F.col("followers").alias("follower"), F.col("counts").alias("n")))
    )
    merged = stored(entries.groupBy("lang", "first", "second", "follower").agg(F.sum("n").alias("n")))

    after_words = merged.filter("second = ''")
    pairs = after_words.filter("follower is not null").select("lang", "first", F.col("follower").alias("second"), F.col("n").alias("f"))
    prefixes = after_words.groupBy("lang", "first", "second").agg(F.sum("n").alias("f")).unionByName(pairs)
    prefixes = stored(prefixes.filter(F.col("f") >= min_count))
    found = merged.filter((F.col("n") >= min_count) & F.col("follower").isNotNull())
    words = F.when(F.col("second") == "", F.array("first", "follower")).otherwise(F.array("first", "second", "follower"))
    phrases = found.select("lang", words.alias("words"), F.col("n").alias("a"))

    longest = phrases.filter(F.size("words") == 3)
    inside = longest.select("lang", F.explode(F.array(F.slice("words", 1, 2), F.slice("words", 2, 2))).alias("words"), "a")
    inside = inside.groupBy("lang", "words").agg(F.max("a").alias("longer"))
    covered = F.coalesce(100 * F.col("longer") >= covered_percent * F.col("a"), F.lit(False))
    phrases = stored(phrases.join(inside, ["lang", "words"], "left").filter(~covered).select("lang", "words", "a"))

    part = lambda cut, left, words: F.struct(
        F.lit(cut).alias("cut"), F.lit(left).alias("left"), words[0].alias("first"), F.coalesce(F.get(words, F.lit(1)), F.lit("")).alias("second")
    )
    size = F.size("words")
    parts = lambda cut: [part(cut, True, F.slice("words", 1, cut)), part(cut, False, F.slice("words", F.lit(cut + 1), size - cut))]
    cuts = F.when(size == 2, F.array(*parts(1))).otherwise(F.array(*parts(1), *parts(2)))
    asked = stored(phrases.select("lang", "words", "a", F.inline(cuts)))
    scored = spread_join(asked, prefixes, ["lang", "first", "second"]).groupBy("lang", "words", "a", "cut").agg(
        F.max(F.when(F.col("left"), F.col("f"))).alias("l"), F.max(F.when(~F.col("left"), F.col("f"))).alias("r")
    )
    lowest = F.min(F.struct(_score(F.col("a"), F.col("l"), F.col("r")).alias("score"), "cut", "l", "r")).alias("best")
    scored = scored.groupBy("lang", "words", "a").agg(lowest).select("lang", F.array_join("words", " ").alias("phrase"), "a", "best.*")
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase"))
    best = scored.withColumn("rank", rank.cast("long")).filter(F.col("rank") <= keep)
    return best.join(totals, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
