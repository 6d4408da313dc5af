"""Quality rules: text statistics, and repetition inside a text found with a suffix array.

The suffixes of all texts of a chunk are sorted by word at once (prefix doubling, where each pass handles only the
suffixes that are still tied). Neighbours in that order with a common prefix of at least ``min_repeat`` words bound the
longest-common-prefix intervals, which are the maximal repeated substrings. Their spans are united, which gives the
covered part of the text, and the longest of them is kept.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from fareindex.llm.words import BLANK, hash_spans, mix, text_buffer, text_chunks, word_spans

_SYMBOL = np.zeros(256, bool)
_SYMBOL[list(b"#*$%&|<>")] = True


@dataclass(frozen=True)
class Limits:
    """What a text must meet to be kept."""

    min_words: int = 20
    min_repeat: int = 8  # words; shorter repeats are ordinary phrases
    max_covered_percent: int = 30  # of the words, inside repeated substrings
    max_longest_percent: int = 25  # of the words, in the longest repeated substring


def suffix_order(words: np.ndarray, owner: np.ndarray) -> np.ndarray:
    """Starts of all suffixes, sorted by owner, then by the words up to the owner's end."""
    n = len(words)
    alphabet = np.unique(words, return_inverse=True)[1]
    key = owner * (int(alphabet.max()) + 1) + alphabet if n else alphabet
    order = np.argsort(key, kind="stable")
    ranked = key[order]
    new = np.ones(n, bool)
    new[1:] = ranked[1:] != ranked[:-1]
    rank = np.empty(n + 1, np.int64)
    base = np.maximum.accumulate(np.where(new, np.arange(n), 0))
    rank[order] = base
    rank[n] = -1
    last = np.append(np.flatnonzero(np.diff(owner)), n - 1) if n else np.zeros(0, np.int64)
    end = np.repeat(last + 1, np.diff(np.append(-1, last)))
    tied = ~(new & np.append(new[1:], True))
    places = np.flatnonzero(tied)
    step = 1
    while len(places):
        suffixes = order[places]
        then = suffixes + step
        second = np.where(then < end[suffixes], rank[np.minimum(then, n)], -1) + 1
        key = (rank[suffixes] << 32) | second
        by = np.argsort(key, kind="stable")
        suffixes, key = suffixes[by], key[by]
        order[places] = suffixes
        new = np.ones(len(key), bool)
        new[1:] = key[1:] != key[:-1]
        rank[suffixes] = places[np.maximum.accumulate(np.where(new, np.arange(len(key)), 0))]
        places = places[~(new & np.append(new[1:], True))]
        step *= 2
    return order


def common_prefixes(words: np.ndarray, first: np.ndarray, order: np.ndarray, least: int) -> tuple[np.ndarray, ...]:
    """Pairs of neighbours in suffix order that share ``least`` words or more, and how many they share.

    Returns the two starts and the length. Lengths are found by doubling and halving a step over prefix hashes.
    """
    n = len(words)
    end = np.repeat(first[1:], np.diff(first))
    sums = np.zeros(n + 1, np.uint64)
    powers = np.full(n + 1, 0x9E3779B97F4A7C15, np.uint64)
    powers[0] = 1
    powers = np.cumprod(powers, dtype=np.uint64)
    np.cumsum(mix(words) * powers[:-1], out=sums[1:])
    a, b = np.minimum(order[:-1], order[1:]), np.maximum(order[:-1], order[1:])

    def agree(a, b, length):
        """Whether the next ``length`` words from a and from b > a are the same, inside one text."""
        fits = (b + length <= end[b - (b == n)]) & (a + length <= n)
        x, y, size = a[fits], b[fits], length if np.isscalar(length) else length[fits]
        fits[fits] = (sums[x + size] - sums[x]) * powers[y - x] == sums[y + size] - sums[y]
        return fits

    near = (end[a] == end[b]) & (b + least <= end[b]) if n > 1 else np.zeros(0, bool)
    a, b = a[near], b[near]
    near = agree(a, b, least)
    a, b = a[near], b[near]
    length = np.full(len(a), least)
    step = 1
    while step < n:
        step *= 2
    while step and len(a):
        room = b + length + step <= end[b]
        more = np.flatnonzero(room)
        more = more[agree(a[more] + length[more], b[more] + length[more], step)]
        length[more] += step
        step //= 2
    return a, b, length


def repetition(words: np.ndarray, first: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray]:
    """For each text, the words inside a substring of ``least`` words or more that occurs twice, and the longest one."""
    texts = len(first) - 1
    if len(words) < 2:
        return np.zeros(texts, np.int64), np.zeros(texts, np.int64)
    owner = np.repeat(np.arange(texts), np.diff(first))
    a, b, length = common_prefixes(words, first, suffix_order(words, owner), least)
    opened = np.zeros(len(words) + 1, np.int64)
    for start in (a, b):
        np.add.at(opened, start, 1)
        np.add.at(opened, start + length, -1)
    covered = np.append(0, np.cumsum(np.cumsum(opened[:-1]) > 0))
    longest = np.zeros(texts, np.int64)
    np.maximum.at(longest, owner[a], length)
    return covered[first[1:]] - covered[first[:-1]], longest


def _repeated_lines(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """For each text, the lines with a word that equal an earlier line."""
    if not len(data):
        return np.zeros(len(offsets) - 1, np.int64)
    breaks = np.flatnonzero(data == 10)
    inner = offsets[1:-1]
    starts = np.unique(np.concatenate([[0], breaks + 1, inner[inner < len(data)]]))
    starts = starts[starts < len(data)]
    ends = np.append(starts[1:], len(data))
    ends = ends - (data[ends - 1] == 10)
    ink = np.append(0, np.cumsum(~BLANK[data]))
    full = ink[ends] > ink[starts]
    starts, ends = starts[full], ends[full]
    owner = np.searchsorted(offsets, starts, "right") - 1
    lines = mix(hash_spans(data, starts, ends) + mix(owner.astype(np.uint64)))
    once = owner[np.unique(lines, return_index=True)[1]]
    texts = len(offsets) - 1
    return np.bincount(owner, minlength=texts) - np.bincount(once, minlength=texts)


def _sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    total = np.append(0, np.cumsum(values, dtype=np.int64))
    return total[offsets[1:]] - total[offsets[:-1]]


def measure(texts: pa.Array, limits: Limits = Limits()) -> dict[str, np.ndarray]:
    """Statistics and verdicts of a column of texts without nulls."""
    data, offsets = text_buffer(texts)
    starts, ends, first = word_spans(data, offsets)
    words = hash_spans(data, starts, ends)
    n_words = np.diff(first)
    covered, longest = repetition(words, first, limits.min_repeat)
    failed = (n_words < limits.min_words) | (100 * covered > limits.max_covered_percent * n_words)
    return {
        "n_words": n_words,
        "word_chars": _sums(~BLANK[data] & ((data & 0xC0) != 0x80), offsets),
        "n_symbols": _sums(_SYMBOL[data], offsets),
        "n_dup_lines": _repeated_lines(data, offsets),
        "n_repeat_words": covered,
        "longest_repeat": longest,
        "base_failed": failed,
        "kept": ~failed & (100 * longest <= limits.max_longest_percent * n_words),
    }


def quality_report(documents: DataFrame, limits: Limits = Limits()) -> DataFrame:
    """Statistics and verdict of every document, computed where its row is read.

    Returns a row for each input row: ``doc_id``, ``n_words``, ``word_chars`` (characters in words), ``n_symbols``,
    ``n_dup_lines`` (lines with a word that repeat an earlier line), ``n_repeat_words`` (words covered by repeated
    substrings), ``longest_repeat`` (words), ``base_failed`` (too few words or too much covered) and ``kept``. A null
    text counts as empty, and an empty text fails. Repeated rows are judged alike; other columns are ignored.
    """
    counts = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "longest_repeat")

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in text_chunks(batch, "text"):
                found = measure(rows.column("text"), limits)
                yield pa.RecordBatch.from_pydict({"doc_id": rows.column("doc_id")} | found)

    kind = documents.schema["doc_id"].dataType.simpleString()
    columns = [f"doc_id {kind}", *(f"{c} long" for c in counts), "base_failed boolean", "kept boolean"]
    return documents.select("doc_id", "text").mapInArrow(judge, ", ".join(columns))


def keep_good(documents: DataFrame, limits: Limits = Limits()) -> DataFrame:
    """The documents that meet the limits, with all their columns."""

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = 0
            for rows in text_chunks(batch.select([place]).rename_columns(["text"]), "text"):
                good = pa.array(measure(rows.column("text"), limits)["kept"])
                yield batch.slice(at, rows.num_rows).filter(good)
                at += rows.num_rows

    place = documents.columns.index("text")
    return documents.mapInArrow(keep, documents.schema)
