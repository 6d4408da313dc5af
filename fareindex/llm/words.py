"""Words of whole texts as hashes, computed for an Arrow batch at a time.

A word is a run of bytes other than ASCII white space (blank, tab to carriage return). The functions
work on the UTF-8 buffer of a string column, so a task handles millions of words without a Python
object for each. Hashes are polynomials modulo 2**64 over random byte values, mixed at the end: equal
words always agree, different ones collide with a chance of about 2**-64.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLANK = np.zeros(256, bool)
BLANK[[0x20, *range(0x09, 0x0E)]] = True

CHUNK_BYTES = 4 << 20  # text handled at once; a longer single text is a chunk of its own
BLOCK = 1 << 16  # values hashed in one pass, small enough for the processor's cache

_random = np.random.default_rng(20250101)
_BYTE_VALUES = _random.integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
FOLD_CASE = _BYTE_VALUES.copy()  # A-Z hash like a-z
FOLD_CASE[65:91] = _BYTE_VALUES[97:123]
KEEP_CASE = _BYTE_VALUES

_BASE = 0x9E3779B97F4A7C17
_INVERSE = pow(_BASE, -1, 2**64)


def _powers(base: int, n: int) -> np.ndarray:
    steps = np.full(n, base, np.uint64)
    steps[0] = 1
    return np.cumprod(steps, dtype=np.uint64)


_POWERS = _powers(_BASE, BLOCK)
_INVERSE_POWERS = _powers(_INVERSE, BLOCK)


def mix(x: np.ndarray) -> np.ndarray:
    """Spreads every input bit over the 64 output bits (a bijection)."""
    x = x ^ (x >> np.uint64(32))
    x = x * np.uint64(0xD6E8FEB86659FD93)
    x = x ^ (x >> np.uint64(32))
    x = x * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def text_chunks(batch: pa.RecordBatch, column: str, size: int = CHUNK_BYTES) -> Iterator[pa.RecordBatch]:
    """The batch in slices of at most ``size`` bytes of text (one row at least); null texts become empty."""
    texts = pc.fill_null(batch.column(column), "")
    batch = batch.set_column(batch.schema.get_field_index(column), column, texts)
    ends = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False).astype(np.int64))
    at = 0
    while at < len(ends):
        before = ends[at - 1] if at else 0
        to = max(at + 1, int(np.searchsorted(ends, before + size, "right")))
        yield batch.slice(at, to - at)
        at = to


def text_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a string column without nulls, and the positions where each text begins and the last ends."""
    kind = np.int64 if pa.types.is_large_string(texts.type) else np.int32
    offsets = np.frombuffer(texts.buffers()[1], kind)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    data = texts.buffers()[2]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def word_spans(
    data: np.ndarray, offsets: np.ndarray, blank: np.ndarray = BLANK
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of every word, and for each text the number of its first word (one more entry at the end)."""
    ink = ~blank[data]
    starts = ink.copy()
    starts[1:] &= ~ink[:-1]
    ends = ink.copy()
    ends[:-1] &= ~ink[1:]
    cuts = offsets[1:-1]
    cuts = cuts[(cuts > 0) & (cuts < len(data))]
    starts[cuts] = ink[cuts]
    ends[cuts - 1] = ink[cuts - 1]
    starts, ends = np.flatnonzero(starts), np.flatnonzero(ends) + 1
    return starts, ends, np.searchsorted(starts, offsets)


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, values: np.ndarray = KEEP_CASE) -> np.ndarray:
    """Hash of each span of bytes; the spans are in order and do not overlap."""
    out = np.empty(len(starts), np.uint64)
    i = 0
    while i < len(starts):
        a = int(starts[i])
        j = int(np.searchsorted(ends, a + BLOCK - 1, "right"))
        if j <= i:  # one word longer than a block
            total = np.uint64(0)
            for at in range(a, int(ends[i]), BLOCK):
                part = values[data[at : min(at + BLOCK, int(ends[i]))]]
                with np.errstate(over="ignore"):
                    total = mix(np.array([total]))[0] + (part * _POWERS[: len(part)]).sum(dtype=np.uint64)
            out[i] = total
            i += 1
            continue
        sums = np.zeros(int(ends[j - 1]) - a + 1, np.uint64)
        np.cumsum(values[data[a : ends[j - 1]]] * _POWERS[: len(sums) - 1], out=sums[1:])
        first = starts[i:j] - a
        out[i:j] = (sums[ends[i:j] - a] - sums[first]) * _INVERSE_POWERS[first]
        i = j
    return mix(out)


def window_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """Rolling hash of each run of ``size`` consecutive values, one for every start that has a whole run."""
    n = len(words) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    if size > BLOCK // 2:
        raise ValueError(f"windows of more than {BLOCK // 2} words are not supported")
    out = np.empty(n, np.uint64)
    step = BLOCK - size
    for a in range(0, n, step):
        b = min(a + step, n)
        sums = np.zeros(b - a + size, np.uint64)
        np.cumsum(words[a : b + size - 1] * _POWERS[: b - a + size - 1], out=sums[1:])
        out[a:b] = (sums[size : size + b - a] - sums[: b - a]) * _INVERSE_POWERS[: b - a]
    return mix(out)


def whole_windows(first: np.ndarray, size: int) -> np.ndarray:
    """Word numbers at which a run of ``size`` words begins that stays within one text."""
    lengths = np.maximum(np.diff(first) - size + 1, 0)
    return ragged_range(first[:-1], lengths)


def ragged_range(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """start, start + 1, ... for each start, ``lengths`` of them, one after another."""
    ends = np.cumsum(lengths)
    total = int(ends[-1]) if len(ends) else 0
    return np.arange(total) + np.repeat(starts - (ends - lengths), lengths)


class WordTable:
    """A number for each distinct word seen, kept from batch to batch in sorted arrays.

    ``compute`` gets the words that are new, as bytes, and returns their numbers. The table starts anew beyond
    ``limit`` words, so its memory is bounded; that costs time, never results.
    """

    def __init__(self, compute: Callable[[list[bytes]], np.ndarray], limit: int = 2_000_000):
        self.compute, self.limit = compute, limit
        self.keys, self.numbers = np.zeros(0, np.uint64), np.zeros(0, np.int64)

    def look_up(self, hashes: np.ndarray, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """The number of each word, given its hash and where it stands in ``data``."""
        found, first, back = np.unique(hashes, return_index=True, return_inverse=True)
        at = np.searchsorted(self.keys, found)
        known = at < len(self.keys)
        known[known] = self.keys[at[known]] == found[known]
        numbers = np.empty(len(found), np.int64)
        numbers[known] = self.numbers[at[known]]
        new = np.flatnonzero(~known)
        if len(new):
            raw = data.tobytes()
            spans = zip(starts[first[new]].tolist(), ends[first[new]].tolist(), strict=True)
            numbers[new] = self.compute([raw[a:b] for a, b in spans])
            if len(self.keys) + len(new) > self.limit:
                self.keys, self.numbers = found, numbers
            else:
                self.keys = np.insert(self.keys, at[new], found[new])
                self.numbers = np.insert(self.numbers, at[new], numbers[new])
        return numbers[back]
