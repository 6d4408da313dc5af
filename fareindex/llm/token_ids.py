"""Token ids of whole texts with a lower-casing word tokenizer, computed once for each distinct word.

A tokenizer that drops white space gives a text the ids of its words one after another. So a task looks words up in
a table and calls the tokenizer only for new ones. Words are also cut between a letter and closing punctuation, where
such a tokenizer cuts too; that makes far fewer of them distinct.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from fareindex.llm.words import (
    FOLD_CASE, KEEP_CASE, WordTable, hash_spans, ragged_range, text_buffer, word_spans,
)

MOST_IDS = 20_000_000  # kept for known words; beyond that the table starts anew

_CLOSING = np.zeros(256, bool)
_CLOSING[list(b".,!?;:")] = True


def _byte_letters() -> list[str]:
    """The character by which byte-level tokenizers write each byte: printable Latin-1 as is, others from U+0100 on."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = iter(range(0x100, 0x200))
    return [chr(b) if b in printable else chr(next(others)) for b in range(256)]


class WordTokenizer:
    """Ids of texts as ``Tokenizer.encode(text, add_special_tokens=False)`` gives them."""

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self.model = self.tokenizer.model
        self.letters = _byte_letters()
        self.flat = np.zeros(1 << 20, np.uint32)
        self.used = 0
        self.table = WordTable(self._encode)

    def _ids(self, word: str) -> list[int]:
        if word.isalpha() and max(word) < "Ā":  # one run of letters that normalisation only lower-cases
            word = word.lower()
            if not word.isascii():
                word = "".join(self.letters[b] for b in word.encode())
            return [t.id for t in self.model.tokenize(word)]
        return self.tokenizer.encode(word, add_special_tokens=False).ids

    def _encode(self, words: list[bytes]) -> np.ndarray:
        """Keeps the words' ids; a word's number is the place of its ids and how many there are."""
        ids = [self._ids(w.decode()) for w in words]
        lengths = np.array([len(x) for x in ids], np.int64)
        flat = np.array([i for x in ids for i in x], np.uint32)
        if self.used + len(flat) > len(self.flat):
            self.flat = np.concatenate([self.flat[: self.used], np.zeros(self.used + len(flat) + (1 << 20), np.uint32)])
        starts = self.used + np.cumsum(lengths) - lengths
        self.flat[self.used : self.used + len(flat)] = flat
        self.used += len(flat)
        return starts << 32 | lengths

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids of a column of texts without nulls, and the position where each text begins (one more at the end)."""
        if self.used > MOST_IDS:
            self.flat, self.used, self.table = np.zeros(1 << 20, np.uint32), 0, WordTable(self._encode)
        data, offsets = text_buffer(texts)
        starts, ends, _ = word_spans(data, offsets)
        if len(data) > 1:
            small = data | 0x20
            letter = (small >= 97) & (small <= 122)
            accented = (data[:-1] == 0xC3) & (data[1:] >= 0x80) & (data[1:] != 0x97) & (data[1:] != 0xB7)
            letter[1:] |= accented
            cuts = np.flatnonzero(letter[:-1] & _CLOSING[data[1:]]) + 1
            edges = np.zeros(len(data) + 1, bool)
            edges[offsets] = True
            cuts = cuts[~edges[cuts]]
            # Cuts lie inside words, so no position comes twice. A stable sort merges two sorted runs in one pass.
            starts = np.sort(np.concatenate([starts, cuts]), kind="stable")
            ends = np.sort(np.concatenate([ends, cuts]), kind="stable")
        hashes = hash_spans(data, starts, ends, FOLD_CASE)
        if len(data) > 1:
            marks = np.flatnonzero((data[:-1] == ord("<")) & (data[1:] == ord("|")))  # a special token has its case
            special = np.unique(np.searchsorted(starts, marks, "right") - 1)
            hashes[special] = ~hash_spans(data, starts[special], ends[special], KEEP_CASE)
        places = self.table.look_up(hashes, data, starts, ends) if len(starts) else np.zeros(0, np.int64)
        lengths = places & 0xFFFFFFFF
        ids = self.flat[ragged_range(places >> 32, lengths)]
        begins = np.append(0, np.cumsum(lengths))[np.searchsorted(starts, offsets)]
        return ids, begins
