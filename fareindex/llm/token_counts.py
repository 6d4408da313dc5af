"""Token counts under a unigram model, scored once for each shared prefix of the words.

The distinct new words of a chunk form a trie. Its levels are computed one after another for all words at once: the
best score up to a node is the best score up to an ancestor plus that of the piece between them, so words that begin
alike share the work. A node where a word ends gives the word's number of tokens, which is stored for later chunks.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor

from fareindex.llm.words import WordTable, hash_spans, mix, text_buffer, text_chunks, word_spans

WORD_MARK = "▁"  # begins every word in the vocabulary
SHARED = 256  # characters up to which words go through the trie; longer ones share too little with others
_BASE = np.uint64(0x9E3779B97F4A7C15)


class UnigramCounter:
    """Number of tokens in the most probable split of a word into pieces of a vocabulary.

    ``pieces`` are listed from frequent to rare, and a piece's probability falls with its place in the list (Zipf's
    law). A character that no piece covers costs one token for each of its bytes. Of equally probable splits, the
    one with the fewest tokens counts.
    """

    def __init__(self, pieces: list[str]):
        self.longest = max(map(len, pieces), default=1)
        hashes = np.array([self._hash(p) for p in pieces], np.uint64)
        order = np.argsort(hashes)
        self.hashes = hashes[order]
        places = np.arange(len(pieces)) + 1.0
        self.scores = (-np.log(places) - np.log((1 / places).sum()))[order]
        self.unknown = float(self.scores.min(initial=0.0)) - 10
        slots = 1 << 20  # a first look at the hash's top bits tells most strings that are no piece
        self.by_piece = dict(zip(pieces, (-np.log(places) - np.log((1 / places).sum())).tolist(), strict=True))
        self.there = np.zeros(slots, bool)
        self.there[hashes >> np.uint64(44)] = True

    @staticmethod
    def _hash(piece: str) -> int:
        h = 0
        for c in piece:
            h = (h * int(_BASE) + ord(c) + 1) % 2**64
        return int(mix(np.array([h], np.uint64))[0])

    def _count_long(self, word: str) -> int:
        """Number of tokens of one word, in time that grows with its length."""
        score, tokens = [0.0], [0]
        for end in range(1, len(word) + 1):
            width = len(word[end - 1].encode())
            best, count = score[-1] + self.unknown * width, tokens[-1] + width
            for start in range(end - 1, max(end - self.longest, 0) - 1, -1):
                piece = self.by_piece.get(word[start:end])
                if piece is not None:
                    gap = score[start] + piece - best
                    if gap > 1e-9 or (gap > -1e-9 and tokens[start] + 1 < count):
                        best, count = score[start] + piece, tokens[start] + 1
            score.append(best)
            tokens.append(count)
        return tokens[-1]

    def counts(self, words: list[str]) -> np.ndarray:
        """Number of tokens of each word."""
        long = [i for i, w in enumerate(words) if len(w) > SHARED]
        if long:
            result = self.counts([w if len(w) <= SHARED else "" for w in words])
            result[long] = [self._count_long(words[i]) for i in long]
            return result
        if not words:
            return np.zeros(0, np.int64)
        lengths = np.array([len(w) for w in words])
        codes = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32)
        begins = np.cumsum(lengths) - lengths
        # Nodes of all levels so far; node 0 is the root.
        parent, prefix = [np.zeros(1, np.int64)], [np.zeros(1, np.uint64)]
        score, tokens = np.zeros(1), np.zeros(1, np.int64)
        parents, prefixes = parent[0], prefix[0]
        node = np.zeros(len(words), np.int64)
        result = np.zeros(len(words), np.int64)
        alive = np.flatnonzero(lengths > 0)
        depth = 0
        while len(alive):
            code = codes[begins[alive] + depth].astype(np.int64)
            key, back = np.unique(node[alive] << 21 | code, return_inverse=True)
            up, code = key >> 21, key & 0x1FFFFF
            made = prefixes[up] * _BASE + code.astype(np.uint64) + np.uint64(1)
            width = 1 + (code > 0x7F) + (code > 0x7FF) + (code > 0xFFFF)
            best, count = score[up] + self.unknown * width, tokens[up] + width
            ancestor, power = up, _BASE
            for n in range(1, min(self.longest, depth + 1) + 1):
                piece = mix(made - prefixes[ancestor] * power)
                maybe = np.flatnonzero(self.there[piece >> np.uint64(44)])
                at = np.minimum(np.searchsorted(self.hashes, piece[maybe]), len(self.hashes) - 1)
                real = self.hashes[at] == piece[maybe]
                maybe, at = maybe[real], at[real]
                total, more = score[ancestor[maybe]] + self.scores[at], tokens[ancestor[maybe]] + 1
                gap = total - best[maybe]
                better = (gap > 1e-9) | ((gap > -1e-9) & (more < count[maybe]))
                best[maybe[better]], count[maybe[better]] = total[better], more[better]
                ancestor = parents[ancestor]
                with np.errstate(over="ignore"):
                    power = power * _BASE
            node[alive] = len(score) + back
            parents, prefixes = np.append(parents, up), np.append(prefixes, made)
            score, tokens = np.append(score, best), np.append(tokens, count)
            depth += 1
            ended = alive[lengths[alive] == depth]
            result[ended] = tokens[node[ended]]
            alive = alive[lengths[alive] > depth]
        return result


@cache
def read_pieces(path: str) -> list[str]:
    """Text pieces of a sentencepiece vocabulary in its order, without control and byte entries."""
    model = SentencePieceProcessor(model_file=path)
    skip = (model.is_control, model.is_unknown, model.is_byte, model.is_unused)
    return [model.id_to_piece(i) for i in range(model.get_piece_size()) if not any(f(i) for f in skip)]


def count_tokens(documents: DataFrame, vocabulary_path: str) -> DataFrame:
    """Tokens of every whole text under the unigram model of a vocabulary.

    Returns a row for each input row: ``doc_id``, ``n_words`` (runs of characters other than ASCII white space) and
    ``n_tokens``. A null or empty text has none. Repeated rows count alike; other columns are ignored.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = None
        for batch in batches:
            if table is None:
                counter = UnigramCounter(read_pieces(vocabulary_path))
                table = WordTable(lambda new: counter.counts([WORD_MARK + w.decode() for w in new]))
            for rows in text_chunks(batch, "text"):
                data, offsets = text_buffer(rows.column("text"))
                starts, ends, first = word_spans(data, offsets)
                sums = np.zeros(len(starts) + 1, np.int64)
                if len(starts):
                    np.cumsum(table.look_up(hash_spans(data, starts, ends), data, starts, ends), out=sums[1:])
                yield pa.RecordBatch.from_arrays(
                    [rows.column("doc_id"), pa.array(np.diff(first)), pa.array(np.diff(sums[first]))],
                    ["doc_id", "n_words", "n_tokens"],
                )

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(count, f"doc_id {kind}, n_words long, n_tokens long")
