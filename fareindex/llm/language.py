"""Language identification by known words, backing off to character n-grams.

The model holds log frequencies per language of the most frequent words and of character n-grams. A known word scores
with its own; an unseen word with the longest n-grams of it that are known: if none of its 5-grams is, its 4-grams
count, and so on down to single letters. A text gets the language with the highest sum over its words.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fareindex.llm.words import mix, text_chunks

UNKNOWN = "und"
LONGEST = 5  # letters in an n-gram, with marks for the start and end of a word
_BASE = np.uint64(0x9E3779B97F4A7C15)


def _codes(texts: list[str]) -> np.ndarray:
    """Code points of the texts, one after another."""
    return np.frombuffer("".join(texts).encode("utf-32-le"), np.uint32).astype(np.uint64)


def _gram_keys(codes: np.ndarray, n: int) -> np.ndarray:
    """Hash of the ``n`` code points from each place on that has as many."""
    keys = np.zeros(max(len(codes) - n + 1, 0), np.uint64)
    for i in range(n):
        keys = keys * _BASE + codes[i : i + len(keys)]
    return mix(keys)


@dataclass
class LanguageModel:
    """Log frequencies per language: a row of ``word_scores`` for each word, one of ``gram_scores`` for each n-gram."""

    languages: list[str]
    words: dict[str, int]
    word_scores: np.ndarray
    grams: list[str]
    gram_scores: np.ndarray

    def __post_init__(self):
        keys = np.array([_gram_keys(_codes([g]), len(g))[0] for g in self.grams], np.uint64)
        order = np.argsort(keys)
        self.gram_keys, self.gram_scores = keys[order], self.gram_scores[order]

    def back_off(self, words: list[str]) -> np.ndarray:
        """Scores of unseen words: the mean over the longest n-grams that are known, zeros if none is."""
        scores = np.zeros((len(words), len(self.languages)))
        marked = [f"^{w}$" for w in words]
        left = np.arange(len(words))
        for n in range(LONGEST, 0, -1):
            tried = [marked[i] for i in left]
            keys = _gram_keys(_codes(tried), n)
            owner = np.repeat(np.arange(len(tried)), [len(w) for w in tried])
            whole = np.flatnonzero(owner[: len(keys)] == owner[n - 1 :])  # within one word
            at = np.searchsorted(self.gram_keys, keys[whole])
            known = at < len(self.gram_keys)
            known[known] = self.gram_keys[at[known]] == keys[whole[known]]
            found, first, size = np.unique(owner[whole[known]], return_index=True, return_counts=True)
            if len(found):
                scores[left[found]] = np.add.reduceat(self.gram_scores[at[known]], first) / size[:, None]
                left = np.delete(left, found)
        return scores

    def predict(self, texts: pa.Array) -> tuple[list[str], np.ndarray]:
        """Language of each text and its share of the likelihood; ``und`` with 0 for a text without letters."""
        if not self.languages:
            return [UNKNOWN] * len(texts), np.zeros(len(texts))
        split = pc.split_pattern(pc.replace_substring_regex(pc.utf8_lower(texts), r"\PL+", " "), " ")
        owner = np.repeat(np.arange(len(texts)), pc.list_value_length(split).to_numpy(zero_copy_only=False))
        words = split.flatten().dictionary_encode()
        place, distinct = words.indices.to_numpy(zero_copy_only=False), words.dictionary.to_pylist()
        row = np.array([self.words.get(w, -1) for w in distinct], np.int64)
        filled = np.array([w != "" for w in distinct], bool)
        scores = np.zeros((len(distinct), len(self.languages)))
        scores[row >= 0] = self.word_scores[row[row >= 0]]
        unseen = np.flatnonzero((row < 0) & filled)
        scores[unseen] = self.back_off([distinct[i] for i in unseen])
        total = np.stack([np.bincount(owner, s[place], len(texts)) for s in scores.T], 1)
        chance = np.exp(total - total.max(1, keepdims=True))
        best = total.argmax(1)
        lettered = np.bincount(owner, filled[place], len(texts)) > 0
        share = np.where(lettered, chance.max(1) / chance.sum(1), 0.0)
        return [self.languages[b] if x else UNKNOWN for b, x in zip(best, lettered, strict=True)], share


def _log_frequencies(counts: DataFrame, key: str, most: int, languages: list[str]) -> tuple[list[str], np.ndarray]:
    """The ``most`` most frequent keys, and the log of their smoothed share in each language."""
    found = (
        counts.groupBy(key)
        .agg(F.sum("n").alias("n"), F.collect_list(F.struct("lang", "n")).alias("by"))
        .orderBy(F.desc("n"), key).limit(most).collect()
    )
    seen = np.full((len(found), len(languages)), 0.5)
    for i, r in enumerate(found):
        for x in r["by"]:
            seen[i, languages.index(x["lang"])] += x["n"]
    return [r[key] for r in found], np.log(seen / seen.sum(0)) if found else seen


def fit_languages(labelled: DataFrame, rows_per_language: int = 4000, most_words: int = 60_000,
                  most_grams: int = 60_000) -> LanguageModel:
    """Learns from rows with ``text`` and ``lang`` (others are left out).

    About ``rows_per_language`` texts of each language are read, chosen by a hash of the text, which bounds the work
    for any corpus; the model holds at most ``most_words`` words and ``most_grams`` n-grams, all languages together.
    """
    labelled = labelled.select("text", "lang").filter("text is not null and lang is not null")
    sizes = {r["lang"]: r["n"] for r in labelled.groupBy("lang").agg(F.count(F.lit(1)).alias("n")).collect()}
    languages = sorted(sizes)
    if not languages:
        return LanguageModel([], {}, np.zeros((0, 0)), [], np.zeros((0, 0)))
    share = F.create_map(*[F.lit(x) for s in languages for x in (s, min(1.0, rows_per_language / sizes[s]))])
    chosen = labelled.filter(F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < F.try_element_at(share, "lang") * 1_000_000)
    words = (
        chosen.select("lang", F.explode(F.regexp_extract_all(F.lower("text"), F.lit(r"\p{L}+"), F.lit(0))).alias("word"))
        .groupBy("lang", "word").agg(F.count(F.lit(1)).alias("n")).cache()
    )
    marked = F.concat(F.lit("^"), "word", F.lit("$"))
    pieces = [
        F.transform(F.sequence(F.lit(1), F.greatest(F.length(marked) - (n - 1), F.lit(1))), _piece(marked, n))
        for n in range(1, LONGEST + 1)
    ]
    grams = (
        words.select("lang", "n", F.explode(F.array_distinct(F.flatten(F.array(*pieces)))).alias("gram"))
        .groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    )
    (known_words, word_scores), (known_grams, gram_scores) = (
        _log_frequencies(words, "word", most_words, languages), _log_frequencies(grams, "gram", most_grams, languages)
    )
    words.unpersist()
    return LanguageModel(languages, {w: i for i, w in enumerate(known_words)}, word_scores, known_grams, gram_scores)


def _piece(marked: Column, n: int):
    return lambda i: F.substring(marked, i, F.lit(n))


def identify_languages(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Language of every whole text, from the text alone.

    Returns a row for each input row: ``doc_id``, ``lang_pred`` (a language of the model, or ``und`` for a text that is
    null or has no letter, and for every text if the model has learned nothing) and ``score`` (0 to 1). Equal scores
    give the first language by code. An empty table gives an empty result; other columns are ignored.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)  # bounded by the model's limits

    def identify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in text_chunks(batch, "text"):
                found, share = shared.value.predict(rows.column("text"))
                yield pa.RecordBatch.from_arrays(
                    [rows.column("doc_id"), pa.array(found, pa.string()), pa.array(share)],
                    ["doc_id", "lang_pred", "score"],
                )

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(identify, f"doc_id {kind}, lang_pred string, score double")
