"""Near-duplicate documents by MinHash: an inverted join of signature coordinates, confirmed on full word sets.

A document is the set of its distinct runs of ``words`` words. Its signature holds, for each of 64 hash functions,
the smallest hash of the set. Documents are posted under every pair of coordinate and value, and two documents
collide once for each coordinate in which they agree:

* values that occur once can't collide and are dropped; a document left with fewer values than the match threshold
  has no partner (prefix and skip merging need only counts for that);
* of the rest, sorted from rare to common, a document keeps a prefix just long enough that two documents with enough
  collisions share a posting list in it, so the longest lists are skipped;
* the members of a list count their collisions over whole signatures, and pairs above the threshold are retained.

Retained pairs form candidate groups, in which the full sets decide. At a similarity of 0.8, 36 of 64 agreements are
missed with a chance of about 1 in 100,000. Documents with equal sets are one node throughout, so copies cost nothing.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fareindex.llm.bloom import possible
from fareindex.llm.components import components, linked
from fareindex.llm.tables import stored
from fareindex.llm.words import (
    FOLD_CASE, hash_spans, mix, text_buffer, text_chunks, whole_windows, window_hashes, word_spans,
)

COORDINATES = 64
MATCHES = 36

_FACTORS = mix(np.arange(1, COORDINATES + 1, dtype=np.uint64)) | np.uint64(1)


def shingle_sets(texts: pa.Array, words: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingles of each text, sorted, one text after another, and the position where each set begins.

    A text with fewer than ``words`` words has its whole sequence as one shingle; one without words has none.
    """
    data, offsets = text_buffer(texts)
    starts, ends, first = word_spans(data, offsets)
    hashed = hash_spans(data, starts, ends, FOLD_CASE)
    at = whole_windows(first, words)
    shingles = [window_hashes(hashed, words)[at]]
    texts_of = [np.searchsorted(first, at, "right") - 1]
    lengths = np.diff(first)
    for n in range(1, words):
        short = np.flatnonzero(lengths == n)
        shingles.append(mix(window_hashes(hashed, n)[first[short]] + np.uint64(n)))
        texts_of.append(short)
    values, owner = np.concatenate(shingles), np.concatenate(texts_of)
    order = np.argsort(values)
    order = order[np.argsort(owner[order], kind="stable")]
    values, owner = values[order], owner[order]
    new = np.ones(len(values), bool)
    new[1:] = (values[1:] != values[:-1]) | (owner[1:] != owner[:-1])
    return values[new], np.searchsorted(owner[new], np.arange(len(texts) + 1))


def _nodes(values: np.ndarray, begin: np.ndarray) -> np.ndarray:
    """64-bit name of each set, 0 for an empty one."""
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(values ^ np.uint64(0x5BF0)))])
    return mix(sums[begin[1:]] - sums[begin[:-1]]).view(np.int64)


def _profiles(words: int) -> Callable:
    def profiles(batches):
        for batch in batches:
            for rows in text_chunks(batch, "text"):
                values, begin = shingle_sets(rows.column("text"), words)
                sizes = np.diff(begin)
                full = sizes > 0
                signature = np.zeros((len(sizes), COORDINATES), np.int32)
                for k in range(COORDINATES) if full.any() else ():
                    low = np.minimum.reduceat(values * _FACTORS[k], begin[:-1][full])
                    signature[full, k] = mix(low).astype(np.uint32).view(np.int32)
                lists = pa.ListArray.from_arrays(
                    pa.array(np.arange(len(sizes) + 1, dtype=np.int32) * COORDINATES), pa.array(signature.ravel())
                )
                yield pa.RecordBatch.from_arrays(
                    [rows.column("doc_id").cast(pa.int64()), rows.column("text_key"), pa.array(sizes),
                     pa.array(_nodes(values, begin)), lists],
                    ["doc_id", "text_key", "n_shingles", "node", "signature"],
                )

    return profiles


def _agreements(payloads: list[bytes]) -> Callable[[int, np.ndarray], np.ndarray]:
    signatures = np.frombuffer(b"".join(payloads), np.uint32).reshape(len(payloads), COORDINATES)
    return lambda one, others: (signatures[others] == signatures[one]).sum(1) >= MATCHES


def _similar(percent: int) -> Callable:
    """Matches sets whose intersection is at least ``percent`` of their union."""

    def matcher(payloads: list[bytes]):
        sizes = np.array([len(p) // 8 for p in payloads])
        names = np.unique(np.frombuffer(b"".join(payloads), np.uint64), return_inverse=True)[1]
        begin = np.concatenate([[0], np.cumsum(sizes)])
        inside = np.zeros(int(names.max()) + 1, bool)

        def matches(one: int, others: np.ndarray) -> np.ndarray:
            own = names[begin[one] : begin[one + 1]]
            inside[own] = True
            both = np.add.reduceat(inside[names].astype(np.int64), begin[:-1])[others]
            inside[own] = False
            return 100 * both >= percent * (sizes[one] + sizes[others] - both)

        return matches

    return matcher


def _pack_signatures(batches):
    for batch in batches:
        data = pa.py_buffer(batch.column("signature").flatten().to_numpy().tobytes())
        offsets = pa.py_buffer((np.arange(batch.num_rows + 1) * 4 * COORDINATES).astype(np.int32).tobytes())
        packed = pa.Array.from_buffers(pa.binary(), batch.num_rows, [None, offsets, data])
        yield pa.RecordBatch.from_arrays([batch.column("id"), packed], ["id", "payload"])


def _sets(words: int) -> Callable:
    """Full sets of the documents that stand for a node; ``node`` must be that of the text."""

    def sets(batches):
        for batch in batches:
            for rows in text_chunks(batch, "text"):
                values, begin = shingle_sets(rows.column("text"), words)
                right = np.flatnonzero(_nodes(values, begin) == rows.column("id").to_numpy())
                payload = [values[begin[i] : begin[i + 1]].tobytes() for i in right]
                yield pa.RecordBatch.from_arrays(
                    [rows.column("id").take(right), pa.array(payload, pa.binary())], ["id", "payload"]
                )

    return sets


def near_duplicates(documents: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Component of every document under the links between near duplicates.

    Words are runs of characters other than ASCII white space, with A-Z lower-cased. Two documents are linked when
    the shared part of their shingle sets is at least ``percent`` of the union. Returns a row for each input row:
    ``doc_id``, ``n_shingles`` (size of its set), ``component_id`` (smallest id reachable, its own included) and
    ``kept`` (``doc_id`` is ``component_id``). A text without words is linked with nothing. A document without id has
    no component and is kept. Rows that repeat an id count as one document where their texts agree. An empty table
    gives an empty result; other columns are ignored.
    """
    return _labelled(documents, words, percent).drop("text_key")


def _labelled(documents: DataFrame, words: int, percent: int) -> DataFrame:
    """``near_duplicates`` with a hash of each text, which tells apart texts that share an id."""
    profiles = stored(
        documents.select(F.col("doc_id").cast("long"), "text", F.xxhash64("text").alias("text_key"))
        .mapInArrow(_profiles(words), "doc_id long, text_key long, n_shingles long, node long, signature array<int>")
    )
    nodes = stored(
        profiles.filter("n_shingles > 0 and doc_id is not null").groupBy(F.col("node").alias("of"))
        .agg(F.min("doc_id").alias("first_id"), F.first("signature").alias("signature"))
    )

    value = F.shiftleft(F.col("coordinate").cast("long"), 32).bitwiseOR(F.col("low").bitwiseAND(F.lit(0xFFFFFFFF)))
    posted = nodes.select(F.col("of").alias("id"), F.posexplode("signature").alias("coordinate", "low")).select(
        "id", value.alias("value")
    )
    shared = stored(posted.groupBy("value").agg(F.count(F.lit(1)).alias("n")).filter("n > 1"))
    rare_first = F.transform(F.array_sort(F.collect_list(F.struct("n", "value"))), lambda x: x["value"])
    lists = (
        possible(posted, ["value"], shared, ["value"]).join(shared, "value").groupBy("id").agg(rare_first.alias("values"))
        .filter(F.size("values") >= MATCHES)
        .select(F.explode(F.slice("values", 1, F.size("values") - (MATCHES - 1))).alias("group"), "id")
    )
    signatures = nodes.select(F.col("of").alias("id"), "signature").mapInArrow(_pack_signatures, "id long, payload binary")
    candidates = stored(components(linked(lists, signatures, _agreements)))

    chosen = candidates.join(nodes, F.col("id") == F.col("of")).select("id", "first_id")
    texts = documents.select(F.col("doc_id").cast("long").alias("first_id"), "text")
    sets = (
        possible(texts, ["first_id"], chosen, ["first_id"]).join(chosen, "first_id").select("id", "text")
        .mapInArrow(_sets(words), "id long, payload binary").dropDuplicates(["id"])
    )
    found = stored(components(linked(candidates.select(F.col("component").alias("group"), "id"), sets, _similar(percent))))

    members = found.join(nodes, F.col("id") == F.col("of")).select("id", "component", "first_id")
    smallest = members.groupBy("component").agg(F.min("first_id").alias("component_id"))
    smallest = members.select("id", "component").join(smallest, "component").select("id", "component_id")
    named = nodes.join(smallest, F.col("of") == F.col("id"), "left").select(
        "of", F.coalesce("component_id", "first_id").alias("component_id")
    )
    linkable = F.when((F.col("n_shingles") > 0) & F.col("doc_id").isNotNull(), F.col("node"))
    result = profiles.select("doc_id", "text_key", "n_shingles", linkable.alias("node")).join(
        named, F.col("node") == F.col("of"), "left"
    )
    component = F.coalesce("component_id", "doc_id")
    return result.select(
        "doc_id", "n_shingles", component.alias("component_id"), F.col("doc_id").eqNullSafe(component).alias("kept"),
        "text_key",
    )


def drop_near_duplicates(documents: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """One document of each component, the one with the smallest id, with all columns."""
    dropped = _labelled(documents, words, percent).filter("not kept").select(F.col("doc_id").alias("dropped"), "text_key")
    same = (documents["doc_id"] == dropped["dropped"]) & (F.xxhash64(documents["text"]) == dropped["text_key"])
    return documents.join(dropped, same, "left_anti")
