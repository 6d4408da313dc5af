"""Removing passages that occur in more than one document.

Every run of ``size`` consecutive words has a rolling (Rabin-Karp) hash. Tasks send each distinct hash of a stretch
of text once, with the smallest document that holds it, to the task that owns its range of hashes; there the
smallest document of all is known, and the others are told to give the window up. So a passage that half the corpus
shares still sends one entry for each stretch. Hashes travel in packed arrays of many windows, sorted, which keeps
the exchange near two bytes for a byte of text read. Back at its document, the windows that go are merged into
maximal intervals and their words removed.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fareindex.llm.components import whole_groups
from fareindex.llm.words import hash_spans, mix, text_buffer, text_chunks, whole_windows, window_hashes, word_spans

STRETCH = 8 << 20  # bytes of text whose windows are combined before they are sent
RANGE_BYTES = 12 << 20  # bytes of text, about, whose windows one range of hashes gets


def pack(sorted_values: np.ndarray) -> bytes:
    """Sorted 64-bit values as differences, one byte plane after another, so that high bytes compress away."""
    steps = np.diff(sorted_values, prepend=sorted_values.dtype.type(0))
    return steps.view(np.uint8).reshape(-1, 8).T.tobytes()


def unpack(data: bytes) -> np.ndarray:
    planes = np.frombuffer(data, np.uint8).reshape(8, -1)
    return np.cumsum(np.ascontiguousarray(planes.T).view(np.uint64).ravel(), dtype=np.uint64)


def _windows(texts: pa.Array, size: int):
    data, offsets = text_buffer(texts)
    starts, ends, first = word_spans(data, offsets)
    at = whole_windows(first, size)
    return data, starts, ends, first, at, window_hashes(hash_spans(data, starts, ends), size)[at]


def _send(size: int, ranges: int):
    """For each stretch: its distinct windows by range of hashes, and those that a smaller document in it holds too."""
    shift = np.uint64(64 - (ranges - 1).bit_length()) if ranges > 1 else None

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = 0
        for batch in batches:
            for rows in text_chunks(batch, "text", STRETCH):
                *_, first, at, hashes = _windows(rows.column("text"), size)
                ids = rows.column("doc_id").to_numpy(zero_copy_only=False)
                names, rank = np.unique(ids, return_inverse=True)
                owner = rank[np.searchsorted(first, at, "right") - 1]
                order = np.argsort(owner, kind="stable")
                order = order[np.argsort(hashes[order], kind="stable")]
                hashes, owner = hashes[order], owner[order]
                new = np.ones(len(hashes), bool)
                new[1:] = hashes[1:] != hashes[:-1]
                lowest = owner[np.flatnonzero(new)][np.cumsum(new) - 1] if len(new) else owner
                parts, packed, holders, documents = [], [], [], []
                sent, held = hashes[new], owner[new]
                part = (sent >> shift).astype(np.int64) if shift is not None else np.zeros(len(sent), np.int64)
                cuts = np.flatnonzero(np.diff(part)) + 1
                for a, b in zip([0, *cuts], [*cuts, len(sent)], strict=True):
                    if b > a:
                        own, place = np.unique(held[a:b], return_inverse=True)
                        parts.append(int(part[a]))
                        packed.append(pack(sent[a:b]))
                        holders.append(place.astype(np.uint16 if len(own) < 65536 else np.uint32).tobytes())
                        documents.append(pack(names[own].astype(np.uint64)))
                lost = owner > lowest
                number += 1
                if lost.any():  # decided here: passed on as it is, in a part of its own
                    by = np.argsort(owner[lost], kind="stable")
                    gone, loser = hashes[lost][by], names[owner[lost][by]].astype(np.int64)
                    parts.append(-1 - (TaskContext.get().partitionId() << 20 | number))
                    packed.append(gone.tobytes())
                    holders.append(loser.tobytes())
                    documents.append(b"")
                yield pa.RecordBatch.from_arrays(
                    [pa.array(parts, pa.int64()), *(pa.array(x, pa.binary()) for x in (packed, holders, documents))],
                    ["part", "hashes", "holders", "documents"],
                )

    return send


def _lost_windows(rows: pa.Table, decided: bool) -> tuple[np.ndarray, np.ndarray]:
    """Windows of one range that a smaller document holds too, and the documents that give them up."""
    hashes, holders = [], []
    for h, x, d in zip(*(rows.column(c) for c in ("hashes", "holders", "documents")), strict=True):
        h, x = h.as_py(), x.as_py()
        if decided:
            hashes.append(np.frombuffer(h, np.uint64))
            holders.append(np.frombuffer(x, np.int64))
        else:
            hashes.append(unpack(h))
            places = np.frombuffer(x, np.uint16 if len(x) == len(h) // 4 else np.uint32)
            holders.append(unpack(d.as_py()).view(np.int64)[places])
    hashes, holders = np.concatenate(hashes), np.concatenate(holders)
    if decided:
        return hashes, holders
    order = np.argsort(hashes, kind="stable")
    hashes, holders = hashes[order], holders[order]
    begins = np.flatnonzero(np.append(True, hashes[1:] != hashes[:-1]))
    lowest = np.minimum.reduceat(holders, begins)
    lost = holders > np.repeat(lowest, np.diff(np.append(begins, len(hashes))))
    return hashes[lost], holders[lost]


def _split(keys: np.ndarray, *columns: np.ndarray) -> Iterator[tuple]:
    """Each distinct key with its part of the columns."""
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    cuts = np.flatnonzero(np.diff(keys)) + 1
    for a, b in zip([0, *cuts], [*cuts, len(keys)], strict=True):
        if b > a:
            yield (int(keys[a]), *(c[order[a:b]] for c in columns))


def _settle(buckets: int):
    """The windows that documents give up, packed into a row for each range and bucket of documents."""

    def settle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in whole_groups(batches, "part"):
            parts = group.column("part").to_numpy()
            found = []
            for part, rows in _split(parts, np.arange(len(parts))):
                hashes, losers = _lost_windows(group.take(pa.array(rows)), part < 0)
                bucket = (mix(losers.view(np.uint64)) % np.uint64(buckets)).astype(np.int64)
                found += [(b, x.tobytes(), h.tobytes()) for b, x, h in _split(bucket, losers, hashes)]
            columns = zip(*found, strict=True) if found else ((), (), ())
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.binary(), pa.binary()), strict=True)],
                ["bucket", "losers", "hashes"],
            )

    return settle


def _by_document(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """All windows that a document gives up, in one row."""
    for group in whole_groups(batches, "bucket"):
        losers = np.frombuffer(b"".join(group.column("losers").to_pylist()), np.int64)
        hashes = np.frombuffer(b"".join(group.column("hashes").to_pylist()), np.uint64)
        found = [(loser, h.tobytes()) for loser, h in _split(losers, hashes)]
        yield pa.RecordBatch.from_arrays(
            [pa.array([x for x, _ in found], pa.int64()), pa.array([h for _, h in found], pa.binary())],
            ["loser", "lost"],
        )


def _cut(size: int):
    """Merges each document's lost windows into intervals and removes their words."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in text_chunks(batch, "text"):
                data, starts, ends, first, at, hashes = _windows(rows.column("text"), size)
                lost = rows.column("lost")
                begins = np.searchsorted(at, first)
                raw = data.tobytes()
                kept_text, removed = [], []
                for i in range(rows.num_rows):
                    a, b = int(first[i]), int(first[i + 1])
                    gone = np.zeros(b - a + 1, np.int64)
                    if lost[i].is_valid:
                        names = np.frombuffer(lost[i].as_py(), np.uint64)
                        hit = at[begins[i] : begins[i + 1]][np.isin(hashes[begins[i] : begins[i + 1]], names)] - a
                        gone[hit] += 1
                        gone[hit + size] -= 1
                    stay = np.cumsum(gone[:-1]) == 0
                    if stay.all():
                        words = raw[starts[a] : ends[b - 1]].split() if b > a else []
                    else:
                        words = [raw[s:e] for s, e in zip(starts[a:b][stay], ends[a:b][stay], strict=True)]
                    kept_text.append(b" ".join(words))
                    removed.append(b - a - int(stay.sum()))
                yield pa.RecordBatch.from_arrays(
                    [rows.column("doc_id"), pa.array(np.diff(first)), pa.array(removed, pa.int64()),
                     pa.array([hashlib.sha256(x).hexdigest() for x in kept_text], pa.string()),
                     pa.array(kept_text, pa.binary()).cast(pa.string())],
                    ["doc_id", "n_words", "n_removed", "kept_sha256", "kept_text"],
                )

    return cut


def without_repeated_passages(documents: DataFrame, size: int = 50) -> DataFrame:
    """Every document without the passages that a document with a smaller id holds too.

    A word goes if it lies in a run of ``size`` consecutive words that also occurs in a document with a smaller
    ``doc_id``, judged on the texts as given. Returns a row for each input row: ``doc_id``, ``n_words``, ``n_removed``,
    ``kept_sha256`` and ``kept_text`` (the words that stay, joined by one blank). A null text has no words. A document
    without id loses nothing and takes nothing from others; rows that repeat an id never take from each other. An
    empty table gives an empty result; other columns are ignored.
    """
    rows = documents.select(F.col("doc_id").cast("long"), "text")
    volume = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    ranges = 1 << max(0, int(volume // RANGE_BYTES)).bit_length()
    sent = rows.filter("doc_id is not null and text is not null").mapInArrow(
        _send(size, ranges), "part long, hashes binary, holders binary, documents binary"
    )
    lost = (
        sent.repartition("part").sortWithinPartitions("part")
        .mapInArrow(_settle(4 * ranges), "bucket long, losers binary, hashes binary")
        .repartition("bucket").sortWithinPartitions("bucket").mapInArrow(_by_document, "loser long, lost binary")
    )
    return rows.join(lost, F.col("doc_id") == F.col("loser"), "left").select("doc_id", "text", "lost").mapInArrow(
        _cut(size), "doc_id long, n_words long, n_removed long, kept_sha256 string, kept_text string"
    )
