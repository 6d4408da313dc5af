"""Packing tokenised documents into sequences of a fixed length.

Only the histogram of lengths is planned, so the plan costs the same for any corpus:

1. enumerate the patterns of two or three lengths that fill a sequence exactly;
2. fit repeat counts to the histogram by non-negative least squares;
3. round them, and never use more documents of a length than there are;
4. pack what is left by best fit: the longest piece first, then always the longest that still fits.

Each pattern then owns a range of the numbers that the pieces of a length have, so a piece finds its sequence and its
place from its own length and number.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fareindex.llm.tables import stored
from fareindex.llm.token_ids import WordTokenizer
from fareindex.llm.words import text_chunks

NUMBERED = 10_000  # pieces of one length that a task numbers at most, about; each may bring its token ids along


def exact_patterns(lengths: np.ndarray, full: int) -> np.ndarray:
    """All ways to fill a sequence exactly with two or three of the given lengths, longest first; 0 for no third."""
    there = np.zeros(full + 1, bool)
    there[lengths] = True
    found = []
    for a in lengths[lengths < full][::-1]:
        b = lengths[lengths <= min(a, full - a)]
        c = full - a - b
        ok = (c <= b) & ((c == 0) | there[c])
        found.append(np.column_stack([np.full(ok.sum(), a), b[ok], c[ok]]))
    return np.concatenate(found) if found else np.zeros((0, 3), np.int64)


def fit_counts(patterns: np.ndarray, histogram: np.ndarray, passes: int = 100) -> np.ndarray:
    """Non-negative repeat counts whose use of lengths comes closest to the histogram, by least squares.

    Multiplicative updates: each keeps the counts non-negative and never raises the squared error.
    """
    goal = histogram.astype(float)
    goal[0] = 0
    correlate = lambda v: v[patterns[:, 0]] + v[patterns[:, 1]] + v[patterns[:, 2]]
    wanted = correlate(goal)
    counts = np.full(len(patterns), goal.sum() / 3 / max(1, len(patterns)))
    for _ in range(passes):
        used = sum(np.bincount(patterns[:, i], counts, len(goal)) for i in range(3))
        used[0] = 0
        counts *= wanted / np.maximum(correlate(used), 1e-12)
    return counts


@dataclass
class Plan:
    """Where the pieces go: runs of pieces of one length, each at one offset of as many sequences in a row."""

    keys: np.ndarray  # length << 40 | number of the run's first piece, sorted
    sequences: np.ndarray  # sequence of that piece
    offsets: np.ndarray
    n_sequences: int

    def place(self, lengths: np.ndarray, numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        keys = lengths << 40 | numbers
        run = np.searchsorted(self.keys, keys, "right") - 1
        return self.sequences[run] + keys - self.keys[run], self.offsets[run]


def plan_packing(histogram: np.ndarray) -> Plan:
    """Plan for ``histogram[n]`` pieces of each length n; the last entry is the sequence length."""
    full = len(histogram) - 1
    left = histogram.astype(np.int64).copy()
    next_number = np.zeros(full + 1, np.int64)
    keys, sequences, offsets = [], [], []
    made = 0

    def use(pattern: list[int], times: int) -> None:
        nonlocal made
        at = 0
        for n in pattern:
            keys.append(n << 40 | int(next_number[n]))
            sequences.append(made)
            offsets.append(at)
            next_number[n] += times
            left[n] -= times
            at += n
        made += times

    if left[full]:
        use([full], int(left[full]))
    patterns = exact_patterns(np.flatnonzero(left), full)
    if len(patterns):
        counts = fit_counts(patterns, left)
        whole = np.diff(np.floor(np.cumsum(counts) + 0.5), prepend=0).astype(np.int64)
        for i in np.flatnonzero(whole):
            pattern = [int(n) for n in patterns[i] if n]
            times = min(int(whole[i]), *(int(left[n]) // pattern.count(n) for n in pattern))
            if times > 0:
                use(pattern, times)
    while len(there := np.flatnonzero(left)):
        pattern, gap = [], full
        spare = left.copy()
        while len(there) and there[0] <= gap:
            n = int(there[np.searchsorted(there, gap, "right") - 1])
            fill = min(int(spare[n]), gap // n)
            pattern += [n] * fill
            gap -= n * fill
            spare[n] -= fill
            if not spare[n]:
                there = there[there != n]
            if gap < n and not len(there[there <= gap]):
                break
        use(pattern, min(int(left[n]) // pattern.count(n) for n in set(pattern)))
    order = np.argsort(keys)
    return Plan(*(np.array(x, np.int64)[order] for x in (keys, sequences, offsets)), made)


def _payloads(ids: np.ndarray, begins: np.ndarray) -> pa.Array:
    """Ids from each beginning to the next as bytes, two for an id where that is enough."""
    narrow = ids.astype("<u2") if ids.max(initial=0) < 1 << 16 else ids
    ends = np.append(begins, len(ids)).astype(np.int32) * np.int32(narrow.itemsize)
    return pa.Array.from_buffers(pa.binary(), len(begins), [None, pa.py_buffer(ends), pa.py_buffer(narrow.tobytes())])


def _id_lists(payloads: pa.Array, lengths: pa.Array) -> pa.Array:
    sizes = lengths.to_numpy()
    ids = [np.frombuffer(p, f"<u{len(p) // n}") for p, n in zip(payloads.to_pylist(), sizes.tolist(), strict=True)]
    begins = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(begins), pa.array(np.concatenate([np.zeros(0, np.int32), *ids]).astype(np.int32)))


def _pieces(tokenizer_path: str, full: int, end_id: int, with_ids: bool):
    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = None
        for batch in batches:
            tokenizer = tokenizer or WordTokenizer(tokenizer_path)
            for rows in text_chunks(batch, "text"):
                ids, begins = tokenizer.encode(rows.column("text"))
                ids = np.insert(ids, begins[1:], end_id).astype("<u4")
                begins = begins + np.arange(len(begins))
                sizes = np.diff(begins)
                n = -(-sizes // full)
                owner = np.repeat(np.arange(len(sizes)), n)
                piece = np.arange(len(owner)) - np.repeat(np.cumsum(n) - n, n)
                start = piece * full
                length = np.minimum(sizes[owner] - start, full)
                raw, at = ids.tobytes(), 4 * (begins[owner] + start)
                checks = [zlib.crc32(raw[a:b]) for a, b in zip(at.tolist(), (at + 4 * length).tolist(), strict=True)]
                payloads = [_payloads(ids, begins[owner] + start)] if with_ids else []
                yield pa.RecordBatch.from_arrays(
                    [rows.column("doc_id").take(pa.array(owner)), pa.array(piece, pa.int32()), pa.array(start),
                     pa.array(length), pa.array(checks, pa.int64()), *payloads],
                    ["doc_id", "piece", "start", "length", "ids_crc32", *["ids"] * with_ids],
                )

    return pieces


def pack_documents(documents: DataFrame, tokenizer_path: str, full: int = 2048, end_id: int = 0,
                   with_ids: bool = True) -> DataFrame:
    """Token ids of every document and their place in sequences of at most ``full`` tokens.

    A document is the ids of its text and one ``end_id``; a null text counts as empty. Only documents of more than
    ``full`` tokens are cut, into pieces of ``full`` tokens and a last one. Returns a row for each piece: ``doc_id``,
    ``piece`` (from 0), ``start`` (the document's tokens before it), ``length``, ``ids_crc32`` (of its ids as
    little-endian 32-bit numbers), ``ids`` (left out unless ``with_ids``, for a report of the places alone),
    ``sequence_id`` and ``offset`` (its place there, without gaps): the ids of a sequence's pieces by offset are the
    training sequence. Repeated rows are packed as often as they come; a document may lack an id. An empty table gives
    an empty result; other columns are ignored.
    """
    kind = documents.schema["doc_id"].dataType.simpleString()
    columns = ["doc_id", "piece", "start", "length", "ids_crc32", *["ids"] * with_ids]
    schema = f"doc_id {kind}, piece int, start long, length long, ids_crc32 long"
    pieces = stored(documents.select("doc_id", "text").mapInArrow(
        _pieces(tokenizer_path, full, end_id, with_ids), schema + ", ids binary" * with_ids
    ))
    histogram = np.zeros(full + 1, np.int64)  # one row for each length at most
    for row in pieces.groupBy("length").count().collect():
        histogram[row["length"]] = row["count"]
    plan = documents.sparkSession.sparkContext.broadcast(plan_packing(histogram))  # bounded by the patterns there are

    groups = F.array(*[F.lit(int(n)) for n in -(-histogram // NUMBERED)])
    spread = F.pmod(F.xxhash64("doc_id", "piece", "ids_crc32"), F.get(groups, F.col("length").cast("int")))
    grouped = pieces.withColumn("part", spread)
    sizes = grouped.groupBy("length", "part").agg(F.count(F.lit(1)).alias("n"))
    before = F.sum("n").over(Window.partitionBy("length").orderBy("part")) - F.col("n")
    inside = Window.partitionBy("length", "part").orderBy("doc_id", "piece", "ids_crc32")
    numbered = (
        grouped.withColumn("number", F.row_number().over(inside) - 1)
        .join(sizes.select("length", "part", before.alias("before")), ["length", "part"])  # both lie by these keys
        .select(*columns, (F.col("number") + F.col("before")).alias("number"))
    )

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, whole.num_rows, 1000):  # lists of ids are large
                batch = whole.slice(at, 1000)
                length = batch.column("length")
                sequence, offset = plan.value.place(length.to_numpy(), batch.column("number").to_numpy())
                ids = [_id_lists(batch.column("ids"), length)] if with_ids else []
                yield pa.RecordBatch.from_arrays(
                    [*batch.columns[:5], *ids, pa.array(sequence), pa.array(offset)], [*columns, "sequence_id", "offset"]
                )

    return numbered.mapInArrow(place, schema + ", ids array<int>" * with_ids + ", sequence_id long, offset long")
