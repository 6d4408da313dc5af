"""Linking the members of many groups, and connected components of the links, without a hot task.

``linked`` finds enough links to connect whatever is connected inside each group. A task compares one member after
another with those that are not connected to it yet, so a group of near copies costs little more than one pass.
Groups over ``BLOCK`` members are dealt to several tasks: first in blocks that share a few anchors, which connects
most of a large group, then every member still outside the group's main component against all blocks. Every pair
that ends up unconnected has been compared.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fareindex.llm.tables import stored

BLOCK = 2000  # members compared in one task at once
ANCHORS = 50  # members of a large group, about, that every block gets

LINKS_PER_TASK = 1_000_000

# Takes the members' payloads; returns a function that says which of the given members match one of them.
Matcher = Callable[[list[bytes]], Callable[[int, np.ndarray], np.ndarray]]


def spanning_links(labels: np.ndarray, matches: Callable[[int, np.ndarray], np.ndarray]) -> list[tuple[int, int]]:
    """Links between members that connect all that the matching pairs connect; equal labels are connected already."""
    label = np.unique(labels, return_inverse=True)[1]
    compared = np.zeros(len(label), bool)
    links: list[tuple[int, int]] = []
    while True:
        outside = np.flatnonzero((label != np.bincount(label).argmax()) & ~compared)
        if not len(outside):
            return links
        one = int(outside[0])
        compared[one] = True
        others = np.flatnonzero(label != label[one])
        hits = others[matches(one, others)]
        found, first = np.unique(label[hits], return_index=True)
        links += [(one, int(i)) for i in hits[first]]
        label[np.isin(label, found)] = label[one]


def whole_groups(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """The rows of sorted batches again, cut so that no group of equal keys is split."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = batch.column(key).to_numpy(zero_copy_only=False)
        last = int(np.searchsorted(keys, keys[-1]))
        if held and (last or held[-1].column(key)[-1].as_py() != keys[0]):
            cut = last if held[-1].column(key)[-1].as_py() == keys[0] or last else 0
            yield pa.Table.from_batches([*held, batch.slice(0, cut)])
            held = [batch.slice(cut)]
        elif last:
            yield pa.Table.from_batches([batch.slice(0, last)])
            held = [batch.slice(last)]
        else:
            held.append(batch)
    if held:
        yield pa.Table.from_batches(held)


def _compare(members: DataFrame, payloads: DataFrame, matcher: Matcher) -> DataFrame:
    """Links within each task's members, which have ``task``, ``id`` and ``label``."""

    def links(batches):
        for rows in whole_groups(batches, "task"):
            rows = rows.combine_chunks()
            task, ids, labels = (rows.column(c).to_numpy() for c in ("task", "id", "label"))
            payload = rows.column("payload")
            cuts = np.flatnonzero(np.diff(task)) + 1
            a, b = [], []
            for start, end in zip([0, *cuts], [*cuts, len(task)], strict=True):
                own, at = np.unique(ids[start:end], return_index=True)
                if len(own) > 1:
                    matches = matcher([payload[int(start + i)].as_py() for i in at])
                    for x, y in spanning_links(labels[start:end][at], matches):
                        a.append(own[x])
                        b.append(own[y])
            yield pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], ["a", "b"])

    placed = members.join(payloads, "id").select("task", "id", "label", "payload")
    return placed.repartition("task").sortWithinPartitions("task").mapInArrow(links, "a long, b long")


def linked(members: DataFrame, payloads: DataFrame, matcher: Matcher, block: int = BLOCK,
           anchors: int = ANCHORS) -> DataFrame:
    """Links ``a``, ``b`` between ids that connect, in each group, all members connected by matching pairs.

    ``members`` has ``group`` and ``id`` (long), ``payloads`` has ``id`` and ``payload`` (binary), one row for an id.
    Groups with the same members are compared once. Payloads travel only to the tasks that compare them.
    """
    members = stored(members.select("group", "id").distinct())
    same = [F.count(F.lit(1)).alias("n"), F.bit_xor(F.xxhash64("id")).alias("x"), F.bit_xor(F.hash("id", "id")).alias("y")]
    groups = members.groupBy("group").agg(*same).filter("n > 1").groupBy("n", "x", "y").agg(F.min("group").alias("group"))
    members = stored(members.join(groups, "group").select(
        "group", "id", F.ceil(F.col("n") / block).cast("int").alias("blocks"),
        (F.pmod(F.xxhash64("id", F.lit(1)), F.ceil(F.col("n") / anchors)) == 0).alias("anchor"),
    ))
    place = F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int")
    everywhere = F.sequence(F.lit(0), F.col("blocks") - 1)
    first = members.withColumn(
        "part", F.explode(F.when((F.col("blocks") > 1) & F.col("anchor"), everywhere).otherwise(F.array(place)))
    )
    first = first.select(F.xxhash64("group", "part").alias("task"), "id", F.col("id").alias("label"))
    links = stored(_compare(first, payloads, matcher))
    large = members.filter("blocks > 1")
    if large.isEmpty():
        return links
    labels = components(links).withColumnRenamed("id", "of")
    large = stored(large.join(labels, F.col("id") == F.col("of"), "left").select(
        "group", "id", "blocks", F.coalesce("component", "id").alias("label")
    ))
    main = (
        large.groupBy("group", "label").agg(F.count(F.lit(1)).alias("held"))
        .groupBy("group").agg(F.max_by("label", F.struct("held", "label")).alias("main"), F.sum("held").alias("all"),
                              F.max("held").alias("most"))
        .select("group", "main", F.ceil((F.col("all") - F.col("most")) / block).cast("int").alias("rest_blocks"))
        .filter("rest_blocks > 0")
    )
    large = large.join(main, "group")
    rest = large.filter("label != main").withColumns({
        "x": F.pmod(F.xxhash64("id", F.lit(2)), F.col("rest_blocks")).cast("int"), "y": F.explode(everywhere),
    })
    every = large.withColumns({"x": F.explode(F.sequence(F.lit(0), F.col("rest_blocks") - 1)), "y": place})
    columns = [F.xxhash64("group", "x", "y").alias("task"), "id", "label"]
    crossed = _compare(rest.select(columns).unionByName(every.select(columns)), payloads, matcher)
    return stored(links.unionByName(crossed))


def components(links: DataFrame) -> DataFrame:
    """Connected component of every linked id: ``id`` and ``component``, the smallest id reachable.

    Each pass hangs every id and its larger neighbours on the smallest neighbour, then does the same towards smaller
    ones; long chains halve, so a few passes end with a star around the smallest id. All passes are aggregates and
    joins, and the driver sees only a count and a checksum.
    """
    edges = stored(
        links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).filter("a != b").distinct()
    )
    state = _summary(edges)
    while True:
        # As many tasks as the links need: many near-empty ones would leave more files than links.
        tasks = 1 + state[0] // LINKS_PER_TASK
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        low = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("low")).coalesce(tasks)
        up = both.filter("b > a").join(low, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        up = up.coalesce(tasks).distinct().coalesce(tasks)
        low = up.groupBy("a").agg(F.min("b").alias("low")).coalesce(tasks)
        down = up.join(low, "a").filter("b != low").select(F.col("b").alias("a"), F.col("low").alias("b"))
        edges = stored(
            down.unionByName(low.select("a", F.col("low").alias("b"))).coalesce(tasks).distinct().coalesce(tasks)
        )
        before, state = state, _summary(edges)
        if state == before:
            break
    roots = edges.select(F.col("b").alias("id"), F.col("b").alias("component")).distinct()
    return edges.select(F.col("a").alias("id"), F.col("b").alias("component")).unionByName(roots)


def _summary(edges: DataFrame) -> tuple[int, int | None]:
    return tuple(edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first())
