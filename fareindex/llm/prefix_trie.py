"""Trie of the prefixes that conversations share, for conversations that continue the head of another one.

A fork is rebuilt from the first turns of its base and its own later turns. Its text is never put together: rows hold
references to stored turns (digests of role and text) and their sizes. The fingerprint of a prefix is a product: each
turn's digest is hashed with its place, and the hashes combine by exclusive or, which is associative. So the product of
a fork's prefix is that of the base's head times that of its own suffix. Conversations with equal products share a
node of the trie. The turns behind it are then compared: where the last turns or those before them differ, all products
are computed anew with another seed, so equal fingerprints never stand for different turns.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fareindex.llm.tables import spread_join, stored

NODE = ["depth", "product", "turn_a", "turn_b"]


def _half(digest: Column, at: int) -> Column:
    return F.conv(F.substring(digest, at, 16), 16, -10).cast("long")


def _turn_references(turns: DataFrame) -> DataFrame:
    """Each turn's place in its conversation (from 1), the halves of its digest, and the bytes of its text."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    digest = F.sha2(F.concat(F.length(role).cast("string"), F.lit(" "), role, text), 256)
    rows = turns.filter("conv_id is not null").select("conv_id", "turn", digest.alias("digest"), F.octet_length(text).cast("long").alias("bytes"))
    place = F.row_number().over(Window.partitionBy("conv_id").orderBy(F.asc_nulls_first("turn"), "digest"))
    return rows.select("conv_id", place.alias("place"), _half(F.col("digest"), 1).alias("turn_a"), _half(F.col("digest"), 17).alias("turn_b"), "bytes")


def _rebuilt(turns: DataFrame, forks: DataFrame) -> DataFrame:
    """References to the turns of every rebuilt conversation by depth, with a textless one of depth 0."""
    longest = forks.agg(F.max("n_head")).first()[0] or 0
    heads = spread_join(
        stored(forks.filter("n_head > 0 and base_id is not null")),
        turns.filter(F.col("place") <= longest).withColumnRenamed("conv_id", "base_id"),
        ["base_id"],
    ).filter("place <= n_head")
    own = turns.join(forks.select("conv_id", "n_head"), "conv_id").filter("place > n_head")
    columns = ["conv_id", "place", "turn_a", "turn_b", "bytes"]
    roots = forks.select("conv_id", *[F.lit(0).cast("long").alias(c) for c in columns[1:]])
    rows = roots.unionByName(heads.select(*columns)).unionByName(own.select(*columns))
    # Own turns follow the head: their places in their own conversation are larger than any place in the head.
    in_order = Window.partitionBy("conv_id").orderBy("place")
    return rows.select(
        "conv_id", (F.row_number().over(in_order) - 1).cast("long").alias("depth"), "turn_a", "turn_b", "bytes",
        F.lag("turn_a").over(in_order).alias("before_a"), F.lag("turn_b").over(in_order).alias("before_b"),
        F.lead("place").over(in_order).isNull().alias("is_end"),
    )


def _prefixes(rebuilt: DataFrame, seed: int, hash_bits: int) -> tuple[DataFrame, DataFrame]:
    """Product of every prefix, and the nodes: prefixes with the same product and last turn."""
    in_order = Window.partitionBy("conv_id").orderBy("depth")
    value = F.shiftrightunsigned(F.xxhash64("turn_a", "turn_b", "depth", F.lit(seed)), 64 - hash_bits)
    product = F.bit_xor(F.when(F.col("depth") > 0, value).otherwise(F.lit(0).cast("long"))).over(in_order)
    rows = rebuilt.withColumn("product", product)
    rows = stored(rows.withColumn("before", F.lag("product").over(in_order)))
    agrees = [F.min(c).eqNullSafe(F.max(c)) for c in ("before_a", "before_b", "before")]
    nodes = rows.groupBy(*NODE).agg(
        F.min("conv_id").alias("first_conv"), F.count(F.lit(1)).alias("n_convs"), F.max("bytes").alias("bytes"),
        F.bool_and("is_end").alias("is_leaf"), (agrees[0] & agrees[1] & agrees[2]).alias("agrees"),
    )
    return rows, stored(nodes)


def _digest_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of each node's id strings, joined by commas; a node's rows follow one another, from batch to batch."""
    node, digest = None, None

    def row() -> pa.RecordBatch:
        return pa.RecordBatch.from_pylist([dict(zip(NODE, node, strict=True)) | {"ends_sha256": digest.hexdigest()}], ENDS)

    for batch in batches:
        done = []
        for *key, ids in zip(*(batch.column(c).to_pylist() for c in [*NODE, "ids"]), strict=True):
            if key == node:
                digest.update(b",")
            else:
                if node:
                    done.append(row())
                node, digest = key, hashlib.sha256()
            digest.update(ids.encode())
        yield from done
    if node:
        yield row()


ENDS = pa.schema([(c, pa.int64()) for c in NODE] + [("ends_sha256", pa.string())])


def _ends(rows: DataFrame) -> DataFrame:
    """Digest of the sorted ids of the conversations that end in each node.

    Such a digest has to see the ids one after another. They arrive as sorted strings of up to 4,096 ids, and are read
    as a stream, so a node in which very many conversations end needs no more memory than others.
    """
    ids = F.array_join(F.sort_array(F.collect_list("conv_id")).cast("array<string>"), ",")
    blocks = rows.filter("is_end").groupBy(*NODE, F.shiftright("conv_id", 12).alias("block")).agg(ids.alias("ids"))
    ordered = blocks.repartition(*NODE).sortWithinPartitions(*NODE, "block")
    return ordered.select(*NODE, "ids").mapInArrow(_digest_ids, "depth long, product long, turn_a long, turn_b long, ends_sha256 string")


def prefix_trie(turns: DataFrame, forks: DataFrame, hash_bits: int = 64) -> DataFrame:
    """Nodes of the trie of all rebuilt conversations.

    ``turns`` has conv_id, turn, role and text. ``forks`` names every conversation to rebuild: ``conv_id``, ``base_id``
    and ``n_head``, the number of turns taken from the base (all where it has fewer, none where it is unknown or null);
    the conversation's own turns follow after its first ``n_head``. Turns are ordered by ``turn``, null first, and by
    content where it is equal; a null role or text is empty. Without a conv_id, turns and forks are left out; a repeated
    fork counts once, with the smallest base and head. Other columns are ignored, and no forks give no nodes.

    A node is a distinct sequence of first turns; the root has none. Returned per node: ``conv_id`` (smallest member),
    ``depth``, ``parent_conv_id`` (null for the root), ``n_convs`` (members), ``n_children``, ``n_leaves`` (nodes without
    children in its subtree, itself included), ``saved_tokens`` (over its subtree: text bytes of the last turn for each
    member but one) and ``ends_sha256`` (digest of the sorted, comma-joined ids of the conversations that end here).

    ``hash_bits`` shortens the fingerprints' hashes, for tests.
    """
    forks = forks.filter("conv_id is not null").groupBy("conv_id").agg(F.min(F.struct("base_id", "n_head")).alias("fork"))
    forks = stored(forks.select("conv_id", "fork.base_id", F.coalesce("fork.n_head", F.lit(0)).alias("n_head")))
    rebuilt = _rebuilt(stored(_turn_references(turns)), forks)
    for seed in range(100):
        rows, nodes = _prefixes(rebuilt, seed, hash_bits)
        if nodes.filter("not agrees").isEmpty():
            break
    else:
        raise ValueError("fingerprints of different turns keep colliding: use more hash bits")

    # A node is carried by its smallest member, whose path passes all nodes above it. So sums along that conversation,
    # from its end towards its start, added up over all members, are sums over subtrees.
    carried = nodes.select(
        F.col("first_conv").alias("conv_id"), "depth", F.lit(1).alias("node"), F.col("is_leaf").cast("int").alias("leaf"),
        ((F.col("n_convs") - 1) * F.col("bytes")).alias("saved"),
    )
    upward = Window.partitionBy("conv_id").orderBy(F.desc("depth"))
    paths = rows.select("conv_id", *NODE).join(carried, ["conv_id", "depth"], "left").select(
        *NODE, F.lag("node").over(upward).alias("child"), F.sum("leaf").over(upward).alias("leaves"), F.sum("saved").over(upward).alias("saved"),
    )
    sums = paths.groupBy(*NODE).agg(
        *[F.coalesce(F.sum(c), F.lit(0)).cast("long").alias(name) for c, name in [("child", "n_children"), ("leaves", "n_leaves"), ("saved", "saved_tokens")]]
    )
    above = [F.lag(c).over(Window.partitionBy("conv_id").orderBy("depth")).alias(f"parent_{c}") for c in NODE]
    parent = ["parent_depth", "parent_product", "parent_turn_a", "parent_turn_b"]
    firsts = rows.select("conv_id", *NODE, *above).join(carried.select("conv_id", "depth"), ["conv_id", "depth"])
    named = nodes.select(*[F.col(c).alias(f"parent_{c}") for c in NODE], F.col("first_conv").alias("parent_conv_id"))
    parents = spread_join(stored(firsts.filter("depth > 0").select(*NODE, *parent)), named, parent).select(*NODE, "parent_conv_id")
    nothing = hashlib.sha256().hexdigest()
    return nodes.join(sums, NODE).join(parents, NODE, "left").join(_ends(rows), NODE, "left").select(
        F.col("first_conv").alias("conv_id"), "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
        F.coalesce("ends_sha256", F.lit(nothing)).alias("ends_sha256"),
    )
