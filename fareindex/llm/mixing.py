"""Mixing sources to target weights.

Each document has a hash-random key. A source's documents are taken in the order of their keys until the source's
budget of words is met; a budget above the source's size repeats whole epochs first. The cut is found with
distributed prefix sums: the keys fall into equal ranges, whose word counts are summed in Spark and accumulated in
order, and only the one range in which the budget ends is sorted. A source becomes one small row (its epochs and
the key where it is cut), so the documents themselves are never shuffled, however large a source is.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fareindex.llm.tables import BLANKS, n_words, stored

RANGES = 1 << 12  # of keys in each source


def capped_shares(sizes: Mapping[str | None, int], weights: Mapping[str | None, float], total: float,
                  most: float = 2.0) -> dict[str | None, float]:
    """Splits ``total`` by weight, with at most ``most`` times its size for each source.

    What a source can't take is shared by weight among the others, until none is above its limit.
    """
    share: dict[str | None, float] = {}
    free = {s for s in sizes if sizes[s] > 0 and weights.get(s, 0) > 0}
    left = total
    while free:
        unit = left / sum(weights[s] for s in free)
        full = {s for s in free if weights[s] * unit > most * sizes[s]}
        if not full:
            share |= {s: weights[s] * unit for s in free}
            break
        share |= {s: most * sizes[s] for s in full}
        left -= sum(share[s] for s in full)
        free -= full
    return {s: share.get(s, 0.0) for s in sizes}


def cyclic_weights(sources: list[str | None], cycle: tuple[float, ...] = (5, 2, 1)) -> dict[str | None, float]:
    """The weights of ``cycle`` dealt in turn to the sources by code point, null last."""
    ordered = sorted(sources, key=lambda s: (s is None, s or ""))
    return {s: cycle[i % len(cycle)] for i, s in enumerate(ordered)}


def _key(seed: int) -> Column:
    """Hash-random key of a document; copies of one text under other ids get other keys."""
    return F.xxhash64(F.lit(seed), F.col("doc_id"), F.col("text"))


def mix_plan(documents: DataFrame, epochs: float = 1.5, cycle: tuple[float, ...] = (5, 2, 1),
             seed: int = 0) -> tuple[DataFrame, DataFrame]:
    """Words of each document, and what the mix takes of each source.

    The first table has ``doc_id``, ``source``, ``size`` and ``key``; the second, one row for each source, has
    ``source``, ``source_size``, ``target``, ``whole`` (full epochs), ``cut`` (key at which the last epoch ends) and
    ``part`` (words that a document at the cut gives). The sum over each source is one row that the driver reads: a
    mixture names its sources, so there are as many rows as the mixture has entries.
    """
    sized = stored(documents.select("doc_id", "source", n_words(F.col("text")).alias("size"), _key(seed).alias("key")))
    sums = {r["source"]: r["size"] for r in sized.groupBy("source").agg(F.sum("size").alias("size")).collect()}
    targets = capped_shares(sums, cyclic_weights(list(sums), cycle), epochs * sum(sums.values()))
    schema = T.StructType([
        T.StructField("source", T.StringType()), T.StructField("source_size", T.LongType()),
        T.StructField("target", T.DoubleType()), T.StructField("whole", T.LongType()),
        T.StructField("rest", T.LongType()),
    ])
    rows = []
    for source, size in sums.items():
        whole, rest = divmod(round(targets[source]), size) if size else (0, 0)
        rows.append((source, size, float(targets[source]), whole, rest))
    budgets = documents.sparkSession.createDataFrame(rows, schema)

    width = (1 << 64) // RANGES
    ranged = sized.filter("size > 0").withColumn(
        "range", F.floor(F.col("key").cast("decimal(20,0)") / F.lit(width)).cast("long")
    )
    ordered = Window.partitionBy("source").orderBy("range")
    ends = (
        ranged.groupBy("source", "range").agg(F.sum("size").alias("words"))
        .withColumn("before", F.sum("words").over(ordered) - F.col("words"))
    )
    of_source = lambda a, b: a["source"].eqNullSafe(b["source"])
    cut_range = (
        ends.join(F.broadcast(budgets), of_source(ends, budgets))
        .filter("before <= rest and rest < before + words")
        .select(budgets["source"], "range", (F.col("rest") - F.col("before")).alias("room"))
    )
    at_cut = ranged.join(
        F.broadcast(cut_range), of_source(ranged, cut_range) & (ranged["range"] == cut_range["range"])
    ).select(ranged["source"], "key", "size", "room")
    by_key = Window.partitionBy("source").orderBy("key")
    cuts = (
        at_cut.groupBy("source", "key", "room").agg(F.sum("size").alias("words"), F.count(F.lit(1)).alias("rows"))
        .withColumn("before", F.sum("words").over(by_key) - F.col("words"))
        .filter("before <= room and room < before + words")
        .select(F.col("source").alias("cut_source"), F.col("key").alias("cut"),
                F.expr("(room - before) div rows").alias("part"))
    )
    cuts = budgets.join(cuts, budgets["source"].eqNullSafe(cuts["cut_source"]), "left").drop("cut_source", "rest")
    return sized, stored(cuts)


def _taken() -> Column:
    last = F.when(F.col("key") < F.col("cut"), F.col("size")).when(
        F.col("key") == F.col("cut"), F.least("size", "part")
    )
    return F.col("whole") * F.col("size") + F.coalesce(last, F.lit(0))


def mix_sources(documents: DataFrame, epochs: float = 1.5, cycle: tuple[float, ...] = (5, 2, 1),
                seed: int = 0) -> DataFrame:
    """How much of every document a mix of ``epochs`` times all words takes.

    Returns a row for each input row: ``doc_id``, ``size`` (its words; a null text has none), ``source_size``,
    ``target`` (words that its source gives) and ``taken``, the document's words in the mix with repeats counted.
    Null is a source of its own. The sum of a source meets its target but for rounding; only the document at the cut
    is taken in part, and rows that repeat an id and its text share that part. The same rows give the same mix,
    in whatever order or partitions they come. An empty table gives an empty result.
    """
    sized, cuts = mix_plan(documents, epochs, cycle, seed)
    cuts = cuts.withColumnRenamed("source", "of")
    return sized.join(F.broadcast(cuts), sized["source"].eqNullSafe(cuts["of"])).select(
        "doc_id", "size", "source_size", "target", _taken().cast("long").alias("taken")
    )


def mixed_documents(documents: DataFrame, epochs: float = 1.5, cycle: tuple[float, ...] = (5, 2, 1),
                    seed: int = 0, whole: bool = False) -> DataFrame:
    """The mix itself: each document as often as it is taken, with all its columns.

    The document at a source's cut ends after the words that the budget still has room for. With ``whole`` it is taken
    or left as a whole, whichever is closer to the budget, so every text stays as it is.
    """
    _, cuts = mix_plan(documents, epochs, cycle, seed)
    cuts = cuts.withColumnRenamed("source", "of")
    rows = documents.select(
        F.struct(*documents.columns).alias("row"), "source", n_words(F.col("text")).alias("size"), _key(seed).alias("key")
    )
    repeats = F.ceil(F.col("taken") / F.greatest("size", F.lit(1))).cast("int")
    taken = (
        rows.join(F.broadcast(cuts), rows["source"].eqNullSafe(cuts["of"]))
        .withColumn("taken", _taken())
        .filter("taken > 0")
        .withColumn("taken", F.round(F.col("taken") / F.col("size")) * F.col("size") if whole else F.col("taken"))
        .filter("taken > 0")
        .select("row", "size", "taken", F.explode(F.sequence(F.lit(1), repeats)).alias("epoch"))
    )
    words = F.least("size", F.col("taken") - (F.col("epoch") - 1) * F.col("size")).cast("int")
    text = F.when(words == F.col("size"), F.col("row.text")).otherwise(
        F.array_join(F.slice(F.split(F.regexp_replace("row.text", f"^{BLANKS}", ""), BLANKS), 1, words), " ")
    )
    return taken.withColumn("row", F.col("row").withField("text", text)).select("row.*")
