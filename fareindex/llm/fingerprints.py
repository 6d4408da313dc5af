"""SimHash fingerprints of whole texts, and a search for all fingerprints within a few bits of given ones.

Terms are pairs of adjacent lower-cased words, and a term weighs as often as it occurs. The hash of each term votes on
the 64 bits of the fingerprint, so texts that share most terms agree in most bits. Everything is built from Spark's own
expressions.

The search follows the pigeonhole rule: 64 bits are cut into blocks, and two fingerprints that differ in at most
``radius`` bits agree in all the other blocks. So there is one table for each choice of blocks, keyed by their bits.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fareindex.llm.tables import BLANKS, stored

BITS = 64
LANES = 0x0101010101010101  # eight counters of eight bits each in a long
CHUNK = 127  # terms counted before a counter could overflow


def _long(number: int) -> Column:
    return F.lit(number - (1 << 64) if number >> 63 else number).cast("long")


def _let(value: Column, use) -> Column:
    """``use(value)`` with the value computed once."""
    return F.transform(F.array(value), use)[0]


def _term_hashes(text: Column) -> Column:
    words = F.split(F.trim(F.regexp_replace(F.lower(F.coalesce(text, F.lit(""))), BLANKS, " ")), " ")
    single = F.transform(words, lambda word: F.xxhash64(word))
    pairs = lambda a: F.when(F.size(a) < 2, a).otherwise(
        F.zip_with(F.slice(a, F.lit(1), F.size(a) - 1), F.slice(a, F.lit(2), F.size(a) - 1), lambda x, y: F.xxhash64(x, y))
    )
    return _let(single, pairs)


def _votes(hashes: Column) -> Column:
    """Number of hashes that set each bit, for at most CHUNK of them: bit ``b`` is in lane ``b // 8`` of entry ``b % 8``."""
    zero = F.array(*[_long(0)] * 8)
    add = lambda sums, x: F.array(*[sums[k] + F.shiftrightunsigned(x, k).bitwiseAND(_long(LANES)) for k in range(8)])
    return F.aggregate(hashes, zero, add)


def simhash(text: Column) -> Column:
    """64-bit fingerprint of a text, as a long.

    Equal texts have equal fingerprints, whatever their white space and case. A null text counts as empty; texts
    without words all have the same fingerprint, and a text of one word that of this word. Any length will do.
    """

    def fingerprint(hashes: Column) -> Column:
        starts = F.sequence(F.lit(1), F.size(hashes), F.lit(CHUNK))
        return _let(F.transform(starts, lambda at: _votes(F.slice(hashes, at, F.lit(CHUNK)))), lambda chunks: majority(chunks, hashes))

    def majority(chunks: Column, hashes: Column) -> Column:
        def voted(bit: Column) -> Column:
            lane = lambda votes: F.call_function("shiftrightunsigned", votes[bit % 8], bit - bit % 8).bitwiseAND(F.lit(255))
            votes = F.aggregate(chunks, _long(0), lambda total, votes: total + lane(votes))
            return F.when(votes * 2 > F.size(hashes), F.call_function("shiftleft", _long(1), bit)).otherwise(_long(0))

        bits = F.sequence(F.lit(0), F.lit(BITS - 1))
        return F.aggregate(bits, _long(0), lambda set_bits, bit: set_bits.bitwiseOR(voted(bit)))

    return _let(_term_hashes(text), fingerprint)


def distance(a: Column, b: Column) -> Column:
    """Number of bits in which two fingerprints differ."""
    return F.bit_count(a.bitwiseXOR(b))


def likeness(a: Column, b: Column) -> Column:
    """Share of equal bits, from 0 to 1; about one half for texts without common terms."""
    return 1 - distance(a, b) / F.lit(float(BITS))


def _block_masks(blocks: int, radius: int) -> list[int]:
    edges = [BITS * i // blocks for i in range(blocks + 1)]
    masks = [(1 << b) - (1 << a) for a, b in zip(edges, edges[1:], strict=False)]
    return [sum(chosen) for chosen in combinations(masks, blocks - radius)]


def _ball(radius: int) -> Column:
    """All numbers with at most ``radius`` set bits."""
    bits = F.transform(F.sequence(F.lit(0), F.lit(BITS - 1)), lambda i: F.call_function("shiftleft", _long(1), i))
    ball = F.array(_long(0))
    for _ in range(radius):
        ball = F.array_distinct(F.flatten(F.transform(ball, lambda m: F.concat(F.array(m), F.transform(bits, lambda b: m.bitwiseOR(b))))))
    return ball


def within_radius(queries: DataFrame, fingerprints: DataFrame, radius: int = 3, blocks: int = 6, most: int = 43_745) -> DataFrame:
    """All fingerprints that differ from a queried one in at most ``radius`` bits.

    Both tables have a column ``fingerprint``; other columns, repeated values and nulls are ignored. Returns a row for
    each pair of distinct values: ``fingerprint`` (queried), ``near`` and ``distance``, equal ones included. Nothing is
    left out: where a block table leads a query to more than ``most`` values, it looks up every value within the radius
    instead (43,745 for three bits), so no query costs more than that.
    """
    if not 0 <= radius <= 3 or blocks <= radius:
        raise ValueError("the radius must be 0 to 3 bits, and below the number of blocks")
    masks = F.array(*[_long(m) for m in _block_masks(blocks, radius)])

    def tabled(values: DataFrame, name: str) -> DataFrame:
        rows = values.select(name, F.posexplode(masks).alias("block_table", "mask"))
        return rows.select(name, "block_table", F.col(name).bitwiseAND(F.col("mask")).alias("block_key"))

    queried = stored(queries.select("fingerprint").dropna().distinct())
    values = stored(fingerprints.select(F.col("fingerprint").alias("near")).dropna().distinct())
    keys = ["block_table", "block_key"]
    asked, listed = tabled(queried, "fingerprint"), tabled(values, "near")
    crowded = stored(listed.groupBy(*keys).count().filter(F.col("count") > most).select(*keys))
    near = distance(F.col("fingerprint"), F.col("near")).alias("distance")
    if crowded.isEmpty():
        pairs = asked.join(listed, keys)
    else:
        costly = stored(asked.join(crowded, keys).select("fingerprint").distinct())
        pairs = asked.join(costly, "fingerprint", "left_anti").join(listed, keys)
        probes = costly.select("fingerprint", F.explode(_ball(radius)).alias("change"))
        probes = probes.select("fingerprint", F.col("fingerprint").bitwiseXOR(F.col("change")).alias("near"))
        pairs = pairs.select("fingerprint", "near").unionByName(probes.join(values, "near").select("fingerprint", "near"))
    return pairs.select("fingerprint", "near", near).filter(F.col("distance") <= radius).distinct()
