"""SimHash fingerprints of texts, and search for fingerprints within a Hamming distance.

All of it is column expressions, aggregates and joins.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame, functions as F

BITS = 64


def _sum(columns: list[Column]) -> Column:
    total = columns[0]
    for column in columns[1:]:
        total = total + column
    return total


def fingerprints(texts: DataFrame, keys: list[str], text_col: str = "text") -> DataFrame:
    """``keys`` and ``fingerprint``, 64 bits as a long, of every text.

    Terms are adjacent words in lower case, the last one with no successor, and weigh as much
    as they have letters, since long words say most about a text.  Each term's hash votes
    with its weight for or against every bit.  A null text counts as empty, which is one
    term.  ``keys`` should identify a row: rows equal in them and in their text give one
    row, and of rows with equal keys each different text gives its own.
    """
    words = F.split(F.lower(F.coalesce(text_col, F.lit(""))), r"[ \t-\r]+")
    split = texts.select(*keys, F.xxhash64(text_col).alias("text_hash"), words.alias("words"))
    terms = split.select(*keys, "text_hash", F.inline(F.arrays_zip("words", F.expr("slice(words, 2, size(words))").alias("next"))))
    votes = terms.toDF(*keys, "text_hash", "word", "next").select(
        *keys, "text_hash", F.xxhash64("word", "next").alias("hash"),
        (F.lit(1) + F.length("word") + F.coalesce(F.length("next"), F.lit(0))).cast("long").alias("weight"))
    # Two bits, 32 apart, are counted in the two halves of one long.
    half = BITS // 2
    counted = votes.groupBy(*keys, "text_hash").agg(
        F.sum("weight").alias("total"),
        *[F.sum(F.col("weight") * F.shiftright("hash", i).bitwiseAND(F.lit((1 << half) + 1))).alias(f"votes{i}") for i in range(half)])

    def bit(votes_for: Column, i: int) -> Column:
        value = (1 << i) - (1 << BITS if i == BITS - 1 else 0)
        return F.when(votes_for * 2 > F.col("total"), F.lit(value).cast("long")).otherwise(F.lit(0).cast("long"))

    low = [bit(F.col(f"votes{i}").bitwiseAND(F.lit((1 << half) - 1)), i) for i in range(half)]
    high = [bit(F.shiftrightunsigned(f"votes{i}", half), i + half) for i in range(half)]
    return counted.select(*keys, _sum(low + high).alias("fingerprint"))


def distance(a: Column, b: Column) -> Column:
    """In how many bits two fingerprints differ."""
    return F.bit_count(a.bitwiseXOR(b))


def likeness(a: Column, b: Column) -> Column:
    """The share of equal bits of two fingerprints: 1 for equal texts, about 0.5 for unrelated ones."""
    return 1 - distance(a, b) / BITS


def as_text(fingerprint: Column) -> Column:
    """A fingerprint as 16 hexadecimal digits."""
    return F.lower(F.lpad(F.hex(fingerprint), BITS // 4, "0"))


def within_distance(queries: DataFrame, targets: DataFrame, radius: int = 3, blocks: int = 6, column: str = "fingerprint") -> DataFrame:
    """Distinct (query, target, distance) of all fingerprints that differ in at most ``radius`` bits.

    Two such fingerprints agree wholly in at least ``blocks - radius`` of the blocks that the
    bits are cut into.  There is a table for every choice of so many blocks, keyed by their
    bits, and only fingerprints that meet in a table are compared.  Null ones match nothing.
    """
    if not 0 <= radius < blocks <= BITS:
        raise ValueError("there must be more blocks than bits that may differ")
    edges = [BITS * i // blocks for i in range(blocks + 1)]
    masks = []
    for chosen in combinations(range(blocks), blocks - radius):
        mask = sum((1 << edges[i + 1]) - (1 << edges[i]) for i in chosen)
        masks.append(mask - (1 << BITS) if mask >> (BITS - 1) else mask)

    def tables(rows: DataFrame, name: str) -> DataFrame:
        value = F.col(name)
        keys = F.array(*[F.struct(F.lit(i).alias("table"), value.bitwiseAND(F.lit(mask).cast("long")).alias("key")) for i, mask in enumerate(masks)])
        return rows.select(F.col(column).alias(name)).where(value.isNotNull()).distinct().select(name, F.inline(keys))

    return (
        tables(queries, "query").join(tables(targets, "target"), ["table", "key"])
        .select("query", "target", distance(F.col("query"), F.col("target")).alias("distance"))
        .where(F.col("distance") <= radius).distinct()
    )
