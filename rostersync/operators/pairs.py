"""All pairs of items that share a group, without putting a large group's pairs in one task.

A group of n items is cut into B = ceil(n / block_size) blocks by a hash of the item; every
item is sent once to each block pair it belongs to, and block pair (i, j) is joined by
itself.  Each pair a < b is produced exactly once, in (block(a), block(b)), and no block pair
gives more than about block_size^2 pairs, however large the group.  Small groups are one block.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F


def pairs_within(df: DataFrame, group_cols: list[str], item: str, block_size: int = 256) -> DataFrame:
    """(group_cols..., item_a, item_b) for every two distinct items a < b of each group."""
    items = df.select(*group_cols, item).distinct()
    blocks = F.ceil(F.count(F.lit(1)) / F.lit(block_size)).cast("int")
    sized = items.join(items.groupBy(*group_cols).agg(blocks.alias("_blocks")), group_cols).withColumn(
        "_block", F.pmod(F.xxhash64(F.col(item)), F.col("_blocks")).cast("int"))
    others = F.explode(F.sequence(F.lit(0), F.col("_blocks") - 1))
    left = sized.select(*group_cols, F.col("_block").alias("_i"), others.alias("_j"), F.col(item).alias("item_a"))
    right = sized.select(*group_cols, others.alias("_i"), F.col("_block").alias("_j"), F.col(item).alias("item_b"))
    return left.join(right, [*group_cols, "_i", "_j"]).where(F.col("item_a") < F.col("item_b")).select(
        *group_cols, "item_a", "item_b")
