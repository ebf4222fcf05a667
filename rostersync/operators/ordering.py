"""Numbering rows in a total order without funnelling all rows through one task.

Rows are grouped into segments that are already bounded in size (for records, one listing
response).  Each row is numbered inside its segment, segment sizes are summed into start
offsets over the small table of segments, and the two are added.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from rostersync.session import shared_dir


def rank_in_order(df: DataFrame, segment_cols: list[str], order_col: str, out: str, within: int = 0) -> DataFrame:
    """Add ``out``: the 1-based rank of each row in ascending (segment_cols..., order_col), counted
    anew for each value of the first ``within`` segment columns."""
    local = F.row_number().over(Window.partitionBy(*segment_cols).orderBy(order_col))
    numbered = df.withColumn("_local_rank", local)
    sizes = numbered.groupBy(*segment_cols).agg(F.count(F.lit(1)).alias("_size"))
    before = Window.partitionBy(*segment_cols[:within]).orderBy(*segment_cols[within:]).rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(*segment_cols, F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_offset"))
    return (
        numbered.join(offsets, on=segment_cols, how="inner")
        .withColumn(out, (F.col("_offset") + F.col("_local_rank")).cast("bigint"))
        .drop("_offset", "_local_rank")
    )


def _assign_ranges(df: DataFrame, order: list) -> DataFrame:
    """Range-partition by ``order`` and record each row's range, checkpointed once.

    The numbering and the per-range counts must see the same assignment; a range exchange
    evaluated twice (for example under different column pruning) may sample other bounds,
    so the assignment is materialised in the session's checkpoint folder.
    """
    shared_dir(df.sparkSession)
    return df.repartitionByRange(*order).withColumn("_range", F.spark_partition_id()).checkpoint()


def rank_globally(df: DataFrame, order: list, out: str) -> DataFrame:
    """Add ``out``: the 1-based rank in ``order`` (a total order), computed by a range-partitioned
    sort, a row number inside each range, and start offsets from the per-range counts."""
    ranged = _assign_ranges(df, order)
    local = F.row_number().over(Window.partitionBy("_range").orderBy(*order))
    numbered = ranged.withColumn("_local_rank", local)
    sizes = numbered.groupBy("_range").agg(F.count(F.lit(1)).alias("_size"))
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_range", F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_offset"))
    return (
        numbered.join(offsets, "_range")
        .withColumn(out, (F.col("_offset") + F.col("_local_rank")).cast("bigint"))
        .drop("_range", "_offset", "_local_rank")
    )


def rank_within(df: DataFrame, group_cols: list[str], order_cols: list[str], out: str) -> DataFrame:
    """Add ``out``: the 1-based rank inside each group by ``order_cols`` (a total order within
    the group).  A large group is spread over several ranges of a range-partitioned sort; each
    range numbers its rows and offsets come from the earlier ranges' counts for that group."""
    keys = [*group_cols, *order_cols]
    ranged = _assign_ranges(df, keys)
    local = F.row_number().over(Window.partitionBy("_range", *group_cols).orderBy(*order_cols))
    numbered = ranged.withColumn("_local_rank", local)
    sizes = numbered.groupBy(*group_cols, "_range").agg(F.count(F.lit(1)).alias("_size"))
    before = Window.partitionBy(*group_cols).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(*group_cols, "_range", F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_offset"))
    return (
        numbered.join(offsets, [*group_cols, "_range"])
        .withColumn(out, (F.col("_offset") + F.col("_local_rank")).cast("bigint"))
        .drop("_range", "_offset", "_local_rank")
    )
