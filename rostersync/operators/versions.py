"""Stored state over time: the versions of each schedule, and what differs between two states."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from rostersync import schemas as S
from rostersync.operators.diff import stored_baselines
from rostersync.operators.ordering import rank_within
from rostersync.sources.state import State


def schedule_versions(changed: DataFrame, shows: DataFrame, show_members: DataFrame) -> DataFrame:
    """Every version of each schedule's title, date and members, with the batches between which it was in force.

    The stored row is the first version and has no batch that it came from.  Each new or
    updated record starts another, also when it brings earlier values back.
    """
    content = ["title", "show_date", "member_ids"]
    before = stored_baselines(shows, show_members).select(
        "schedule_id", *[F.lit(None).cast("bigint" if c == "batch_id" else "int").alias(c) for c in S.RECORD_KEY],
        F.col("stored_title").alias("title"), F.col("stored_date").alias("show_date"), F.col("stored_member_ids").alias("member_ids"))
    records = changed.where("status != 'unchanged'").select("schedule_id", *S.RECORD_KEY, *content)
    # Nulls sort first, so the stored row leads.
    numbered = rank_within(before.unionByName(records), ["schedule_id"], S.RECORD_KEY, "version_no").select(
        "schedule_id", "version_no", *content, F.col("batch_id").alias("from_batch_id"))
    following = numbered.select("schedule_id", (F.col("version_no") - 1).alias("version_no"), F.col("from_batch_id").alias("to_batch_id"))
    return numbered.join(following, ["schedule_id", "version_no"], "left")


def _as_text(df: DataFrame) -> F.Column:
    """All values of a row as text: timestamps as microseconds since 1970, null as null."""
    return F.array(*[(F.unix_micros(c) if kind == "timestamp" else F.col(c)).cast("string") for c, kind in df.dtypes])


def _table_diff(before: DataFrame, after: DataFrame, name: str, key: list[str]) -> DataFrame:
    sides = [df.select(*key, _as_text(df).alias("values"), F.lit(side).alias("side")) for side, df in enumerate((before, after))]
    by_side = []
    for side, label in enumerate(("before", "after")):
        own = F.when(F.col("side") == side, F.col("values"))
        by_side += [F.count(own).alias(f"{label}_copies"), F.min(own).alias(f"{label}_values"),
                    F.sum(F.when(F.col("side") == side, F.xxhash64("values").cast("decimal(38,0)"))).alias(f"{label}_all")]
    found = sides[0].unionByName(sides[1]).groupBy(*key).agg(*by_side)
    differs = (F.col("before_copies") != F.col("after_copies")) | ~F.col("before_all").eqNullSafe(F.col("after_all"))
    change = F.when(F.col("before_copies") == 0, "added").when(F.col("after_copies") == 0, "removed").otherwise("changed")
    ids = [F.col(c) if c in key else F.lit(None).cast("bigint").alias(c) for c in ("schedule_id", "member_id")]
    return found.where(differs).select(
        F.lit(name).alias("table_name"), *ids, change.alias("change"), "before_copies", "after_copies", "before_values", "after_values")


def state_diff(before: State, after: State) -> DataFrame:
    """Rows of the three tables that differ between two states, by id; of repeated rows also their number."""
    return (
        _table_diff(before.shows, after.shows, "shows", ["schedule_id"])
        .unionByName(_table_diff(before.members, after.members, "members", ["member_id"]))
        .unionByName(_table_diff(before.show_members, after.show_members, "show_members", ["schedule_id", "member_id"]))
    )
