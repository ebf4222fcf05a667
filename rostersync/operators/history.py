"""What the feed changed over a whole run of landed batches, from the run's change log."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from rostersync import schemas as S
from rostersync.functions.dates import month_key


def _count_true(c) -> F.Column:
    return F.sum(F.col(c).cast("bigint")) if isinstance(c, str) else F.sum(c.cast("bigint"))


def schedule_change_history(changes: DataFrame) -> DataFrame:
    """Per schedule: records, updates, and how often title, date and roster changed."""
    return changes.groupBy("schedule_id").agg(
        F.count(F.lit(1)).alias("records"),
        _count_true(F.col("status") == "updated").alias("updates"),
        _count_true("title_changed").alias("title_changes"),
        _count_true("date_changed").alias("date_changes"),
        _count_true("roster_changed").alias("roster_changes"),
        F.min("batch_id").alias("first_batch_id"),
        F.max("batch_id").alias("last_batch_id"),
    )


def title_flip_flops(changes: DataFrame, shows: DataFrame) -> DataFrame:
    """Schedules whose title changed back to a value it had before (stored or earlier in the run).

    A title change to T is a revert unless it is the first record with T and T is not the
    stored title, so reverts are counted per (schedule, title) without ordering records.
    """
    order = F.struct(*[F.col(c) for c in S.RECORD_KEY])
    per_title = changes.groupBy("schedule_id", "title").agg(
        _count_true("title_changed").alias("_changes"),
        F.min_by("title_changed", order).alias("_first_is_change"),
    )
    with_stored = per_title.join(shows.select("schedule_id", F.col("title").alias("_stored_title")), "schedule_id", "left")
    first_not_revert = F.col("_first_is_change") & ~F.col("title").eqNullSafe(F.col("_stored_title"))
    reverts = F.col("_changes") - first_not_revert.cast("bigint")
    return with_stored.groupBy("schedule_id").agg(
        F.sum(reverts).alias("reverts"), F.sum("_changes").alias("title_changes")
    ).where(F.col("reverts") > 0)


def date_moves(changes: DataFrame) -> DataFrame:
    """Every date change with old and new instant, the shift in seconds and whether the month moved."""
    known = F.col("old_date").isNotNull()
    shift = ((F.unix_micros("show_date") - F.unix_micros("old_date")) / 1_000_000).cast("bigint")
    return changes.where(F.col("date_changed")).select(
        *S.RECORD_KEY, "schedule_id", "old_date", "show_date",
        F.when(known, shift).alias("shift_seconds"),
        F.when(known, month_key(F.col("old_date")) != month_key(F.col("show_date"))).alias("month_moved"),
    )


def roster_churn_by_month(changes: DataFrame) -> DataFrame:
    """Roster updates per month of the incoming date: count, members added and removed, schedules."""
    churn = changes.where((F.col("status") == "updated") & F.col("roster_changed"))
    return churn.groupBy(month_key(F.col("show_date")).alias("year_month")).agg(
        F.count(F.lit(1)).alias("changes"),
        F.sum(F.size("added")).cast("bigint").alias("added_total"),
        F.sum(F.size("removed")).cast("bigint").alias("removed_total"),
        F.count_distinct("schedule_id").alias("schedules"),
    )


def member_roster_moves(changes: DataFrame) -> DataFrame:
    """Per member: updated records adding it, removing it, and the schedules involved."""
    updated = changes.where(F.col("status") == "updated")
    moves = updated.select("schedule_id", F.explode("added").alias("member_id"), F.lit(1).alias("a"), F.lit(0).alias("r")).unionByName(
        updated.select("schedule_id", F.explode("removed").alias("member_id"), F.lit(0).alias("a"), F.lit(1).alias("r"))
    )
    return moves.groupBy("member_id").agg(
        F.sum("a").cast("bigint").alias("added"), F.sum("r").cast("bigint").alias("removed"),
        F.count_distinct("schedule_id").alias("schedules"),
    )
