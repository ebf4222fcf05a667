"""Merging a run's valid records into the stored tables.

Every merge is an aggregate per key (which combines before the shuffle, so a hot key costs
no more than any other) followed by one full or anti join with the stored table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from rostersync import schemas as S

def _order():
    return F.struct(*[F.col(c) for c in S.RECORD_KEY])


def last_write_wins(valid: DataFrame) -> DataFrame:
    """The last valid record of each schedule id in processing order, and how many it had."""
    last = F.max_by(F.struct("batch_id", "position", "schedule_type", "title", "show_date"), _order())
    return valid.groupBy("schedule_id").agg(last.alias("l"), F.count(F.lit(1)).alias("records")).select(
        "schedule_id",
        F.col("l.batch_id").alias("last_batch_id"), F.col("l.position").alias("last_position"),
        "l.schedule_type", "l.title", "l.show_date", "records",
    )


def upsert_shows(shows: DataFrame, valid: DataFrame) -> DataFrame:
    """Insert new ids; overwrite title, date and type from the last record; keep the first code."""
    incoming = valid.groupBy("schedule_id").agg(
        F.max_by(F.struct("title", "show_date", "schedule_type"), _order()).alias("_last"),
        F.min_by("code", _order()).alias("_first_code"),
    )
    stored = shows.withColumn("_stored", F.lit(True))
    merged = stored.join(incoming, "schedule_id", "full")
    seen = F.col("_last").isNotNull()
    return merged.select(
        "schedule_id",
        F.when(F.col("_stored"), F.col("reference_code")).otherwise(F.col("_first_code")).alias("reference_code"),
        F.when(seen, F.col("_last.title")).otherwise(F.col("title")).alias("title"),
        F.when(seen, F.col("_last.show_date")).otherwise(F.col("show_date")).alias("show_date"),
        F.when(seen, F.col("_last.schedule_type")).otherwise(F.col("event_type")).alias("event_type"),
    )


def replace_rosters(show_members: DataFrame, changed: DataFrame) -> DataFrame:
    """Where any record changed a roster, replace the schedule's links with its last roster."""
    last = changed.groupBy("schedule_id").agg(
        F.max_by("member_ids", _order()).alias("_ids"), F.max(F.col("roster_changed").cast("int")).alias("_any")
    ).where(F.col("_any") == 1)
    kept = show_members.join(last.select("schedule_id"), "schedule_id", "left_anti")
    fresh = last.select("schedule_id", F.explode("_ids").alias("member_id"))
    return kept.unionByName(fresh)


def upsert_members(members: DataFrame, changed: DataFrame) -> DataFrame:
    """Name and type of every member of a changed roster; the last write wins; never deletes."""
    writes = changed.where(F.col("roster_changed")).select(
        *S.RECORD_KEY, F.posexplode("roster").alias("_pos", "m")
    )
    order = F.struct(*[F.col(c) for c in S.RECORD_KEY], F.col("_pos"))
    latest = writes.groupBy(F.col("m.member_id").alias("member_id")).agg(
        F.max_by(F.struct(F.col("m.name").alias("name"), F.col("m.type").alias("type")), order).alias("_w")
    )
    merged = members.join(latest, "member_id", "full")
    written = F.col("_w").isNotNull()
    return merged.select(
        "member_id",
        F.when(written, F.col("_w.name")).otherwise(F.col("name")).alias("name"),
        F.when(written, F.col("_w.type")).otherwise(F.col("member_type")).alias("member_type"),
    )
