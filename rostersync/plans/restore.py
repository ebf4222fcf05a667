"""Stored tables from published files alone, to start over after the store is lost."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from rostersync.sources.state import State


def restored_state(rows: DataFrame, directory: DataFrame) -> State:
    """The three tables that decoded month documents and the decoded directory give.

    What the files lack is lost: seconds' fractions, member types, and links to members that
    the directory did not name.
    """
    return State(
        shows=rows.select(
            "schedule_id", "reference_code", "title", F.timestamp_seconds("epoch_seconds").alias("show_date"),
            F.when(F.col("type_flag") == "E", "EVENT").otherwise("SHOW").alias("event_type")),
        members=directory.select("member_id", "name", F.lit(None).cast("string").alias("member_type")),
        show_members=rows.select("schedule_id", F.explode(F.array_distinct("member_ids")).alias("member_id")),
    )


def schedules_with_members(state: State) -> DataFrame:
    """One row per schedule and linked member with the member's name; a schedule without members has one row."""
    return state.shows.join(state.show_members, "schedule_id", "left").join(
        state.members.select("member_id", "name"), "member_id", "left").select(
        "schedule_id", "reference_code", "title", "show_date", "event_type", "member_id", "name")
