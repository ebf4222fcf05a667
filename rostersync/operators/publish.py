"""From stored state to published rows, monthly documents and the member directory.

Links are first reduced to known members and to schedules in scope, then collected per
schedule; the shuffle on schedule_id that the join needs is the same one the collection
uses.  A month document is one value per month by design; ``month_lines`` is the
scalable form with one line per schedule.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, functions as F

from rostersync.functions.dates import epoch_seconds, month_key
from rostersync.functions.jsontext import json_string, schedule_row
from rostersync.functions.records import type_flag
from rostersync.operators.ordering import rank_within

DEFAULT_CUTOFF = _dt.datetime(2024, 1, 1, tzinfo=_dt.timezone.utc)


def _cutoff(cutoff) -> F.Column:
    if isinstance(cutoff, str):
        return F.to_timestamp(F.lit(cutoff))
    return F.lit(cutoff).cast("timestamp")


def since(shows: DataFrame, cutoff=DEFAULT_CUTOFF) -> DataFrame:
    """Stored schedules at or after the cutoff; null dates drop out."""
    return shows.where(F.col("show_date") >= _cutoff(cutoff))


def denormalize(shows: DataFrame, show_members: DataFrame, members: DataFrame) -> DataFrame:
    """Shows x their links x the member directory, keeping shows without links and unknown members."""
    links = show_members.select("schedule_id", F.col("member_id").alias("link_member_id"))
    known = members.select(F.col("member_id"), "name")
    return shows.join(links, "schedule_id", "left").join(
        known, F.col("link_member_id") == F.col("member_id"), "left"
    ).select("schedule_id", "reference_code", "title", "show_date", "event_type", "link_member_id", "member_id", "name")


def known_links(show_members: DataFrame, members: DataFrame) -> DataFrame:
    """Links whose member is in the directory (repeats kept)."""
    return show_members.join(members.select("member_id"), "member_id", "left_semi")


def _with_member_arrays(shows: DataFrame, show_members: DataFrame, members: DataFrame) -> DataFrame:
    """Shows with ``member_ids``: known members ascending, repeats kept, [] when none.

    The join shuffles on schedule_id and the grouping reuses that partitioning.
    """
    joined = shows.join(known_links(show_members, members), "schedule_id", "left")
    return joined.groupBy(*shows.columns).agg(F.array_sort(F.collect_list("member_id")).alias("member_ids"))


def member_arrays(shows: DataFrame, show_members: DataFrame, members: DataFrame) -> DataFrame:
    """Each show with the ids of its known members, ascending, repeats kept, [] when none."""
    return _with_member_arrays(shows.select("schedule_id"), show_members, members)


def published_rows(shows: DataFrame, show_members: DataFrame, members: DataFrame, cutoff=DEFAULT_CUTOFF) -> DataFrame:
    """Every schedule since the cutoff with its month, epoch time, type flag and known member ids."""
    rows = _with_member_arrays(since(shows, cutoff), show_members, members)
    return rows.select(
        month_key(F.col("show_date")).alias("year_month"),
        "schedule_id", "reference_code", "title",
        epoch_seconds(F.col("show_date")).alias("epoch_seconds"),
        type_flag(F.col("event_type")).alias("type_flag"),
        "member_ids",
        "show_date",
    )


def order_schedules(rows: DataFrame) -> DataFrame:
    """Add the 0-based ``position`` within each month by date, ties by id.

    Positions come from a range-partitioned sort, so a month larger than one task can hold
    is numbered across several tasks.
    """
    ranked = rank_within(rows, ["year_month"], ["show_date", "schedule_id"], "_rank")
    return ranked.withColumn("position", (F.col("_rank") - 1).cast("int")).drop("_rank")


def _row_json() -> F.Column:
    return schedule_row(
        F.col("schedule_id"), F.col("reference_code"), F.col("title"),
        F.col("epoch_seconds"), F.col("type_flag"), F.col("member_ids"),
    )


def month_lines(ordered: DataFrame) -> DataFrame:
    """One compact JSON array per published row, as it appears inside the month document."""
    return ordered.select("year_month", "position", "schedule_id", _row_json().alias("line"))


def month_documents(rows: DataFrame) -> DataFrame:
    """One ``{"schedules":[...]}`` document per month from published rows, by date then id.

    A document is one value, so its rows are gathered into one task per month anyway; they
    are sorted there, and no separate numbering pass is needed.
    """
    entries = F.array_sort(F.collect_list(F.struct("show_date", "schedule_id", _row_json().alias("line"))))
    return rows.groupBy("year_month").agg(entries.alias("_rows")).select(
        "year_month",
        F.concat(F.lit('{"schedules":['), F.array_join(F.transform("_rows", lambda r: r["line"]), ","), F.lit("]}")).alias("document"),
        F.size("_rows").cast("int").alias("schedules"),
    )


def directory_members(members: DataFrame, show_members: DataFrame, shows: DataFrame) -> DataFrame:
    """Members linked to a schedule that shows holds."""
    linked = show_members.join(shows.select("schedule_id"), "schedule_id", "left_semi").select("member_id")
    return members.join(linked, "member_id", "left_semi").select("member_id", "name")


def member_directory(selected: DataFrame) -> DataFrame:
    """Exactly one row: the id-to-name JSON object, keys ascending by number."""
    entry = F.concat(F.lit('"'), F.col("member_id").cast("string"), F.lit('":'), json_string(F.col("name")))
    entries = F.array_sort(F.collect_list(F.struct(F.col("member_id"), entry.alias("e"))))
    return selected.agg(entries.alias("_e")).select(
        F.concat(F.lit("{"), F.array_join(F.transform("_e", lambda x: x["e"]), ","), F.lit("}")).alias("directory"),
        F.size("_e").cast("int").alias("members"),
    )


# Expectations in DuckDB SQL over the stored tables, used to test the jobs above.
_CUTOFF_SQL = "TIMESTAMPTZ '2024-01-01 00:00:00+00'"

SINCE_CUTOFF_SQL = f"""
SELECT schedule_id, reference_code, title, show_date, event_type
FROM shows WHERE show_date >= {_CUTOFF_SQL}
"""

ORDER_SCHEDULES_SQL = f"""
SELECT strftime(show_date AT TIME ZONE 'UTC', '%Y-%m') AS year_month,
       CAST(row_number() OVER (PARTITION BY strftime(show_date AT TIME ZONE 'UTC', '%Y-%m')
                               ORDER BY show_date, schedule_id) - 1 AS INTEGER) AS position,
       schedule_id, show_date
FROM shows WHERE show_date >= {_CUTOFF_SQL}
"""
