"""Comparing valid records with what they replace.

Records are compared in processing order: a record's baseline is the previous valid record
of its schedule id in the same run, else the stored row, else nothing.  This keeps the
meaning of a one-record-at-a-time sync (A -> B -> A reports two updates) in one pass.

One schedule may hold a large share of all records (a standing programme listed many times
in every run), so the baseline is never found by a window over all records of an id.
Instead it is found in two bounded steps: a ``lag`` inside each listing response, and a
``lag`` over one row per (id, listing response).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from rostersync import schemas as S
from rostersync.functions.dates import iso_text, payload_month

def empty_ids() -> Column:
    return F.array().cast("array<bigint>")


def roster_sets(show_members: DataFrame) -> DataFrame:
    """Distinct linked member ids per schedule, ascending."""
    return show_members.groupBy("schedule_id").agg(F.array_sort(F.collect_set("member_id")).alias("member_ids"))


def stored_baselines(shows: DataFrame, show_members: DataFrame) -> DataFrame:
    """Each stored schedule with its title, date, type and member set ([] without links)."""
    return shows.join(roster_sets(show_members), "schedule_id", "left").select(
        "schedule_id",
        F.col("title").alias("stored_title"),
        F.col("show_date").alias("stored_date"),
        F.col("event_type").alias("stored_type"),
        F.coalesce("member_ids", empty_ids()).alias("stored_member_ids"),
        F.lit(True).alias("exists"),
    )


def attach_stored(valid: DataFrame, shows: DataFrame, show_members: DataFrame) -> DataFrame:
    """Each valid record with its stored row (if any) and stored member set."""
    joined = valid.join(stored_baselines(shows, show_members), "schedule_id", "left")
    return joined.select(
        *valid.columns,
        F.coalesce("exists", F.lit(False)).alias("exists"),
        "stored_title", "stored_date", "stored_type",
        F.coalesce("stored_member_ids", empty_ids()).alias("stored_member_ids"),
    )


def _version() -> Column:
    return F.struct(F.col("title").alias("title"), F.col("show_date").alias("date"), F.col("member_ids").alias("member_ids"))


def previous_version(valid: DataFrame, shows: DataFrame, show_members: DataFrame, salts: int = 64) -> DataFrame:
    """Each valid record with its baseline: ``base_source`` 'record', 'stored' or 'none'.

    Adds base_title, base_date and base_member_ids (null when there is no baseline).

    One window pass over (id, listing response) gives the previous record inside the
    listing and marks the listing's last record; a second window over those last records
    alone (one row per id and listing) carries a version into the next listing.  Only the
    first record of an id in the run needs the stored row: it joins with salt 0, while
    every later record gets a salt in 1..salts that never matches, so a hot id is spread
    over many tasks instead of landing in one.
    """
    in_listing = Window.partitionBy("schedule_id", *S.SEGMENT).orderBy("position")
    last_first = Window.partitionBy("schedule_id", *S.SEGMENT).orderBy(F.col("position").desc())
    marked = valid.withColumn("_prev", F.lag(_version()).over(in_listing)).withColumn(
        "_is_last", F.row_number().over(last_first) == 1
    )
    across_listings = Window.partitionBy("schedule_id").orderBy(*S.SEGMENT)
    carried = marked.where(F.col("_is_last")).select(
        "schedule_id", *S.SEGMENT, F.lag(_version()).over(across_listings).alias("_prev_listing")
    )
    with_base = marked.join(carried, ["schedule_id", *S.SEGMENT], "left").withColumn(
        "_base", F.coalesce("_prev", "_prev_listing")
    )
    salt = F.when(F.col("_base").isNull(), F.lit(0)).otherwise(
        F.lit(1) + F.pmod(F.xxhash64(*[F.col(c) for c in S.RECORD_KEY]), F.lit(salts))
    )
    stored = stored_baselines(shows, show_members).withColumn("_salt", F.lit(0))
    joined = with_base.withColumn("_salt", salt.cast("int")).join(stored, ["schedule_id", "_salt"], "left")
    from_record = F.col("_base").isNotNull()
    return joined.select(
        *valid.columns,
        F.when(from_record, "record").when(F.col("exists"), "stored").otherwise("none").alias("base_source"),
        F.when(from_record, F.col("_base.title")).otherwise(F.col("stored_title")).alias("base_title"),
        F.when(from_record, F.col("_base.date")).otherwise(F.col("stored_date")).alias("base_date"),
        F.when(from_record, F.col("_base.member_ids")).otherwise(F.col("stored_member_ids")).alias("base_member_ids"),
    )


def roster_delta(with_base: DataFrame) -> DataFrame:
    """Add ``added``, ``removed`` (distinct, ascending) and ``roster_changed``."""
    base_ids = F.coalesce("base_member_ids", empty_ids())
    added = F.array_sort(F.array_except("member_ids", base_ids))
    removed = F.array_sort(F.array_except(base_ids, "member_ids"))
    return (
        with_base.withColumn("added", added)
        .withColumn("removed", removed)
        .withColumn("roster_changed", (F.size("added") > 0) | (F.size("removed") > 0))
    )


def classify_changes(with_delta: DataFrame, date_compare: str = "instant") -> DataFrame:
    """Add the per-field flags and ``status``: 'new', 'updated' or 'unchanged'.

    ``date_compare='instant'`` compares instants; ``'text'`` compares the baseline rendered
    as ISO text with the incoming date text, the original rule that reports spurious moves.
    """
    has_base = F.col("base_source") != "none"
    title_changed = has_base & ~F.col("title").eqNullSafe(F.col("base_title"))
    if date_compare == "instant":
        date_changed = has_base & ~F.col("show_date").eqNullSafe(F.col("base_date"))
    elif date_compare == "text":
        old_text = F.coalesce(iso_text(F.col("base_date")), F.lit("None"))
        date_changed = has_base & ~old_text.eqNullSafe(F.col("date_raw"))
    else:
        raise ValueError(f"date_compare must be 'instant' or 'text', not {date_compare!r}")
    flagged = (
        with_delta.withColumn("title_changed", title_changed)
        .withColumn("date_changed", date_changed)
    )
    status = (
        F.when(~has_base, "new")
        .when(F.col("title_changed") | F.col("date_changed") | F.col("roster_changed"), "updated")
        .otherwise("unchanged")
    )
    return flagged.withColumn("status", status).withColumnRenamed("base_title", "old_title").withColumnRenamed(
        "base_date", "old_date"
    )


def changes(valid: DataFrame, shows: DataFrame, show_members: DataFrame, date_compare: str = "instant") -> DataFrame:
    """The change log of a run: every valid record with baseline, delta, flags and status."""
    return classify_changes(roster_delta(previous_version(valid, shows, show_members)), date_compare)


def new_schedules(valid: DataFrame, shows: DataFrame) -> DataFrame:
    """The first valid record of each schedule id that stored state does not hold."""
    unseen = valid.join(shows.select("schedule_id"), "schedule_id", "left_anti")
    first = F.min_by(
        F.struct("batch_id", "position", "schedule_type", "code", "title", "date_raw", "show_date"),
        F.struct(*S.RECORD_KEY),
    )
    return unseen.groupBy("schedule_id").agg(first.alias("f")).select(
        "schedule_id",
        F.col("f.batch_id").alias("first_batch_id"), F.col("f.position").alias("first_position"),
        "f.schedule_type", "f.code", "f.title", "f.date_raw", "f.show_date",
    )


def new_counts_by_month(new: DataFrame) -> DataFrame:
    """New schedules counted by the month written in their own date text."""
    return new.groupBy(payload_month(F.col("date_raw")).alias("payload_month")).agg(F.count(F.lit(1)).alias("new_count"))


def has_changes(changed: DataFrame) -> DataFrame:
    """Exactly one row: did any record come out new or updated?  False on empty input."""
    counts = changed.agg(
        F.coalesce(F.sum(F.when(F.col("status") == "new", 1)), F.lit(0)).cast("bigint").alias("new_records"),
        F.coalesce(F.sum(F.when(F.col("status") == "updated", 1)), F.lit(0)).cast("bigint").alias("updated_records"),
    )
    return counts.select(
        ((F.col("new_records") + F.col("updated_records")) > 0).alias("changed"), "new_records", "updated_records"
    )


# Expectation in DuckDB SQL over the stored links.
ROSTER_SETS_SQL = """
SELECT schedule_id, list_sort(list(DISTINCT member_id)) AS member_ids
FROM show_members GROUP BY schedule_id
"""
