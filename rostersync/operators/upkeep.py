"""What needs attention after a sync: codes to fetch again, schedules that the source dropped,
names that are out of date on the site, and messages that did not arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from rostersync import schemas as S
from rostersync.functions import payload as P
from rostersync.operators import ingest, merge
from rostersync.operators.publish import directory_members
from rostersync.sources.landed import scan_listings
from rostersync.sources.state import State


def refetch_queue(evaluated: DataFrame) -> DataFrame:
    """Listed codes whose last record was rejected, with how often in a row and the last good batch.

    All records of a code in one batch share one response and so one outcome.  Counting per
    batch first keeps even a code that is listed everywhere small.
    """
    code = ["schedule_type", "reference_code"]
    place = F.struct("year", "month", "type_rank", "position")
    by_batch = evaluated.groupBy(*code, "batch_id").agg(
        F.max_by(F.struct("year", "month", F.col("outcome").alias("reason")), place).alias("last"), F.count(F.lit(1)).alias("records"))
    rejected = F.col("last.reason").isin(ingest.REJECT_REASONS)
    ends = by_batch.groupBy(*code).agg(
        F.max(F.when(~rejected, F.col("batch_id"))).alias("last_good_batch_id"), F.max("batch_id").alias("last_batch"))
    failing = ends.where("last_good_batch_id IS NULL OR last_good_batch_id < last_batch")
    since = by_batch.join(failing, code).where("last_good_batch_id IS NULL OR batch_id > last_good_batch_id")
    found = since.groupBy(*code).agg(
        F.max("batch_id").alias("batch_id"), F.max_by("last", "batch_id").alias("last"),
        F.sum("records").alias("failures"), F.max("last_good_batch_id").alias("last_good_batch_id"))
    return found.select(*code, "batch_id", "last.year", "last.month", "last.reason", "failures", "last_good_batch_id")


def withdrawn_schedules(listing_responses: DataFrame, evaluated: DataFrame, shows: DataFrame) -> DataFrame:
    """Schedules that were synced once but that no month's newest readable listing holds any more.

    A schedule that moved to another month is still listed there.  A listing that cannot be
    read says nothing, so the readable one before it stays in force.
    """
    data = F.try_variant_get(P.parse(F.col("body")), "$.data", "array<variant>")
    request, code = ["schedule_type", "year", "month"], ["schedule_type", "reference_code"]
    newest = listing_responses.where((F.col("status") == 200) & data.isNotNull()).groupBy(*request).agg(F.max("batch_id").alias("batch_id"))
    entries = ingest.drop_blank_codes(scan_listings(listing_responses))
    current = entries.join(newest, [*request, "batch_id"], "left_semi").select(*code).distinct()
    valid = evaluated.where("outcome = 'valid'")
    codes = valid.select("schedule_id", *code).distinct()
    listed = codes.join(current, code, "left_semi").select("schedule_id")
    last = entries.groupBy(*code).agg(F.max("batch_id").alias("last_batch_id"))
    gone = codes.join(listed, "schedule_id", "left_anti").join(last, code).groupBy("schedule_id").agg(F.max("last_batch_id").alias("last_batch_id"))
    merged = merge.upsert_shows(shows, ingest.normalize(evaluated))
    return merged.join(gone, "schedule_id").select("schedule_id", "title", "show_date", "event_type", "last_batch_id")


def directory_drift(published: DataFrame, state: State) -> DataFrame:
    """Members whose name in the published directory is not the stored one, and those it lacks."""
    ours = published.select("member_id", F.col("name").alias("published_name"))
    stored = state.members.select("member_id", F.col("name").alias("stored_name"))
    renamed = ours.join(stored, "member_id", "left").where(~F.col("published_name").eqNullSafe(F.col("stored_name")))
    needed = directory_members(state.members, state.show_members, state.shows)
    missing = needed.join(ours, "member_id", "left_anti")
    return renamed.select("member_id", F.lit(True).alias("published"), "published_name", "stored_name").unionByName(
        missing.select("member_id", F.lit(False).alias("published"), F.lit(None).cast("string").alias("published_name"),
                       F.col("name").alias("stored_name")))


def delivery_status(messages: DataFrame, attempts: DataFrame) -> DataFrame:
    """Each message of the outbox with what became of the tries to send it.

    A message is delivered as soon as one try succeeded, whatever happened before or after;
    tries that were logged twice count once.
    """
    sent = F.when(F.col("status").between(200, 299), F.col("attempted_at"))
    tries = attempts.distinct().groupBy("batch_id", "message_no").agg(
        F.count(F.lit(1)).alias("attempts"), F.min(sent).alias("delivered_at"))
    delivery = F.when(F.col("delivered_at").isNotNull(), "delivered").when(F.col("attempts") > 0, "failed").otherwise("pending")
    return messages.join(tries, ["batch_id", "message_no"], "left").select(
        "batch_id", "message_no", "kind", "content", delivery.alias("delivery"),
        F.coalesce("attempts", F.lit(0)).cast("bigint").alias("attempts"), "delivered_at")
