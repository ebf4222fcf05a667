"""Change messages and notification rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from rostersync import schemas as S
from rostersync.functions.dates import iso_text, payload_month
from rostersync.operators.ordering import rank_in_order

DIGEST_HEADER = "**[NEW DATA]** Schedules added this sync:"


def update_messages(changed: DataFrame) -> DataFrame:
    """One message per updated record: a header, then title, date, added and removed lines."""
    def ids(c):
        return F.concat(F.lit("{"), F.array_join(c, ", "), F.lit("}"))

    header = F.concat(
        F.lit("**[UPDATE] "), F.col("schedule_type"), F.lit(" "), F.col("code"), F.lit(" ("), F.col("title"), F.lit(")**")
    )
    title_line = F.when(
        F.col("title_changed"),
        F.concat(F.lit("- Title: `"), F.coalesce("old_title", F.lit("None")), F.lit("` -> `"), F.col("title"), F.lit("`")),
    )
    date_line = F.when(
        F.col("date_changed"),
        F.concat(
            F.lit("- Date: `"), F.coalesce(iso_text(F.col("old_date")), F.lit("None")),
            F.lit("` -> `"), F.col("date_raw"), F.lit("`"),
        ),
    )
    added_line = F.when(F.size("added") > 0, F.concat(F.lit("- Members Added (IDs): "), ids(F.col("added"))))
    removed_line = F.when(F.size("removed") > 0, F.concat(F.lit("- Members Removed (IDs): "), ids(F.col("removed"))))
    return changed.where(F.col("status") == "updated").select(
        *S.RECORD_KEY, "schedule_id",
        F.concat_ws("\n", header, title_line, date_line, added_line, removed_line).alias("content"),
    )


def _digest_line() -> F.Column:
    return F.concat(F.lit("- "), F.col("payload_month"), F.lit(": "), F.col("new_count").cast("string"), F.lit(" new schedules"))


def new_data_digest(counts: DataFrame) -> DataFrame:
    """At most one row: the digest of new schedules per payload month, months ascending."""
    lines = F.array_sort(F.collect_list(F.struct(F.col("payload_month"), _digest_line().alias("line"))))
    return (
        counts.agg(F.transform(lines, lambda x: x["line"]).alias("_lines"))
        .select(
            F.concat_ws("\n", F.lit(DIGEST_HEADER), F.array_join("_lines", "\n")).alias("content"),
            F.size("_lines").cast("int").alias("months"),
        )
        .where(F.col("months") > 0)
    )


def _digests_by_batch(changed: DataFrame) -> DataFrame:
    new = changed.where(F.col("status") == "new").groupBy(
        "batch_id", payload_month(F.col("date_raw")).alias("payload_month")
    ).agg(F.count(F.lit(1)).alias("new_count"))
    lines = F.array_sort(F.collect_list(F.struct(F.col("payload_month"), _digest_line().alias("line"))))
    return new.groupBy("batch_id").agg(lines.alias("_lines")).select(
        "batch_id", F.concat_ws("\n", F.lit(DIGEST_HEADER), F.array_join(F.transform("_lines", lambda x: x["line"]), "\n")).alias("content")
    )


def _in_order(digests: DataFrame, updates: DataFrame, per_batch: bool) -> DataFrame:
    """Messages with ``message_no``: digests first, then updates in processing order.  A digest has no
    place in a listing, so its place is all zeros."""
    first = digests.select(
        F.lit(0).alias("kind_rank"),
        *[F.col(c) if c in digests.columns else F.lit(0).cast("bigint" if c == "batch_id" else "int").alias(c) for c in S.RECORD_KEY],
        F.lit("digest").alias("kind"), "content",
    )
    rest = updates.select(F.lit(1).alias("kind_rank"), *S.RECORD_KEY, F.lit("update").alias("kind"), "content")
    order = ["batch_id", "kind_rank", *S.SEGMENT[1:]] if per_batch else ["kind_rank", *S.SEGMENT]
    ranked = rank_in_order(first.unionByName(rest), order, "position", "_no", within=1 if per_batch else 0)
    return ranked.select(
        *S.RECORD_KEY, F.col("_no").cast("int").alias("message_no"), "kind", "content",
        F.to_json(F.struct("content")).alias("payload"),
    )


def run_messages(changed: DataFrame) -> DataFrame:
    """Notification rows of one run, with the record that each update message is about."""
    new = changed.where(F.col("status") == "new").groupBy(payload_month(F.col("date_raw")).alias("payload_month"))
    return _in_order(new_data_digest(new.agg(F.count(F.lit(1)).alias("new_count"))), update_messages(changed), per_batch=False)


def batch_messages(changed: DataFrame) -> DataFrame:
    """Notification rows per landed batch, as if each batch were its own run.

    Within a run that spans batches in order, a record is 'new' exactly when it would be
    new in its own batch's run, so one change log yields every batch's messages.  Each
    batch numbers its messages from 1: the digest first, then updates in processing order.
    """
    return _in_order(_digests_by_batch(changed), update_messages(changed), per_batch=True)


def outbox_by_batch(changed: DataFrame) -> DataFrame:
    """The notification rows of ``batch_messages`` as a sender reads them."""
    return batch_messages(changed).select("batch_id", "message_no", "kind", "content", "payload")


def first_applied(logs: list[DataFrame]) -> DataFrame:
    """Several runs' change logs, oldest first, as one: a record that came in again with the same values
    counts as it did the first time."""
    if len(logs) == 1:
        return logs[0]
    same = [*S.RECORD_KEY, "schedule_id", "code", "title", "date_raw", "member_ids"]
    runs = [log.select(F.struct(*logs[0].columns).alias("_row"), F.lit(i).alias("_run"), *same) for i, log in enumerate(logs)]
    every = runs[0]
    for run in runs[1:]:
        every = every.unionByName(run)
    return every.groupBy(*same).agg(F.min_by("_row", "_run").alias("_row")).select("_row.*")


def keep_numbers(messages: DataFrame, earlier: DataFrame) -> DataFrame:
    """Messages (with their ``run``) numbered so that those already in an outbox keep their number.

    New ones follow after the run's highest number, in order but not always without gaps, so
    a number never comes to stand for another message.
    """
    same = ["run", *S.RECORD_KEY, "kind", "content"]
    known = earlier.select(*same, F.col("message_no").alias("_known"))
    highest = earlier.groupBy("run").agg(F.max("message_no").alias("_highest"))
    joined = messages.join(known, same, "left").join(highest, "run", "left")
    number = F.coalesce("_known", F.coalesce("_highest", F.lit(0)) + F.col("message_no"))
    return joined.withColumn("message_no", number.cast("int")).drop("_known", "_highest")
