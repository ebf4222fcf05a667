"""Publishing after a run: render month documents from a state and write the months that changed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from rostersync.functions.dates import month_key
from rostersync.operators import publish
from rostersync.sources import documents
from rostersync.sources.state import State

EMPTY_DOCUMENT = '{"schedules":[]}'


def render_documents(state: State, cutoff=publish.DEFAULT_CUTOFF, hidden: DataFrame | None = None) -> DataFrame:
    """(year_month, document, schedules) of every published month of a state, without ``hidden`` events."""
    return publish.month_documents(_published(state, cutoff, hidden))


def _published(state: State, cutoff, hidden: DataFrame | None) -> DataFrame:
    rows = publish.published_rows(state.shows, state.show_members, state.members, cutoff)
    return rows if hidden is None else _without(rows, hidden)


def _without(rows: DataFrame, hidden: DataFrame) -> DataFrame:
    # A show can have the id of a hidden event; it stays.
    events = hidden.select("schedule_id", F.lit("E").alias("type_flag"))
    return rows.join(events, ["schedule_id", "type_flag"], "left_anti")


def published_months(state: State, cutoff=publish.DEFAULT_CUTOFF) -> DataFrame:
    """Distinct months with published rows in a state."""
    return publish.since(state.shows, cutoff).select(month_key(F.col("show_date")).alias("year_month")).distinct()


def _with_emptied(docs: DataFrame, months: DataFrame) -> DataFrame:
    """Documents, plus an empty one for each of ``months`` that has none."""
    emptied = months.join(docs.select("year_month"), "year_month", "left_anti")
    return docs.unionByName(emptied.select("year_month", F.lit(EMPTY_DOCUMENT).alias("document"), F.lit(0).alias("schedules")))


def documents_after_run(before: State, after: State, cutoff=publish.DEFAULT_CUTOFF, hidden: DataFrame | None = None) -> DataFrame:
    """Documents of the merged state, plus an empty document for each month the run emptied."""
    return _with_emptied(render_documents(after, cutoff, hidden), published_months(before, cutoff))


def hide_events(events: DataFrame, target: str) -> None:
    """Keep events (schedule_id) out of all month files written to ``target`` from now on."""
    events.select("schedule_id").write.mode("append").parquet(f"{target}/_hidden")


def hidden_events(spark: SparkSession, target: str) -> DataFrame | None:
    """The events that are kept out of the month files in ``target``; None if there never were any."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{target}/_hidden")
    if not folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(folder):
        return None
    return spark.read.schema("schedule_id bigint").parquet(f"{target}/_hidden").distinct()


def publish_site(before: State, after: State, target: str, cutoff=publish.DEFAULT_CUTOFF) -> DataFrame:
    """Write every file that readers fetch: the months from the cutoff on and the member directory.

    Returns one row per file: path, content and ``entries``, the schedules or members in it.
    """
    docs = documents_after_run(before, after, cutoff, hidden_events(after.shows.sparkSession, f"{target}/{documents.MONTHS}"))
    directory = publish.member_directory(publish.directory_members(after.members, after.show_members, after.shows))
    files = documents.write_site(docs, directory, target)
    schedules = F.size(F.try_variant_get(F.parse_json("content"), "$.schedules", "array<variant>"))
    members = F.size(F.from_json("content", "map<string,string>"))
    return files.withColumn("entries", F.when(F.col("path").startswith(documents.MONTHS), schedules).otherwise(members).cast("bigint"))


def unpublish_events(state: State, events: DataFrame, target: str, cutoff=publish.DEFAULT_CUTOFF) -> DataFrame:
    """Take events (schedule_id) out of the months published under ``target``, now and in later publications.

    Only months that hold one of them are written anew.  Returns these with their document,
    how many schedules it has left and the ids taken out.  The stored tables stay as they are.
    """
    rows = publish.published_rows(state.shows, state.show_members, state.members, cutoff)
    removed = rows.where("type_flag = 'E'").join(events.select("schedule_id").distinct(), "schedule_id", "left_semi")
    months = removed.groupBy("year_month").agg(F.array_sort(F.collect_list("schedule_id")).alias("removed_ids"))
    hide_events(events, f"{target}/{documents.MONTHS}")
    left = _without(rows.join(months, "year_month", "left_semi"), events)
    docs = _with_emptied(publish.month_documents(left), months.select("year_month"))
    written = publish_documents(docs, f"{target}/{documents.MONTHS}")
    return written.join(docs.select("year_month", "schedules"), "year_month").join(months, "year_month")


def changed_months(before: State, after: State, cutoff=publish.DEFAULT_CUTOFF) -> DataFrame:
    """Months whose document differs between two states: 'added', 'removed' or 'changed'."""
    b = render_documents(before, cutoff).select("year_month", F.col("document").alias("_b"), F.col("schedules").alias("_bn"))
    a = render_documents(after, cutoff).select("year_month", F.col("document").alias("_a"), F.col("schedules").alias("_an"))
    both = b.join(a, "year_month", "full")
    change = (
        F.when(F.col("_b").isNull(), "added").when(F.col("_a").isNull(), "removed")
        .when(F.col("_a") != F.col("_b"), "changed")
    )
    return both.select(
        "year_month", change.alias("change"),
        F.coalesce("_bn", F.lit(0)).cast("int").alias("before_rows"),
        F.coalesce("_an", F.lit(0)).cast("int").alias("after_rows"),
    ).where(F.col("change").isNotNull())


def publish_documents(docs: DataFrame, target: str) -> DataFrame:
    """Write (year_month, document) rows as month files; returns the written files read back
    as (year_month, document)."""
    spark = docs.sparkSession
    written = documents.write_month_documents(docs, target)
    if not written:
        return spark.createDataFrame([], "year_month string, document string")
    files = documents.read_documents_text(spark, target, [name[: -len(".json")] for name in written])
    return files.select(
        F.regexp_extract("file_name", r"^(\d{4}-\d{2})\.json$", 1).alias("year_month"),
        F.regexp_replace("content", "\n$", "").alias("document"),
    )


def publish_months(before: State, after: State, target: str, cutoff=publish.DEFAULT_CUTOFF) -> DataFrame:
    """Write the month documents after a run to ``target``, without events hidden there."""
    return publish_documents(documents_after_run(before, after, cutoff, hidden_events(after.shows.sparkSession, target)), target)
