"""Runnable jobs: each takes a SparkSession and the folder holding the tables, and returns a DataFrame.

The folder holds ``listing_responses``, ``detail_responses``, ``shows``, ``show_members``,
``members`` and ``event_reviews`` as ``<name>.parquet``.  Jobs with side effects write
into a fresh folder under the session's shared folder (``spark.checkpoint.dir``) unless
given one, and return what they read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from rostersync import schemas as S
from rostersync.operators import appearances as _app
from rostersync.operators import audit, diff, graph, history, ingest, merge, model, publish, recaps, report, sketches, upkeep, versions
from rostersync.plans import publish as _publishing
from rostersync.plans import restore as _restore
from rostersync.plans import sync as run
from rostersync.streaming import landed as _landed_streams
from rostersync.streaming import sync as _sync_stream
from rostersync.session import work_dir
from rostersync.sources import documents, landed
from rostersync.sources.state import STATE_TABLES, State, StateLog
from rostersync.sources.state import write_state as _commit_state
from rostersync.sources.tables import Tables


def _state(t: Tables) -> State:
    return State(shows=t.shows, members=t.members, show_members=t.show_members)


def _valid(t: Tables) -> DataFrame:
    return ingest.normalize(ingest.evaluate_landed(t.listing_responses, t.detail_responses))


def _evaluated(t: Tables) -> DataFrame:
    """Evaluated records, written once for jobs that use them more than once, so each detail is parsed once."""
    path = work_dir(t.spark, "records")
    ingest.evaluate_landed(t.listing_responses, t.detail_responses).write.parquet(path)
    return t.spark.read.parquet(path)


def _changes(t: Tables, date_compare: str = "instant") -> DataFrame:
    return diff.changes(ingest.normalize(_evaluated(t)), t.shows, t.show_members, date_compare)


# ---- landed responses -------------------------------------------------------------------

def scan_listings(spark: SparkSession, root: str) -> DataFrame:
    """Listing responses decoded into one row per listed entry."""
    return landed.scan_listings(Tables.open(spark, root).listing_responses)


def select_period(spark: SparkSession, root: str, year: int = 2025, month: int = 3) -> DataFrame:
    """Listing entries of one requested month."""
    return ingest.select_period(scan_listings(spark, root), year, month)


def drop_blank_codes(spark: SparkSession, root: str) -> DataFrame:
    """Listing entries with a non-empty code."""
    return ingest.drop_blank_codes(scan_listings(spark, root))


def union_feeds(spark: SparkSession, root: str) -> DataFrame:
    """Show and event records in one processing order, numbered by ``seq_no``."""
    return ingest.union_feeds(scan_listings(spark, root))


def scan_details(spark: SparkSession, root: str) -> DataFrame:
    """Detail responses with their error mark and data object."""
    return landed.scan_details(Tables.open(spark, root).detail_responses)


def detail_response_dedup(spark: SparkSession, root: str) -> DataFrame:
    """One chosen detail response per request key, with how many landed."""
    return ingest.choose_details(Tables.open(spark, root).detail_responses)


def attach_details(spark: SparkSession, root: str) -> DataFrame:
    """Each record with its chosen detail response."""
    t = Tables.open(spark, root)
    records = ingest.to_records(landed.scan_listings(t.listing_responses))
    return ingest.attach_details(records, ingest.choose_details(t.detail_responses)).select(
        *S.RECORD_KEY, "schedule_type", "reference_code", "has_detail", "status", "body"
    )


def in_scope(spark: SparkSession, root: str) -> DataFrame:
    """Records that the sync considers: all shows, and events held in the theatre."""
    t = Tables.open(spark, root)
    return ingest.in_scope(ingest.evaluate_landed(t.listing_responses, t.detail_responses)).select(
        *S.RECORD_KEY, "schedule_type", "reference_code"
    )


def split_rejects(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Rejected records with the first reason that applies, written to a rejects table."""
    t = Tables.open(spark, root)
    _, rejects = ingest.split_rejects(ingest.evaluate_landed(t.listing_responses, t.detail_responses))
    out = out or work_dir(spark, "rejects")
    rejects.write.mode("errorifexists").parquet(out)
    return spark.read.parquet(out)


def normalize_details(spark: SparkSession, root: str) -> DataFrame:
    """Valid records of both kinds in one schema."""
    return _valid(Tables.open(spark, root))


def explode_roster(spark: SparkSession, root: str) -> DataFrame:
    """One row per roster member of each valid record."""
    return ingest.explode_roster(_valid(Tables.open(spark, root)))


# ---- diff -------------------------------------------------------------------------------

def roster_sets(spark: SparkSession, root: str) -> DataFrame:
    """Stored member set of each linked schedule."""
    return diff.roster_sets(Tables.open(spark, root).show_members)


def attach_stored(spark: SparkSession, root: str) -> DataFrame:
    """Valid records with their stored row and member set."""
    t = Tables.open(spark, root)
    return diff.attach_stored(_valid(t), t.shows, t.show_members).select(
        *S.RECORD_KEY, "schedule_id", "exists", "stored_title", "stored_date", "stored_type", "stored_member_ids"
    )


def previous_version(spark: SparkSession, root: str) -> DataFrame:
    """Valid records with the version they are compared with."""
    t = Tables.open(spark, root)
    return diff.previous_version(ingest.normalize(_evaluated(t)), t.shows, t.show_members).select(
        *S.RECORD_KEY, "schedule_id", "base_source", "base_title", "base_date", "base_member_ids"
    )


def roster_delta(spark: SparkSession, root: str) -> DataFrame:
    """Members added and removed by each valid record."""
    t = Tables.open(spark, root)
    return diff.roster_delta(diff.previous_version(ingest.normalize(_evaluated(t)), t.shows, t.show_members)).select(
        *S.RECORD_KEY, "schedule_id", "added", "removed", "roster_changed"
    )


def classify_changes(spark: SparkSession, root: str) -> DataFrame:
    """Each valid record classified as new, updated or unchanged."""
    return _changes(Tables.open(spark, root)).select(
        *S.RECORD_KEY, "schedule_id", "schedule_type", "code", "status", "old_title", "title", "old_date",
        "show_date", "date_raw", "title_changed", "date_changed", "roster_changed",
    )


def classify_changes_text_dates(spark: SparkSession, root: str) -> DataFrame:
    """Classification under the original text comparison of dates."""
    return _changes(Tables.open(spark, root), "text").select(
        *S.RECORD_KEY, "schedule_id", "status", "title_changed", "date_changed", "roster_changed"
    )


def new_schedules(spark: SparkSession, root: str) -> DataFrame:
    """First valid record of each schedule not yet stored."""
    t = Tables.open(spark, root)
    return diff.new_schedules(_valid(t), t.shows)


def has_changes(spark: SparkSession, root: str) -> DataFrame:
    """One row: did the run find anything new or updated?"""
    return diff.has_changes(_changes(Tables.open(spark, root)))


def new_counts_by_month(spark: SparkSession, root: str) -> DataFrame:
    """New schedules per month of their own date text."""
    return diff.new_counts_by_month(new_schedules(spark, root))


# ---- merge and report ---------------------------------------------------------------------

def last_write_wins(spark: SparkSession, root: str) -> DataFrame:
    """The last valid record of each schedule id."""
    return merge.last_write_wins(_valid(Tables.open(spark, root)))


def _merged_state(spark: SparkSession, root: str, out: str | None) -> State:
    t = Tables.open(spark, root)
    return _run(spark, t, out or work_dir(spark, "merge")).state


def upsert_shows(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """The shows table after merging the whole input as one run, read from the written snapshot."""
    return _merged_state(spark, root, out).shows


def replace_rosters(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """The link table after merging the whole input as one run, read from the written snapshot."""
    return _merged_state(spark, root, out).show_members


def upsert_members(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """The members table after merging the whole input as one run, read from the written snapshot."""
    return _merged_state(spark, root, out).members


def update_messages(spark: SparkSession, root: str) -> DataFrame:
    """One message per updated record."""
    return report.update_messages(_changes(Tables.open(spark, root)))


def new_data_digest(spark: SparkSession, root: str) -> DataFrame:
    """The digest of schedules added by the run."""
    return report.new_data_digest(new_counts_by_month(spark, root))


def outbox(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Notification rows of the whole input as one run, written after the state is committed."""
    t = Tables.open(spark, root)
    result = _run(spark, t, out or work_dir(spark, "sync"))
    return result.outbox.select("message_no", "kind", "content", "payload")


# ---- publish ------------------------------------------------------------------------------

def since_cutoff(spark: SparkSession, root: str, cutoff=publish.DEFAULT_CUTOFF) -> DataFrame:
    """Stored schedules at or after the cutoff."""
    return publish.since(Tables.open(spark, root).shows, cutoff)


def denormalize(spark: SparkSession, root: str) -> DataFrame:
    """Shows joined to links and members."""
    t = Tables.open(spark, root)
    return publish.denormalize(t.shows, t.show_members, t.members)


def member_arrays(spark: SparkSession, root: str) -> DataFrame:
    """Known member ids per stored schedule."""
    t = Tables.open(spark, root)
    return publish.member_arrays(t.shows, t.show_members, t.members)


def published_rows(spark: SparkSession, root: str, cutoff=publish.DEFAULT_CUTOFF) -> DataFrame:
    """Every schedule since the cutoff as the monthly files publish it."""
    t = Tables.open(spark, root)
    return publish.published_rows(t.shows, t.show_members, t.members, cutoff).drop("show_date")


def order_schedules(spark: SparkSession, root: str, cutoff=publish.DEFAULT_CUTOFF) -> DataFrame:
    """Published schedules numbered within their month."""
    t = Tables.open(spark, root)
    rows = publish.published_rows(t.shows, t.show_members, t.members, cutoff)
    return publish.order_schedules(rows).select("year_month", "position", "schedule_id", "show_date")


def _lines(t: Tables, cutoff=publish.DEFAULT_CUTOFF) -> DataFrame:
    rows = publish.published_rows(t.shows, t.show_members, t.members, cutoff)
    return publish.month_lines(publish.order_schedules(rows))


def month_documents(spark: SparkSession, root: str, cutoff=publish.DEFAULT_CUTOFF) -> DataFrame:
    """One compact JSON document per published month."""
    t = Tables.open(spark, root)
    return publish.month_documents(publish.published_rows(t.shows, t.show_members, t.members, cutoff))


def month_documents_jsonl(spark: SparkSession, root: str, cutoff=publish.DEFAULT_CUTOFF, out: str | None = None) -> DataFrame:
    """Months as JSON Lines: one line per schedule, many files per month, lines in position order.

    The lines are kept as a table (with month and position) and published as text files
    under ``<out>/jsonl/year_month=<yyyy-MM>/``.
    """
    lines = _lines(Tables.open(spark, root), cutoff)
    out = out or work_dir(spark, "jsonl")
    ordered = lines.repartitionByRange("year_month", "position").sortWithinPartitions("year_month", "position")
    ordered.write.mode("errorifexists").partitionBy("year_month").parquet(f"{out}/table")
    table = spark.read.schema(lines.schema).parquet(f"{out}/table")
    (
        table.repartitionByRange("year_month", "position").sortWithinPartitions("year_month", "position")
        .select("year_month", "line").write.mode("errorifexists").partitionBy("year_month").text(f"{out}/jsonl")
    )
    return table.select("year_month", "position", "schedule_id", "line")


def write_month_documents(spark: SparkSession, root: str, target: str | None = None, cutoff=publish.DEFAULT_CUTOFF) -> DataFrame:
    """Write each month's document to ``<target>/<yyyy-MM>.json``; returns the files read back."""
    target = target or work_dir(spark, "documents")
    docs = month_documents(spark, root, cutoff)
    written = documents.write_month_documents(docs, target)
    if not written:
        return spark.createDataFrame([], "file_name string, content string")
    return documents.read_documents_text(spark, target, [w[:-5] for w in written])


def member_directory(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """The published id-to-name directory, written as ``members.json``."""
    t = Tables.open(spark, root)
    directory = publish.member_directory(publish.directory_members(t.members, t.show_members, t.shows))
    target = target or work_dir(spark, "directory")
    documents.write_member_directory(directory, target)
    text = spark.read.text(f"{target}/members.json", wholetext=True)
    written = F.regexp_replace("value", "\n$", "")
    return text.select(
        written.alias("directory"), F.size(F.from_json(written, "map<string,string>")).cast("int").alias("members")
    )


def read_month_documents(spark: SparkSession, root: str) -> DataFrame:
    """Documents written from the stored tables, decoded back into rows."""
    target = work_dir(spark, "documents")
    write_month_documents(spark, root, target)
    return documents.read_month_documents(spark, target)


def read_member_directory(spark: SparkSession, root: str) -> DataFrame:
    """The directory written from the stored tables, decoded back into rows."""
    target = work_dir(spark, "directory")
    member_directory(spark, root, target)
    return documents.read_member_directory(spark, f"{target}/members.json")


# ---- audits of landed responses and stored tables -------------------------------------------


def hot_codes(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The reference codes with the most landed detail responses."""
    return audit.hot_codes(Tables.open(spark, root).detail_responses, k)


def fetch_status_summary(spark: SparkSession, root: str) -> DataFrame:
    """Responses per batch, endpoint, type and HTTP status."""
    t = Tables.open(spark, root)
    return audit.fetch_status_summary(t.listing_responses, t.detail_responses)


def duplicate_responses(spark: SparkSession, root: str) -> DataFrame:
    """Request keys that landed more than one response."""
    return audit.duplicate_responses(Tables.open(spark, root).detail_responses)


def late_responses(spark: SparkSession, root: str, limit=None) -> DataFrame:
    """Batches whose detail responses landed long after the batch started."""
    t = Tables.open(spark, root)
    if limit is None:
        return audit.late_responses(t.listing_responses, t.detail_responses)
    return audit.late_responses(t.listing_responses, t.detail_responses, limit)


def listing_detail_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Listed versus landed request keys per batch and type."""
    t = Tables.open(spark, root)
    records = ingest.to_records(landed.scan_listings(t.listing_responses))
    return audit.listing_detail_reconciliation(records, t.detail_responses)


def reject_report(spark: SparkSession, root: str) -> DataFrame:
    """Rejected records per batch, type and reason."""
    return audit.reject_report(split_rejects(spark, root))


def detail_field_profile(spark: SparkSession, root: str) -> DataFrame:
    """Which data members the landed details carry, how often null, and their JSON kinds."""
    return audit.detail_field_profile(Tables.open(spark, root).detail_responses)


def state_quality_report(spark: SparkSession, root: str) -> DataFrame:
    """Defect counts of the stored tables."""
    t = Tables.open(spark, root)
    return audit.state_quality_report(t.shows, t.show_members, t.members)


def dangling_links(spark: SparkSession, root: str) -> DataFrame:
    """Stored links to members or schedules that are not stored."""
    t = Tables.open(spark, root)
    return audit.dangling_links(t.show_members, t.members, t.shows)


def duplicate_links(spark: SparkSession, root: str) -> DataFrame:
    """Stored links held more than once."""
    return audit.duplicate_links(Tables.open(spark, root).show_members)


def members_never_linked(spark: SparkSession, root: str) -> DataFrame:
    """Stored members in no stored roster."""
    t = Tables.open(spark, root)
    return audit.members_never_linked(t.members, t.show_members)


def code_drift(spark: SparkSession, root: str) -> DataFrame:
    """Stored schedules listed under another code."""
    t = Tables.open(spark, root)
    return audit.code_drift(_valid(t), t.shows)


def id_collisions(spark: SparkSession, root: str) -> DataFrame:
    """Schedule ids used by both a show and an event."""
    t = Tables.open(spark, root)
    return audit.id_collisions(_valid(t), t.shows)


def member_name_drift(spark: SparkSession, root: str) -> DataFrame:
    """Members whose feed name differs from the stored directory."""
    t = Tables.open(spark, root)
    return audit.member_name_drift(ingest.explode_roster(_valid(t)), t.members)


# ---- change history over all landed batches --------------------------------------------------

def schedule_change_history(spark: SparkSession, root: str) -> DataFrame:
    """How often the feed changed each schedule's title, date and roster."""
    return history.schedule_change_history(_changes(Tables.open(spark, root)))


def title_flip_flops(spark: SparkSession, root: str) -> DataFrame:
    """Schedules whose title changed back to an earlier value."""
    t = Tables.open(spark, root)
    return history.title_flip_flops(_changes(t), t.shows)


def date_moves(spark: SparkSession, root: str) -> DataFrame:
    """Every change of a schedule's date and how far it moved."""
    return history.date_moves(_changes(Tables.open(spark, root)))


def roster_churn_by_month(spark: SparkSession, root: str) -> DataFrame:
    """Roster updates per schedule month."""
    return history.roster_churn_by_month(_changes(Tables.open(spark, root)))


def member_roster_moves(spark: SparkSession, root: str) -> DataFrame:
    """How often each member was added to or removed from rosters."""
    return history.member_roster_moves(_changes(Tables.open(spark, root)))


# ---- member appearances in the stored state ----------------------------------------------------

def _appearances(t: Tables) -> DataFrame:
    return _app.appearances(t.shows, t.show_members)


def member_monthly_appearances(spark: SparkSession, root: str) -> DataFrame:
    """Appearances per member and month, split into shows and events."""
    return _app.member_monthly_appearances(_appearances(Tables.open(spark, root)))


def top_members_by_month(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    """The k most appearing members of each month."""
    return _app.top_members_by_month(_appearances(Tables.open(spark, root)), k)


def member_first_last_appearance(spark: SparkSession, root: str) -> DataFrame:
    """Each member's first and last appearance and total."""
    t = Tables.open(spark, root)
    return _app.member_first_last_appearance(_appearances(t), t.members)


def member_appearance_streaks(spark: SparkSession, root: str) -> DataFrame:
    """Each member's longest run of consecutive months with an appearance."""
    return _app.member_appearance_streaks(_appearances(Tables.open(spark, root)))


def roster_size_by_month(spark: SparkSession, root: str) -> DataFrame:
    """Schedules per month and the sizes of their rosters."""
    t = Tables.open(spark, root)
    return _app.roster_size_by_month(t.shows, t.show_members)


def empty_roster_schedules(spark: SparkSession, root: str) -> DataFrame:
    """Stored schedules without linked members."""
    t = Tables.open(spark, root)
    return _app.empty_roster_schedules(t.shows, t.show_members)


def type_mix_by_month(spark: SparkSession, root: str) -> DataFrame:
    """Stored shows and events per month."""
    return _app.type_mix_by_month(Tables.open(spark, root).shows)


def member_type_roster_mix(spark: SparkSession, root: str) -> DataFrame:
    """Appearances per month by stored member type."""
    t = Tables.open(spark, root)
    return _app.member_type_roster_mix(_appearances(t), t.members)


# ---- end-to-end runs ----------------------------------------------------------------------------


def _first_batch(t: Tables) -> int | None:
    """The smallest batch with a valid record, looked for in growing ranges of batches."""
    batches = [r["batch_id"] for r in t.listing_responses.select("batch_id").distinct().sort("batch_id").collect()]
    start, size = 0, 16
    while start < len(batches):
        low, high = batches[start], batches[min(start + size, len(batches)) - 1]
        here = F.col("batch_id").between(low, high)
        evaluated = ingest.evaluate_landed(t.listing_responses.where(here), t.detail_responses.where(here))
        found = evaluated.where("outcome = 'valid'").agg(F.min("batch_id")).first()[0]
        if found is not None:
            return found
        start, size = start + size, 2 * size
    return batches[0] if batches else None


def _median_batch(t: Tables) -> int | None:
    """The median batch_id of the listing responses, the lower one on ties."""
    counts = t.listing_responses.groupBy("batch_id").agg(F.count(F.lit(1)).alias("rows")).sort("batch_id").collect()
    half, seen = sum(row["rows"] for row in counts) / 2, 0
    for row in counts:
        seen += row["rows"]
        if seen >= half:
            return row["batch_id"]
    return None


def _run(spark: SparkSession, t: Tables, out: str, name: str = "all", batches=None, publish=None) -> run.RunResult:
    """One run over the listing rows of ``batches`` (a column predicate on batch_id) or all of them."""
    listings, details = t.listing_responses, t.detail_responses
    if batches is not None:
        listings, details = listings.where(batches), details.where(batches)
    return run.execute_run(spark, listings, details, _state(t), out, name, publish=publish)


def sync_batch(spark: SparkSession, root: str, b: int | None = None, out: str | None = None) -> DataFrame:
    """Apply one landed batch to the newest state under ``out``; returns its change rows.

    Writes rejects, the new state and the outbox.  Applied again, a batch reports nothing
    as new, and only what has landed since adds to the state and the outbox.
    """
    t = Tables.open(spark, root)
    b = _first_batch(t) if b is None else b
    result = _run(spark, t, out or work_dir(spark, "sync"), f"batch-{b}", F.col("batch_id") == b)
    return result.changes.select(*S.RECORD_KEY, "schedule_id", "status", "title_changed", "date_changed", "roster_changed")


def sync_backfill(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Apply every landed batch as one run; per batch, what happened to its records."""
    t = Tables.open(spark, root)
    result = _run(spark, t, out or work_dir(spark, "backfill"))
    batches = t.listing_responses.select("batch_id").distinct()
    return run.batch_outcomes(result.records, result.changes, batches)


def publish_if_changed(spark: SparkSession, root: str, target: str | None = None, out: str | None = None,
                       cutoff=publish.DEFAULT_CUTOFF) -> DataFrame:
    """Sync the whole input as one run, then rewrite month documents only if anything changed."""
    t = Tables.open(spark, root)
    out = out or work_dir(spark, "publish")
    written = [spark.createDataFrame([], "year_month string, document string")]

    folder = target or f"{out}/documents"
    _run(spark, t, out, publish=lambda before, after: written.append(_publishing.publish_months(before, after, folder, cutoff)))
    return written[-1]


def daily_run(spark: SparkSession, root: str, b: int | None = None, out: str | None = None) -> DataFrame:
    """The scheduled job for one landed batch: sync, notify, and republish when anything changed."""
    t = Tables.open(spark, root)
    b = _first_batch(t) if b is None else b
    out = out or work_dir(spark, "daily")
    result = _run(spark, t, out, f"batch-{b}", F.col("batch_id") == b,
                  lambda before, after: _publishing.publish_months(before, after, f"{out}/documents"))
    return result.outbox.select("message_no", "kind", "content")


def state_as_of_batch(spark: SparkSession, root: str, b: int | None = None, out: str | None = None) -> DataFrame:
    """The shows table as it stood after batch ``b`` (default: the median batch).

    It is read from the commit of that batch under ``out``; without one, all batches up to
    ``b`` are applied first.
    """
    t = Tables.open(spark, root)
    b = _median_batch(t) if b is None else b
    log = StateLog(spark, out or work_dir(spark, "history"))
    commit = log.find(f"batch-{b}") or log.find(f"through-{b}")
    if commit is None:
        return _run(spark, t, log.root, f"through-{b}", F.col("batch_id") <= b).state.shows
    return log.state(commit, _state(t)).shows


def changed_months(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Months whose published document a run over the whole input changes."""
    t = Tables.open(spark, root)
    out = out or work_dir(spark, "changed")
    result = _run(spark, t, out)
    return _publishing.changed_months(result.before, result.state)


# ---- streams ----------------------------------------------------------------------------------


def listing_stream_ingest(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Stream landed listings into a decoded entry table, once per entry across restarts."""
    out = out or work_dir(spark, "listing-stream")
    return _landed_streams.listing_stream_ingest(spark, root, f"{out}/entries", f"{out}/checkpoint")


def detail_stream_dedup(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Stream landed detail responses into a table without identical repeats."""
    out = out or work_dir(spark, "detail-stream")
    return _landed_streams.detail_stream_dedup(spark, root, f"{out}/details", f"{out}/checkpoint")


def response_volume_windows(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Hourly counts of landed detail responses by type and status class, from a stream."""
    out = out or work_dir(spark, "volume-stream")
    return _landed_streams.response_volume_windows(spark, root, f"{out}/counts", f"{out}/checkpoint")


def sync_stream(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Apply landed listing batches as they arrive; returns the shows table after all of them."""
    t = Tables.open(spark, root)
    out = out or work_dir(spark, "sync-stream")
    state = _sync_stream.sync_stream(spark, root, t.detail_responses, _state(t), out, f"{out}/checkpoint")
    return state.shows


# ---- co-appearance graph, sketches and the review-trained model ----------------------------------


def member_co_appearance_pairs(spark: SparkSession, root: str, min_shared: int = 2) -> DataFrame:
    """Pairs of members who performed together, with shared schedules and Jaccard similarity."""
    return graph.co_appearance_pairs(_appearances(Tables.open(spark, root)), min_shared)


def co_appearance_components(spark: SparkSession, root: str, min_shared: int = 3) -> DataFrame:
    """Clusters of members connected by repeated joint appearances."""
    return graph.components_with_sizes(_appearances(Tables.open(spark, root)), min_shared)


def member_rank(spark: SparkSession, root: str) -> DataFrame:
    """Members ranked by weighted co-appearance centrality."""
    return graph.weighted_rank(_appearances(Tables.open(spark, root)))


def approx_distinct_members_by_month(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct members appearing per month."""
    return sketches.approx_distinct_members_by_month(_appearances(Tables.open(spark, root)))


def approx_roster_size_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate roster size quantiles per month."""
    t = Tables.open(spark, root)
    return sketches.approx_roster_size_quantiles(t.shows, t.show_members)


def approx_heavy_codes(spark: SparkSession, root: str) -> DataFrame:
    """Codes that dominate the landed detail responses, from one pass of small summaries."""
    return sketches.approx_heavy_codes(Tables.open(spark, root).detail_responses)


def approx_similar_members(spark: SparkSession, root: str) -> DataFrame:
    """Member pairs with very similar schedule sets, found by MinHash LSH."""
    return sketches.approx_similar_members(_appearances(Tables.open(spark, root)))


def in_theater_flag_model(spark: SparkSession, root: str) -> DataFrame:
    """Probability that each event took place in the theatre, and events the source likely mislabels."""
    t = Tables.open(spark, root)
    return model.in_theater_flag_model(t.detail_responses, t.event_reviews)


def batch_outbox(spark: SparkSession, root: str) -> DataFrame:
    """Notification rows per landed batch, as each batch's own run would send them."""
    return report.outbox_by_batch(_changes(Tables.open(spark, root)))


def listing_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Months in the landed range that no readable listing covers, per schedule type."""
    return audit.listing_gaps(Tables.open(spark, root).listing_responses)


def write_state(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Commit the stored tables as the newest state under ``out``; returns the row count of each
    table as read back from that commit."""
    t = Tables.open(spark, root)
    log = StateLog(spark, out or work_dir(spark, "state"))
    written = log.state(_commit_state(_state(t), log.root), _state(t))
    counts = [getattr(written, name).agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("table_name"), "rows") for name in STATE_TABLES]
    return counts[0].unionByName(counts[1]).unionByName(counts[2])


def load_state(spark: SparkSession, root: str, state_root: str | None = None) -> DataFrame:
    """The shows table of the newest state under ``state_root``; without a root, of the stored tables
    once they are committed to a new one."""
    t = Tables.open(spark, root)
    if state_root is None:
        state_root = work_dir(spark, "state")
        _commit_state(_state(t), state_root)
    return StateLog(spark, state_root).newest(_state(t)).shows


def publish_static_api(spark: SparkSession, root: str, target: str | None = None, out: str | None = None,
                       cutoff=publish.DEFAULT_CUTOFF) -> DataFrame:
    """Sync the whole input as one run and, if it changed anything, publish all files that readers fetch."""
    t = Tables.open(spark, root)
    out = out or work_dir(spark, "site-run")
    written = [spark.createDataFrame([], "path string, content string, entries bigint")]
    _run(spark, t, out, publish=lambda before, after: written.append(_publishing.publish_site(before, after, target or f"{out}/site", cutoff)))
    return written[-1]


def sync_month(spark: SparkSession, root: str, year: int = 2025, month: int = 3, out: str | None = None) -> DataFrame:
    """Sync one requested month from all its landed listings, notify, and republish the site if anything changed.

    Per schedule: whether it is new or updated, how many of its records changed it, and its merged row.
    """
    t = Tables.open(spark, root)
    out = out or work_dir(spark, "month")
    result = run.execute_run(
        spark, t.listing_responses.where((F.col("year") == year) & (F.col("month") == month)), t.detail_responses, _state(t),
        out, f"month-{year:04d}-{month:02d}", publish=lambda before, after: _publishing.publish_site(before, after, f"{out}/site"))
    updates = F.count(F.when(F.col("status") == "updated", 1))
    status = F.when(F.max((F.col("status") == "new").cast("int")) == 1, "new").when(updates > 0, "updated").otherwise("unchanged")
    found = result.changes.groupBy("schedule_id").agg(status.alias("status"), updates.alias("updates"))
    return found.join(result.state.shows, "schedule_id").join(diff.roster_sets(result.state.show_members), "schedule_id", "left").select(
        "schedule_id", "status", "updates", "reference_code", "title", "show_date", "event_type",
        F.coalesce("member_ids", diff.empty_ids()).alias("member_ids"))


def member_directory_drift(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Members whose name in the published directory is out of date after a run over the whole input."""
    published = read_member_directory(spark, root)
    result = _run(spark, Tables.open(spark, root), out or work_dir(spark, "drift"))
    return upkeep.directory_drift(published, result.state)


def _batch_outbox(spark: SparkSession, t: Tables, out: str) -> DataFrame:
    """Apply every landed batch as its own run; the outbox that they leave."""
    run.apply_batches(spark, t.listing_responses, t.detail_responses, _state(t), out, "landed")
    return run.read_outbox(spark, out).where(F.col("run").startswith("batch-"))


def outbox_delivery_status(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Every batch's notifications with what became of the sender's tries to deliver them."""
    t = Tables.open(spark, root)
    return upkeep.delivery_status(_batch_outbox(spark, t, out or work_dir(spark, "delivery")), t.delivery_attempts)


def messages_to_send(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """The notifications that a sender still has to deliver, with their payload."""
    t = Tables.open(spark, root)
    messages = _batch_outbox(spark, t, out or work_dir(spark, "delivery"))
    open_ = upkeep.delivery_status(messages, t.delivery_attempts).where("delivery != 'delivered'")
    return messages.join(open_.select("batch_id", "message_no", "attempts"), ["batch_id", "message_no"]).select(
        "batch_id", "message_no", "payload", "attempts")


def refetch_queue(spark: SparkSession, root: str) -> DataFrame:
    """Listed codes whose last record could not be synced."""
    t = Tables.open(spark, root)
    return upkeep.refetch_queue(ingest.evaluate_landed(t.listing_responses, t.detail_responses))


def withdrawn_schedules(spark: SparkSession, root: str) -> DataFrame:
    """Synced schedules that the source no longer lists."""
    t = Tables.open(spark, root)
    return upkeep.withdrawn_schedules(t.listing_responses, _evaluated(t), t.shows)


def schedule_versions(spark: SparkSession, root: str) -> DataFrame:
    """Every version of every schedule with the batches between which it was in force."""
    t = Tables.open(spark, root)
    path = work_dir(spark, "changes")
    _changes(t).select(*S.RECORD_KEY, "schedule_id", "status", "title", "show_date", "member_ids").write.parquet(path)
    return versions.schedule_versions(spark.read.parquet(path), t.shows, t.show_members)


def snapshot_diff(spark: SparkSession, root: str, before: int | None = None, after: int | None = None, out: str | None = None) -> DataFrame:
    """Rows that differ between two commits under ``out``; 0 stands for the given stored tables.

    By default the whole input is applied as one run, and the state before it compared with that after it.
    """
    t = Tables.open(spark, root)
    log = StateLog(spark, out or work_dir(spark, "audit"))
    if after is None:
        result = _run(spark, t, log.root)
        before, after = result.commit.number - 1 if before is None else before, result.commit.number
    commits = {0: None} | {c.number: c for c in log.commits()}
    return versions.state_diff(*(log.state(commits[number], _state(t)) for number in (before or 0, after)))


def member_year_recap(spark: SparkSession, root: str) -> DataFrame:
    """Each member's year: appearances, title performed most, most frequent partner."""
    t = Tables.open(spark, root)
    return recaps.member_year_recap(t.shows, t.show_members, t.members)


def title_recap(spark: SparkSession, root: str) -> DataFrame:
    """Each title's history on stage, however it was spelt."""
    t = Tables.open(spark, root)
    return recaps.title_recap(t.shows, t.show_members)


def restore_state(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Rebuild the stored tables from the files published from them, and commit them under ``out``."""
    out = out or work_dir(spark, "restore")
    write_month_documents(spark, root, f"{out}/{documents.MONTHS}")
    member_directory(spark, root, f"{out}/{documents.DIRECTORY}")
    restored = _restore.restored_state(
        documents.read_month_documents(spark, f"{out}/{documents.MONTHS}"),
        documents.read_member_directory(spark, f"{out}/{documents.DIRECTORY}/members.json"))
    log = StateLog(spark, f"{out}/state")
    return _restore.schedules_with_members(log.state(_commit_state(restored, log.root), restored))


def unpublish_misflagged_events(spark: SparkSession, root: str, target: str | None = None, out: str | None = None) -> DataFrame:
    """After a run over the whole input, take events that reviews place elsewhere out of the published months."""
    t = Tables.open(spark, root)
    out = out or work_dir(spark, "reviewed")
    state = _run(spark, t, out).state
    elsewhere = t.event_reviews.where("NOT held_in_theater").select(F.col("event_id").alias("schedule_id")).distinct()
    return _publishing.unpublish_events(state, elsewhere, target or f"{out}/site")
