"""A sync run: validate, diff, merge and report, written so that a stop at any point loses and repeats nothing.

Order of writes, each attempt into folders of its own:

1. the evaluated records (each chosen detail parsed once), then the rejects and the change
   log (every valid record with baseline, delta and status); everything after reads the
   written change log;
2. the merged tables, and then the commit that makes them the newest state;
3. what follows from a commit: notifications, and published files where a run has any.

A run that stopped before its commit has changed nothing.  One that stopped after it is
finished by the next run on the same root, from its change log, before that run begins.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, functions as F

from rostersync import schemas as S
from rostersync.operators import diff, ingest, report
from rostersync.sources.landed import scan_listings
from rostersync.sources.state import Commit, State, StateLog, merged_state, new_attempt

CHANGE_COLUMNS = [
    *S.RECORD_KEY, "schedule_type", "schedule_id", "code", "status", "old_title", "title", "old_date", "show_date",
    "date_raw", "roster", "member_ids", "added", "removed", "title_changed", "date_changed", "roster_changed",
]
OUTBOX_SCHEMA = ("batch_id bigint, year int, month int, type_rank int, position int, message_no int, kind string, "
                 "content string, payload string, run string")


def write_by(df: DataFrame, keys: list[str], path: str) -> None:
    """Write a table in folders by ``keys``, replacing as a whole those that ``df`` has rows for.

    Rows are dealt out by key, so that each folder gets few files; large keys go to several tasks.
    """
    df.hint("rebalance", *map(F.col, keys)).write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*keys).parquet(path)


def read_outbox(spark: SparkSession, root: str) -> DataFrame:
    """All notifications under a state root.  ``run`` names the run that each belongs to."""
    return spark.read.schema(OUTBOX_SCHEMA).parquet(f"{root}/outbox")


def _write_outbox(log: StateLog, commits: list[Commit], pending: list[Commit]) -> None:
    """The notifications of the pending commits' runs, made from all change logs of the runs so named."""
    names = {c.name for c in pending}
    related = [c for c in commits if c.name in names]
    outboxes = []
    by_attempt: dict[str, list[int]] = {}
    for commit in related:
        if commit.batch is not None:
            by_attempt.setdefault(commit.attempt, []).append(commit.batch)
    if by_attempt:
        logs = [log.changes(attempt).where(F.col("batch_id").isin(batches)) for attempt, batches in by_attempt.items()]
        messages = report.batch_messages(report.first_applied(logs))
        outboxes.append(messages.withColumn("run", F.concat(F.lit("batch-"), F.col("batch_id").cast("string"))))
    for name in sorted({c.name for c in related if c.batch is None}):
        logs = [log.changes(c.attempt) for c in related if c.name == name]
        outboxes.append(report.run_messages(report.first_applied(logs)).withColumn("run", F.lit(name)))
    for messages in outboxes:
        if len(related) > len(pending):
            messages = report.keep_numbers(messages, read_outbox(log.spark, log.root).where(F.col("run").isin(list(names))))
        write_by(messages, ["run"], f"{log.root}/outbox")


def finish_commits(log: StateLog, initial: State, publish: Callable[[State, State], object] | None = None) -> None:
    """Do what follows from the commits that are not marked finished: write their notifications and, if
    they changed anything, call ``publish`` with the state before and after them."""
    commits, done = log.commits(), log.finished()
    pending = [c for c in commits if c.number > done]
    runs = [c for c in pending if c.name != "tables"]
    if runs:
        _write_outbox(log, [c for c in commits if c.name != "tables"], runs)
    if runs and publish is not None:
        logs = [log.changes(attempt) for attempt in dict.fromkeys(c.attempt for c in runs)]
        if any(diff.has_changes(changes).first()["changed"] for changes in logs):
            parent = next((c for c in commits if c.number == pending[0].number - 1), None)
            publish(log.state(parent, initial), log.state(commits[-1], initial))
    if pending:
        log.mark_finished(pending[-1])


@dataclass
class RunResult:
    records: DataFrame
    changes: DataFrame
    rejects: DataFrame
    before: State
    state: State
    outbox: DataFrame
    commit: Commit


def _write_changes(log: StateLog, listing_responses: DataFrame, detail_responses: DataFrame, before: State, attempt: str) -> None:
    """Write an attempt's evaluated records, rejects and change log against the state ``before``."""
    folder = f"{log.root}/runs/{attempt}"
    records = ingest.to_records(scan_listings(listing_responses))
    evaluated = ingest.evaluate(records, ingest.detail_facts(ingest.choose_details(detail_responses)))
    evaluated.write.mode("errorifexists").parquet(f"{folder}/records")
    valid, rejects = ingest.split_rejects(log.spark.read.parquet(f"{folder}/records"))
    changes = diff.changes(valid, before.shows, before.show_members).select(*CHANGE_COLUMNS)
    # Rejects and the change log are independent; write them as concurrent jobs.
    with ThreadPoolExecutor(max_workers=2) as pool:
        writes = [
            pool.submit(table.write.mode("errorifexists").parquet, f"{folder}/{name}")
            for name, table in (("rejects", rejects), ("changes", changes))
        ]
        for write in writes:
            write.result()


def execute_run(
    spark: SparkSession,
    listing_responses: DataFrame,
    detail_responses: DataFrame,
    initial: State,
    root: str,
    name: str = "all",
    after_commit: Callable[[Commit], object] | None = None,
    publish: Callable[[State, State], object] | None = None,
) -> RunResult:
    """Apply the given responses as one run called ``name`` to the newest state under ``root``.

    ``initial`` is the state before the first commit.  A run repeated under its name sees
    what it wrote before, so it reports nothing as new; what it announced keeps its place in
    the outbox, and only records that have come in since add to that.  ``after_commit`` is
    called before notifications are written; ``publish`` as in ``finish_commits``.
    """
    log = StateLog(spark, root)
    finish_commits(log, initial, publish)
    parent = next(reversed(log.commits()), None)
    before, attempt = log.state(parent, initial), new_attempt()
    _write_changes(log, listing_responses, detail_responses, before, attempt)
    changes = log.changes(attempt)
    log.write_tables(merged_state(before, changes), attempt)
    commit = log.commit_tables(parent, name, attempt)
    if after_commit is not None:
        after_commit(commit)
    finish_commits(log, initial, publish)
    folder = f"{log.root}/runs/{attempt}"
    return RunResult(
        records=spark.read.parquet(f"{folder}/records"),
        changes=changes,
        rejects=spark.read.parquet(f"{folder}/rejects"),
        before=before,
        state=log.state(commit, initial),
        outbox=read_outbox(spark, log.root).where(F.col("run") == name),
        commit=commit,
    )


def apply_batches(
    spark: SparkSession,
    listing_responses: DataFrame,
    detail_responses: DataFrame,
    initial: State,
    root: str,
    source: str,
    after_commit: Callable[[Commit], object] | None = None,
    publish: Callable[[State, State], object] | None = None,
) -> None:
    """Apply every batch among the listing responses as a run of its own, in batch order.

    One pass compares all of them, since a record's baseline is the version before it
    whichever batch that came from.  Then each batch commits its state: the tables before
    plus the change log up to that batch; with the last one the tables are written anew.
    ``source`` names this input: when it is handed in again after a stop, the batches that it
    has committed are left out and the others go on from there.
    """
    log = StateLog(spark, root)
    finish_commits(log, initial, publish)
    commits = log.commits()
    applied = [c.batch for c in commits if c.attempt.startswith(f"{source}-")]
    if applied:
        listing_responses = listing_responses.where(F.col("batch_id") > max(applied))
    batches = sorted(row["batch_id"] for row in listing_responses.select("batch_id").distinct().collect())
    if not batches:
        return
    base, attempt = next(reversed(commits), None), new_attempt(source)
    before = log.state(base, initial)
    # The batches at hand bound the details that are scanned and parsed.
    details = detail_responses.where(F.col("batch_id").between(batches[0], batches[-1]))
    _write_changes(log, listing_responses, details, before, attempt)
    rejects = spark.read.parquet(f"{log.root}/runs/{attempt}/rejects")
    write_by(rejects.withColumn("source", F.lit(source)), ["batch_id", "source"], f"{log.root}/rejects")
    log.write_tables(merged_state(before, log.changes(attempt)), attempt)
    parent = base
    for batch in batches:
        if batch == batches[-1]:
            parent = log.commit_tables(parent, f"batch-{batch}", attempt)
        else:
            parent = log.commit_batch(base, parent, batch, attempt)
        if after_commit is not None:
            after_commit(parent)
    finish_commits(log, initial, publish)


def batch_outcomes(evaluated: DataFrame, changes: DataFrame, batches: DataFrame) -> DataFrame:
    """Per batch: records, and how many came out of scope, rejected, new, updated, unchanged."""
    outcomes = evaluated.select(*S.RECORD_KEY, "outcome").join(
        changes.select(*S.RECORD_KEY, F.col("status").alias("_status")), S.RECORD_KEY, "left"
    ).select(
        "batch_id",
        F.when(F.col("outcome") == "valid", F.col("_status")).otherwise(
            F.when(F.col("outcome") == "out_of_scope", "out_of_scope").otherwise("rejected")
        ).alias("o"),
    )
    def n(label):
        return F.sum(F.when(F.col("o") == label, 1).otherwise(0)).cast("bigint").alias(label)

    counts = outcomes.groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("records"), n("out_of_scope"), n("rejected"), n("new"), n("updated"), n("unchanged")
    )
    columns = ["records", "out_of_scope", "rejected", "new", "updated", "unchanged"]
    return batches.join(counts, "batch_id", "left").select(
        "batch_id", *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in columns]
    )
