"""Runs on one state root: repeated runs, late details, batches out of order and stops at any point."""

import datetime as dt
import json

import pytest

from rostersync import jobs
from rostersync.plans import sync
from rostersync.schemas import TABLES
from rostersync.sources.state import State, StateLog

FETCHED = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)


def _detail(batch, code, title, members=(1,)):
    data = {"theater_show_id": int(code[1:]), "code": code, "title": title, "date": "2026-03-05T17:00:00Z",
            "roster": [{"member_id": m, "name": f"M{m}", "type": "CORE"} for m in members]}
    return (batch, "SHOW", code, 200, FETCHED, json.dumps({"data": data}))


def _listing(batch, *codes):
    return (batch, "SHOW", 2026, 3, 200, FETCHED, json.dumps({"data": [{"reference_code": c} for c in codes]}))


# Made-up responses: A2's detail of batch 1 lands late, and A1 changes in batch 2.
LISTINGS = [_listing(1, "A1", "A2"), _listing(2, "A1", "A3"), _listing(3, "A3")]
DETAILS = [_detail(1, "A1", "One"), _detail(2, "A1", "One again", (1, 2)), _detail(2, "A3", "Three"), _detail(3, "A3", "Tres")]
LATE = _detail(1, "A2", "Two")


def _tables(spark, folder, details):
    rows = {"listing_responses": LISTINGS, "detail_responses": details}
    for name, schema in TABLES.items():
        spark.createDataFrame(rows.get(name, []), schema).coalesce(1).write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


@pytest.fixture(scope="module")
def early(spark, tmp_path_factory):
    return _tables(spark, tmp_path_factory.mktemp("early"), DETAILS)


@pytest.fixture(scope="module")
def late(spark, tmp_path_factory):
    return _tables(spark, tmp_path_factory.mktemp("late"), [*DETAILS, LATE])


def _initial(spark):
    return State(*(spark.createDataFrame([], TABLES[n]) for n in ("shows", "members", "show_members")))


def _titles(spark, out):
    return {r.schedule_id: r.title for r in StateLog(spark, out).newest(_initial(spark)).shows.collect()}


def _messages(spark, out):
    return sorted((r.run, r.message_no, r.kind, r.content.splitlines()[-1]) for r in sync.read_outbox(spark, out).collect())


def _statuses(df):
    return {r.schedule_id: r.status for r in df.collect()}


def test_runs_on_one_root(spark, early, late, scratch):
    assert _statuses(jobs.sync_batch(spark, early, b=2, out=scratch)) == {1: "new", 3: "new"}
    first = _messages(spark, scratch)
    assert first == [("batch-2", 1, "digest", "- 2026-03: 2 new schedules")]
    assert _statuses(jobs.sync_batch(spark, early, b=2, out=scratch)) == {1: "unchanged", 3: "unchanged"}
    assert _messages(spark, scratch) == first

    # An earlier batch that is run later is the newest state.
    assert _statuses(jobs.sync_batch(spark, early, b=1, out=scratch)) == {1: "updated"}
    assert _titles(spark, scratch) == {1: "One", 3: "Three"}
    before = _messages(spark, scratch)
    assert [m[:3] for m in before] == [("batch-1", 1, "update"), ("batch-2", 1, "digest")]

    # A detail that has landed since reaches the state; messages sent before keep their numbers.
    assert _statuses(jobs.sync_batch(spark, late, b=1, out=scratch)) == {1: "unchanged", 2: "new"}
    assert _titles(spark, scratch) == {1: "One", 2: "Two", 3: "Three"}
    after = _messages(spark, scratch)
    assert set(before) < set(after) and len(after) == len(before) + 1
    assert ("batch-1", 2, "digest", "- 2026-03: 1 new schedules") in {(r, min(n, 2), k, c) for r, n, k, c in after}


def test_state_after_the_median_batch(spark, early, scratch):
    shows = jobs.state_as_of_batch(spark, early, out=scratch)
    assert {r.schedule_id: r.title for r in shows.collect()} == {1: "One again", 3: "Three"}
    assert [c.name for c in StateLog(spark, scratch).commits()] == ["through-2"]
    # Read again, the state comes from that commit.
    assert jobs.state_as_of_batch(spark, early, out=scratch).count() == 2
    assert len(StateLog(spark, scratch).commits()) == 1


def test_a_run_name_may_hold_dots(spark, scratch):
    log = StateLog(spark, scratch)
    written = log.commit_tables(None, "season-1.5", "run-a")
    assert log.commits() == [written] and log.find("season-1.5") == written


def test_a_run_stopped_after_its_commit_is_finished_by_the_next(spark, early, scratch):
    def stop(commit):
        raise InterruptedError

    tables = [spark.read.parquet(f"{early}/{n}.parquet") for n in ("listing_responses", "detail_responses")]
    with pytest.raises(InterruptedError):
        sync.execute_run(spark, *tables, _initial(spark), scratch, "all", after_commit=stop)
    published = []
    result = sync.execute_run(spark, *tables, _initial(spark), scratch, "all", publish=lambda *states: published.append(states))
    assert result.changes.where("status = 'new'").count() == 0 and len(published) >= 1
    whole = sync.execute_run(spark, *tables, _initial(spark), f"{scratch}/whole", "all")
    assert _messages(spark, scratch) == _messages(spark, f"{scratch}/whole") and whole.outbox.count() > 0


@pytest.mark.parametrize("stop_after", [1, 2, 3])
def test_a_stop_between_batches_changes_nothing(spark, late, scratch, stop_after):
    tables = [spark.read.parquet(f"{late}/{n}.parquet") for n in ("listing_responses", "detail_responses")]

    def stop(commit):
        if commit.number == stop_after:
            raise InterruptedError

    with pytest.raises(InterruptedError):
        sync.apply_batches(spark, *tables, _initial(spark), scratch, "epoch-0", after_commit=stop)
    sync.apply_batches(spark, *tables, _initial(spark), scratch, "epoch-0")
    log = StateLog(spark, scratch)
    assert [c.name for c in log.commits()] == ["batch-1", "batch-2", "batch-3"]
    titles = [{r.schedule_id: r.title for r in log.state(c, _initial(spark)).shows.collect()} for c in log.commits()]
    assert titles == [{1: "One", 2: "Two"}, {1: "One again", 2: "Two", 3: "Three"}, {1: "One again", 2: "Two", 3: "Tres"}]
    assert [m[:3] for m in _messages(spark, scratch)] == [
        ("batch-1", 1, "digest"), ("batch-2", 1, "digest"), ("batch-2", 2, "update"), ("batch-3", 1, "update")]


def test_a_second_writer_cannot_commit(spark, scratch):
    log = StateLog(spark, scratch)
    log.commit_tables(None, "all", "run-a")
    with pytest.raises(Exception, match="exist"):
        log.commit_tables(None, "all", "run-a")
