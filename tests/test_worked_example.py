"""The hand-worked example end to end: rejects, statuses, merged tables, messages and documents."""

import pytest

from rostersync import jobs
from tests import worked_example as ex


@pytest.fixture(scope="module")
def root(tmp_path_factory):
    path = str(tmp_path_factory.mktemp("worked"))
    ex.write_tables(path)
    return path


def test_rejects(spark, root):
    got = sorted((r.reference_code, r.reason) for r in jobs.split_rejects(spark, root).collect())
    assert got == [("A7", "bad_roster"), ("A8", "http_error")]


def test_statuses(spark, root):
    got = {r.schedule_id: r.status for r in jobs.classify_changes(spark, root).collect()}
    assert got == {1: "updated", 2: "unchanged", 6: "new", 9: "new"}


def test_new_counts_use_payload_month(spark, root):
    assert [tuple(r) for r in jobs.new_counts_by_month(spark, root).collect()] == [("2026-04", 2)]


def test_merged_shows(spark, root):
    got = {r.schedule_id: (r.reference_code, r.title, r.event_type) for r in jobs.upsert_shows(spark, root).collect()}
    assert got[2] == ("A2", "Beta", "SHOW")
    assert got[3] == ("E3", "Gamma", "EVENT")
    assert got[1] == ("A1", "Alpha 2", "SHOW")
    assert set(got) == {1, 2, 3, 4, 5, 6, 9}


def test_merged_members(spark, root):
    got = {r.member_id: r.name for r in jobs.upsert_members(spark, root).collect()}
    assert got == ex.EXPECTED_MEMBERS


def test_outbox_messages(spark, root, scratch):
    rows = sorted(jobs.outbox(spark, root, out=scratch).collect(), key=lambda r: r.message_no)
    assert [(r.kind, r.content) for r in rows] == ex.EXPECTED_MESSAGES


def test_published_documents(spark, root, scratch):
    docs = {r.year_month: r.document for r in jobs.publish_if_changed(spark, root, out=scratch).collect()}
    assert {m: docs[m] for m in ex.EXPECTED_DOCUMENTS} == ex.EXPECTED_DOCUMENTS


def test_written_files_replace_only_their_months(spark, root, scratch):
    stale = f"{scratch}/2023-06.json"
    with open(stale, "w") as f:
        f.write("frozen")
    rows = {r.file_name: r.content for r in jobs.write_month_documents(spark, root, target=scratch).collect()}
    assert "2023-06.json" not in rows
    with open(stale) as f:
        assert f.read() == "frozen"
    assert rows["2026-03.json"].rstrip("\n") == '{"schedules":[[1,"A1","Alpha",1772730000,"S",[10,11]],[2,"A2","Beta",1772902800,"S",[10]],[3,"E3","Gamma",1772989200,"E",[11]],[5,"A5","Delta",1773507600,"S",[12]]]}'
