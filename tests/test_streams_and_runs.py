"""Streams survive restarts without loss or repeats; runs replay cleanly; per-batch messages
equal running each batch on its own."""

import json

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from rostersync import jobs
from rostersync.plans.sync import read_outbox
from rostersync.sources.state import State, StateLog
from rostersync.sources.tables import Tables


def _sorted(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_listing_stream_restart_adds_nothing(spark, sf001, scratch):
    first = _sorted(jobs.listing_stream_ingest(spark, sf001, out=scratch))
    again = _sorted(jobs.listing_stream_ingest(spark, sf001, out=scratch))
    assert first == again == _sorted(jobs.scan_listings(spark, sf001))


def test_detail_stream_dedup_is_distinct_rows(spark, odd, scratch):
    got = _sorted(jobs.detail_stream_dedup(spark, odd, out=scratch))
    again = _sorted(jobs.detail_stream_dedup(spark, odd, out=scratch))
    want = _sorted(Tables.open(spark, odd).detail_responses.distinct())
    assert got == again == want


def test_volume_windows_equal_batch_counts(spark, odd, scratch):
    got = _sorted(jobs.response_volume_windows(spark, odd, out=scratch))
    again = _sorted(jobs.response_volume_windows(spark, odd, out=scratch))
    d = Tables.open(spark, odd).detail_responses
    cls = (F.when(F.col("status").between(200, 299), "2xx").when(F.col("status").between(400, 499), "4xx")
           .when(F.col("status").between(500, 599), "5xx").otherwise("other"))
    want = _sorted(d.groupBy(F.date_trunc("hour", "fetched_at").alias("w"), "schedule_type", cls.alias("c")).count())
    assert got == again == want


def test_volume_windows_without_responses(spark, odd, scratch):
    spark.read.parquet(f"{odd}/detail_responses.parquet").limit(0).write.parquet(f"{scratch}/landing/detail_responses.parquet")
    assert jobs.response_volume_windows(spark, f"{scratch}/landing", out=f"{scratch}/out").collect() == []


def test_sync_batch_replay_reports_nothing_new(spark, sf001, scratch):
    t = Tables.open(spark, sf001)
    # Many batches only change stored schedules; this one adds some.
    b = jobs.classify_changes(spark, sf001).where("status = 'new'").agg(F.min("batch_id")).first()[0]
    first = jobs.sync_batch(spark, sf001, b=b, out=scratch)
    log, initial = StateLog(spark, scratch), State(t.shows, t.members, t.show_members)
    state, messages = log.newest(initial), _sorted(read_outbox(spark, scratch))
    again = jobs.sync_batch(spark, sf001, b=b, out=scratch)
    assert first.where("status = 'new'").count() > 0 == again.where("status = 'new'").count()
    assert len(log.commits()) == 2
    assert _sorted(log.newest(initial).shows) == _sorted(state.shows)
    assert _sorted(log.newest(initial).show_members) == _sorted(state.show_members)
    assert _sorted(read_outbox(spark, scratch)) == messages and messages


def test_backfill_counts_add_up(spark, odd, scratch):
    rows = jobs.sync_backfill(spark, odd, out=scratch).collect()
    for r in rows:
        assert r.records == r.out_of_scope + r.rejected + r.new + r.updated + r.unchanged
    listed = {r["batch_id"] for r in pq.read_table(f"{odd}/listing_responses.parquet").to_pylist()}
    assert {r.batch_id for r in rows} == listed


def test_documents_round_trip(spark, sf001, scratch):
    written = jobs.write_month_documents(spark, sf001, target=scratch)
    from rostersync.sources import documents

    back = _sorted(documents.read_month_documents(spark, scratch))
    rows = jobs.order_schedules(spark, sf001).join(jobs.published_rows(spark, sf001), ["schedule_id", "year_month"])
    want = _sorted(rows.select("year_month", "position", "schedule_id", "reference_code", "title", "epoch_seconds",
                               "type_flag", "member_ids"))
    assert back == want
    docs = {r.year_month + ".json": r.document for r in jobs.month_documents(spark, sf001).collect()}
    assert {r.file_name: r.content.rstrip("\n") for r in written.collect()} == docs


def test_jsonl_lines_join_into_documents(spark, sf001, scratch):
    lines = jobs.month_documents_jsonl(spark, sf001, out=scratch).collect()
    by_month = {}
    for r in sorted(lines, key=lambda r: (r.year_month, r.position)):
        by_month.setdefault(r.year_month, []).append(r.line)
    docs = {r.year_month: r.document for r in jobs.month_documents(spark, sf001).collect()}
    assert {m: '{"schedules":[' + ",".join(v) + "]}" for m, v in by_month.items()} == docs


def test_member_directory_round_trip(spark, odd):
    directory = jobs.member_directory(spark, odd).first()
    parsed = json.loads(directory.directory)
    assert len(parsed) == directory.members
    assert [int(k) for k in parsed] == sorted(int(k) for k in parsed)
    back = {r.member_id: r.name for r in jobs.read_member_directory(spark, odd).collect()}
    assert back == {int(k): v for k, v in parsed.items()}


def test_json_escaping_matches_python(spark):
    from rostersync.functions.jsontext import json_string

    # Made-up titles with quotes, control characters, non-ASCII and astral characters.
    samples = ['plain', 'quote " and \\ back', 'line\nbreak\ttab\rcr\x08\x0c', 'ctrl \x01\x1f del \x7f',
               'curly “Q” é ü', 'astral 😀 𝄞', ' trailing ', '']
    df = spark.createDataFrame([(s,) for s in samples] + [(None,)], "s string")
    got = [r[0] for r in df.select(json_string(F.col("s"))).collect()]
    assert got == [json.dumps(s) for s in samples] + ["null"]


def test_state_snapshot_round_trip(spark, odd, scratch):
    counts = {r.table_name: r.rows for r in jobs.write_state(spark, odd, out=scratch).collect()}
    assert counts == {n: pq.read_metadata(f"{odd}/{n}.parquet").num_rows for n in ("shows", "members", "show_members")}
    loaded = _sorted(jobs.load_state(spark, odd, state_root=scratch))
    assert loaded == _sorted(Tables.open(spark, odd).shows)
