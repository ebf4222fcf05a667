"""Streams over landed folders, batches that land in parts, and runs where nothing was published or landed."""

import os

import pytest
from pyspark.sql import functions as F

from rostersync import jobs
from rostersync.functions.dates import parse_instant
from rostersync.sources.documents import read_month_documents
from rostersync.sources.state import State
from rostersync.sources.tables import Tables
from rostersync.streaming import sync as streamed
from rostersync.streaming.landed import listing_stream_ingest


def _rows(df):
    return sorted(map(repr, df.collect()))


def _initial(t):
    return State(shows=t.shows, members=t.members, show_members=t.show_members)


def test_streams_read_tables_that_are_folders(spark, sf001, scratch):
    listings = Tables.open(spark, sf001).listing_responses
    listings.repartition(3).write.parquet(f"{scratch}/landing/listing_responses.parquet")
    found = listing_stream_ingest(spark, f"{scratch}/landing", f"{scratch}/table", f"{scratch}/checkpoint")
    assert _rows(found) == _rows(jobs.scan_listings(spark, sf001)) and found.count() > 0


def test_a_batch_that_lands_in_two_parts_keeps_all_rows(spark, sf001, scratch):
    t = Tables.open(spark, sf001)
    whole = jobs.sync_stream(spark, sf001, out=f"{scratch}/whole")
    landing = f"{scratch}/landing"
    for kind in ("SHOW", "EVENT"):
        t.listing_responses.where(F.col("schedule_type") == kind).write.parquet(f"{landing}/listing_responses-{kind}.parquet")
        state = streamed.sync_stream(spark, landing, t.detail_responses, _initial(t), f"{scratch}/parts", f"{scratch}/parts/checkpoint")
    columns = ["batch_id", "kind", "content"]
    whole_outbox, parts = (streamed.streamed_outbox(spark, f"{scratch}/{x}").select(*columns) for x in ("whole", "parts"))
    assert _rows(parts) == _rows(whole_outbox) and parts.count() > 0
    rejects = [spark.read.parquet(f"{scratch}/{x}/rejects").drop("epoch") for x in ("whole", "parts")]
    assert rejects[0].count() == rejects[1].count() > 0
    assert state.shows.count() == whole.count()


def test_nothing_published(spark, scratch):
    assert read_month_documents(spark, f"{scratch}/none").count() == 0
    os.makedirs(f"{scratch}/empty")
    assert read_month_documents(spark, f"{scratch}/empty", ["2025-01"]).count() == 0


def test_date_text_with_a_line_break_is_no_date(spark):
    table = spark.createDataFrame([("2025-01-02T03:04:05Z",), ("2025-01-02T03:04:05Z\n",), ("2025-01-02T03:04:05\n",)], "d string")
    assert [r[0] is None for r in table.select(parse_instant(F.col("d"))).collect()] == [False, True, True]


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_joined_rows_equal_plain_loops(spark, data_dir, dataset):
    t = Tables.open(spark, f"{data_dir}/{dataset}")
    names = {r.member_id: r.name for r in t.members.collect()}
    links = {}
    for r in t.show_members.collect():
        links.setdefault(r.schedule_id, []).append(r.member_id)
    shows = t.shows.collect()
    joined = sorted((s.schedule_id, m or 0, names.get(m) or "") for s in shows for m in links.get(s.schedule_id, [None]))
    found = jobs.denormalize(spark, f"{data_dir}/{dataset}")
    assert sorted((r.schedule_id, r.link_member_id or 0, r.name or "") for r in found.collect()) == joined
    arrays = {s.schedule_id: sorted(m for m in links.get(s.schedule_id, []) if m in names) for s in shows}
    assert {r.schedule_id: r.member_ids for r in jobs.member_arrays(spark, f"{data_dir}/{dataset}").collect()} == arrays
