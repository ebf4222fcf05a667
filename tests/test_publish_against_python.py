"""Documents and run summaries compared with plain-Python renderings and the record-at-a-time model."""

import datetime as dt
import json
from collections import defaultdict

import pyarrow.parquet as pq
import pytest

from rostersync import jobs

UTC = dt.timezone.utc
CUTOFF = dt.datetime(2024, 1, 1, tzinfo=UTC)


def _rows(root, name):
    return pq.read_table(f"{root}/{name}.parquet").to_pylist()


def _utc(ts):
    return ts if ts.tzinfo else ts.replace(tzinfo=UTC)


def render(shows, links, members):
    """{yyyy-MM: document} the way json.dump writes the published files."""
    known = {m["member_id"] for m in members}
    ids = defaultdict(list)
    for s, m in links:
        if m in known:
            ids[s].append(m)
    months = defaultdict(list)
    for s in shows:
        if s["show_date"] is None or _utc(s["show_date"]) < CUTOFF:
            continue
        d = _utc(s["show_date"]).astimezone(UTC)
        months[d.strftime("%Y-%m")].append((d, s["schedule_id"], [
            s["schedule_id"], s["reference_code"], s["title"], int(d.timestamp()),
            "E" if s["event_type"] == "EVENT" else "S", sorted(ids[s["schedule_id"]]),
        ]))
    return {m: json.dumps({"schedules": [r for _, _, r in sorted(rows, key=lambda x: x[:2])]}, separators=(",", ":"))
            for m, rows in months.items()}


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_month_documents_equal_json_dump(spark, data_dir, dataset):
    root = f"{data_dir}/{dataset}"
    links = [(r["schedule_id"], r["member_id"]) for r in _rows(root, "show_members")]
    want = render(_rows(root, "shows"), links, _rows(root, "members"))
    got = {r.year_month: r.document for r in jobs.month_documents(spark, root).collect()}
    assert got == want


@pytest.fixture(scope="module")
def odd_case(data_dir):
    root = f"{data_dir}/odd"
    tables = {n: _rows(root, n) for n in ("listing_responses", "detail_responses", "shows", "show_members", "members")}
    return root, tables
