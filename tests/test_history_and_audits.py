"""Change-history and audit jobs compared with brute-force aggregates over the record-at-a-time model."""

import datetime as dt
import json
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest

from rostersync import jobs, schemas as S

UTC = dt.timezone.utc


def _rows(root, name):
    return pq.read_table(f"{root}/{name}.parquet").to_pylist()


def _utc(ts):
    return None if ts is None else (ts if ts.tzinfo else ts.replace(tzinfo=UTC)).astimezone(UTC)


def key(r):
    return tuple(r[c] for c in S.RECORD_KEY)


def test_member_appearance_streaks(spark, data_dir):
    root = f"{data_dir}/odd"
    shows = {r["schedule_id"]: r["show_date"] for r in _rows(root, "shows") if r["show_date"] is not None}
    months = defaultdict(set)
    for r in _rows(root, "show_members"):
        if r["schedule_id"] in shows:
            d = _utc(shows[r["schedule_id"]])
            months[r["member_id"]].add(d.year * 12 + d.month - 1)
    want = {}
    for mid, ms in months.items():
        ms = sorted(ms)
        runs, start = [], ms[0]
        for prev, cur in zip(ms, ms[1:] + [None]):
            if cur is None or cur != prev + 1:
                runs.append((prev - start + 1, start))
                start = cur
        best = max(runs, key=lambda x: (x[0], -x[1]))
        want[mid] = (best[0], f"{best[1] // 12:04d}-{best[1] % 12 + 1:02d}", len(runs))
    got = {r.member_id: (r.longest_streak, r.streak_start, r.streaks) for r in jobs.member_appearance_streaks(spark, root).collect()}
    assert got == want


def test_listing_gaps(spark, data_dir):
    root = f"{data_dir}/odd"
    rows = _rows(root, "listing_responses")
    covered, requests, bounds = set(), Counter(), {}
    for r in rows:
        m = r["year"] * 12 + r["month"] - 1
        requests[(r["schedule_type"], m)] += 1
        lo, hi = bounds.get(r["schedule_type"], (m, m))
        bounds[r["schedule_type"]] = (min(lo, m), max(hi, m))
        try:
            body = json.loads(r["body"]) if r["body"] is not None else None
        except ValueError:
            body = None
        if r["status"] == 200 and isinstance(body, dict) and isinstance(body.get("data"), list):
            covered.add((r["schedule_type"], m))
    want = {(t, f"{m // 12:04d}-{m % 12 + 1:02d}"): requests[(t, m)]
            for t, (lo, hi) in bounds.items() for m in range(lo, hi + 1) if (t, m) not in covered}
    got = {(r.schedule_type, r.year_month): r.requests for r in jobs.listing_gaps(spark, root).collect()}
    assert got == want


def test_listing_gaps_on_made_up_calendar(spark):
    from rostersync.operators import audit

    ts = dt.datetime(2025, 1, 1, tzinfo=UTC)
    # Made-up listing responses: SHOW Jan ok, Feb only a 503 and a truncated body, Mar absent, Apr ok.
    rows = [
        (1, "SHOW", 2025, 1, 200, ts, '{"data":[]}'),
        (2, "SHOW", 2025, 2, 503, ts, None),
        (3, "SHOW", 2025, 2, 200, ts, '{"data":[{"reference_code":"X"'),
        (4, "SHOW", 2025, 4, 200, ts, '{"data":[{"reference_code":"Y"}]}'),
        (4, "EVENT", 2025, 4, 200, ts, '{"data":null}'),
    ]
    df = spark.createDataFrame(rows, S.LISTING_RESPONSES)
    got = sorted(tuple(r) for r in audit.listing_gaps(df).collect())
    assert got == [("EVENT", "2025-04", 1), ("SHOW", "2025-02", 2), ("SHOW", "2025-03", 0)]
