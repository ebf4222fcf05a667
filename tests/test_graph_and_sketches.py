"""Graph, sketch and model jobs against brute-force versions over the whole stored tables."""

import itertools
from collections import Counter, defaultdict

import numpy as np
import pyarrow.parquet as pq
import pytest

from rostersync import jobs


def _appearances(root):
    shows = {r["schedule_id"]: r for r in pq.read_table(f"{root}/shows.parquet").to_pylist() if r["show_date"] is not None}
    links = {(r["schedule_id"], r["member_id"]) for r in pq.read_table(f"{root}/show_members.parquet").to_pylist()}
    return {(s, m) for s, m in links if s in shows}, shows


@pytest.fixture(scope="module")
def apps(data_dir):
    root = f"{data_dir}/sf0.01"
    app, shows = _appearances(root)
    by_member = defaultdict(set)
    by_schedule = defaultdict(set)
    for s, m in app:
        by_member[m].add(s)
        by_schedule[s].add(m)
    shared = Counter()
    for members in by_schedule.values():
        for a, b in itertools.combinations(sorted(members), 2):
            shared[(a, b)] += 1
    return root, by_member, shared, shows


def test_pairs_match_brute_force(spark, apps):
    root, by_member, shared, _ = apps
    got = {(r.member_a, r.member_b): (r.shared, round(r.jaccard, 12)) for r in jobs.member_co_appearance_pairs(spark, root).collect()}
    want = {
        k: (v, round(v / len(by_member[k[0]] | by_member[k[1]]), 12)) for k, v in shared.items() if v >= 2
    }
    assert got == want


def test_components_match_union_find(spark, apps):
    root, by_member, shared, _ = apps
    parent = {m: m for m in by_member}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for (a, b), v in shared.items():
        if v >= 3:
            ra, rb = find(a), find(b)
            parent[max(ra, rb)] = min(ra, rb)
    groups = defaultdict(list)
    for m in by_member:
        groups[find(m)].append(m)
    want = {m: (min(g), len(g)) for g in groups.values() for m in g}
    got = {r.member_id: (r.component_id, r.component_size) for r in jobs.co_appearance_components(spark, root).collect()}
    assert got == want


def test_rank_matches_linear_solution(spark, apps):
    root, by_member, shared, _ = apps
    ids = sorted(by_member)
    index = {m: i for i, m in enumerate(ids)}
    n = len(ids)
    w = np.zeros((n, n))
    for (a, b), v in shared.items():
        w[index[a], index[b]] = w[index[b], index[a]] = v
    out = w.sum(axis=1)
    transition = np.where(out[:, None] > 0, w / np.where(out == 0, 1, out)[:, None], 1.0 / n)
    s = np.full(n, 1.0 / n)
    for _ in range(2000):
        s = 0.15 / n + 0.85 * (s @ transition)
    got = {r.member_id: (r.score, r.rank) for r in jobs.member_rank(spark, root).collect()}
    assert set(got) == set(ids)
    for m in ids:
        assert got[m][0] == pytest.approx(s[index[m]], abs=1e-9)
    ranks = sorted(got.items(), key=lambda kv: kv[1][1])
    assert [kv[1][1] for kv in ranks] == list(range(1, n + 1))


def test_distinct_members_within_five_percent(spark, apps):
    root, by_member, _, shows = apps
    exact = defaultdict(set)
    for m, sched in by_member.items():
        for s in sched:
            exact[shows[s]["show_date"].strftime("%Y-%m")].add(m)
    got = {r.year_month: r.approx_members for r in jobs.approx_distinct_members_by_month(spark, root).collect()}
    assert set(got) == set(exact)
    for ym, ms in exact.items():
        assert abs(got[ym] - len(ms)) <= 0.05 * len(ms)


def test_heavy_codes_guarantees(spark, data_dir):
    root = f"{data_dir}/odd"
    codes = Counter(pq.read_table(f"{root}/detail_responses.parquet").column("reference_code").to_pylist())
    n = sum(codes.values())
    got = {r.reference_code: r.est_responses for r in jobs.approx_heavy_codes(spark, root).collect()}
    for code, c in codes.items():
        if c >= 0.01 * n:
            assert code in got
    for code, est in got.items():
        assert codes[code] >= 0.005 * n
        assert abs(est - codes[code]) <= 0.005 * n


def test_similar_members_recall_and_precision(spark, apps):
    root, by_member, shared, _ = apps
    jac = {k: v / len(by_member[k[0]] | by_member[k[1]]) for k, v in shared.items()}
    got = {(r.member_a, r.member_b): r.est_jaccard for r in jobs.approx_similar_members(spark, root).collect()}
    high = [k for k, j in jac.items() if j >= 0.6]
    assert sum(k in got for k in high) >= 0.9 * len(high)
    for k, est in got.items():
        assert jac[k] >= 0.4
        assert abs(est - jac[k]) <= 0.1


def test_roster_quantiles_rank_bounds(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    shows = [r for r in pq.read_table(f"{root}/shows.parquet").to_pylist() if r["show_date"] is not None]
    sizes = defaultdict(set)
    for r in pq.read_table(f"{root}/show_members.parquet").to_pylist():
        sizes[r["schedule_id"]].add(r["member_id"])
    by_month = defaultdict(list)
    for s in shows:
        by_month[s["show_date"].strftime("%Y-%m")].append(len(sizes.get(s["schedule_id"], ())))
    got = {r.year_month: r for r in jobs.approx_roster_size_quantiles(spark, root).collect()}
    for ym, vals in by_month.items():
        vals.sort()
        n = len(vals)
        assert got[ym].schedules == n
        for q, v in ((0.5, got[ym].p50), (0.9, got[ym].p90), (0.99, got[ym].p99)):
            target = int(np.ceil(q * n))
            ranks = [i + 1 for i, x in enumerate(vals) if x == v]
            assert ranks and min(abs(r - target) for r in ranks) <= max(1, 0.01 * n)


def test_in_theater_model_holdout_auc(spark, data_dir):
    from rostersync.operators import model
    from rostersync.sources.tables import Tables

    t = Tables.open(spark, f"{data_dir}/sf0.1")
    scored = model.in_theater_flag_model(t.detail_responses, t.event_reviews)
    auc = model.holdout_auc(scored, t.event_reviews)
    assert auc is None or auc >= 0.85
    bad = scored.where("p_in_theater < 0 or p_in_theater > 1 or (suspect and not flagged)").count()
    assert bad == 0
