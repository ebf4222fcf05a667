"""Pairs within groups: every pair exactly once, also for groups split into blocks."""

import itertools
import random

from rostersync.operators.pairs import pairs_within


def test_pairs_within_matches_brute_force_with_large_groups(spark):
    rng = random.Random(7)
    # Made-up groups: one large group (split into blocks), small ones, repeats and a singleton.
    rows = [(1, m) for m in range(700)] + [(2, rng.randrange(50)) for _ in range(60)] + [(3, 5), (3, 5), (4, 9)]
    rows += [(g, rng.randrange(1000)) for g in range(5, 40) for _ in range(rng.randrange(1, 30))]
    df = spark.createDataFrame(rows, "g bigint, m bigint")
    got = sorted(tuple(r) for r in pairs_within(df, ["g"], "m", block_size=64).collect())
    groups = {}
    for g, m in rows:
        groups.setdefault(g, set()).add(m)
    want = sorted((g, a, b) for g, ms in groups.items() for a, b in itertools.combinations(sorted(ms), 2))
    assert got == want
