"""Distributed numbering equals a plain sort, also when one group spans many partitions."""

import random

from pyspark.sql import functions as F

import pytest

from rostersync.operators.ordering import rank_globally, rank_in_order, rank_within


@pytest.fixture(autouse=True)
def separate_ranges(spark):
    """Keep the range partitions apart so a hot group really spans several of them."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")


def _made_up_rows(seed=3):
    rng = random.Random(seed)
    # Made-up rows: one hot group holding most rows, several small ones, distinct order keys.
    rows = [("hot", i, rng.random()) for i in range(6000)]
    rows += [(f"g{g}", i, rng.random()) for g in range(40) for i in range(rng.randrange(1, 60))]
    return rows


def test_rank_within_a_hot_group(spark):
    rows = _made_up_rows()
    df = spark.createDataFrame(rows, "grp string, id long, v double").repartition(8)
    spans = df.repartitionByRange("grp", "v", "id").where(F.col("grp") == "hot").select(F.spark_partition_id()).distinct().count()
    assert spans > 1
    got = {(r.grp, r.id): r.rk for r in rank_within(df, ["grp"], ["v", "id"], "rk").collect()}
    want = {}
    for g in {r[0] for r in rows}:
        for i, r in enumerate(sorted((r for r in rows if r[0] == g), key=lambda r: (r[2], r[1]))):
            want[(g, r[1])] = i + 1
    assert got == want


def test_rank_globally_and_in_order(spark):
    rows = _made_up_rows(5)
    df = spark.createDataFrame(rows, "grp string, id long, v double").repartition(8)
    got = {(r.grp, r.id): r.rk for r in rank_globally(df, [F.col("v").desc(), F.col("id").asc()], "rk").collect()}
    order = sorted(rows, key=lambda r: (-r[2], r[1]))
    assert got == {(r[0], r[1]): i + 1 for i, r in enumerate(order)}
    got = {(r.grp, r.id): r.rk for r in rank_in_order(df, ["grp"], "id", "rk").collect()}
    order = sorted(rows, key=lambda r: (r[0], r[1]))
    assert got == {(r[0], r[1]): i + 1 for i, r in enumerate(order)}
