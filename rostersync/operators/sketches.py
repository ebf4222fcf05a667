"""Approximate answers that stay cheap at any scale: distinct counts, quantiles, heavy
hitters and similar-set pairs."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, functions as F

from rostersync.operators.appearances import roster_sizes
from rostersync.operators.pairs import pairs_within
from rostersync.session import shared_dir


def approx_distinct_members_by_month(app: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct members per month."""
    return app.groupBy("year_month").agg(F.approx_count_distinct("member_id", rsd).cast("double").alias("approx_members"))


def approx_roster_size_quantiles(shows: DataFrame, show_members: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median, 90th and 99th percentile roster size per month (rank error 1/accuracy)."""
    sizes = roster_sizes(shows, show_members)
    q = F.percentile_approx("size", [0.5, 0.9, 0.99], accuracy)
    return sizes.groupBy("year_month").agg(q.alias("_q"), F.count(F.lit(1)).alias("schedules")).select(
        "year_month",
        F.col("_q")[0].cast("int").alias("p50"), F.col("_q")[1].cast("int").alias("p90"),
        F.col("_q")[2].cast("int").alias("p99"), "schedules",
    )


def _misra_gries(capacity: int):
    """Per-partition Misra-Gries summary with ``capacity`` counters, fed one Arrow batch at a time.

    Each batch is counted exactly and merged into the running counters; when more than
    ``capacity`` remain, the (capacity+1)-th largest count is subtracted from all and the
    non-positive ones dropped.  Every kept count underestimates by at most n/(capacity+1).
    """
    import pandas as pd

    def summarize(batches):
        counters = pd.Series(dtype="int64")
        rows = 0
        for batch in batches:
            rows += len(batch)
            counts = batch["reference_code"].value_counts()
            counters = counters.add(counts, fill_value=0).astype("int64")
            if len(counters) > capacity:
                cut = counters.nlargest(capacity + 1).iloc[-1]
                counters = counters[counters > cut] - cut
        yield pd.DataFrame({"reference_code": counters.index.astype(object), "counter": counters.values.astype("int64"),
                            "rows": 0})
        yield pd.DataFrame({"reference_code": [None], "counter": [0], "rows": [rows]})

    return summarize


def approx_heavy_codes(detail_responses: DataFrame, support: float = 0.01, error: float = 0.001) -> DataFrame:
    """Codes holding at least ``support`` of all responses, found in one pass with small memory.

    Summaries of at most 1/error counters per partition are merged by summing, which keeps
    the underestimate of every code within error * N.  A code is reported when its estimate
    reaches (support - error) * N, so no code at or above ``support`` is missed.
    """
    capacity = int(math.ceil(1 / error))
    partial = detail_responses.select("reference_code").mapInPandas(
        _misra_gries(capacity), "reference_code string, counter long, rows long"
    )
    # The merged summaries are written once, so that the total does not read the responses again.
    shared_dir(detail_responses.sparkSession)
    merged = partial.groupBy("reference_code").agg(F.sum("counter").alias("counter"), F.sum("rows").alias("rows")).checkpoint()
    total = merged.agg(F.sum("rows")).scalar()
    return merged.where(F.col("reference_code").isNotNull() & (F.col("counter") >= F.lit(support - error) * total)).select(
        "reference_code", F.col("counter").cast("double").alias("est_responses")
    )


def minhash_signatures(sets: DataFrame, item: str, owner: str, hashes: int = 128) -> DataFrame:
    """(owner, i, minhash) for i in 0..hashes-1, each hash an independently seeded xxhash64."""
    seeds = F.explode(F.sequence(F.lit(0), F.lit(hashes - 1))).alias("i")
    hashed = sets.select(owner, item, seeds).select(owner, "i", F.xxhash64(F.col(item), F.col("i")).alias("h"))
    return hashed.groupBy(owner, "i").agg(F.min("h").alias("minhash"))


def approx_similar_members(app: DataFrame, threshold: float = 0.5, bands: int = 32, rows_per_band: int = 4) -> DataFrame:
    """Member pairs with similar schedule sets via MinHash LSH, verified exactly.

    Members sharing all ``rows_per_band`` minhashes of some band become candidates (a pair
    with Jaccard 0.6 does so with probability 0.99 for 32 bands of 4); each candidate's
    Jaccard is then computed exactly by joining the two members' appearances, and pairs at
    or above ``threshold`` are kept.
    """
    links = app.select("schedule_id", "member_id").distinct()
    sig = minhash_signatures(links, "schedule_id", "member_id", bands * rows_per_band)
    banded = sig.withColumn("band", (F.col("i") / rows_per_band).cast("int")).groupBy("member_id", "band").agg(
        F.xxhash64(F.array_sort(F.collect_list(F.struct("i", "minhash")))).alias("bucket")
    )
    # Members sharing a bucket become candidates; a crowded bucket is split into blocks.
    candidates = pairs_within(banded, ["band", "bucket"], "member_id").select(
        F.col("item_a").alias("member_a"), F.col("item_b").alias("member_b")
    ).distinct()

    la = links.select("schedule_id", F.col("member_id").alias("member_a"))
    lb = links.select("schedule_id", F.col("member_id").alias("member_b"))
    shared = candidates.join(la, "member_a").join(lb, ["member_b", "schedule_id"]).groupBy("member_a", "member_b").agg(
        F.count(F.lit(1)).alias("shared")
    )
    sizes = links.groupBy("member_id").agg(F.count(F.lit(1)).alias("n"))
    scored = shared.join(sizes.select(F.col("member_id").alias("member_a"), F.col("n").alias("na")), "member_a").join(
        sizes.select(F.col("member_id").alias("member_b"), F.col("n").alias("nb")), "member_b"
    ).select("member_a", "member_b", (F.col("shared") / (F.col("na") + F.col("nb") - F.col("shared"))).alias("est_jaccard"))
    return scored.where(F.col("est_jaccard") >= threshold)
