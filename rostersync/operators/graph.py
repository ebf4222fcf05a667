"""The co-appearance graph of members: pair counts, connected components and centrality.

Pairs are produced per schedule and counted with a partial aggregate in the same task, so
only distinct pairs per task cross the shuffle.  A schedule's pairs grow with the square of
its roster; rosters above a block size are split into blocks handled by separate tasks.
Iterative algorithms cut their lineage with ``checkpoint()`` into the session's
checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from rostersync.operators.ordering import rank_globally
from rostersync.operators.pairs import pairs_within


def appearance_sets(app: DataFrame) -> DataFrame:
    """Distinct (schedule_id, member_id) pairs."""
    return app.select("schedule_id", "member_id").distinct()


def pair_counts(app: DataFrame, block_size: int = 256) -> DataFrame:
    """(member_a, member_b, shared) for every pair a < b sharing at least one schedule.

    Pairs come per schedule from ``pairs_within``, which splits an unusually large roster
    into blocks handled by separate tasks; the count is a partial aggregate in the same task.
    """
    pairs = pairs_within(app, ["schedule_id"], "member_id", block_size)
    return pairs.groupBy(F.col("item_a").alias("member_a"), F.col("item_b").alias("member_b")).agg(
        F.count(F.lit(1)).alias("shared")
    )


def co_appearance_pairs(app: DataFrame, min_shared: int = 2) -> DataFrame:
    """Pairs with at least ``min_shared`` shared schedules and their Jaccard similarity."""
    sizes = appearance_sets(app).groupBy("member_id").agg(F.count(F.lit(1)).alias("n"))
    pairs = pair_counts(app).where(F.col("shared") >= min_shared)
    with_sizes = pairs.join(sizes.select(F.col("member_id").alias("member_a"), F.col("n").alias("na")), "member_a").join(
        sizes.select(F.col("member_id").alias("member_b"), F.col("n").alias("nb")), "member_b"
    )
    return with_sizes.select(
        "member_a", "member_b", "shared",
        (F.col("shared") / (F.col("na") + F.col("nb") - F.col("shared"))).alias("jaccard"),
    )


def _both_directions(edges: DataFrame) -> DataFrame:
    return edges.select(F.col("member_a").alias("src"), F.col("member_b").alias("dst")).unionByName(
        edges.select(F.col("member_b").alias("src"), F.col("member_a").alias("dst"))
    )


def connected_components(nodes: DataFrame, edges: DataFrame, checkpoint_every: int = 3) -> DataFrame:
    """(member_id, component_id) with component_id the smallest member id of its component.

    Min-label propagation: every round each node takes the smallest label among itself and
    its neighbours, until no label changes.
    """
    arcs = _both_directions(edges).cache()
    labels = nodes.select("member_id", F.col("member_id").alias("label"))
    rounds = 0
    while True:
        offered = arcs.join(labels.withColumnRenamed("member_id", "src"), "src").select(
            F.col("dst").alias("member_id"), "label"
        )
        updated = labels.unionByName(offered).groupBy("member_id").agg(F.min("label").alias("label"))
        rounds += 1
        if rounds % checkpoint_every == 0:
            updated = updated.checkpoint()
        changed = updated.join(labels.withColumnRenamed("label", "_old"), "member_id").where(
            F.col("label") != F.col("_old")
        ).limit(1).count()
        labels = updated
        if changed == 0:
            break
    arcs.unpersist()
    return labels.withColumnRenamed("label", "component_id")


def components_with_sizes(app: DataFrame, min_shared: int = 3) -> DataFrame:
    nodes = appearance_sets(app).select("member_id").distinct()
    edges = pair_counts(app).where(F.col("shared") >= min_shared)
    comps = connected_components(nodes, edges).checkpoint()
    sizes = comps.groupBy("component_id").agg(F.count(F.lit(1)).alias("component_size"))
    return comps.join(sizes, "component_id").select("member_id", "component_id", "component_size")


def weighted_rank(app: DataFrame, damping: float = 0.85, tolerance: float = 1e-10, max_rounds: int = 1000,
                  check_every: int = 5) -> DataFrame:
    """PageRank over the co-appearance graph weighted by shared schedules.

    s(b) = (1-d)/N + d * (sum_a s(a) w(a,b) / W(a) + D/N), with D the score held by members
    without co-appearances.  Scores always sum to 1, so d * D/N is exactly the mass missing
    after the weighted step, spread evenly; no separate pass over those members is needed.
    Scores are checkpointed every round, and rounds stop once no score moves by more than
    ``tolerance``.
    """
    nodes = appearance_sets(app).select("member_id").distinct().checkpoint()
    n = nodes.count()
    if n == 0:
        return nodes.select("member_id", F.lit(0.0).alias("score"), F.lit(0).alias("rank"))
    pairs = pair_counts(app)
    arcs = pairs.select(F.col("member_a").alias("src"), F.col("member_b").alias("dst"), "shared").unionByName(
        pairs.select(F.col("member_b").alias("src"), F.col("member_a").alias("dst"), "shared")
    )
    out_weight = arcs.groupBy("src").agg(F.sum("shared").alias("W"))
    arcs = arcs.join(out_weight, "src").select("src", "dst", (F.col("shared") / F.col("W")).alias("p")).checkpoint()

    scores = nodes.select("member_id", F.lit(1.0 / n).alias("score")).checkpoint()
    for rounds in range(1, max_rounds + 1):
        inflow = arcs.join(scores.withColumnRenamed("member_id", "src"), "src").groupBy(F.col("dst").alias("member_id")).agg(
            F.sum(F.col("score") * F.col("p")).alias("_in")
        )
        partial = nodes.join(inflow, "member_id", "left").select(
            "member_id", (F.lit((1 - damping) / n) + F.lit(damping) * F.coalesce("_in", F.lit(0.0))).alias("_s")
        ).checkpoint()
        missing = partial.agg(F.lit(1.0) - F.sum("_s")).scalar()
        updated = partial.select("member_id", (F.col("_s") + missing / F.lit(n)).alias("score")).checkpoint()
        if rounds % check_every == 0:
            delta = updated.join(scores.withColumnRenamed("score", "_old"), "member_id").agg(
                F.max(F.abs(F.col("score") - F.col("_old")))
            ).first()[0]
            scores = updated
            if delta is None or delta < tolerance:
                break
        else:
            scores = updated
    ranked = rank_globally(scores, [F.col("score").desc(), F.col("member_id").asc()], "rank")
    return ranked.select("member_id", "score", F.col("rank").cast("int").alias("rank"))


# Expectation in DuckDB SQL over the stored tables, used to test co_appearance_pairs.
MEMBER_CO_APPEARANCE_PAIRS_SQL = """
WITH app AS (
  SELECT DISTINCT sm.schedule_id, sm.member_id
  FROM show_members sm JOIN shows s ON s.schedule_id = sm.schedule_id WHERE s.show_date IS NOT NULL
), sizes AS (SELECT member_id, count(*) AS n FROM app GROUP BY 1),
pairs AS (
  SELECT a.member_id AS member_a, b.member_id AS member_b, count(*) AS shared
  FROM app a JOIN app b ON a.schedule_id = b.schedule_id AND a.member_id < b.member_id GROUP BY 1, 2
)
SELECT member_a, member_b, shared, shared / (sa.n + sb.n - shared) AS jaccard
FROM pairs JOIN sizes sa ON sa.member_id = member_a JOIN sizes sb ON sb.member_id = member_b
WHERE shared >= 2
"""
