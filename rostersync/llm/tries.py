"""The trie of all conversations by their turns, with totals of every subtree.

Conversations that start alike share nodes, so the trie tells what caching common beginnings
saves.  A node is known by a hash of the turns that lead to it.  Subtree totals come from
parallel tree contraction: each round rakes the leaves into their parents and splices nodes
out of unary chains, until the root is left after a number of rounds that grows with the
logarithm of the trie, however long conversations are.  Going back through the rounds then
gives the spliced nodes their totals.
"""

from __future__ import annotations

import hashlib

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, functions as F

from rostersync.operators.ordering import rank_within
from rostersync.session import shared_dir, work_dir

WORD = r"[^\x20\x09-\x0D]+"
_IDS_AT_ONCE = 1000
_KEY = ["depth", "x", "y"]


def _before(sizes: DataFrame, **sums: Column) -> DataFrame:
    """Per conversation and range, aggregates over the conversation's earlier ranges."""
    earlier = Window.partitionBy("conv_id").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    return sizes.select("conv_id", "range", *[F.coalesce(s.over(earlier), F.lit(0)).alias(name) for name, s in sums.items()])


def _prefixes(turns: DataFrame, path: str) -> DataFrame:
    """Every turn as the end of a prefix: conv_id, depth, the hash (x, y) of the prefix and (px, py) of the one
    before it, the turn's ``words``, and whether it is the conversation's ``last``.

    A prefix hash is the exclusive or of its turns' hashes, each mixed with its depth, so a
    conversation of any length is worked out in several ranges at once.
    """
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    hashed = turns.select(
        "conv_id", "place", F.xxhash64(F.lit(1), role, text).alias("h"), F.xxhash64(F.lit(2), text, role).alias("g"),
        F.size(F.regexp_extract_all(text, F.lit(WORD), 0)).cast("long").alias("words"))
    # The ranges are written, so that all that follows sees the same ones.
    order = ["place", "h", "g"]
    hashed.repartitionByRange("conv_id", *order).withColumn("range", F.spark_partition_id()).write.parquet(f"{path}/turns")
    rows = turns.sparkSession.read.parquet(f"{path}/turns")
    within = Window.partitionBy("conv_id", "range").orderBy(*order)
    sizes = rows.groupBy("conv_id", "range").agg(F.count(F.lit(1)).alias("n"))
    totals = F.sum("n").over(Window.partitionBy("conv_id")).alias("length")
    starts = _before(sizes, n0=F.sum("n")).join(sizes.select("conv_id", "range", totals), ["conv_id", "range"])
    numbered = rows.withColumn("n", F.row_number().over(within)).join(starts, ["conv_id", "range"]).select(
        "conv_id", "range", (F.col("n") + F.col("n0")).alias("depth"), "length", "h", "g", "words")
    terms = numbered.withColumn("tx", F.xxhash64("depth", "h")).withColumn("ty", F.xxhash64("g", "depth"))
    terms.drop("h", "g").write.parquet(f"{path}/terms")
    terms = turns.sparkSession.read.parquet(f"{path}/terms")
    so_far = Window.partitionBy("conv_id", "range").orderBy("depth").rowsBetween(Window.unboundedPreceding, 0)
    ends = terms.groupBy("conv_id", "range").agg(F.bit_xor("tx").alias("tx"), F.bit_xor("ty").alias("ty"))
    earlier = _before(ends, x0=F.bit_xor("tx"), y0=F.bit_xor("ty"))
    sums = terms.withColumn("x", F.bit_xor("tx").over(so_far)).withColumn("y", F.bit_xor("ty").over(so_far)).join(earlier, ["conv_id", "range"])
    x, y = F.col("x").bitwiseXOR(F.col("x0")), F.col("y").bitwiseXOR(F.col("y0"))
    return sums.select(
        "conv_id", "depth", x.alias("x"), y.alias("y"), x.bitwiseXOR(F.col("tx")).alias("px"), y.bitwiseXOR(F.col("ty")).alias("py"),
        "words", (F.col("depth") == F.col("length")).alias("last"))


def _digests(ends: DataFrame) -> DataFrame:
    """Per key the SHA-256 of its conv_ids in order, joined by commas, without holding them all at once."""
    chunk = F.floor((F.col("rank") - 1) / _IDS_AT_ONCE)
    ids = F.array_join(F.array_sort(F.collect_list("conv_id")).cast("array<string>"), ",")
    chunks = rank_within(ends, _KEY, ["conv_id"], "rank").groupBy(*_KEY, chunk.alias("chunk")).agg(ids.alias("ids"))

    def digest(batches):
        key, state = None, None
        for batch in batches:
            done = []
            for *own, ids in zip(*(column.to_pylist() for column in batch.columns)):
                if own != key:
                    if key:
                        done.append((*key, state.hexdigest()))
                    key, state = own, hashlib.sha256(ids.encode())
                else:
                    state.update(b"," + ids.encode())
            yield rows(done)
        yield rows([(*key, state.hexdigest())] if key else [])

    def rows(found):
        columns = list(zip(*found)) or [()] * 4
        kinds = (pa.int64(), pa.int64(), pa.int64(), pa.string())
        return pa.RecordBatch.from_arrays([pa.array(c, kind) for c, kind in zip(columns, kinds)], [*_KEY, "ends_sha256"])

    ordered = chunks.repartition(*_KEY).sortWithinPartitions(*_KEY, "chunk").select(*[F.col(c).cast("long") for c in _KEY], "ids")
    return ordered.mapInArrow(digest, "depth long, x long, y long, ends_sha256 string")


def subtree_sums(tree: DataFrame, values: list[str]) -> DataFrame:
    """(node, values...) summed over every node's subtree, itself included.

    ``tree`` has node, parent (null for the one root) and the values.  What a spliced node
    and those spliced before it hold travels with the edge above the child that is left.
    """
    spark, folder = tree.sparkSession, work_dir(tree.sparkSession, "contraction")

    def written(df: DataFrame, name: str) -> DataFrame:
        # Files tell the planner true sizes; its estimates would multiply from round to round.
        df.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    def plus(*prefixes: str, name: str = "") -> list[Column]:
        return [sum((F.coalesce(F.col(f"{prefix}{v}"), F.lit(0)) for prefix in prefixes), F.lit(0)).cast("long").alias(f"{name}{v}") for v in values]

    left = written(tree.select("node", "parent", *values, *[F.lit(0).cast("long").alias(f"edge_{v}") for v in values]), "tree")
    number, leaf = 0, F.col("_inner").isNull()
    while left.where("parent IS NOT NULL").limit(1).count():
        number += 1
        inner = left.where("parent IS NOT NULL").select(F.col("parent").alias("node"), F.lit(True).alias("_inner")).distinct()
        marked = written(left.join(inner, "node", "left"), f"marked-{number}")
        written(marked.where(leaf).select("node", *values), f"known/leaves-{number}")
        # Per parent: what its leaves hand up, and the child that is left if it is the only one.
        below = marked.where("parent IS NOT NULL").groupBy(F.col("parent").alias("node")).agg(
            F.count("_inner").alias("_left"), F.min(F.when(~leaf, F.col("node"))).alias("_child"),
            *[F.sum(F.when(leaf, F.col(v) + F.col(f"edge_{v}"))).alias(f"gift_{v}") for v in values],
            *[F.max(F.when(~leaf, F.col(f"edge_{v}"))).alias(f"below_{v}") for v in values])
        # A node of a chain is spliced out if a coin says so and its child's does not, so the child keeps its place.
        coin, other = (F.xxhash64(c, F.lit(number)) % 2 == 0 for c in ("node", "_child"))
        raked = marked.where(~leaf).join(below, "node").select(
            "node", "parent", "_child", *plus("", "gift_"), *[f"edge_{v}" for v in values], *[f"below_{v}" for v in values],
            ((F.col("_left") == 1) & F.col("parent").isNotNull() & coin & ~other).alias("_spliced"))
        raked = written(raked, f"raked-{number}")
        moved = raked.where("_spliced").select(F.col("_child").alias("node"), F.col("parent").alias("_parent"), *plus("", "edge_", name="above_"))
        left = written(raked.where("NOT _spliced").join(moved, "node", "left").select(
            "node", F.coalesce("_parent", "parent").alias("parent"), *values, *plus("edge_", "above_", name="edge_")), f"left-{number}")
    known = written(left.select("node", *values), "known/root")
    for number in range(number, 0, -1):
        spliced = spark.read.parquet(f"{folder}/raked-{number}").where("_spliced").select(F.col("_child").alias("child"), F.col("node").alias("_node"), *plus("", "below_", name="own_"))
        every = spark.read.schema(known.schema).parquet(f"{folder}/known/*")
        written(every.join(spliced, every["node"] == spliced["child"]).select(F.col("_node").alias("node"), *plus("", "own_")), f"known/spliced-{number}")
    return spark.read.schema(known.schema).parquet(f"{folder}/known/*")


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per distinct beginning of the conversations: the smallest ``conv_id`` that has it and its ``depth``.

    ``turns`` has conv_id, role, text and an order ``place``, ties by content; ``conversations``
    (conv_id) may name some without turns.  A null role or text is empty, a repeated row is
    another turn, and rows without a conv_id are left out.  ``n_convs`` have this beginning,
    ``saved_tokens`` is what sharing it and all that follow saves in words, and ``ends_sha256``
    digests the ids of the conversations that end here.  No conversations give no rows.
    """
    spark = turns.sparkSession
    shared_dir(spark)
    path = work_dir(spark, "trie")
    turns = turns.where("conv_id IS NOT NULL")
    ids = turns.select("conv_id").distinct()
    if conversations is not None:
        ids = ids.union(conversations.select("conv_id").where("conv_id IS NOT NULL")).distinct()
    ids.write.parquet(f"{path}/conversations")
    ids = spark.read.parquet(f"{path}/conversations")
    _prefixes(turns, path).write.parquet(f"{path}/prefixes")
    prefixes = spark.read.parquet(f"{path}/prefixes")

    top = ids.agg(F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("n_convs")).where("n_convs > 0")
    zero = F.lit(0).cast("long")
    roots = top.select(zero.alias("depth"), zero.alias("x"), zero.alias("y"), "conv_id", "n_convs", zero.alias("px"), zero.alias("py"), zero.alias("words"))
    nodes = prefixes.groupBy(*_KEY).agg(
        F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("n_convs"), *[F.min(c).alias(c) for c in ("px", "py", "words")])
    roots.unionByName(nodes.withColumn("depth", F.col("depth").cast("long"))).write.parquet(f"{path}/nodes")
    nodes = spark.read.parquet(f"{path}/nodes")

    # All that start a conversation have the root above them, so that they need no join with it.
    root = top.first()
    parents = nodes.where("depth > 0").select((F.col("depth") + 1).alias("depth"), F.col("x").alias("px"), F.col("y").alias("py"), F.col("conv_id").alias("parent_conv_id"))
    deeper = nodes.where("depth > 1").join(parents, ["depth", "px", "py"])
    shallow = nodes.where("depth < 2").withColumn("parent_conv_id", F.when(F.col("depth") == 1, F.lit(root["conv_id"] if root else None).cast("long")))
    deeper.unionByName(shallow).write.parquet(f"{path}/linked")
    linked = spark.read.parquet(f"{path}/linked")
    node = F.struct("depth", "conv_id")
    parent = F.when(F.col("depth") > 0, F.struct((F.col("depth") - 1).alias("depth"), F.col("parent_conv_id").alias("conv_id")))
    children = linked.where("depth > 0").groupBy(parent.alias("node")).agg(F.count(F.lit(1)).alias("n_children"))
    rows = linked.withColumn("node", node).withColumn("parent", parent).join(children, "node", "left").withColumn("n_children", F.coalesce("n_children", F.lit(0)))
    rows.write.parquet(f"{path}/tree")
    rows = spark.read.parquet(f"{path}/tree")
    sums = subtree_sums(rows.select(
        "node", "parent", (F.col("n_children") == 0).cast("long").alias("n_leaves"), ((F.col("n_convs") - 1) * F.col("words")).alias("saved_tokens")),
        ["n_leaves", "saved_tokens"])
    silent = ids.join(prefixes.select("conv_id").distinct(), "conv_id", "left_anti").select(zero.alias("depth"), zero.alias("x"), zero.alias("y"), "conv_id")
    ends = prefixes.where("last").select(F.col("depth").cast("long").alias("depth"), "x", "y", "conv_id").unionByName(silent)
    return rows.join(sums, "node").join(_digests(ends), _KEY, "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
        F.coalesce("ends_sha256", F.lit(hashlib.sha256().hexdigest())).alias("ends_sha256"))
