"""Near-duplicate texts by the Jaccard similarity of their word shingles, exact.

Texts with equal sets count as one.  Similar sets are put into small groups, and a matrix of
shingles by groups finds the pairs of groups that can hold a link at all: of two linked sets,
the rarest fifths must share so many shingles.  For such a pair each set of the smaller group
is first held against the union of the larger, and only sets whose overlap with the union is
large enough are compared with the group's members.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, functions as F, types as T

from rostersync.llm.components import components, local_roots
from rostersync.llm.vocabularies import runs, utf8_values
from rostersync.llm.words import TEXT_BYTES, mixed, rolling, word_hashes
from rostersync.session import shared_dir, work_dir

# The table that tells how common shingles are: 2 MB, however many texts there are.
_SLOTS, _SLOT_SHIFT, _BLOCKS = 1 << 21, np.uint64(43), 64
# A group has about so many sets or shingles at most; a task compares about so many shingles with a group.
_GROUP_SETS, _GROUP_SHINGLES, _TASK_SHINGLES = 1000, 250_000, 1_000_000
_MATCHES_AT_ONCE = 2_000_000
_BUCKETS = 128
# Hashes that four pairs of a set's shingles are found by, the first of each pair in the upper row.
_POINTS = (np.arange(8, dtype=np.uint64) << np.uint64(61)).reshape(2, 4)


def shingle_sets(texts: list[bytes], n: int) -> list[np.ndarray]:
    """The sorted distinct hashes of each text's runs of n words, or of all its words if fewer; ASCII case is ignored."""
    hashes, sizes = word_hashes([text.lower().split() for text in texts])
    every, ends = rolling(hashes, n), np.cumsum(sizes)
    return [
        np.unique(every[end - size:end - n + 1]) if size >= n else rolling(hashes[end - size:end], size) if size else every[:0]
        for size, end in zip(sizes.tolist(), ends.tolist())
    ]


def _signature(own: np.ndarray) -> tuple[int, int]:
    return tuple(np.frombuffer(xxhash.xxh3_128_digest(own.tobytes()), np.int64).tolist())


def family(own: np.ndarray, levels: np.ndarray) -> int:
    """A number that similar sets tend to share and others do not: one of a few pairs of their shingles.

    A pair are the shingles that follow two fixed points in the order of the hashes.  The pair
    that is most common in all texts is taken, so that most near copies of one text agree on it
    wherever they differ, and their number of families does not grow with that of the copies.
    """
    first, second = own[np.searchsorted(own, _POINTS) % len(own)]
    common = np.minimum(levels[first >> _SLOT_SHIFT], levels[second >> _SLOT_SHIFT])
    keys = mixed(first ^ (mixed(second) >> np.uint64(1)))
    return int(keys[common == common.max()].min().view(np.int64))


def _spread(own: np.ndarray) -> bytes:
    """How many of a set's shingles fall into each of some buckets, up to 255."""
    return np.minimum(np.bincount(own >> np.uint64(57), minlength=_BUCKETS), 255).astype(np.uint8).tobytes()


@F.arrow_udf(T.IntegerType())
def _most_shared(a: pa.Array, b: pa.Array) -> pa.Array:
    """How many shingles two sets can share at most, by their spreads; null if either is null or a bucket overflows."""
    known = np.flatnonzero(a.is_valid().to_numpy(zero_copy_only=False) & b.is_valid().to_numpy(zero_copy_only=False))
    left, right = (np.frombuffer(b"".join(x.take(pa.array(known)).to_pylist()), np.uint8).reshape(-1, _BUCKETS) for x in (a, b))
    least = np.minimum(left, right)
    counted = least.max(axis=1, initial=0) < 255
    most = np.full(len(a), -1)
    most[known[counted]] = least[counted].sum(axis=1, dtype=np.int64)
    return pa.array(most, pa.int32(), mask=most < 0)


def _frequencies(texts: DataFrame, n: int) -> np.ndarray:
    """How common shingles are: a level from 0 to 255 per slot of a table of fixed size, by hash, counted over all texts.

    Every task counts into a table of its own; the tables are summed block by block as they
    arrive.  Shingles that share a slot are taken for as common as they are together.
    """
    def count(batches):
        table = np.zeros(_SLOTS, np.int64)
        for batch in batches:
            for part in runs(utf8_values(batch.column(0)), TEXT_BYTES):
                np.add.at(table, (np.concatenate(shingle_sets(part, n)) >> _SLOT_SHIFT).astype(np.int64), 1)
        # Counts beyond 16 bits go out in several parts.
        while table.any():
            some = np.minimum(table, 65535)
            table -= some
            blocks = some.astype(np.uint16).reshape(_BLOCKS, -1)
            used = np.flatnonzero(blocks.any(axis=1))
            yield pa.RecordBatch.from_arrays([pa.array(used), pa.array([blocks[i].tobytes() for i in used], pa.binary())], ["block", "counts"])

    def add(batches):
        total: dict[int, np.ndarray] = {}
        for batch in batches:
            for block, counts in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                total[block] = total.get(block, 0) + np.frombuffer(counts, np.uint16).astype(np.int64)
        levels = [np.minimum(8 * np.log2(1 + x), 255).astype(np.uint8).tobytes() for x in total.values()]
        yield pa.RecordBatch.from_arrays([pa.array(list(total), pa.int64()), pa.array(levels, pa.binary())], ["block", "levels"])

    found = texts.mapInArrow(count, "block long, counts binary").repartition("block").mapInArrow(add, "block long, levels binary").toArrow()
    levels = np.zeros((_BLOCKS, _SLOTS // _BLOCKS), np.uint8)
    for block, own in zip(found.column("block").to_pylist(), found.column("levels").to_pylist()):
        levels[block] = np.frombuffer(own, np.uint8)
    return levels.ravel()


def _joined(members: list[dict]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    sets = [np.frombuffer(x["shingles"], np.uint64) for x in members]
    sizes = np.array([len(x) for x in sets])
    return np.concatenate(sets), np.repeat(np.arange(len(sets)), sizes), sizes


class Group:
    """Sets held together: which sets have each shingle of their union."""

    def __init__(self, members: list[dict]):
        shingles, member, self.sizes = _joined(members)
        order = np.argsort(shingles, kind="stable")
        self._shingles, self._member = shingles[order], member[order]

    def links(self, queries: list[dict], percent: int) -> tuple[np.ndarray, np.ndarray]:
        """Linked pairs (place in queries, place in the group)."""
        asked, query, sizes = _joined(queries)
        low = np.searchsorted(self._shingles, asked)
        high = np.searchsorted(self._shingles, asked, side="right")
        bound = np.bincount(query, high > low, len(queries))
        opened = (100 * bound >= percent * sizes)[query] & (high > low)
        query, low, times = query[opened], low[opened], (high - low)[opened]
        width, ends, found, start = len(self.sizes), np.cumsum(times), [], 0
        while start < len(query):
            # Whole queries, with so many matches at a time.
            last = query[min(np.searchsorted(ends, (ends[start - 1] if start else 0) + _MATCHES_AT_ONCE), len(query) - 1)]
            stop = np.searchsorted(query, last, side="right")
            some, n = query[start:stop], times[start:stop]
            at = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n) + np.repeat(low[start:stop], n)
            first = some[0]
            shared = np.bincount(np.repeat(some - first, n) * width + self._member[at], minlength=(last - first + 1) * width).reshape(-1, width)
            union = sizes[first:last + 1, None] + self.sizes - shared
            x, y = np.nonzero((100 * shared >= percent * union) & (shared > 0))
            found.append((x + first, y))
            start = stop
        return tuple(np.concatenate(side) for side in zip(*found)) if found else (np.zeros(0, np.int64),) * 2


def similar_texts(docs: DataFrame, n: int = 5, percent: int = 80, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per document ``n_shingles``, ``component_id`` (smallest id reachable by links) and ``n_links``.

    Two texts link if their sets of n-word shingles have a Jaccard similarity of at least
    ``percent`` / 100; a shorter text is one shingle.  A text that is null or has no words
    links with nothing, nor does a row without an id, whose component is null.  Repeated
    rows link like other equal texts; rows that share an id count as one document when
    components are formed.  Intermediate tables lie in ``spark.checkpoint.dir``.
    """
    spark = docs.sparkSession
    shared_dir(spark)
    source = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    levels = _frequencies(source.select("text"), n)

    def rarest(own: np.ndarray) -> np.ndarray:
        """So many of a set's first shingles, rare ones first, that a linked set has one of them among its own."""
        size = len(own) - -(-percent * len(own) // 100) + 1
        if size >= len(own):
            return own
        key = (levels[own >> _SLOT_SHIFT].astype(np.uint64) << np.uint64(56)) | (mixed(own) >> np.uint64(8))
        return own[np.argpartition(key, size - 1)[:size]]

    def profile(batches):
        for batch in batches:
            done = 0
            for part in runs(utf8_values(batch.column(1)), TEXT_BYTES):
                sets = shingle_sets(part, n)
                firsts = [rarest(x).view(np.int64) if len(x) else x.view(np.int64) for x in sets]
                signatures = np.array([_signature(x) for x in sets], np.int64)
                families = [family(x, levels) if len(x) else 0 for x in sets]
                ends = np.r_[0, np.cumsum([len(x) for x in firsts])].astype(np.int32)
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).slice(done, len(part)), pa.array([len(x) for x in sets], pa.int64()),
                    pa.array(signatures[:, 0]), pa.array(signatures[:, 1]), pa.array(families, pa.int64()), pa.array([_spread(x) for x in sets], pa.binary()),
                    pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(firsts))),
                ], ["id", "n", "s1", "s2", "family", "spread", "firsts"])
                done += len(part)

    path = work_dir(spark, "shingles")
    source.mapInArrow(profile, "id long, n long, s1 long, s2 long, family long, spread binary, firsts array<long>").write.parquet(path)
    profiles = spark.read.parquet(path)

    # One row per distinct set, in groups of one family.
    sets = profiles.where("id IS NOT NULL AND n > 0").groupBy("s1", "s2").agg(
        F.min("id").alias("first_id"), F.count(F.lit(1)).alias("copies"), F.first("n").alias("n"), F.first("family").alias("family"), F.first("spread").alias("spread")).checkpoint()
    families = sets.groupBy("family").agg(F.greatest(
        F.ceil(F.count(F.lit(1)) / _GROUP_SETS), F.ceil(F.sum("n") / _GROUP_SHINGLES)).alias("parts")).checkpoint()
    sets = sets.join(families, "family").withColumn("group", F.xxhash64("family", F.pmod("s1", "parts"))).drop("family", "parts").checkpoint()
    groups = sets.groupBy("group").agg(F.count(F.lit(1)).alias("size"), F.sum("n").alias("weight"), F.min("n").alias("least"), F.max("n").alias("most"),
                                       F.when(F.count(F.lit(1)) == 1, F.first("spread")).alias("spread")).checkpoint()
    sets = sets.drop("spread")

    placed = sets.drop("n").join(groups.select("group", "least", "most"), "group")
    own = profiles.select(F.col("id").alias("first_id"), "s1", "s2", "firsts").join(placed, ["first_id", "s1", "s2"])
    matrix = own.select(F.explode("firsts").alias("shingle"), "group", "least", "most").repartition("shingle").dropDuplicates(["shingle", "group", "least", "most"])
    left, right = (matrix.toDF("shingle", side, f"least_{side}", f"most_{side}") for side in "ab")
    near = (F.col("most_a") * F.lit(100) >= F.col("least_b") * F.lit(percent)) & (F.col("most_b") * F.lit(100) >= F.col("least_a") * F.lit(percent))
    shared = left.join(right, "shingle").where("a < b").where(near).groupBy("a", "b").count()
    # Linked sets of x and y shingles share t(x + y)/(1 + t), of which at most t max(x, y) lie
    # outside the part that the matrix holds; t is the threshold.
    t, (a, b) = percent / 100, (groups.select(*[F.col(c).alias(c + side) for c in groups.columns]) for side in "ab")
    least, most = F.least("leasta", "leastb"), F.greatest("mosta", "mostb")
    possible = F.col("count") + 1e-6 >= t / (1 + t) * least - (t - t / (1 + t)) * most
    bound = F.coalesce(_most_shared("spreada", "spreadb") + 1e-6 >= t / (1 + t) * (F.col("mosta") + F.col("mostb")), F.lit(True))
    lighter = F.struct("weighta", "a") < F.struct("weightb", "b")
    pairs = (
        shared.join(a.withColumnRenamed("groupa", "a"), "a").join(b.withColumnRenamed("groupb", "b"), "b").where(possible).where(bound)
        .select(F.when(lighter, F.col("a")).otherwise(F.col("b")).alias("query"), F.when(lighter, F.col("b")).otherwise(F.col("a")).alias("group"),
                F.least("weighta", "weightb").alias("weight")).checkpoint()
    )
    # The sets that are held against a group go to several tasks if they are many.
    loads = pairs.groupBy("group").agg(F.ceil(F.sum("weight") / _TASK_SHINGLES).alias("tasks")).checkpoint()
    asked = groups.where("size > 1").select("group").union(pairs.select("group")).union(pairs.select("query")).distinct().checkpoint()

    def unfold(batches):
        for batch in batches:
            done = 0
            for part in runs(utf8_values(batch.column("text")), TEXT_BYTES):
                rows, found = batch.slice(done, len(part)), shingle_sets(part, n)
                done += len(part)
                # Another text under the same id has another signature.
                right = pa.array([_signature(x) == s for x, s in zip(found, zip(rows.column("s1").to_pylist(), rows.column("s2").to_pylist()))], pa.bool_())
                yield pa.RecordBatch.from_arrays(
                    [*(rows.column(c) for c in ("group", "first_id", "copies")), pa.array([x.tobytes() for x in found], pa.binary())],
                    ["group", "first_id", "copies", "shingles"]).filter(right)

    members = (
        source.join(sets.join(asked, "group"), source["id"] == sets["first_id"])
        .select("group", "first_id", "copies", "s1", "s2", "text")
        .mapInArrow(unfold, "group long, first_id long, copies long, shingles binary")
        .groupBy("group").agg(F.collect_set(F.struct("first_id", "copies", "shingles")).alias("members"))
    )

    def compare(queries: pa.Table, group: pa.Table) -> pa.Table:
        held = [x for row in group.column("members").to_pylist() for x in row]
        if not held:
            return pa.table([pa.array([], pa.int64())] * 3, ["a", "b", "links"])
        target, all_sets, found = Group(held), list(held), []
        if group.column("task")[0].as_py() == 0:
            x, y = target.links(held, percent)
            found.append((x[x < y], y[x < y]))
        waiting = []
        for i in range(len(queries) + 1):
            if i < len(queries):
                waiting.extend(queries.column("sets")[i].as_py())
            if waiting and (i == len(queries) or len(waiting) >= _GROUP_SETS):
                x, y = target.links(waiting, percent)
                found.append((x + len(all_sets), y))
                all_sets.extend({k: v for k, v in one.items() if k != "shingles"} for one in waiting)
                waiting = []
        x, y = (np.concatenate(side) if found else np.zeros(0, np.int64) for side in (zip(*found) if found else ((), ())))
        copies, ids = np.array([m["copies"] for m in all_sets]), np.array([m["first_id"] for m in all_sets], np.int64)
        links = np.bincount(x, copies[y], len(ids)) + np.bincount(y, copies[x], len(ids))
        linked = np.flatnonzero(links)
        roots = ids[local_roots(len(ids), x, y)]
        return pa.table([pa.array(ids[linked]), pa.array(roots[linked]), pa.array(links[linked].astype(np.int64))], ["a", "b", "links"])

    task = F.pmod(F.xxhash64("query"), F.col("tasks")).cast("int")
    sent = pairs.join(loads, "group").select("group", "query", task.alias("task")).join(
        members.select(F.col("group").alias("query"), F.col("members").alias("sets")), "query").select("group", "task", "sets")
    held = members.join(loads, "group", "left").select(
        "group", F.explode(F.sequence(F.lit(0), F.coalesce("tasks", F.lit(1)).cast("int") - 1)).alias("task"), "members")
    links = sent.groupBy("group", "task").cogroup(held.groupBy("group", "task")).applyInArrow(compare, "a long, b long, links long").checkpoint()
    counts = links.groupBy(F.col("a").alias("first_id")).agg(F.sum("links").alias("links"))
    classes = (
        sets.join(counts, "first_id", "left").join(components(links.select("a", "b")).withColumnRenamed("id", "first_id"), "first_id", "left")
        .select("s1", "s2", F.coalesce("component_id", "first_id").alias("component_id"),
                (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links")).checkpoint()
    )
    apart = F.col("id").isNull() | (F.col("n") == 0)
    return profiles.select("id", "n", "s1", "s2").join(classes, ["s1", "s2"], "left").select(
        F.col("id").alias(id_col), F.col("n").alias("n_shingles"),
        F.when(apart, F.col("id")).otherwise(F.col("component_id")).alias("component_id"),
        F.when(apart, 0).otherwise(F.col("n_links")).cast("long").alias("n_links"),
    )
