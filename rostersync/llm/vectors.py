"""Near-duplicate vectors by cosine, exact over all pairs.

Vectors lie in blocks and each pair of blocks is one task, which reads both from where they
are written, so no copies of them are shuffled.  It multiplies the vectors in single
precision; a bound on the rounding error says which pairs could reach the threshold, and
only these are computed in double precision.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, functions as F

from rostersync.llm.components import components, local_roots
from rostersync.session import shared_dir

_EXACT_AT_ONCE = 200_000
_BLOCKS = 24
_BLOCK_BYTES = 2**25


def links_of(left: np.ndarray, right: np.ndarray, threshold: float, same: bool) -> tuple[np.ndarray, np.ndarray]:
    """Pairs (row of left, row of right) of unit vectors with a product of at least ``threshold``; same: each pair once."""
    a, b = left.astype(np.float32), right.astype(np.float32).T
    # Rounding to 24 bits, of the numbers and of each step of the sum, changes a product of unit vectors by less than this.
    least = np.float32(threshold - 1.2e-7 * (left.shape[1] + 4))
    found = []
    for low in range(0, len(left), 512):
        i, j = np.divmod(np.flatnonzero(a[low:low + 512] @ b >= least), len(right))
        i += low
        if same:
            i, j = i[i < j], j[i < j]
        for at in range(0, len(i), _EXACT_AT_ONCE):
            x, y = i[at:at + _EXACT_AT_ONCE], j[at:at + _EXACT_AT_ONCE]
            exact = np.einsum("ij,ij->i", left[x], right[y]) >= threshold
            found.append((x[exact], y[exact]))
    return tuple(np.concatenate(x) for x in zip(*found)) if found else (np.zeros(0, np.int64),) * 2


def block_links(left: np.ndarray, right: np.ndarray, threshold: float, same: bool, step: int = 2048) -> tuple[np.ndarray, np.ndarray]:
    """For the rows of left, then those of right (same: of left alone), how many links each has and the first
    row that it is connected with.  Links are summed up for ``step`` rows of each at a time, as there can be very many."""
    shift = 0 if same else len(left)
    n = shift + len(right)
    count, stars = np.zeros(n, np.int64), [np.zeros((2, 0), np.int64)]
    for low in range(0, len(left), step):
        for start in range(low if same else 0, len(right), step):
            one = same and start == low
            x, y = left[low:low + step], right[start:start + step]
            i, j = links_of(x, y, threshold, one)
            if not len(i):
                continue
            rows = np.arange(low, low + len(x))
            if not one:
                rows, j = np.r_[rows, np.arange(len(y)) + start + shift], j + len(x)
            count[rows] += np.bincount(i, minlength=len(rows)) + np.bincount(j, minlength=len(rows))
            stars.append(np.array([rows, rows[local_roots(len(rows), i, j)]]))
    return count, local_roots(n, *np.concatenate(stars, axis=1))


def block_pairs(stacked: DataFrame) -> DataFrame:
    """Every pair of blocks (block, size, ids, vectors) of vectors of one size, once: a, b, size and the columns of both sides.

    Each task reads one partition of either side.  Joined by key, every block would be
    written to a shuffle once per partner.
    """
    def side(name: str) -> DataFrame:
        return stacked.select(F.col("block").alias(name), F.col("size").alias(f"size{name}"),
                              F.col("ids").alias(f"ids{name}"), F.col("vectors").alias(f"vectors{name}"))

    once = (F.col("a") <= F.col("b")) & (F.col("sizea") == F.col("sizeb"))
    return side("a").hint("shuffle_replicate_nl").join(side("b"), once).withColumnRenamed("sizea", "size").drop("sizeb")


def near_vectors(table: DataFrame, threshold: float = 0.9, id_col: str = "vec_id", vector_col: str = "embedding",
                 block: int = 2048) -> DataFrame:
    """Per id ``n_links`` (other vectors with a cosine of at least ``threshold``), ``component_id`` (smallest
    id reachable by links) and ``kept`` (whether that is its own).

    All pairs of vectors of like length are compared.  A vector that is null, zero or holds
    null, NaN or infinite numbers links with nothing.  Rows that share an id count as one
    vector with the links of all; a null id is returned with no links and a null component.
    The work grows with the square of the number of vectors, what is written with the number.
    A block has ``block`` vectors, and more when there are many, but not more than 32 MB.
    """
    shared_dir(table.sparkSession)
    values = F.col(vector_col).cast("array<double>")
    rows = table.select(F.col(id_col).cast("long").alias("id"), values.alias("vector"))
    sound = rows.where(F.col("id").isNotNull() & F.forall("vector", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
                       & F.exists("vector", lambda x: x != 0))
    n, numbers = sound.agg(F.count(F.lit(1)), F.coalesce(F.sum(F.size("vector").cast("long")), F.lit(0))).first()
    blocks = max(1, min(_BLOCKS, -(-n // block)), -(-8 * numbers // _BLOCK_BYTES))

    def stack(batches):
        by_size: dict[int, list] = {}
        for batch in batches:
            sizes = pc.list_value_length(batch.column("vector"))
            for size in pc.unique(sizes).to_pylist():
                part = batch.filter(pc.equal(sizes, size))
                x = part.column("vector").flatten().to_numpy().reshape(-1, size)
                x = x / np.abs(x).max(axis=1)[:, None]
                by_size.setdefault(size, []).append((part.column("id").to_numpy(), x / np.linalg.norm(x, axis=1)[:, None]))
        for size, parts in by_size.items():
            ids, vectors = (np.concatenate(x).tobytes() for x in zip(*parts))
            yield pa.RecordBatch.from_arrays(
                [pa.array([TaskContext.get().partitionId()], pa.int32()), pa.array([size], pa.int32()), pa.array([ids]), pa.array([vectors])],
                ["block", "size", "ids", "vectors"])

    stacked = sound.repartition(blocks).mapInArrow(stack, "block int, size int, ids binary, vectors binary").checkpoint()

    def compare(batches):
        for batch in batches:
            for row in batch.to_pylist():
                sides = [(np.frombuffer(row[f"ids{s}"], np.int64), np.frombuffer(row[f"vectors{s}"]).reshape(-1, row["size"])) for s in "ab"]
                (ids, left), (others, right) = sides
                same = row["a"] == row["b"]
                count, roots = block_links(left, right, threshold, same)
                all_ids, linked = ids if same else np.r_[ids, others], np.flatnonzero(count)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(all_ids[linked]), pa.array(all_ids[roots[linked]]), pa.array(count[linked])], ["a", "b", "links"])

    found = block_pairs(stacked).mapInArrow(compare, "a long, b long, links long")
    links = found.groupBy("a", "b").agg(F.sum("links").alias("links")).checkpoint()
    counts = links.groupBy(F.col("a").alias("id")).agg(F.sum("links").alias("n_links"))
    return (
        rows.select("id").join(counts, "id", "left").join(components(links.select("a", "b")), "id", "left")
        .select(F.col("id").alias(id_col), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
                F.coalesce("component_id", "id").alias("component_id"))
        .withColumn("kept", F.col(id_col) == F.col("component_id"))
    )
