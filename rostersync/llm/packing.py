"""Best-fit-decreasing packing of token pieces into sequences of fixed capacity.

Where a piece goes depends on its length alone, so the packing is worked out for the number
of pieces of each length, a table no longer than the capacity, and then dealt out to the
pieces by their number among those of like length.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

from rostersync.llm.vocabularies import runs, utf8_values, word_pairs
from rostersync.session import shared_dir


class OpenBins:
    """Bins by remaining room, with a segment tree that finds the tightest fit.

    Bins of equal room are held as runs (first bin, how many), so a run is filled at once.
    """

    def __init__(self, capacity: int):
        self._leaves = 1 << capacity.bit_length()
        self._filled = bytearray(2 * self._leaves)
        self._runs: dict[int, list[tuple[int, int]]] = {}

    def put(self, room: int, first: int, count: int) -> None:
        if room and count:
            self._runs.setdefault(room, []).append((first, count))
            node = room + self._leaves
            while node and not self._filled[node]:
                self._filled[node] = 1
                node //= 2

    def take(self, room: int) -> tuple[int, int]:
        """A run of bins with exactly this room, no longer open."""
        run = self._runs[room].pop()
        if not self._runs[room]:
            node = room + self._leaves
            self._filled[node] = 0
            while node > 1 and not self._filled[node ^ 1]:
                node //= 2
                self._filled[node] = 0
        return run

    def tightest(self, need: int) -> int | None:
        """The smallest room of an open bin that is at least ``need``."""
        node = need + self._leaves
        if self._filled[node]:
            return need
        while node > 1 and not (node % 2 == 0 and self._filled[node + 1]):
            node //= 2
        if node <= 1:
            return None
        node += 1
        while node < self._leaves:
            node = 2 * node if self._filled[2 * node] else 2 * node + 1
        return node - self._leaves


class Layout:
    """The packing of ``counts[length]`` pieces of each length: layout(length, number) gives their places."""

    def __init__(self, counts: dict[int, int], capacity: int):
        if counts and not 0 < min(counts) <= max(counts) <= capacity:
            raise ValueError(f"lengths must lie between 1 and {capacity}")
        self._base = np.zeros(capacity + 2, np.int64)
        bins, self.sequences, placed, dealt = OpenBins(capacity), 0, [], 0
        for length in sorted(counts, reverse=True):
            self._base[length], left = dealt, counts[length]
            while left:
                room = bins.tightest(length)
                if room is None:
                    room, each = capacity, capacity // length
                    first, open_now = self.sequences, -(-left // each)
                    self.sequences += open_now
                else:
                    (first, open_now), each = bins.take(room), room // length
                used = min(open_now, -(-left // each))
                bins.put(room, first + used, open_now - used)
                now = min(left, used * each)
                in_last = now - (used - 1) * each
                for layer in range(each):
                    row = used if layer < in_last else used - 1
                    if row:
                        placed.append((dealt, first, capacity - room + layer * length))
                        dealt += row
                bins.put(room - each * length, first, used - 1)
                bins.put(room - in_last * length, first + used - 1, 1)
                left -= now
        self._from, self._first, self._offset = np.array(placed, np.int64).reshape(-1, 3).T

    def __call__(self, lengths: np.ndarray, numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Sequence and offset of the pieces with these lengths and numbers, from 0, among pieces of like length."""
        at = self._base[lengths] + numbers
        row = np.searchsorted(self._from, at, side="right") - 1
        return self._first[row] + at - self._from[row], self._offset[row]


def pack(items: DataFrame, length: str = "length", capacity: int = 4096) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` (replacing columns so named) to rows of 1 to ``capacity`` tokens.

    Each sequence is filled without gaps from offset 0.  Repeated rows are packed each for
    itself; a null or longer length is an error.  The driver sees one count per length.  The
    rows are written once, in ``spark.checkpoint.dir``, so that their numbering is stable.
    """
    shared_dir(items.sparkSession)
    rows = items.select(
        F.struct(*[items[f"`{c}`"] for c in items.columns if c not in ("sequence_id", "offset")]).alias("item"),
        F.col(length).cast("int").alias("length"),
        F.spark_partition_id().alias("chunk"),
        F.monotonically_increasing_id().alias("row"),
    ).checkpoint()
    sizes = rows.groupBy("length", "chunk").agg(F.count(F.lit(1)).alias("n")).checkpoint()
    counts = {r["length"]: r["n"] for r in sizes.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    if None in counts:
        raise ValueError("a row has no length")
    layout = Layout(counts, capacity)

    @F.arrow_udf("sequence_id long, offset long")
    def place(lengths: pa.Array, numbers: pa.Array) -> pa.Array:
        places = layout(lengths.to_numpy(zero_copy_only=False), numbers.to_numpy(zero_copy_only=False))
        return pa.StructArray.from_arrays([pa.array(x) for x in places], ["sequence_id", "offset"])

    earlier = Window.partitionBy("length").orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("length", "chunk", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("start"))
    number = F.row_number().over(Window.partitionBy("length", "chunk").orderBy("row"))
    return (
        rows.withColumn("number", number).join(starts, ["length", "chunk"])
        .withColumn("place", place("length", (F.col("start") + F.col("number") - 1).cast("long")))
        .select("item.*", "place.sequence_id", "place.offset")
    )


def cut(counts: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Cut texts of so many tokens into pieces of at most ``capacity``: text, start and length of each piece."""
    pieces = -(-counts // capacity)
    text = np.repeat(np.arange(len(counts)), pieces)
    start = (np.arange(len(text)) - np.repeat(np.cumsum(pieces) - pieces, pieces)) * capacity
    return text, start, np.minimum(counts[text] - start, capacity)


def encoded(store, texts: list[bytes], end_id: int) -> tuple[np.ndarray, np.ndarray]:
    """Token ids of texts, each closed by ``end_id``, one after another, and how many each has."""
    ids, counts = store.encode(texts)
    return np.insert(ids, np.cumsum(counts), end_id), counts + 1


def token_pieces(docs: DataFrame, vocabulary: bytes, capacity: int = 4096, end_id: int = 1,
                 id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Pieces of at most ``capacity`` tokens of every text: id, ``piece`` (from 0), ``start``, ``length`` and
    ``ids_crc32``, the checksum of the piece's ids as little-endian 32-bit numbers.

    A text is its tokens and ``end_id``; null counts as empty, so every row has a piece.
    Repeated rows give repeated pieces.
    """
    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store = word_pairs(vocabulary)
        for batch in batches:
            done = 0
            for texts in runs(utf8_values(batch.column(1))):
                ids, counts = encoded(store, texts, end_id)
                text, start, length = cut(counts, capacity)
                data, first = memoryview(ids.astype("<u4").tobytes()), (np.cumsum(counts) - counts)[text] + start
                sums = [zlib.crc32(data[4 * a:4 * (a + n)]) for a, n in zip(first.tolist(), length.tolist())]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(text + done)), pa.array((start // capacity).astype(np.int32)),
                     pa.array(start), pa.array(length), pa.array(sums, pa.int64())],
                    ["id", "piece", "start", "length", "ids_crc32"],
                )
                done += len(texts)

    schema = f"id {docs.schema[id_col].dataType.simpleString()}, piece int, start long, length long, ids_crc32 long"
    return docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).mapInArrow(pieces, schema).withColumnRenamed("id", id_col)
