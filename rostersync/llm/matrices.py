"""Packed training matrices: token ids row by row, with the segments of each row.

Documents are packed where they are read, a window of them at a time, so nothing is
shuffled and a task holds one window; only the last rows of a window can stay partly empty.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, functions as F

from rostersync.llm.packing import Layout, cut, encoded
from rostersync.llm.vocabularies import ranked_bytes, runs, utf8_values


def _numbers(lengths: np.ndarray) -> np.ndarray:
    """The number of each piece, from 0, among pieces of like length."""
    order = np.argsort(lengths, kind="stable")
    ordered = lengths[order]
    numbers = np.empty(len(lengths), np.int64)
    numbers[order] = np.arange(len(order)) - np.searchsorted(ordered, ordered)
    return numbers


def packed_matrices(docs: DataFrame, vocabulary: bytes, end_id: int, capacity: int = 4096, rows: int = 64,
                    window: int = 4_000_000, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every text's tokens in matrices of up to ``rows`` rows of ``capacity`` little-endian 32-bit ids.

    Per matrix: ``matrix_id``; ``n_rows``; ``ids``; ``positions`` (like ids, from 0 in each
    segment); and for every row the cumulative segment lengths ``cumulative_lengths`` (from 0
    to what is filled; ids beyond are ``end_id``), the segments' documents and their
    ``starts`` in these.  Texts longer than a row are cut without loss.  A null text is
    empty and gives ``end_id`` alone; repeated rows are packed each for itself.  ``window``
    bounds the bytes of text packed together, unless one text is longer.
    """
    def matrices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, number = ranked_bytes(vocabulary), TaskContext.get().partitionId() << 33
        for batch in batches:
            ids_of, done = batch.column(0), 0
            for texts in runs(utf8_values(batch.column(1)), window):
                ids, counts = encoded(store, texts, end_id)
                text, start, length = cut(counts, capacity)
                layout = Layout(dict(zip(*map(np.ndarray.tolist, np.unique(length, return_counts=True)))), capacity)
                sequence, offset = layout(length, _numbers(length))
                order = np.lexsort((offset, sequence))
                text, start, length, sequence, offset = (x[order] for x in (text, start, length, sequence, offset))
                within = np.arange(length.sum()) - np.repeat(np.cumsum(length) - length, length)
                cells = np.repeat(sequence * capacity + offset, length) + within
                filled = np.full(layout.sequences * capacity, end_id, "<u4")
                filled[cells] = ids[np.repeat((np.cumsum(counts) - counts)[text] + start, length) + within]
                positions = np.zeros(len(filled), "<u4")
                positions[cells] = within
                for low in range(0, layout.sequences, rows):
                    high = min(low + rows, layout.sequences)
                    own = slice(*np.searchsorted(sequence, [low, high]))
                    ends = np.searchsorted(sequence[own], np.arange(low, high + 1)).astype(np.int32)
                    segments = [slice(a, b) for a, b in zip(ends[:-1], ends[1:])]
                    yield pa.RecordBatch.from_arrays([
                        pa.array([number], pa.int64()), pa.array([high - low], pa.int32()),
                        pa.array([filled[low * capacity:high * capacity].tobytes()], pa.binary()),
                        pa.array([positions[low * capacity:high * capacity].tobytes()], pa.binary()),
                        pa.array([[np.r_[0, np.cumsum(length[own][s])].tolist() for s in segments]], pa.list_(pa.list_(pa.int32()))),
                        pa.array([[ids_of.take(pa.array(text[own][s] + done)).to_pylist() for s in segments]], pa.list_(pa.list_(ids_of.type))),
                        pa.array([[start[own][s].tolist() for s in segments]], pa.list_(pa.list_(pa.int64()))),
                    ], names)
                    number += 1
                done += len(texts)

    kind = docs.schema[id_col].dataType.simpleString()
    schema = ("matrix_id long, n_rows int, ids binary, positions binary, cumulative_lengths array<array<int>>, "
              f"documents array<array<{kind}>>, starts array<array<long>>")
    names = [column.split()[0] for column in schema.split(", ")]
    return docs.select(F.col(id_col), F.col(text_col)).mapInArrow(matrices, schema)
