"""Removal of passages that an earlier document already has.

Every run of ``window`` consecutive words is hashed.  The hashes go to tasks by value, many
packed in a row, which tell each document the runs that a document with a smaller id has
too; the runs found in a document merge into the intervals that it loses.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F, types as T

from rostersync.llm.vocabularies import runs, utf8_values
from rostersync.llm.words import TEXT_BYTES, rolling, word_hashes

# Text per group of hashes and of documents that one task holds at a time.
_GROUP_BYTES = 8_000_000
_PACKED = "part int, known boolean, ids binary, counts binary, hashes binary"


def _packed(part, known, ids, hashes):
    """Rows with the hashes of each part packed, where equal ids lie together."""
    order = np.lexsort((ids, part))
    part, ids, hashes = part[order], ids[order], hashes[order]
    cuts = np.r_[0, np.flatnonzero(part[1:] != part[:-1]) + 1, len(part)] if len(part) else np.zeros(1, int)
    rows = []
    for low, high in zip(cuts[:-1], cuts[1:]):
        first = np.flatnonzero(np.r_[True, ids[low + 1:high] != ids[low:high - 1]])
        rows.append((int(part[low]), known, ids[low:high][first].tobytes(), np.diff(np.r_[first, high - low]).astype(np.uint32).tobytes(),
                     hashes[low:high].tobytes()))
    columns = list(zip(*rows)) or [[]] * 5
    kinds = pa.int32(), pa.bool_(), pa.binary(), pa.binary(), pa.binary()
    return pa.RecordBatch.from_arrays([pa.array(x, k) for x, k in zip(columns, kinds)], [x.split()[0] for x in _PACKED.split(", ")])


def _unpacked(table: pa.Table):
    """The ids and hashes of packed rows, one entry for each hash."""
    def joined(name, kind):
        return np.frombuffer(b"".join(table.column(name).to_pylist()), kind)
    return np.repeat(joined("ids", np.int64), joined("counts", np.uint32)), joined("hashes", np.uint64)


def _later(ids, hashes):
    """Which entries have a hash that a smaller id has too."""
    order = np.lexsort((ids, hashes))
    sorted_ids, sorted_hashes = ids[order], hashes[order]
    start = np.r_[True, sorted_hashes[1:] != sorted_hashes[:-1]] if len(ids) else np.zeros(0, bool)
    least = sorted_ids[np.maximum.accumulate(np.where(start, np.arange(len(ids)), 0))]
    found = np.zeros(len(ids), bool)
    found[order] = sorted_ids > least
    return found


def _part(ids: np.ndarray, parts: int) -> np.ndarray:
    """The group of documents that an id belongs to."""
    return (ids ^ (ids >> 20)) % parts


def drop_repeated_passages(docs: DataFrame, window: int = 50, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Add ``n_words``, ``n_removed`` and ``kept`` (the words left, joined by one space) to documents.

    A word goes if it lies in a run of ``window`` words that also starts in a document with a
    smaller id, as the documents came in.  Words are what ASCII white space separates.  A
    null text has no words and ``kept`` is empty.  Rows that share an id do not take words
    from each other; a row without an id keeps all its words and takes none.  Columns of
    ``docs`` with the names of the added ones are replaced.
    """
    spark = docs.sparkSession
    size = docs.agg(F.sum(F.octet_length(text_col))).first()[0] or 0
    parts = max(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-size // _GROUP_BYTES)) | 1

    def windows(batches):
        for batch in batches:
            ids_of = batch.column(0).to_numpy(zero_copy_only=False)
            done = 0
            for texts in runs(utf8_values(batch.column(1)), TEXT_BYTES):
                hashes, sizes = word_hashes([x.split() for x in texts])
                ids = np.repeat(ids_of[done:done + len(texts)], sizes)
                left = np.repeat(np.cumsum(sizes), sizes) - np.arange(len(hashes))
                done += len(texts)
                whole = left[:max(0, len(hashes) - window + 1)] >= window
                ids, found = ids[:len(whole)][whole], rolling(hashes, window)[whole]
                # A second polynomial says where a hash goes, so the hashes that meet agree in both.
                part = rolling(hashes, window, 0xAF251AF3B0F025B5)[whole] % np.uint64(parts)
                known = _later(ids, found)
                yield _packed(part[~known].astype(np.int64), False, ids[~known], found[~known])
                yield _packed(_part(ids[known], parts), True, ids[known], found[known])

    def compare(table: pa.Table) -> pa.Table:
        known = table.column("known").to_numpy()
        ids, hashes = _unpacked(table.filter(pa.array(~known)))
        found = _later(ids, hashes)
        out = _packed(_part(ids[found], parts), True, ids[found], hashes[found])
        return pa.Table.from_batches([out, *table.filter(pa.array(known)).to_batches()])

    def shorten(rows: pa.Table, repeats: pa.Table) -> pa.Table:
        ids, hashes = _unpacked(repeats)
        order = np.argsort(ids, kind="stable")
        ids, hashes = ids[order], hashes[order]
        n_words, n_removed, kept = [], [], []
        for doc, text in zip(rows.column("id").to_pylist(), utf8_values(rows.column("text").combine_chunks())):
            words = text.split()
            own = hashes[slice(*np.searchsorted(ids, [doc, doc + 1]))] if doc is not None else hashes[:0]
            n_words.append(len(words))
            if len(own):
                starts = np.flatnonzero(np.isin(rolling(word_hashes([words])[0], window), own))
                edge = np.zeros(len(words) + 1, np.int64)
                np.add.at(edge, starts, 1)
                np.add.at(edge, starts + window, -1)
                words = [word for word, covered in zip(words, np.cumsum(edge)) if not covered]
            n_removed.append(n_words[-1] - len(words))
            kept.append(b" ".join(words).decode("utf-8", "replace"))
        return pa.table([rows.column("item"), rows.column("text"), pa.array(n_words, pa.int64()), pa.array(n_removed, pa.int64()), pa.array(kept, pa.string())],
                        ["item", "text", "n_words", "n_removed", "kept"])

    repeats = (
        docs.where(F.col(id_col).isNotNull()).select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
        .mapInArrow(windows, _PACKED).groupBy("part").applyInArrow(compare, _PACKED)
    )
    added = ["n_words", "n_removed", "kept"]
    columns = [c for c in docs.columns if c not in added]
    number = F.col("id")
    rows = docs.select(
        F.struct(*[docs[f"`{c}`"] for c in columns if c != text_col]).alias("item"),
        F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"),
    ).withColumn("part", F.pmod(F.coalesce(number.bitwiseXOR(F.shiftright(number, 20)), F.xxhash64("text")), F.lit(parts)).cast("int"))
    schema = T.StructType([rows.schema["item"], *T._parse_datatype_string("text string, n_words long, n_removed long, kept string").fields])
    return rows.groupBy("part").cogroup(repeats.groupBy("part")).applyInArrow(shorten, schema).select(
        *[F.col("text").alias(c) if c == text_col else F.col(f"item.`{c}`") for c in columns], *added)
