"""Token ids of merge-type sentencepiece vocabularies, and texts back from ids.

A text is merged by an agenda of its adjacent symbol pairs: the pair whose joined piece
scores highest goes first, of equal ones the leftmost, and each merge puts the pairs it
gives rise to on the agenda.  Characters that no piece covers become bytes.
"""

from __future__ import annotations

import re
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, functions as F
from sentencepiece import SentencePieceProcessor

from rostersync.llm.kept import kept
from rostersync.llm.vocabularies import PieceStore, runs, utf8_values

_SPACE = "▁"
_SCANNED = 64
_NEVER = 1 << 80


class ScoredPieces(PieceStore):
    """A sentencepiece model that merges pairs (type BPE) and has a piece for every byte."""

    # Merging a rare word again costs more than keeping it.
    most = 1_000_000

    def __init__(self, content: bytes):
        super().__init__()
        self.library = SentencePieceProcessor(model_proto=content)
        numbers = list(range(self.library.get_piece_size()))
        names = self.library.id_to_piece(numbers)
        apart = {i for i in numbers if self.library.is_control(i) or self.library.is_unknown(i) or self.library.is_byte(i)}
        self._id = {name: i for i, name in enumerate(names) if i not in apart}
        scores = {name: self.library.get_score(i) for name, i in self._id.items()}
        place = {score: i << 48 for i, score in enumerate(sorted(set(scores.values()), reverse=True))}
        self._rank = {name: place[score] for name, score in scores.items()}
        self._byte = [self.library.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        # Where no piece goes on from a letter to a space, the stretches between are merged each for itself.
        inner = any(_SPACE in name.lstrip(_SPACE) for name in self._id)
        self._stretch = re.compile(r"(?s).+" if inner else f"{_SPACE}+[^{_SPACE}]*|[^{_SPACE}]+")

    def pieces(self, text: bytes) -> list[str]:
        return self._stretch.findall(self.library.normalize(text.decode("utf-8", "replace")))

    def merged(self, text: str) -> list[str]:
        """The pieces that a normalised text ends up in.

        The agenda of a short stretch is a list in text order, whose first minimum is next; for
        a long one that would take quadratic time, so it is a heap.  Both give the same order.
        """
        if len(text) > _SCANNED:
            return self._merged_by_heap(text)
        rank, symbols = self._rank.get, list(text)
        agenda = [rank(a + b, _NEVER) for a, b in zip(symbols, symbols[1:])]
        while agenda:
            lowest = min(agenda)
            if lowest == _NEVER:
                break
            at = agenda.index(lowest)
            symbols[at] = own = symbols[at] + symbols.pop(at + 1)
            del agenda[at]
            if at < len(agenda):
                agenda[at] = rank(own + symbols[at + 1], _NEVER)
            if at:
                agenda[at - 1] = rank(symbols[at - 1] + own, _NEVER)
        return symbols

    def _merged_by_heap(self, text: str) -> list[str]:
        rank, symbols, end = self._rank, list(text), len(text)
        before, after = list(range(-1, end - 1)), list(range(1, end + 1))
        # An entry is one number, so that they compare fast: rank, then place, then length.
        agenda = [rank[pair] + (i << 16) + 2 for i, pair in enumerate(map(str.__add__, symbols, symbols[1:])) if pair in rank]
        heapify(agenda)
        while agenda:
            entry = heappop(agenda)
            left = entry >> 16 & 0xFFFFFFFF
            own, right = symbols[left], after[left]
            # An entry is out of date once one of its symbols has merged with another.
            if not own or right == end or len(own) + len(symbols[right]) != entry & 0xFFFF:
                continue
            symbols[left] = own = own + symbols[right]
            symbols[right] = ""
            after[left] = right = after[right]
            if right < end:
                before[right] = left
                pair = own + symbols[right]
                if pair in rank:
                    heappush(agenda, rank[pair] + (left << 16) + len(pair))
            if left:
                left = before[left]
                pair = symbols[left] + own
                if pair in rank:
                    heappush(agenda, rank[pair] + (left << 16) + len(pair))
        return [symbol for symbol in symbols if symbol]

    def tokens(self, pieces: list[str]):
        ids, counts, known = [], [], self._id
        for piece in pieces:
            start = len(ids)
            for symbol in self.merged(piece):
                number = known.get(symbol)
                if number is None:
                    ids.extend(self._byte[b] for b in symbol.encode())
                else:
                    ids.append(number)
            counts.append(len(ids) - start)
        return np.array(ids, np.int32), np.array(counts, np.int64)


def scored_pieces(content: bytes) -> ScoredPieces:
    """The process's encoder of a model file, kept from task to task."""
    return kept(ScoredPieces, content)


def piece_ids(text: Column, model: bytes) -> Column:
    """The ids of a text without begin or end ids, as array<int>; null counts as empty, which has none.

    ``model`` is a model file's content.  Special pieces' names inside a text are ordinary text.
    """
    @F.arrow_udf("array<int>")
    def encode(texts: pa.Array) -> pa.Array:
        ids, counts = scored_pieces(model).encode(utf8_values(texts))
        return pa.ListArray.from_arrays(pa.array(np.r_[0, np.cumsum(counts)].astype(np.int32)), pa.array(ids))

    return encode(text)


def piece_text(ids: Column, model: bytes) -> Column:
    """The text that an array of ids stands for; null stays null, and bytes that are no text become U+FFFD."""
    @F.arrow_udf("string")
    def decode(lists: pa.Array) -> pa.Array:
        library, values = scored_pieces(model).library, lists.values.to_numpy(zero_copy_only=False)
        ends = lists.offsets.to_numpy()
        found = (library.decode(values[a:b].tolist()) if b > a else "" for a, b in zip(ends[:-1], ends[1:]))
        return pa.array([text if known else None for text, known in zip(found, lists.is_valid().to_pylist())], pa.string())

    return decode(ids)
