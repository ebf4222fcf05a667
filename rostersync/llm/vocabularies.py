"""Public byte-pair vocabularies, and texts to token ids through a store of pieces met before.

Texts are cut where no token can span, their distinct pieces are looked up in the store, and
only pieces not met before are split into pre-tokens and merged, all of a batch together.
"""

from __future__ import annotations

import base64
import json
import os
import re
from itertools import chain, compress
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from tokenizers import Tokenizer

from rostersync.llm.kept import kept
from rostersync.llm.merges import MergeTable, merge_padded, merge_ragged, merge_sequences

# Characters that Unicode calls white space.
WHITE_SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
# The same beyond ASCII, as numbers made of up to three UTF-8 bytes.
_WIDE_SPACE = np.array([int.from_bytes(chr(x).encode()) for x in (0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000)])
_ASCII_SPACE = b"\t\n\v\f\r "
_IS_SPACE = np.isin(np.arange(256), list(_ASCII_SPACE))
# The split pattern published with the byte-level ranks.
BYTE_LEVEL_SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """The vocabulary file ``name`` in ``folder``, by default the one in $TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def read_vocabulary(path: str) -> bytes:
    """A vocabulary file's content, which tasks get with their code: a few MB at most."""
    with open(path, "rb") as file:
        return file.read()


def utf8_values(texts: pa.Array) -> list[bytes]:
    """The texts of an Arrow column as UTF-8, null as empty."""
    return [x or b"" for x in texts.cast(pa.large_binary()).to_pylist()]


def runs(texts: list, limit: int = 2_000_000):
    """Consecutive runs of texts of about ``limit`` bytes or one text each, which bounds what is unpacked at once."""
    start = size = 0
    for i, text in enumerate(texts):
        if size and size + len(text) > limit:
            yield texts[start:i]
            start, size = i, 0
        size += len(text)
    if texts:
        yield texts[start:]


class _Numbers(dict):
    """Numbers keys in the order in which they are first asked for."""

    def __missing__(self, key):
        self[key] = number = len(self)
        return number


class PieceStore:
    """Token ids of pieces of text.  Emptied when it holds ``most`` pieces, so its memory is bounded."""

    most = 250_000

    def __init__(self):
        self._clear()

    def _clear(self):
        self._number, self._ids = _Numbers(), np.zeros(1 << 16, np.int32)
        self._end = np.zeros(1, np.int64)

    def pieces(self, text: bytes) -> list:
        raise NotImplementedError

    def tokens(self, pieces: list):
        """Ids of new pieces one after another, and how many each has."""
        raise NotImplementedError

    def _look_up(self, texts: list[bytes]):
        if len(self._number) > self.most:
            self._clear()
        split = [self.pieces(text) for text in texts]
        sizes = np.fromiter(map(len, split), np.int64, len(split))
        known = len(self._number)
        numbers = np.fromiter(map(self._number.__getitem__, chain.from_iterable(split)), np.int64, int(sizes.sum()))
        if len(self._number) > known:
            self._keep(*self.tokens(list(self._number)[known:]))
        return numbers, sizes

    def _keep(self, ids: np.ndarray, counts: np.ndarray) -> None:
        used = self._end[-1]
        if used + len(ids) > len(self._ids):
            self._ids = np.resize(self._ids, 2 * (used + len(ids)))
        self._ids[used:used + len(ids)] = ids
        self._end = np.concatenate([self._end, used + np.cumsum(counts)])

    def count(self, texts: list[bytes]) -> np.ndarray:
        """How many tokens each text has."""
        out = []
        for part in runs(texts):
            numbers, sizes = self._look_up(part)
            total = np.r_[0, np.cumsum(self._end[numbers + 1] - self._end[numbers])]
            ends = np.cumsum(sizes)
            out.append(total[ends] - total[ends - sizes])
        return np.concatenate(out) if out else np.zeros(0, np.int64)

    def encode(self, texts: list[bytes]):
        """Token ids of the texts one after another, and how many each text has."""
        out, counts = [], []
        for part in runs(texts):
            numbers, sizes = self._look_up(part)
            start, length = self._end[numbers], self._end[numbers + 1] - self._end[numbers]
            total = np.r_[0, np.cumsum(length)]
            out.append(self._ids[np.arange(total[-1]) + np.repeat(start - total[:-1], length)])
            ends = np.cumsum(sizes)
            counts.append(total[ends] - total[ends - sizes])
        if not out:
            return np.zeros(0, np.int32), np.zeros(0, np.int64)
        return np.concatenate(out), np.concatenate(counts)


def _content(pieces: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of strings one after another, and where each string starts, with the end of the last one."""
    offsets = np.frombuffer(pieces.buffers()[1], np.int64 if pa.types.is_large_binary(pieces.type) else np.int32)[pieces.offset:pieces.offset + len(pieces) + 1]
    return np.frombuffer(pieces.buffers()[2] or b"", np.uint8)[offsets[0]:offsets[-1]], offsets - offsets[0]


def _after_wide_space(coded: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Which places come right after white space beyond ASCII."""
    # In a text's first places the bytes before wrap around, which at worst leaves a cut out.
    last, second, third = (coded.take(at - back, mode="wrap").astype(np.int64) << shift for back, shift in ((1, 0), (2, 8), (3, 16)))
    return np.isin(last + second, _WIDE_SPACE) | np.isin(last + second + third, _WIDE_SPACE)


class DistinctPieces(PieceStore):
    """A store that looks up each distinct piece of a run of texts once."""

    def _clear(self):
        super()._clear()
        self._known = pa.array([], pa.binary())

    def cut(self, coded: np.ndarray, opens: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Cut texts that lie one after another in ``coded``; ``opens`` marks their first bytes.

        Returns where each piece starts there, the bytes of all pieces and where each starts in these.
        """
        raise NotImplementedError

    def tokens(self, pieces: pa.Array):
        """Ids of new pieces one after another, and how many each has."""
        raise NotImplementedError

    def _look_up(self, texts: list[bytes]):
        if len(self._known) > self.most:
            self._clear()
        try:
            b"\n".join(texts).decode()
        except UnicodeDecodeError:
            texts = [text.decode("utf-8", "replace").encode() for text in texts]
        coded = np.frombuffer(b"".join(texts), np.uint8)
        ends = np.cumsum(np.fromiter(map(len, texts), np.int64, len(texts)))
        opens = np.zeros(len(coded) + 1, bool)
        opens[np.r_[0, ends]] = True
        at, content, starts = self.cut(coded, opens[:-1])
        offsets = np.append(starts, len(content)).astype(np.int32)
        pieces = pa.Array.from_buffers(pa.binary(), len(at), [None, pa.py_buffer(offsets), pa.py_buffer(content)]).dictionary_encode()
        numbers = pc.index_in(pieces.dictionary, self._known)
        new = pieces.dictionary.filter(numbers.is_null())
        numbers = numbers.fill_null(-1).to_numpy().astype(np.int64)
        if len(new):
            numbers[numbers < 0] = len(self._known) + np.arange(len(new))
            self._known = pa.concat_arrays([self._known, new])
            self._keep(*self.tokens(new))
            # Several Python workers share a machine, so none holds on to space that it has freed.
            pa.default_memory_pool().release_unused()
        return numbers[pieces.indices.to_numpy()], np.diff(np.searchsorted(at, ends), prepend=0)


def _in_order(groups: list[tuple], n: int):
    """Ids and their numbers for n pieces, from groups of pieces: (which, (ids, how many each has))."""
    counts = np.zeros(n, np.int64)
    for own, (_, sizes) in groups:
        counts[own] = sizes
    owner = np.concatenate([np.repeat(own, sizes) for own, (_, sizes) in groups])
    return np.concatenate([ids for _, (ids, _) in groups])[np.argsort(owner, kind="stable")], counts


class RankedBytes(DistinctPieces):
    """A byte-level vocabulary given as ranks: a pair merges if its bytes together are a token."""

    def __init__(self, content: bytes):
        super().__init__()
        self._rank = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, content.splitlines())}
        pairs = [
            (self._rank[token[:i]], self._rank[token[i:]], rank)
            for token, rank in self._rank.items()
            for i in range(1, len(token))
            if token[:i] in self._rank and token[i:] in self._rank
        ]
        left, right, rank = np.array(pairs, np.int32).T
        self._table = MergeTable(left, right, rank, rank)
        self._byte = np.array([self._rank[bytes([b])] for b in range(256)], np.int32)
        self._split = regex.compile(BYTE_LEVEL_SPLIT)
        self._bytes = dict(sorted((rank, token) for token, rank in self._rank.items()))
        self._tokens, self._ranks = pa.array(self._bytes.values(), pa.binary()), np.fromiter(self._bytes, np.int32)

    def cut(self, coded, opens):
        # No token goes on from a letter, digit or sign into white space.
        space = _IS_SPACE[coded]
        new = space[1:] & ~space[:-1]
        wide = np.flatnonzero(new & (coded[:-1] > 127))
        new[wide[_after_wide_space(coded, wide + 1)]] = False
        opens[1:] |= new
        starts = np.flatnonzero(opens)
        return starts, coded, starts

    def tokens(self, pieces: pa.Array):
        coded, bounds = _content(pieces)
        # Pieces that begin with white space and end without can be split in one go.
        plain = _IS_SPACE[coded[bounds[:-1]]] & ~_IS_SPACE[coded[bounds[1:] - 1]] & ~_after_wide_space(coded, bounds[1:])
        lengths, rest = np.diff(bounds), np.flatnonzero(~plain)
        parts = self._split.findall(coded[np.repeat(plain, lengths)].tobytes().decode())
        for text in pieces.take(pa.array(rest)).to_pylist():
            parts += self._split.findall(text.decode())
        parts = pa.array(parts, pa.string())
        ids, sizes = self._merge(parts)
        order = np.r_[np.flatnonzero(plain), rest]
        last = np.searchsorted(_content(parts)[1], np.cumsum(lengths[order]))
        return _in_order([(order, (ids, np.diff(np.r_[0, np.cumsum(sizes)][last], prepend=0)))], len(pieces))

    def _merge(self, parts: pa.Array):
        """Ids of pre-tokens one after another, and how many each has."""
        coded, bounds = _content(parts)
        lengths = np.diff(bounds)
        whole = pc.index_in(parts.cast(pa.binary()), self._tokens).fill_null(-1).to_numpy()
        apart, sizes = whole < 0, np.ones(len(parts), np.int64)
        merged, sizes[apart] = merge_sequences(self._byte[coded[np.repeat(apart, lengths)]], lengths[apart], self._table, merge_padded)
        from_merges = np.repeat(apart, sizes)
        ids = np.zeros(len(from_merges), np.int32)
        ids[from_merges], ids[~from_merges] = merged, self._ranks[whole[~apart]]
        return ids, sizes

    def decode(self, ids) -> bytes:
        """The bytes that token ids stand for."""
        return b"".join(map(self._bytes.__getitem__, ids))

    def decode_lists(self, lists: pa.Array) -> pa.Array:
        """The bytes that lists of token ids stand for; null stays null, an unknown id is an error."""
        lists = lists.cast(pa.large_list(pa.int32()))
        ends = np.r_[0, np.cumsum(pc.list_value_length(lists).fill_null(0).to_numpy())]
        places = pc.index_in(lists.flatten(), pa.array(self._ranks))
        if places.null_count:
            raise KeyError(f"no token has the id {lists.flatten().filter(places.is_null())[0]}")
        content, bounds = _content(self._tokens.take(places).cast(pa.large_binary()))
        missing = pa.py_buffer(np.packbits(lists.is_valid().to_numpy(zero_copy_only=False), bitorder="little"))
        return pa.Array.from_buffers(pa.large_binary(), len(lists), [missing, pa.py_buffer(bounds[ends]), pa.py_buffer(content)]).cast(pa.binary())


class WordPairs(DistinctPieces):
    """A tokenizers file whose words are merged byte by byte up to a marked last symbol.

    The library itself cleans and splits text that is not plain ASCII; special tokens inside
    a text count as themselves.
    """

    def __init__(self, content: bytes):
        super().__init__()
        rules = json.loads(content)
        ids, suffix = rules["model"]["vocab"], rules["model"]["end_of_word_suffix"]
        merges = [(ids[a], ids[b], rank, ids[a + b]) for rank, (a, b) in enumerate(rules["model"]["merges"])]
        self._table = MergeTable(*np.array(merges, np.int32).T)
        # Printable bytes stand for themselves; the others, in order, for the characters from 256 on.
        shown = {*range(33, 127), *range(161, 173), *range(174, 256)}
        hidden = [b for b in range(256) if b not in shown]
        letters = [b if b in shown else 256 + hidden.index(b) for b in range(256)]
        self._inner = np.array([ids[chr(x)] for x in letters], np.int32)
        self._last = np.array([ids[chr(x) + suffix] for x in letters], np.int32)
        self._byte_of = np.zeros(max(letters) + 1, np.uint8)
        self._byte_of[letters] = np.arange(256)
        self._special = {x["content"]: x["id"] for x in rules["added_tokens"]}
        self._apart = re.compile("(" + "|".join(map(re.escape, self._special)) + ")")
        self._words = re.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[a-z]+|[0-9]|\n|[^a-z0-9\n]+")
        self._space = re.compile(f"[{WHITE_SPACE}]+")
        self._library = Tokenizer.from_str(content.decode())

    def cut(self, coded, opens):
        # Words between ASCII white space, which goes.
        word = ~_IS_SPACE[coded]
        opens[1:] |= ~word[:-1]
        opens &= word
        return np.flatnonzero(opens), coded[word], np.flatnonzero(opens[word])

    def _merge(self, coded, lengths, piece_of, n):
        """Ids of words that lie one after another in ``coded``, and how many each of n pieces has."""
        symbols, last = self._inner[coded], np.cumsum(lengths) - 1
        symbols[last] = self._last[coded[last]]
        ids, sizes = merge_sequences(symbols, lengths, self._table, merge_ragged)
        return ids, np.bincount(piece_of, sizes, n).astype(np.int64)

    def _plain(self, pieces: list[bytes]):
        """ASCII pieces: all are split in one go, with a line break between them."""
        text = b"\n".join(pieces).lower()
        lengths = np.fromiter(map(len, self._words.findall(text.decode())), np.int64)
        coded = np.frombuffer(text, np.uint8)
        between = coded[np.cumsum(lengths) - lengths] == 10
        return self._merge(coded[coded != 10], lengths[~between], np.cumsum(between)[~between], len(pieces))

    def _cleaned(self, pieces: list[str]):
        """Pieces without inner white space: the library cleans and splits them in one go."""
        text = self._library.normalizer.normalize_str(" ".join(pieces))
        words = self._library.pre_tokenizer.pre_tokenize_str(text)
        spaces = np.flatnonzero(np.frombuffer(text.encode("utf-32-le"), np.uint32) == 32)
        words, places = zip(*words)
        coded = self._byte_of[np.frombuffer("".join(words).encode("utf-32-le"), np.uint32)]
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        starts = np.fromiter(map(itemgetter(0), places), np.int64, len(words))
        return self._merge(coded, lengths, np.searchsorted(spaces, starts), len(pieces))

    def _mixed(self, piece: str):
        """One piece that may hold special tokens or white space beyond ASCII."""
        ids = []
        for part in filter(None, self._apart.split(piece)):
            if part in self._special:
                ids.append(self._special[part])
            else:
                ids.extend(x for word in self._space.split(part) if word for x in self._cleaned([word])[0])
        return np.array(ids, np.int32), np.array([len(ids)])

    def tokens(self, pieces: pa.Array):
        coded, bounds = _content(pieces)
        ascii_only = np.maximum.reduceat(coded, bounds[:-1]) < 128
        special = pc.match_substring(pieces, "<|").to_numpy(zero_copy_only=False)
        plain, other = np.flatnonzero(ascii_only & ~special), np.flatnonzero(~ascii_only & ~special)
        done = []
        texts = pieces.take(pa.array(other)).cast(pa.string()).to_pylist()
        clean = np.ones(len(texts), bool)
        if len("".join(texts).split()) > 1 or self._space.search("".join(texts)):
            clean[:] = [not self._space.search(text) and text.split() == [text] for text in texts]
        for i in np.r_[np.flatnonzero(special), other[~clean]].tolist():
            done.append(([i], self._mixed(pieces[i].as_py().decode())))
        if len(plain):
            done.append((plain, self._plain(pieces.take(pa.array(plain)).to_pylist())))
        if clean.any():
            done.append((other[clean], self._cleaned(list(compress(texts, clean)))))
        return _in_order(done, len(pieces))


def ranked_bytes(content: bytes) -> RankedBytes:
    """The process's encoder of a rank file, kept from task to task."""
    return kept(RankedBytes, content)


def word_pairs(content: bytes) -> WordPairs:
    """The process's encoder of a tokenizers file, kept from task to task."""
    return kept(WordPairs, content)
