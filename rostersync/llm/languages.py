"""Language identification by piece probabilities.

Each language has a probability for every piece of a fixed public vocabulary.  A word's
probability in a language is the sum over all ways to cut it into pieces, which a forward
pass gives; texts are scored word by word.  The probabilities are learned by expectation
maximisation over the same sum.
"""

from __future__ import annotations

import base64
import uuid
from collections import Counter
from dataclasses import dataclass, field
from functools import cached_property
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, functions as F

from rostersync.llm.kept import kept
from rostersync.llm.vocabularies import runs, utf8_values

UNDETERMINED = "und"
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_SLOT_SHIFT = np.uint64(44)
_LETTERS = regex.compile(r"\p{L}+")


@dataclass(eq=False)
class LanguageModel:
    """Log-probabilities of pieces: row i of ``logs`` is for the piece with hash ``pieces[i]``, a last row for none."""

    languages: list[str]
    pieces: np.ndarray
    longest: int
    logs: np.ndarray
    name: str = field(default_factory=lambda: uuid.uuid4().hex)

    @cached_property
    def slots(self) -> np.ndarray:
        """Which upper bits of a hash some piece has: most stretches of letters are no piece, which this tells fast."""
        slots = np.zeros(1 << 20, bool)
        slots[self.pieces >> _SLOT_SHIFT] = True
        return slots

    def __hash__(self):
        return hash(self.name)

    def __eq__(self, other):
        return self.name == other.name


def _by_length(words: list[bytes], most: int = 1 << 17):
    """Places of words of one length, up to ``most`` bytes or one word at a time, and these words as a matrix of bytes."""
    sizes = np.fromiter(map(len, words), np.int64, len(words))
    for size in np.unique(sizes):
        own = np.flatnonzero(sizes == size)
        for some in np.array_split(own, -(-len(own) // max(1, most // size))):
            yield some, np.frombuffer(b"".join(words[i] for i in some), np.uint8).reshape(-1, size)


def _hashes(words: np.ndarray, longest: int):
    """For each length from 1 to ``longest``, a hash of every stretch of the words, by its start."""
    letters = found = words.astype(np.uint64)
    yield found
    for length in range(2, min(words.shape[1], longest) + 1):
        found = found[:, :-1] * _MULTIPLIER + letters[:, length - 1:]
        yield found


def pieces_of(vocabulary: bytes) -> tuple[np.ndarray, int]:
    """Sorted hashes of a rank file's tokens, and the length of the longest."""
    tokens = [base64.b64decode(line.split()[0]) for line in vocabulary.splitlines()]
    longest = max(map(len, tokens))
    return np.unique(np.concatenate([list(_hashes(matrix, longest))[-1][:, 0] for _, matrix in _by_length(tokens)])), longest


def _pieces_in(words: np.ndarray, model: LanguageModel) -> np.ndarray:
    """The piece that ends at each byte of the words with each length, as [end, length - 1, word]; len(pieces) if none does."""
    size = words.shape[1]
    found = np.full((size + 1, min(size, model.longest), len(words)), len(model.pieces), np.int32)
    for i, hashes in enumerate(_hashes(words, model.longest)):
        word, start = np.nonzero(model.slots[hashes >> _SLOT_SHIFT])
        at = np.minimum(np.searchsorted(model.pieces, hashes[word, start]), len(model.pieces) - 1)
        same = model.pieces[at] == hashes[word, start]
        found[start[same] + i + 1, i, word[same]] = at[same]
    return found


def _last_pieces(end: int, total: np.ndarray, pieces: np.ndarray, model: LanguageModel) -> np.ndarray:
    """What each possible last piece adds to the probability of the first ``end`` bytes, relative to that of one byte less."""
    before = total[max(0, end - pieces.shape[1]):end][::-1]
    return np.exp(model.logs[pieces[end, :len(before)]] + before - total[end - 1])


def _forward(words: np.ndarray, model: LanguageModel):
    """The log-probability of every start of the words, summed over all segmentations, and the pieces in them."""
    pieces = _pieces_in(words, model)
    total = np.zeros((len(pieces), len(words), len(model.languages)))
    for end in range(1, len(total)):
        total[end] = total[end - 1] + np.log(_last_pieces(end, total, pieces, model).sum(axis=0))
    return total, pieces


def words_in(text: str) -> list[bytes]:
    """Runs of letters in lower case, with the space that pieces at a word's start have."""
    return [b" " + x.encode() for x in _LETTERS.findall(text.lower())]


def expected_pieces(words: list[bytes], times: np.ndarray, model: LanguageModel) -> np.ndarray:
    """How often each piece is expected in each language, for words that occur ``times[word, language]`` times."""
    expected = np.zeros_like(model.logs)
    for own, matrix in _by_length(words):
        total, pieces = _forward(matrix, model)
        # How often a piece is expected to end at each byte.
        ends = np.zeros_like(total)
        ends[-1] = times[own]
        for end in range(len(total) - 1, 0, -1):
            last = _last_pieces(end, total, pieces, model)
            last *= ends[end] / last.sum(axis=0)
            ends[end - len(last):end] += last[::-1]
            piece = pieces[end, :len(last)].ravel()
            known = np.flatnonzero(piece < len(model.pieces))
            np.add.at(expected, piece[known], last.reshape(-1, last.shape[2])[known])
    return expected


def learn_languages(labelled: DataFrame, vocabulary: bytes, most_texts: int = 2000, rounds: int = 2) -> LanguageModel:
    """Learn from the columns ``text`` and ``lang``; rows where either is null are left out.

    About ``most_texts`` texts of each language are drawn at random, which bounds the work.
    The driver gets one number per piece and language.
    """
    usable = labelled.where("text IS NOT NULL AND lang IS NOT NULL").select("text", "lang")
    sizes = {row["lang"]: row["count"] for row in usable.groupBy("lang").count().collect()}
    languages, (pieces, longest) = sorted(sizes), pieces_of(vocabulary)
    sample = usable.sampleBy("lang", {lang: min(1.0, most_texts / n) for lang, n in sizes.items()}, seed=1)
    even = np.full((len(pieces) + 1, len(languages)), -np.log(len(pieces)))
    even[-1] = -np.inf
    model = LanguageModel(languages, pieces, longest, even)
    for _ in range(rounds if languages else 0):
        def expect(batches, model=model):
            for batch in batches:
                done = 0
                for texts in runs(utf8_values(batch.column(0))):
                    counts = [Counter() for _ in languages]
                    for text, lang in zip(texts, batch.column(1).slice(done, len(texts)).to_pylist()):
                        counts[languages.index(lang)].update(words_in(text.decode("utf-8", "replace")))
                    done += len(texts)
                    words = list(set(chain.from_iterable(counts)))
                    times = np.array([[count[word] for count in counts] for word in words], float).reshape(-1, len(languages))
                    piece, language = np.nonzero(found := expected_pieces(words, times, model))
                    yield pa.RecordBatch.from_arrays([pa.array(piece), pa.array(language), pa.array(found[piece, language])], ["piece", "language", "n"])

        found = sample.mapInArrow(expect, "piece long, language long, n double").groupBy("piece", "language").agg(F.sum("n").alias("n")).toArrow()
        counts = np.full_like(even, 0.01)
        counts[found.column("piece").to_numpy(), found.column("language").to_numpy()] += found.column("n").to_numpy()
        logs = np.log(counts / counts[:-1].sum(axis=0))
        logs[-1] = -np.inf
        model = LanguageModel(languages, pieces, longest, logs)
    return model


class _Scores(dict):
    """What each stretch between white space adds to a text's log-probabilities.  Emptied at ``most`` stretches."""

    most = 200_000

    def __init__(self, model: LanguageModel):
        super().__init__()
        self.model = model
        self.values = np.zeros((0, len(model.languages) + 1))

    def __missing__(self, key):
        self[key] = number = len(self)
        return number

    def of(self, texts: list[bytes]) -> np.ndarray:
        """Per text the log-probability in each language, and how many words it has."""
        if len(self) > self.most:
            self.clear()
            self.values = self.values[:0]
        split = [text.split() for text in texts]
        sizes, known = np.fromiter(map(len, split), np.int64, len(split)), len(self)
        numbers = np.fromiter(map(self.__getitem__, chain.from_iterable(split)), np.int64, int(sizes.sum()))
        if len(self) > known:
            parts = [words_in(x.decode("utf-8", "replace")) for x in list(self)[known:]]
            words = list(chain.from_iterable(parts))
            each = np.ones((len(words), self.values.shape[1]))
            for own, matrix in _by_length(words):
                each[own, :-1] = _forward(matrix, self.model)[0][-1]
            owner = np.repeat(np.arange(len(parts)), [len(x) for x in parts])
            self.values = np.r_[self.values, np.stack([np.bincount(owner, x, len(parts)) for x in each.T], axis=1)]
        owner = np.repeat(np.arange(len(texts)), sizes)
        return np.stack([np.bincount(owner, x, len(texts)) for x in self.values[numbers].T], axis=1)


def language(text: Column, model: LanguageModel) -> Column:
    """A struct of ``language`` and ``score``, its probability among the model's languages.

    A text that is null or has no letter, and every text if the model knows no language, is
    ``und`` with score 0.  Of equally probable languages the first by name counts.  Words and
    texts of any length are scored whole.
    """
    names = np.array([*model.languages, UNDETERMINED])

    @F.arrow_udf("language string, score double")
    def identify(texts: pa.Array) -> pa.Array:
        best, score = [np.zeros(0, np.int64)], [np.zeros(0)]
        for part in runs(utf8_values(texts)):
            found = kept(_Scores, model).of(part)
            logs, unknown = found[:, :-1], (found[:, -1] == 0) | (len(names) == 1)
            if len(names) == 1:
                logs = np.zeros((len(part), 1))
            best.append(np.where(unknown, len(names) - 1, logs.argmax(axis=1)))
            score.append(np.where(unknown, 0, 1 / np.exp(logs - logs.max(axis=1, keepdims=True)).sum(axis=1)))
        return pa.StructArray.from_arrays([pa.array(names[np.concatenate(best)].tolist(), pa.string()), pa.array(np.concatenate(score))], ["language", "score"])

    return identify(text)
