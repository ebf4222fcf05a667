"""Token ids, counts and packing against the tokenizer libraries and exact round trips."""

import cProfile
import os
import random
import time
import zlib
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from rostersync.llm.kept import kept
from rostersync.llm.matrices import packed_matrices
from rostersync.llm.packing import Layout, pack, token_pieces
from rostersync.llm.tokens import token_count, token_ids, token_text
from rostersync.llm.vocabularies import BYTE_LEVEL_SPLIT, RankedBytes, WordPairs, ranked_bytes, read_vocabulary, tokenizer_path

# Made up for the test: odd spacing, scripts, special tokens' strings and very long words.
TEXTS = [
    None, "", " ", "  a  b\n\n c\t\td \x1c\x1d!\x1f \x85  x", "he's 1234 ½ 漢字かな é \x00\x01 we'LL",
    "Ünïcödé İstanbul ΣΑΣ <|endoftext|>foo<|startoftext|> x", "a" * 9000, "🙂🙂 ﬁ ẞ", "the cat sat on the mat. " * 2500,
    "".join(random.Random(1).choice("abcdefghij") for _ in range(3000)), "the same", "the same",
]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(i, x, -1) for i, x in enumerate(TEXTS)], "doc_id long, text string, length int")


@pytest.fixture(scope="module")
def ranks():
    return read_vocabulary(tokenizer_path("byte_bpe_50k.tiktoken"))


def library_ids():
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    return [library.encode(x or "", add_special_tokens=False).ids for x in TEXTS]


def test_byte_level_ids_are_the_librarys_and_decode_to_the_text(docs, ranks):
    library = tiktoken.Encoding("own", pat_str=BYTE_LEVEL_SPLIT, mergeable_ranks=ranked_bytes(ranks)._rank, special_tokens={})
    rows = docs.select("doc_id", token_ids(F.col("text"), ranks).alias("ids")).withColumn("text", token_text(F.col("ids"), ranks)).collect()
    for row in rows:
        text = TEXTS[row.doc_id] or ""
        assert row.ids == library.encode_ordinary(text)
        assert bytes(row.text).decode() == text


def test_byte_level_pieces_at_all_kinds_of_white_space(ranks):
    # Made-up texts: wide and control spaces next to words, marks and cut characters.
    store, rng = ranked_bytes(ranks), random.Random(4)
    library = tiktoken.Encoding("own", pat_str=BYTE_LEVEL_SPLIT, mergeable_ranks=store._rank, special_tokens={})
    parts = [*(x.encode() for x in [*"ab Z\t\n\r\x0b\x0c\x1c\x85\xa0\u2003\u3000\u200bé日😀0.'", "  ", "'s", " the"]), b"\xc2", b"\x85", b"\xe2\x80"]
    texts = [b"".join(rng.choices(parts, k=rng.randint(0, 12))) for _ in range(3000)]
    ids, counts = store.encode(texts)
    for text, own in zip(texts, np.split(ids, np.cumsum(counts)[:-1])):
        assert own.tolist() == library.encode_ordinary(text.decode("utf-8", "replace"))


def test_lists_of_ids_decode_together(ranks):
    store = ranked_bytes(ranks)
    lists = pa.array([None, [], [50, 1000, 40000], None, [7], []], pa.list_(pa.int32()))
    for some in (lists, lists[2:5], lists[:1], lists[:0]):
        assert store.decode_lists(some).to_pylist() == [None if x is None else store.decode(x) for x in some.to_pylist()]
    with pytest.raises(KeyError):
        store.decode_lists(pa.array([[1, 10**9]], pa.list_(pa.int32())))


@pytest.mark.parametrize("kind, name", [(RankedBytes, "byte_bpe_50k.tiktoken"), (WordPairs, "word_bpe_49k.json")])
def test_new_words_need_no_python_call_each(kind, name):
    store, letters = kind(read_vocabulary(tokenizer_path(name))), random.Random(5)
    text = " ".join("".join(letters.choices("etaoin", k=9)) for _ in range(50_000))
    profile = cProfile.Profile()
    profile.runcall(store.encode, [text.encode()])
    assert sum(entry.callcount for entry in profile.getstats()) < 25_000


def test_words_of_a_million_letters(ranks):
    """The encoder merges them in seconds; shorter ones of few letters, which repeat pairs a lot, equal the library's."""
    store, draw = ranked_bytes(ranks), random.Random(3)
    library = tiktoken.Encoding("own", pat_str=BYTE_LEVEL_SPLIT, mergeable_ranks=store._rank, special_tokens={})
    for letters in ("ab", "aaab", "é漢a", "etaoinshrdlu"):
        text = "".join(draw.choices(letters, k=5000))
        assert store.encode([text.encode(), b"the end"])[0].tolist() == library.encode_ordinary(text) + library.encode_ordinary("the end")
    text = "".join(draw.choices("etaoinshrdlu", k=1_000_000)).encode()
    started = time.monotonic()
    ids = store.encode([text])[0]
    assert time.monotonic() - started < 60 and store.decode(ids.tolist()) == text


def test_counts_are_the_librarys(docs):
    vocabulary = read_vocabulary(tokenizer_path("word_bpe_49k.json"))
    counts = dict(docs.select("doc_id", token_count(F.col("text"), vocabulary)).collect())
    assert counts == {i: len(x) for i, x in enumerate(library_ids())}


def test_pieces_hold_the_ids_and_pack_without_gaps(docs):
    vocabulary = read_vocabulary(tokenizer_path("word_bpe_49k.json"))
    rows = pack(token_pieces(docs, vocabulary, 512), "length", 512).collect()
    own = [[*x, 1] for x in library_ids()]
    assert sorted((r.doc_id, r.piece) for r in rows) == [(i, p) for i, x in enumerate(own) for p in range(-(-len(x) // 512))]
    for r in rows:
        ids = own[r.doc_id][r.start:r.start + 512]
        assert (r.length, r.ids_crc32) == (len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
    filled = {}
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == filled.get(r.sequence_id, 0)
        filled[r.sequence_id] = r.offset + r.length
    assert max(filled.values()) <= 512


def test_layout_is_best_fit_decreasing():
    chosen = random.Random(2)
    for capacity in (1, 7, 100):
        lengths = [chosen.randint(1, capacity) for _ in range(300)]
        rooms = []
        for length in sorted(lengths, reverse=True):
            fits = [i for i, room in enumerate(rooms) if room >= length]
            best = min(fits, key=rooms.__getitem__) if fits else len(rooms)
            rooms += [capacity] * (best == len(rooms))
            rooms[best] -= length
        assert Layout({x: lengths.count(x) for x in lengths}, capacity).sequences == len(rooms)


def test_packing_handles_empty_tables_and_refuses_bad_lengths(spark, docs):
    empty = spark.createDataFrame([], "length int, offset string")
    assert pack(empty).collect() == []
    assert [f.name for f in pack(empty).schema] == ["length", "sequence_id", "offset"]
    for bad in (None, 0, 5000):
        with pytest.raises(ValueError):
            pack(spark.createDataFrame([(bad,)], "length int"))


def test_matrices_give_back_every_text(docs, ranks):
    store, found = ranked_bytes(ranks), {}
    for row in packed_matrices(docs, ranks, end_id=50256, capacity=256, rows=8).collect():
        ids = np.frombuffer(row.ids, "<u4").reshape(row.n_rows, 256)
        positions = np.frombuffer(row.positions, "<u4").reshape(row.n_rows, 256)
        for line, place, ends, documents, starts in zip(ids, positions, row.cumulative_lengths, row.documents, row.starts):
            for low, high, document, start in zip(ends, ends[1:], documents, starts):
                assert place[low:high].tolist() == list(range(high - low))
                found.setdefault(document, {})[start] = line[low:high].tolist()
    for i, text in enumerate(TEXTS):
        ids = [x for _, part in sorted(found[i].items()) for x in part]
        assert ids[-1] == 50256 and store.decode(ids[:-1]).decode() == (text or "")


def test_a_process_gives_back_memory_when_it_turns_to_another_store(monkeypatch):
    released = []
    monkeypatch.setattr(pa, "default_memory_pool", lambda: SimpleNamespace(release_unused=lambda: released.append(True)))
    assert kept(dict) is kept(dict) and kept(list) is kept(list)
    assert len(released) == 2


def test_word_ids_of_mixed_texts_are_the_librarys():
    # Made-up texts: plain words, accents and special tokens in one batch.
    rng, content = random.Random(6), read_vocabulary(tokenizer_path("word_bpe_49k.json"))
    parts = ["the", "Été", " ", " ", "\n", "x1", "naïve.", "\u3000", "<|endoftext|>", "日本", "isn't"]
    texts = ["".join(rng.choices(parts, k=rng.randint(0, 15))) for _ in range(2000)]
    ids, counts = WordPairs(content).encode([x.encode() for x in texts])
    library = Tokenizer.from_str(content.decode()).encode_batch(texts, add_special_tokens=False)
    assert [x.tolist() for x in np.split(ids, np.cumsum(counts)[:-1])] == [x.ids for x in library]


def test_all_kinds_of_white_space():
    # Made-up texts: wide and control spaces next to plain words, marks and special tokens.
    rng = random.Random(4)
    parts = [*"ab Z\t\n\r\x0b\x0c\x1c\x1f\x85\xa0\u1680\u2003\u2028\u202f\u3000\u200b\ufeffé日😀0.,\x00\u0301", "price:", "<|endoftext|>", "'s", "the"]
    texts = ["price: \xa0Z", *("".join(rng.choices(parts, k=rng.randint(1, 30))) for _ in range(5000))]
    content = read_vocabulary(tokenizer_path("word_bpe_49k.json"))
    want = [len(x.ids) for x in Tokenizer.from_str(content.decode()).encode_batch(texts, add_special_tokens=False)]
    store = WordPairs(content)
    assert store.count([x.encode() for x in texts]).tolist() == want
    for text, n in zip(texts[:500], want):
        store._clear()
        assert store.count([text.encode()]).tolist() == [n]
