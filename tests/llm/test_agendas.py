"""Sentencepiece ids against the library, in the same Arrow batches and alone."""

import random
import time

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from rostersync.llm.agendas import ScoredPieces, piece_ids, piece_text
from rostersync.llm.vocabularies import read_vocabulary, tokenizer_path


@pytest.fixture(scope="module")
def model():
    return read_vocabulary(tokenizer_path("piece_bpe_32k.model"))


def _ids(store, texts):
    ids, counts = store.encode([x.encode() for x in texts])
    ends = counts.cumsum().tolist()
    return [ids[a:b].tolist() for a, b in zip([0, *ends], ends)]


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_documents_in_arrow_batches(spark, data_dir, dataset, model):
    docs = spark.read.parquet(f"{data_dir}/{dataset}/documents.parquet")

    @F.arrow_udf("boolean")
    def as_library(texts: pa.Array, ids: pa.Array, back: pa.Array) -> pa.Array:
        library = SentencePieceProcessor(model_proto=model)
        want = library.encode([x or "" for x in texts.to_pylist()])
        return pa.array([a == b and library.decode(b) == c for a, b, c in zip(ids.to_pylist(), want, back.to_pylist())])

    coded = docs.select("text", piece_ids(F.col("text"), model).alias("ids")).withColumn("back", piece_text(F.col("ids"), model))
    assert coded.select(as_library("text", "ids", "back").alias("same")).where("NOT same").count() == 0 < docs.count()


def test_random_texts(model):
    # Made-up texts of all kinds of white space, scripts, control characters and special pieces' names.
    rng = random.Random(11)
    parts = [*"ab \t\n\xa0　▁éß日本한😀\x00.0123", "  ", "the", "ing", "<s>", "</s>", "<0x41>", "<unk>"]
    texts = ["", " ", *("".join(rng.choices(parts, k=rng.randint(1, 90))) for _ in range(5000))]
    store, library = ScoredPieces(model), SentencePieceProcessor(model_proto=model)
    assert _ids(store, texts) == library.encode(texts)
    for text in texts[:300]:
        assert _ids(store, [text]) == [library.encode(text)]


def test_a_word_of_a_million_letters(model):
    word = "theingésa" * 111_111
    start = time.time()
    ids = _ids(ScoredPieces(model), [word])[0]
    assert ids == SentencePieceProcessor(model_proto=model).encode(word) and time.time() - start < 60


def test_null_and_unknown_bytes(spark, model):
    rows = spark.createDataFrame([([],), (None,), ([3 + 0xE9],)], "ids array<int>")
    assert [r[0] for r in rows.select(piece_text(F.col("ids"), model)).collect()] == ["", None, "�"]
    texts = spark.createDataFrame([(None,), ("",)], "text string")
    assert [r[0] for r in texts.select(piece_ids(F.col("text"), model)).collect()] == [[], []]
