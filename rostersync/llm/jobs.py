"""Runnable jobs over the tables ``documents`` and ``embeddings`` of a folder.

Each takes a SparkSession and the folder; vocabulary files come from $TOKENIZER_DIR unless
another folder is given.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from rostersync.llm import agendas, languages, matrices, packing, passages, phrases, private, shingles, tokens, vectors
from rostersync.llm.vocabularies import read_vocabulary, tokenizer_path

# Arrow batches stay small enough for a Python worker, however long the texts are.
_BATCH = {"spark.sql.execution.arrow.maxRecordsPerBatch": "1000", "spark.sql.execution.arrow.maxBytesPerBatch": "16m"}


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    for key, value in _BATCH.items():
        spark.conf.set(key, value)
    return spark.read.parquet(f"{folder}/{name}.parquet")


def encode_documents(spark: SparkSession, root: str, tokenizers: str | None = None) -> DataFrame:
    """Digests of every document's byte-level token ids and of the text decoded from them."""
    vocabulary = read_vocabulary(tokenizer_path("byte_bpe_50k.tiktoken", tokenizers))
    docs = read_table(spark, root, "documents")
    coded = docs.select("doc_id", tokens.token_ids(F.col("text"), vocabulary).alias("ids"))
    return coded.select("doc_id", "ids", tokens.token_text(F.col("ids"), vocabulary).alias("decoded")).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " ").cast("binary"), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def encode_pieces(spark: SparkSession, root: str, tokenizers: str | None = None) -> DataFrame:
    """Digests of every document's sentencepiece ids and of the text decoded from them."""
    model = read_vocabulary(tokenizer_path("piece_bpe_32k.model", tokenizers))
    coded = read_table(spark, root, "documents").select("doc_id", agendas.piece_ids(F.col("text"), model).alias("ids"))
    return coded.select("doc_id", "ids", agendas.piece_text(F.col("ids"), model).alias("decoded")).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ",").cast("binary"), 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )


def common_phrases(spark: SparkSession, root: str, least: int = 100, top: int = 2000) -> DataFrame:
    """Each language's phrases of 2 to 5 words that stick together most."""
    return phrases.common_phrases(read_table(spark, root, "documents"), least, top)


def count_tokens(spark: SparkSession, root: str, limit: int = 2048, tokenizers: str | None = None) -> DataFrame:
    """Bytes and tokens of every document, and whether it has more than ``limit`` tokens."""
    vocabulary = read_vocabulary(tokenizer_path("word_bpe_49k.json", tokenizers))
    docs = read_table(spark, root, "documents")
    return docs.select(
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        tokens.token_count(F.col("text"), vocabulary).alias("n_tokens"),
    ).withColumn("over_limit", F.col("n_tokens") > limit)


def pack_documents(spark: SparkSession, root: str, capacity: int = 4096, tokenizers: str | None = None) -> DataFrame:
    """Where each piece of each document lies when all are packed into as few sequences as best fit gives."""
    vocabulary = read_vocabulary(tokenizer_path("word_bpe_49k.json", tokenizers))
    pieces = packing.token_pieces(read_table(spark, root, "documents"), vocabulary, capacity)
    return packing.pack(pieces, "length", capacity)


def packed_matrices(spark: SparkSession, root: str, capacity: int = 4096, tokenizers: str | None = None) -> DataFrame:
    """Matrices of packed token ids of all documents; the byte-level vocabulary leaves id 50256 free to end texts."""
    vocabulary = read_vocabulary(tokenizer_path("byte_bpe_50k.tiktoken", tokenizers))
    return matrices.packed_matrices(read_table(spark, root, "documents"), vocabulary, end_id=50256, capacity=capacity)


def drop_repeated_passages(spark: SparkSession, root: str, window: int = 50) -> DataFrame:
    """Words of every document, and those left without passages that an earlier document has."""
    return passages.drop_repeated_passages(read_table(spark, root, "documents"), window).select(
        "doc_id", "n_words", "n_removed", F.sha2(F.col("kept").cast("binary"), 256).alias("kept_sha256"))


def near_vectors(spark: SparkSession, root: str, threshold: float = 0.9) -> DataFrame:
    """Links and duplicate classes of all embeddings by cosine."""
    return vectors.near_vectors(read_table(spark, root, "embeddings"), threshold)


def similar_documents(spark: SparkSession, root: str, n: int = 5, percent: int = 80) -> DataFrame:
    """Classes of documents whose n-word shingles agree to ``percent`` and more."""
    return shingles.similar_texts(read_table(spark, root, "documents"), n, percent)


def held_out(docs: DataFrame) -> DataFrame:
    """Add ``held_out``: the fifth of documents, by a checksum of the id, that models do not learn from."""
    return docs.withColumn("held_out", F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0, F.lit(True)))


def language_model(docs: DataFrame, tokenizers: str | None = None) -> languages.LanguageModel:
    """A model of the languages that documents are labelled with, learned from those not held out."""
    vocabulary = read_vocabulary(tokenizer_path("byte_bpe_multi_50k.tiktoken", tokenizers))
    return languages.learn_languages(held_out(docs).where("NOT held_out"), vocabulary)


def identify_languages(spark: SparkSession, root: str, tokenizers: str | None = None) -> DataFrame:
    """The language of every document by its text alone."""
    docs = read_table(spark, root, "documents")
    found = held_out(docs).select("doc_id", "held_out", languages.language(F.col("text"), language_model(docs, tokenizers)).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.language").alias("lang_pred"), F.col("found.score").alias("score"))


def _joined_spans(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")


def _count(spans: Column, kind: str) -> Column:
    return F.size(F.filter(spans, lambda x: x["kind"] == kind)).cast("long")


def find_private_data(spark: SparkSession, root: str) -> DataFrame:
    """Spans of personal data in every document, with counts and a digest of those in strict form."""
    docs = read_table(spark, root, "documents")
    found = docs.select("doc_id", private.private_spans(F.col("text"), private.learn_spans(docs)).alias("found"))
    strict = found.withColumn("strict", F.filter("found", lambda x: x["strict"]))
    return strict.select(
        "doc_id",
        *[_count(F.col("strict"), kind).alias(f"n_{kind}") for kind in private.KINDS],
        F.sha2(_joined_spans(F.col("strict")).cast("binary"), 256).alias("base_sha256"),
        _joined_spans(F.col("found")).alias("spans"),
    )
