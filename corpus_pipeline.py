"""From raw documents to packed training sequences.

Each stage takes the documents that the one before kept, as read back from Parquet, and
returns the same columns; the last one returns where each piece of text is packed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from rostersync.llm import jobs, packing, passages, private, shingles
from rostersync.llm.languages import UNDETERMINED, language
from rostersync.llm.vocabularies import read_vocabulary, tokenizer_path
from rostersync.session import work_dir


def _with_text(docs: DataFrame, rows: DataFrame, text: Column) -> DataFrame:
    """The columns of ``docs`` with a new text, and ``n_chars`` in step with it."""
    new = {"text": text, "n_chars": F.length(text).cast("long")}
    return rows.select(*[new[c].alias(c) if c in new else F.col(f"document.`{c}`") for c in docs.columns])


def _documents(docs: DataFrame) -> DataFrame:
    """Id, text and, out of the way of columns that are added, all others."""
    return docs.select("doc_id", "text", F.struct(*[docs[f"`{c}`"] for c in docs.columns if c != "text"]).alias("document"))


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in a language that can be told; texts that are null or have no letters go."""
    found = docs.select(F.struct("*").alias("document"), language(F.col("text"), jobs.language_model(docs)).alias("found"))
    return found.where(F.col("found.language") != UNDETERMINED).select("document.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of documents that link by their shingles, the one with the smallest id; rows that share an id stay unless their texts are equal."""
    others = shingles.similar_texts(docs).where("component_id != doc_id").select("doc_id").distinct()
    # Rows that share an id, or have none, are told apart by their text.
    same = Window.partitionBy("doc_id", F.xxhash64("text")).orderBy("text")
    left = _documents(docs).join(others, "doc_id", "left_anti").withColumn("copy", F.row_number().over(same)).where("copy = 1")
    return left.select(*[F.col("text") if c == "text" else F.col(f"document.`{c}`") for c in docs.columns])


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without passages of 50 words and more that an earlier one has; all others keep their text as it is."""
    rows = passages.drop_repeated_passages(_documents(docs))
    return _with_text(docs, rows, F.when(F.col("n_removed") > 0, F.col("kept")).otherwise(F.col("text")))


def redact_private_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with personal data replaced by its kind, as in <email>."""
    spans = private.private_spans(F.col("text"), private.learn_spans(docs))
    rows = _documents(docs).withColumn("spans", spans)
    return _with_text(docs, rows.withColumn("redacted", private.redacted(F.col("text"), F.col("spans"))), F.col("redacted"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Where each piece of each document lies in training sequences of 4096 tokens."""
    return packing.pack(packing.token_pieces(docs, read_vocabulary(tokenizer_path("word_bpe_49k.json"))))


STAGES = [
    ("language", keep_known_languages),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", drop_repeated_passages),
    ("personal data", redact_private_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents``; what each returns is written under ``spark.checkpoint.dir``."""
    docs = jobs.read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = work_dir(spark, name.replace(" ", "-"))
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
