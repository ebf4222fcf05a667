"""Streams of landed responses into tables, exactly once across restarts.

Each job reads a landing folder as a file stream with a declared schema and writes through
a checkpoint.  File sinks and per-epoch overwrites make a replayed micro-batch replace what
it wrote instead of adding to it.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, functions as F

from rostersync import schemas
from rostersync.sources.landed import scan_listings


def read_landed(spark: SparkSession, folder: str, table: str, pattern: str | None = None,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream of one landed table: the files named like ``pattern`` (default ``<table>*.parquet``) and
    the files in folders so named."""
    reader = spark.readStream.schema(schemas.TABLES[table])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(f"{folder.rstrip('/')}/{pattern or f'{table}*.parquet'}")


def _run_available(query) -> None:
    query.awaitTermination()


def listing_stream_ingest(spark: SparkSession, landing: str, table: str, checkpoint: str) -> DataFrame:
    """Append decoded listing entries to ``table``; the file sink's log makes each entry land once."""
    entries = scan_listings(read_landed(spark, landing, "listing_responses"))
    query = (
        entries.writeStream.format("parquet").option("checkpointLocation", checkpoint)
        .outputMode("append").trigger(availableNow=True).start(table)
    )
    _run_available(query)
    return spark.read.schema(entries.schema).parquet(table)


_STATE_STORE = "spark.sql.streaming.stateStore.providerClass"


def detail_stream_dedup(spark: SparkSession, landing: str, table: str, checkpoint: str) -> DataFrame:
    """Append each distinct detail response once; identical repeats are dropped.

    The de-duplication state keys on the five short columns and a SHA-256 of the body, so
    large bodies are not kept in state.  No watermark is used: a repeat is recognised
    however late it lands, at the price of state that grows with distinct responses.
    """
    details = read_landed(spark, landing, "detail_responses")
    keyed = details.withColumn("_body_key", F.coalesce(F.sha2("body", 256), F.lit("<no body>")))
    distinct = keyed.dropDuplicates(["batch_id", "schedule_type", "reference_code", "status", "fetched_at", "_body_key"]).drop("_body_key")
    # The state is kept on disk, not in the executors' memory; the query takes the setting when it starts.
    before = spark.conf.get(_STATE_STORE)
    spark.conf.set(_STATE_STORE, "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
    try:
        query = (
            distinct.writeStream.format("parquet").option("checkpointLocation", checkpoint)
            .outputMode("append").trigger(availableNow=True).start(table)
        )
        _run_available(query)
    finally:
        spark.conf.set(_STATE_STORE, before)
    return spark.read.schema(details.schema).parquet(table)


def status_class(status) -> F.Column:
    return (
        F.when(status.between(200, 299), "2xx").when(status.between(400, 499), "4xx")
        .when(status.between(500, 599), "5xx").otherwise("other")
    )


_WINDOW_COUNTS = "window_start timestamp, schedule_type string, status_class string, responses long"


def response_volume_windows(spark: SparkSession, landing: str, table: str, checkpoint: str) -> DataFrame:
    """Responses per UTC hour of landing, schedule type and status class, counting late rows too.

    The running counts are emitted in update mode; each micro-batch writes its updated rows
    into a folder of its own under ``epoch=<id>``, and the current value of a window is the
    one from the newest epoch.  A replayed epoch recomputes the same counts, so reading any
    of its attempts gives the same answer.
    """
    # An empty first epoch, so that there is a table to read when nothing has landed.
    spark.createDataFrame([], _WINDOW_COUNTS).write.mode("ignore").parquet(f"{table}/epoch={0:012d}/attempt=none")
    details = read_landed(spark, landing, "detail_responses")
    counts = details.groupBy(
        F.window("fetched_at", "1 hour").alias("w"), "schedule_type", status_class(F.col("status")).alias("status_class")
    ).agg(F.count(F.lit(1)).alias("responses"))

    def write_epoch(batch: DataFrame, epoch_id: int) -> None:
        batch.select(
            F.col("w.start").alias("window_start"), "schedule_type", "status_class", "responses"
        ).write.mode("errorifexists").parquet(f"{table}/epoch={epoch_id:012d}/attempt={uuid.uuid4().hex[:12]}")

    query = (
        counts.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
        .foreachBatch(write_epoch).trigger(availableNow=True).start()
    )
    _run_available(query)
    return current_window_counts(spark, table)


def current_window_counts(spark: SparkSession, table: str) -> DataFrame:
    """The newest count of each window from the per-epoch folders."""
    rows = spark.read.schema(f"{_WINDOW_COUNTS}, epoch long, attempt string").parquet(table)
    latest = F.max_by("responses", F.struct("epoch", "attempt"))
    return rows.groupBy("window_start", "schedule_type", "status_class").agg(latest.cast("bigint").alias("responses"))
