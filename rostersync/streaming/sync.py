"""Streamed sync: apply landed listing batches to the stored state as they arrive.

Detail responses are landed before their listings, so the listing files are the stream
and the details a static table; no stream-stream join or state store is needed.  Each
batch of a micro-batch is committed as a run of its own.  A micro-batch that is replayed
after a stop leaves out the batches that it has committed, and a batch that arrives over
several micro-batches gets one outbox made from all of them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rostersync.plans import publish as publishing
from rostersync.plans.sync import apply_batches, read_outbox
from rostersync.sources.state import State, StateLog
from rostersync.streaming.landed import read_landed


def sync_stream(
    spark: SparkSession,
    landing: str,
    detail_responses: DataFrame,
    initial: State,
    root: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    after_commit=None,
) -> State:
    """Run the stream until the landed files are consumed; returns the newest state.

    Month documents under ``<root>/documents`` are republished once for all batches of a
    micro-batch, if these changed anything.
    """
    def publish(before: State, after: State) -> None:
        publishing.publish_months(before, after, f"{root}/documents")

    def apply(listings: DataFrame, epoch_id: int) -> None:
        apply_batches(spark, listings, detail_responses, initial, root, f"epoch-{epoch_id}", after_commit, publish)

    query = (
        read_landed(spark, landing, "listing_responses", max_files_per_trigger=max_files_per_trigger)
        .writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint)
        .trigger(availableNow=True).start()
    )
    query.awaitTermination()
    return StateLog(spark, root).newest(initial)


def streamed_outbox(spark: SparkSession, root: str) -> DataFrame:
    """The per-batch notification rows a streamed sync has written."""
    return read_outbox(spark, root).select("batch_id", "message_no", "kind", "content", "payload")
