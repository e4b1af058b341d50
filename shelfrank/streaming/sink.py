"""Exactly-once delivery of a stream's micro-batches to a ``Store``."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from shelfrank.sources.scratch import materialize, scratch_scope
from shelfrank.sources.store import Store

# How long a superseded table version is retained so that active readers can finish scanning it.
GRACE_SECONDS_KEY = "spark.shelfrank.graceSeconds"


def start_transactional_sink(
    stream_df: DataFrame,
    output: str,
    write_batch: Callable[[DataFrame, Store], None],
    interval: str | None = None,
    stateful_output_mode: str | None = None,
) -> StreamingQuery:
    """Call ``write_batch`` on each micro-batch and commit its writes atomically with the batch ID.

    On restart, Spark replays the in-flight batch; the write is skipped if it was already committed.
    Without a trigger ``interval``, such as '1 minute', the query processes all available data and
    stops, and the next run resumes from the checkpoint. Stateful streams must pass their output
    mode as ``stateful_output_mode``.

    Table versions written by this run are deleted once they have been superseded for the grace
    period configured by ``GRACE_SECONDS_KEY`` (one hour by default).
    """
    spark = stream_df.sparkSession
    store = Store(spark, output)
    grace_seconds = float(spark.conf.get(GRACE_SECONDS_KEY, "3600"))

    def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope(spark):
            # Evaluating a batch advances the streaming state, so do it exactly once, even on replay.
            df = (
                materialize(batch_df, reader=spark)
                if stateful_output_mode
                else batch_df
            )
            if batch_id > store.notes.get("batch_id", -1):
                write_batch(df, store)
                store.commit(batch_id=batch_id)
                store.free_superseded(grace_seconds)

    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    writer = stream_df.writeStream.foreachBatch(commit_batch).trigger(**trigger)
    return writer.start(
        outputMode=stateful_output_mode or "append",
        checkpointLocation=f"{output}/_stream",
    )
