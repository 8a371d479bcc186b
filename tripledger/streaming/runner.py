"""Run a job on each micro-batch of a stream with exactly-once semantics.

Spark replays the last batch after a failure, but wallet credits and provider reassignments must not be
applied twice. The batch ID is therefore committed atomically with the batch's changes, and replays are
skipped. No job sets a watermark, so late rows are never dropped.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tripledger.database import Changes, Database
from tripledger.sources.scratch import materialize, packed_scratch, scratch_scope
from tripledger.sources.warehouse import Warehouse

BatchJob = Callable[[Database, DataFrame], Changes]


def build_commit_label(job_name: str) -> str:
    """Return the commit label for a streaming job."""
    return f"stream {job_name}"


def get_next_batch_id(warehouse: Warehouse, job_name: str) -> int:
    """Return the zero-based ID of the next batch the job will commit."""
    return warehouse.manifest().done.get(build_commit_label(job_name), -1) + 1


def make_settlement_trigger(
    warehouse: Warehouse, job_name: str, settle_every: int
) -> Callable[[], bool]:
    """Return a predicate for whether the job's next batch should settle, true every ``settle_every`` batches."""
    if settle_every < 1:
        raise ValueError("settle_every must be positive")
    return lambda: (get_next_batch_id(warehouse, job_name) + 1) % settle_every == 0


def start_job(
    warehouse: Warehouse,
    job_name: str,
    stream: DataFrame,
    job: BatchJob,
    interval: str | None = None,
) -> StreamingQuery:
    """Start the streaming job ``job_name``, or resume it from its checkpoint.

    With an ``interval`` such as "1 minute", the query runs until stopped. Otherwise it processes the
    available data and terminates. The checkpoint is stored inside the warehouse because batch IDs are
    only meaningful alongside the commits that record them.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope(warehouse.spark), packed_scratch():
            # Materialize first: jobs read the batch many times, but the stream's source and stateful
            # operators must execute exactly once per batch, even if the batch is then skipped.
            materialized_df = materialize(batch_df, warehouse.spark)
            warehouse.run(
                lambda db: job(db, materialized_df),
                build_commit_label(job_name),
                batch_id,
            )

    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return (
        stream.writeStream.foreachBatch(process_batch)
        .outputMode("update")
        .option("checkpointLocation", warehouse.stream_checkpoint(job_name))
        .trigger(**trigger)
        .start()
    )
