"""Start streaming queries that write each micro-batch to warehouse tables exactly once."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from getsuji.sources.scratch import temporary_scratch
from getsuji.sources.warehouse import BatchId, Warehouse


def start(
    stream_df: DataFrame,
    warehouse: Warehouse,
    job: str,
    write_fn: Callable[[DataFrame, BatchId], None],
    every: str | None,
) -> StreamingQuery:
    """Start a query that passes each micro-batch's new or updated rows to `write_fn`.

    `every` is a trigger interval such as "5 minutes". Without it, the query processes all available data and stops.

    After a restart, Spark replays the unfinished batch with the same batch number. Tables that already committed it
    skip the write, so a job with several tables resumes at the first one it had not written.
    """

    def write_batch(batch_df: DataFrame, batch_number: int) -> None:
        with temporary_scratch():
            write_fn(batch_df, BatchId(job, batch_number))

    trigger = {"processingTime": every} if every else {"availableNow": True}
    return (
        stream_df.writeStream.outputMode("update")
        .foreachBatch(write_batch)
        .option("checkpointLocation", warehouse.progress(job).path)
        .trigger(**trigger)
        .start()
    )
