"""Helpers for starting streaming jobs and backfilling them from batch data.

Every job takes a trigger ``interval``. If it is set, e.g. to ``"1 minute"``, the job runs until
stopped. Otherwise it processes the available data and exits; a restart resumes from the checkpoint.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from larder.functions import draws
from larder.workspace import new_scratch_path

StartedQueries = StreamingQuery | Sequence[StreamingQuery]


def _create_stream_writer(
    stream: DataFrame, checkpoint_dir: str, interval: str | None
) -> DataStreamWriter:
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return stream.writeStream.option("checkpointLocation", checkpoint_dir).trigger(
        **trigger
    )


def for_each_batch(
    stream: DataFrame,
    process_batch: Callable[[DataFrame], None],
    checkpoint_dir: str,
    interval: str | None = None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Call ``process_batch`` on each micro-batch. A batch may be reprocessed after a restart."""
    writer = _create_stream_writer(stream, checkpoint_dir, interval).outputMode(
        output_mode
    )
    return writer.foreachBatch(
        lambda batch_df, _batch_id: process_batch(batch_df)
    ).start()


def append_to_table(
    stream: DataFrame, path: str, checkpoint_dir: str, interval: str | None = None
) -> StreamingQuery:
    """Append every row to a Parquet table exactly once."""
    return (
        _create_stream_writer(stream, checkpoint_dir, interval)
        .format("parquet")
        .start(path)
    )


def await_all(queries: StartedQueries) -> None:
    """Wait for one or more streaming queries to terminate."""
    for query in queries if isinstance(queries, Sequence) else [queries]:
        query.awaitTermination()


def replay(
    df: DataFrame,
    start_job: Callable[[DataFrame], StartedQueries],
    instalments: int = 2,
) -> None:
    """Backfill a streaming job from ``df`` in pseudo-random batches keyed on its first column.

    The job exits after each batch and is restarted for the next, as it would be by a scheduler.
    """
    spark = df.sparkSession
    input_dir = new_scratch_path(spark, "inbox")
    batch_col = draws.random_integer(0, "instalment", df.columns[0], 1, instalments)
    for batch_number in range(1, instalments + 1):
        df.filter(batch_col == batch_number).write.parquet(input_dir, mode="append")
        await_all(start_job(spark.readStream.schema(df.schema).parquet(input_dir)))
