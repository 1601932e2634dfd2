"""Restartable streaming sinks. Each checkpoints its progress and applies every micro-batch exactly once."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from reelscore.sources.versions import MergedTable, VersionedTable

Transform = Callable[[DataFrame], DataFrame]


def append_to(
    rows: DataFrame, location: str, checkpoint: str, partition_by: Sequence[str] = ()
) -> DataStreamWriter:
    """Append to a Parquet table. The file sink's metadata log hides a failed batch's files from readers."""
    if partition_by:
        rows = rows.hint("rebalance", *partition_by)
    writer = rows.writeStream.format("parquet").partitionBy(*partition_by)
    return writer.options(
        path=location, checkpointLocation=checkpoint, compression="snappy"
    )


def publish_to(
    totals: DataFrame, transform: Transform, table: VersionedTable, checkpoint: str
) -> DataStreamWriter:
    """After each batch, apply `transform` to the complete result of a streaming aggregation and publish it."""

    def publish_batch(rows: DataFrame, batch_id: int) -> None:
        if not table.publish(transform(rows), batch_id):
            # A replayed batch is already published, but must still be evaluated so that Spark commits its state.
            rows.write.format("noop").mode("overwrite").save()

    return (
        totals.writeStream.outputMode("complete")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(publish_batch)
    )


def merge_into(
    rows: DataFrame, transform: Transform, table: MergedTable, checkpoint: str
) -> DataStreamWriter:
    """Apply `transform` to each batch and merge it into a keyed table, using the batch ID as the version number."""
    writer = rows.writeStream.option("checkpointLocation", checkpoint)
    return writer.foreachBatch(
        lambda batch_df, batch_id: table.merge(transform(batch_df), batch_id)
    )


def catch_up(*writers: DataStreamWriter) -> None:
    """Process all available data, then stop. To run continuously, start a writer with a different trigger."""
    queries = [writer.trigger(availableNow=True).start() for writer in writers]
    try:
        for query in queries:
            query.awaitTermination()
    finally:
        for query in queries:
            query.stop()
