"""Exactly-once delivery of micro-batches into a store."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from tallyline.scratch import temporary_tables
from tallyline.sinks.store import Store


def build_store_writer(
    stream_df: DataFrame, store: Store, process_batch: Callable[[DataFrame], object]
) -> DataStreamWriter:
    """Build a writer that calls ``process_batch`` in one ``store`` transaction per micro-batch.

    The batch ID is committed along with its writes. If the query stops after that commit but
    before Spark checkpoints it, the batch is replayed on restart and skipped. The query's
    checkpoint is inside the store, so a store can serve only one query.

    Filters and projections in ``process_batch`` are not pushed down to the file scan, so apply
    them to ``stream_df`` beforehand.
    """

    def process_batch_once(batch_df: DataFrame, batch_id: int) -> None:
        with temporary_tables(), store.transaction():
            if batch_id > store.cursor.get("batch_id", -1):
                process_batch(batch_df)
                store.cursor["batch_id"] = batch_id
            else:
                # Upstream stateful operators commit their state only when their output is consumed.
                batch_df.write.format("noop").mode("append").save()

    writer = stream_df.writeStream.option(
        "checkpointLocation", f"{store.root}/_checkpoint"
    )
    return writer.foreachBatch(process_batch_once)
