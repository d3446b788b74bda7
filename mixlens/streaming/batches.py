"""Write a stream to a table store with exactly-once semantics."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from mixlens.plans.staging import scratch_scope
from mixlens.sources.files import join_path
from mixlens.stores.table_store import TableStore


def drain(
    stream: DataFrame,
    store: TableStore,
    process_batch: Callable[[DataFrame, int], None],
    mode: str,
    poll_seconds: int | None,
    discover_input: Callable[[], None] = lambda: None,
) -> None:
    """Process all available input. ``process_batch(df, n)`` must write commit ``n`` to the store.

    On restart, Spark replays an interrupted micro-batch with the same batch ID. If it is already
    committed, it is still evaluated so that Spark's state store catches up, but it is not applied
    again. Staged data is cleaned up after each micro-batch.

    If ``poll_seconds`` is set, the query keeps polling for new input until it is stopped.
    ``discover_input`` is called at startup and after each polling interval.
    """

    def process_batch_once(batch_df: DataFrame, batch_id: int) -> None:
        if batch_id in store.commits:
            batch_df.write.format("noop").mode("append").save()
            return
        with scratch_scope(store.spark):
            process_batch(batch_df, batch_id)

    trigger = (
        {"processingTime": f"{poll_seconds} seconds"}
        if poll_seconds
        else {"availableNow": True}
    )
    discover_input()
    query = (
        stream.writeStream.foreachBatch(process_batch_once)
        .outputMode(mode)
        .option("checkpointLocation", join_path(store.root, "_stream"))
        .trigger(**trigger)
        .start()
    )
    try:
        while poll_seconds and not query.awaitTermination(poll_seconds):
            discover_input()
        query.awaitTermination()
    finally:
        query.stop()
