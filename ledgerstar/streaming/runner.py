"""Write a stream to the warehouse with exactly-once semantics."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from ledgerstar.scratch import scratch_scope
from ledgerstar.session import create_local_df
from ledgerstar.sources.warehouse import Change, Warehouse

CHECKPOINTS = "_checkpoints"


def run_stream(
    name: str,
    stream_df: DataFrame,
    warehouse: Warehouse,
    apply_batch: Callable[[Change, DataFrame], None],
    trigger_interval: str | None = None,
    output_mode: str = "append",
) -> None:
    """Call ``apply_batch`` on each micro-batch of ``stream_df`` and commit its writes atomically.

    The commit also records the batch ID, so a batch that Spark replays after a restart is skipped if it was
    already committed. Without ``trigger_interval`` the query stops once it has processed all available data;
    with an interval such as '1 minute' it runs until it is stopped.
    """

    def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
        query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        with scratch_scope(warehouse.spark), warehouse.change() as change:
            last_committed = change.entry(name) or {"query": query_id, "batch": -1}
            if last_committed["query"] != query_id:
                raise RuntimeError(
                    f"the checkpoint of {name} is not the one that its tables were written from"
                )
            if batch_id <= last_committed["batch"]:
                # Consume the replayed batch anyway: Spark only commits its state when the batch is read.
                batch_df.write.format("noop").mode("append").save()
                return
            apply_batch(change, batch_df)
            change.note(name, query=query_id, batch=batch_id)

    writer = stream_df.writeStream.foreachBatch(commit_batch).outputMode(output_mode)
    writer = (
        writer.trigger(processingTime=trigger_interval)
        if trigger_interval
        else writer.trigger(availableNow=True)
    )
    writer.option(
        "checkpointLocation", warehouse.folder.path(f"{CHECKPOINTS}/{name}")
    ).start().awaitTermination()

    with warehouse.change() as change:
        if change.entry(name) is None:
            # No file has arrived yet. Create empty tables so that readers don't fail on missing ones.
            apply_batch(
                change, create_local_df(warehouse.spark, [], stream_df.schema.toDDL())
            )
