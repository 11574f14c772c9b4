"""A ``foreachBatch`` sink that writes to a warehouse with exactly-once semantics."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from marketlens.plans.maintenance import compact_small_folders
from marketlens.sources.warehouse import Warehouse
from marketlens.tables import Table


def start_stream(
    stream_df: DataFrame,
    warehouse: Warehouse,
    name: str,
    process_batch: Callable[[Warehouse, DataFrame], None],
    every: str | None = None,
    tables_to_compact: Sequence[Table] = (),
) -> StreamingQuery:
    """Start the stream ``name`` with trigger interval ``every``. If omitted, process all available data and stop.

    ``process_batch`` must publish all of a micro-batch's changes in a single commit. The batch ID is committed with
    them, so a batch that Spark replays after a restart is detected and skipped. Small folders in ``tables_to_compact``
    are compacted after each batch.
    """
    job_name = f"streams/{name}"

    def process_batch_once(batch: DataFrame, batch_id: int) -> None:
        query_id = batch.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        last_commit = warehouse.progress(job_name) or {
            "checkpoint": query_id,
            "batch": -1,
        }
        if last_commit["checkpoint"] != query_id:
            raise RuntimeError(
                f"The checkpoint of {name} was replaced, so it is unknown which rows are applied."
            )
        if batch_id > last_commit["batch"]:
            process_batch(
                warehouse.for_step(
                    job_name, {"checkpoint": query_id, "batch": batch_id}
                ),
                batch,
            )
            compact_small_folders(warehouse, *tables_to_compact)
        else:
            # A stateful query commits its state only if the batch is consumed.
            batch.write.format("noop").mode("append").save()

    trigger = {"processingTime": every} if every else {"availableNow": True}
    writer = (
        stream_df.writeStream.outputMode("update")
        .foreachBatch(process_batch_once)
        .trigger(**trigger)
    )
    return writer.option("checkpointLocation", warehouse.path(job_name)).start()
