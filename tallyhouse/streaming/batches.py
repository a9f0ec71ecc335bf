"""Process streaming micro-batches as warehouse runs with exactly-once semantics."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from tallyhouse.sources.tables import Table
from tallyhouse.warehouse.core import Run, Warehouse


def for_each_run(
    stream: DataFrame,
    warehouse: Warehouse,
    name: str,
    batch_handler: Callable[[DataFrame, Run], object],
    tables_to_compact: Sequence[Table] = (),
) -> DataStreamWriter:
    """Build a writer that passes each micro-batch to `batch_handler` as a run, checkpointing under `name`.

    Spark commits a micro-batch once the handler returns and retries it otherwise. The run id is derived
    from the query id and batch id, so a retry reuses it and table writes are idempotent.
    `tables_to_compact` are compacted between micro-batches once they have accumulated enough commits.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        query_id = warehouse.spark.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        batch_handler(batch_df, Run(f"BATCH_{name}_{query_id}_{batch_id}"))
        for table in tables_to_compact:
            table.compact()

    return stream.writeStream.foreachBatch(process_batch).option(
        "checkpointLocation", warehouse.path(f"checkpoints.{name}")
    )


def run_available_now(writer: DataStreamWriter) -> None:
    """Process all data that has arrived since the last checkpoint, then stop."""
    writer.trigger(availableNow=True).start().awaitTermination()
