"""Apply streaming micro-batches to a layer with exactly-once semantics."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tallyard.errors import data_errors
from tallyard.functions.columns import checksum
from tallyard.storage.files import FileSystem
from tallyard.storage.scratch import create_local_df, materialize_with_metrics
from tallyard.storage.warehouse import Transaction, Layer

# Callback that writes one micro-batch's changes to a transaction.
BatchStep = Callable[[Transaction, DataFrame], None]


def pin_snapshot(layer: Layer, table_name: str, df: DataFrame) -> DataFrame:
    """Snapshot the static side of a stream-static join. Raises `ValueError` if it changed since an earlier run.

    Results computed from the old rows could not be retracted correctly using the new ones.
    """
    snapshot, metrics = materialize_with_metrics(df, checksum=checksum(df.columns))
    metadata_key = f"checksum_of_{table_name}"
    current_checksum = int(metrics["checksum"])
    if metadata_key not in layer.notes or "batch_no" not in layer.notes:
        layer.commit({}, {metadata_key: current_checksum})
    if layer.notes[metadata_key] != current_checksum:
        raise ValueError(
            f"the {table_name} have changed since the stream in {layer.path} began; start it in a new folder"
        )
    return snapshot


def start(
    stream: DataFrame, layer: Layer, step: BatchStep, every: str | None = None
) -> StreamingQuery:
    """Start a query that applies `step` to each micro-batch and commits it, resuming from the layer's checkpoint.

    The query stops after processing all available data, unless `every` sets a trigger interval such as "1 minute".
    Spark replays the last batch if it stopped before checkpointing it. The batch ID is committed
    with the batch's tables, so replays are detected and have no effect.
    """
    checkpoint = f"{layer.path}/_checkpoint"
    if "batch_no" in layer.notes and not FileSystem(layer.spark, checkpoint).exists(
        checkpoint
    ):
        raise LookupError(
            f"{checkpoint} is gone, and without it new batches would be taken for repeats"
        )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        if batch_id <= layer.notes.get("batch_no", -1):
            # Consume the replayed batch anyway: stateful operators only advance when their rows are read.
            batch.write.format("noop").mode("append").save()
            return
        # Use the layer's session: the stream's may disable adaptive execution, which the step needs for skewed joins.
        batch_in_layer_session = create_local_df(
            layer.spark, [], batch.schema.simpleString()
        ).union(batch)
        with layer.draft({"batch_no": batch_id}) as draft:
            step(draft, batch_in_layer_session)

    trigger = {"processingTime": every} if every else {"availableNow": True}
    return (
        stream.writeStream.foreachBatch(process_batch)
        .trigger(**trigger)
        .option("checkpointLocation", checkpoint)
        .start()
    )


def run(
    stream: DataFrame, layer: Layer, step: BatchStep, every: str | None = None
) -> None:
    """Start a query and wait for it to terminate. A `DataError` from a step is unwrapped and re-raised."""
    with data_errors():
        start(stream, layer, step, every).awaitTermination()
