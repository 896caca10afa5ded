"""Helper for starting a streaming query with a ``foreachBatch`` sink."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from growthsieve.store import Store


def start_stream(
    store: Store,
    name: str,
    stream: DataFrame,
    write_batch: Callable[[DataFrame, str], None],
    trigger_interval: str | None = None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a query that passes each micro-batch to ``write_batch``, with a label that is stable across replays."""

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        # The query ID is stored in the checkpoint, so a stream with a new checkpoint does not reuse old labels.
        query_id = store.spark.sparkContext.getLocalProperty("sql.streaming.queryId")
        write_batch(batch, f"{name}-{query_id}-{batch_id}")

    trigger = (
        {"availableNow": True}
        if trigger_interval is None
        else {"processingTime": trigger_interval}
    )
    return (
        stream.writeStream.outputMode(output_mode)
        .option("checkpointLocation", store.stream_progress(name))
        .trigger(**trigger)
        .foreachBatch(process_batch)
        .start()
    )
