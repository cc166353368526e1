"""Start a streaming query with a ``foreachBatch`` sink."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery


def start(
    stream_df: DataFrame,
    folder: str,
    write_batch: Callable[[DataFrame, str], object],
    trigger_interval: str | None = None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a query that calls ``write_batch(batch_df, batch_name)`` for each micro-batch.

    After a failure Spark replays the last micro-batch with the same rows and name, which a ``BatchStore``
    commits only once. The query processes all available data and stops, unless a ``trigger_interval``
    such as ``"10 minutes"`` is given, in which case it keeps polling for new data.
    """
    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    return (
        stream_df.writeStream.foreachBatch(
            lambda batch_df, batch_id: write_batch(batch_df, f"batch-{batch_id}")
        )
        .outputMode(output_mode)
        .option("checkpointLocation", f"{folder}/private/progress")
        .trigger(**trigger)
        .start()
    )
