"""Keep the first-layout panel current while purchase lines arrive as a stream.

Every micro-batch is a delivery to the stored panel (``panel_store``), which says how lines that arrive late or twice
are handled.  Without a watermark none of them is left out.  A batch that is replayed after a stop was either taken in
already, and changes nothing, or is taken in from the start: the final panel is that of one uninterrupted run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from basketlens.streaming.panel_store import stored_panel, take_in


def start_panel_stream(spark: SparkSession, lines: DataFrame, root: str, checkpoint_path: str, available_now: bool = True):
    """Start the stream over ``lines`` (a streaming DataFrame of first-layout lines) into the store at ``root``."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        take_in(spark, batch, batch_id, root)

    writer = lines.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint_path)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def run_panel_stream(spark: SparkSession, lines: DataFrame, root: str, checkpoint_path: str) -> DataFrame:
    """Process everything available, then return the panel."""
    query = start_panel_stream(spark, lines, root, checkpoint_path)
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return stored_panel(spark, root)
