"""Sink configuration for checkpointed, resumable streaming queries."""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import Future
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery


@dataclass(frozen=True)
class SinkConfig:
    """Checkpoint location and trigger interval for a streaming job.

    checkpoint: a directory on durable storage. Restarting with the same directory resumes the job.
    interval: the trigger interval, such as "1 minute". If omitted, the job processes all available
        input and stops.
    """

    checkpoint: str
    interval: str | None = None

    def for_each_batch(
        self,
        stream: DataFrame,
        name: str,
        handler: Callable[[DataFrame, str], object],
        output_mode: str = "append",
    ) -> StreamingQuery:
        """Start a query that calls ``handler(batch, increment_id)`` for each micro-batch.

        An interrupted batch is retried with the same increment ID.
        """
        # The query ID is stored in the checkpoint, so it changes exactly when batch IDs reset.
        query_id: Future[str] = Future()

        def process_batch(batch: DataFrame, batch_id: int) -> None:
            handler(batch, f"{query_id.result()[:8]}-{batch_id:09d}")

        query = (
            self._writer(stream, name)
            .outputMode(output_mode)
            .foreachBatch(process_batch)
            .start()
        )
        query_id.set_result(query.id)
        return query

    def _writer(self, stream: DataFrame, name: str) -> DataStreamWriter:
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        writer = stream.writeStream.trigger(**trigger)
        return writer.option("checkpointLocation", f"{self.checkpoint}/{name}")
