"""Base class for streaming jobs, built on a checkpointed `foreachBatch` query."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from fraudloom.session import configure
from fraudloom.storage.scratch import scratch_scope


class StreamJob(ABC):
    """Incrementally updates the tables under `folder` from a stream.

    After a failure, Spark replays the last micro-batch with the same epoch ID. Jobs tag their
    writes with that ID, so a retry overwrites the previous attempt.
    """

    output_mode = "append"

    def __init__(self, stream: DataFrame, folder: str):
        self.spark = configure(stream.sparkSession)
        self.stream = stream
        self.folder = folder

    @abstractmethod
    def absorb(self, batch_df: DataFrame, epoch: int) -> None:
        """Process one micro-batch and update the job's tables."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the output committed so far."""

    def start(self, trigger_interval: str | None = None) -> StreamingQuery:
        """Start the query with a trigger interval such as `1 minute`.

        Without an interval, the query processes all available data and stops.
        """
        trigger = (
            {"processingTime": trigger_interval}
            if trigger_interval
            else {"availableNow": True}
        )
        return (
            self.stream.writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", f"{self.folder}/checkpoint")
            .trigger(**trigger)
            .foreachBatch(self._absorb_and_tidy)
            .start()
        )

    def catch_up(self) -> None:
        """Process all data that has arrived since the last run, blocking until done."""
        self.start().awaitTermination()

    def _absorb_and_tidy(self, batch_df: DataFrame, epoch: int) -> None:
        with scratch_scope(self.spark):
            self.absorb(batch_df, epoch)
