"""Streaming query configuration: checkpoint location, starting offsets and trigger interval."""

from collections.abc import Callable
from dataclasses import dataclass
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from earshot.sources import scratch, storage

STARTING_OFFSETS = ("earliest", "latest")


@dataclass(frozen=True)
class StreamRun:
    """Stream settings. Without an ``interval`` such as ``'10 seconds'``, the query processes available data and stops.

    ``start`` applies only to the first run; later runs resume from the checkpoint.
    """

    checkpoint: str
    interval: str | None = None
    start: str = "earliest"

    def __post_init__(self) -> None:
        if self.start not in STARTING_OFFSETS:
            raise ValueError(
                f"Unknown start {self.start!r}; choose from {STARTING_OFFSETS}"
            )

    def identity(self, spark: SparkSession) -> str:
        """Return an ID that is stable across restarts and unique to this checkpoint."""
        identity_dir = f"{self.checkpoint}/identity"
        if not storage.glob(spark, f"{identity_dir}/*"):
            storage.create_directory(spark, f"{identity_dir}/{uuid4().hex}")
        return storage.glob(spark, f"{identity_dir}/*")[0].rpartition("/")[2]

    def batch_name(self, spark: SparkSession, batch_id: int) -> str:
        """Return a batch name that is stable across replays and unique to this checkpoint."""
        return f"{self.identity(spark)}-{batch_id:012d}"

    def each_batch(
        self,
        stream: DataFrame,
        process_batch: Callable[[DataFrame, int], None],
        output_mode: str = "append",
    ) -> StreamingQuery:
        """Start a ``foreachBatch`` query. After a restart, the last batch may be replayed with the same batch ID."""
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        writer = stream.writeStream.outputMode(output_mode).option(
            "checkpointLocation", self.checkpoint
        )
        return (
            writer.trigger(**trigger)
            .foreachBatch(scratch.scope()(process_batch))
            .start()
        )
