"""Helpers for reading a feed as a stream and processing it in micro-batches."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from vectorloom.session import ship_package


def read_parquet_stream(
    spark: SparkSession,
    folder: str,
    schema: StructType | str,
    files_per_batch: int = 1000,
) -> DataFrame:
    """Read the Parquet files arriving in `folder` as a stream."""
    return (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(folder)
    )


@dataclass(frozen=True)
class StreamConfig:
    """Checkpoint location and trigger interval for a streaming query.

    Without an `interval`, the query processes all available data and stops. A restart resumes from the checkpoint.
    """

    checkpoint_folder: str
    interval: str | None = None

    def start(
        self, stream: DataFrame, process_batch: Callable[[DataFrame], None]
    ) -> StreamingQuery:
        """Pass each micro-batch to `process_batch`. It must be idempotent, as the last batch is replayed after a crash."""
        ship_package(stream.sparkSession)
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        writer = stream.writeStream.trigger(**trigger)
        return writer.foreachBatch(lambda batch_df, _: process_batch(batch_df)).start(
            checkpointLocation=self.checkpoint_folder
        )
