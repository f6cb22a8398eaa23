"""Intermediate tables for a job, written to shared storage so that they survive executor loss."""

from collections.abc import Iterator
from contextlib import contextmanager
from itertools import count

from pyspark.sql import Column, DataFrame, SparkSession

from vectorloom import limits
from vectorloom.operators.staging import Staged, observe_metrics
from vectorloom.sources import folders

_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_MAX_CONCURRENT_TABLES = 8
_TASK_BYTES = 4 << 20


class MaterializedTable(Staged):
    """An intermediate table that scales with the corpus, along with its size statistics."""

    @property
    def is_small(self) -> bool:
        """Whether the table can be broadcast. A job has many tables, so each gets a fraction of the broadcast limit."""
        return (
            self.size_in_bytes
            <= limits.BROADCAST_BYTES.of(self.frame.sparkSession)
            / _MAX_CONCURRENT_TABLES
        )

    @property
    def tasks(self) -> int:
        """Number of tasks for lightweight processing of this table. More would only produce small files."""
        return 1 + self.size_in_bytes // _TASK_BYTES


class Scratch:
    """A temporary directory for Parquet tables, deleted when the `with` block exits.

    Results needed after the block must be checkpointed or written elsewhere first.
    """

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self._folder = folders.new_folder_path(spark, "scratch")
        self._numbers = count()

    def __enter__(self) -> "Scratch":
        return self

    def __exit__(self, *exc_info) -> None:
        filesystem, location = folders.resolve_path(self.spark, self._folder)
        filesystem.delete(location, True)

    def save(self, df: DataFrame, **metrics: Column) -> MaterializedTable:
        """Write `df` to Parquet and read it back, computing the aggregates in `metrics` during the write."""
        path = f"{self._folder}/{next(self._numbers)}"
        observed_df, observation = observe_metrics(df, **metrics)
        with _shuffle_cleanup_enabled(self.spark):
            observed_df.write.parquet(path)
        stats = observation.get
        saved_df = self.spark.read.schema(df.schema).parquet(path)
        return MaterializedTable(
            saved_df,
            stats.pop("_rows"),
            stats.pop("_bytes"),
            len(saved_df._jdf.inputFiles()),
            stats,
        )


@contextmanager
def _shuffle_cleanup_enabled(spark: SparkSession) -> Iterator[None]:
    """Enable shuffle file cleanup. The files are unused after a write, but Spark otherwise keeps them until GC."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_KEY)
    spark.conf.set(_SHUFFLE_CLEANUP_KEY, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_KEY, previous_value)
