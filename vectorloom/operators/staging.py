"""Materialize a DataFrame and collect its size metrics in the same pass."""

import re
from collections.abc import Callable
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    FloatType,
    IntegerType,
    NumericType,
    StringType,
    StructField,
    StructType,
)

from vectorloom import limits
from vectorloom.sources.folders import get_shared_folder


@dataclass(frozen=True)
class Staged:
    """A DataFrame saved in the shared checkpoint directory, with its measured row count and in-memory size."""

    frame: DataFrame
    rows: int
    size_in_bytes: int
    partitions: int
    metrics: dict

    @property
    def schema(self) -> StructType:
        return self.frame.schema

    def view(self, transform: Callable[[DataFrame], DataFrame]) -> "Staged":
        """Apply a cheap projection to the checkpointed data. `transform` must roughly preserve its size."""
        return replace(self, frame=transform(self.frame))

    @property
    def is_small(self) -> bool:
        """Whether the data fits within the broadcast threshold."""
        return self.size_in_bytes <= limits.BROADCAST_BYTES.of(self.frame.sparkSession)

    @property
    def join_side(self) -> DataFrame:
        """The DataFrame with a broadcast hint if it is small enough, or a sort-merge join hint otherwise.

        The hint is needed because Spark's size estimate assumes one element per array.
        """
        return self.frame.hint("broadcast" if self.is_small else "merge")

    @property
    def hash_side(self) -> DataFrame:
        """Like `join_side`, for narrow rows with unique keys. Prefers a hash join to avoid sorting the wide side."""
        if self.is_small:
            return self.join_side
        spark = self.frame.sparkSession
        max_bytes = limits.BROADCAST_BYTES.of(spark) * int(
            spark.conf.get("spark.sql.shuffle.partitions")
        )
        return (
            self.frame.hint("shuffle_hash")
            if self.size_in_bytes <= max_bytes
            else self.join_side
        )


def stage(frame: DataFrame, **metrics: Column) -> Staged:
    """Checkpoint `frame`, evaluating the aggregates in `metrics` in the same pass.

    Downstream steps read the checkpoint, so neither reuse nor executor loss triggers recomputation.
    """
    get_shared_folder(frame.sparkSession)
    observed_df, observation = observe_metrics(frame, **metrics)
    checkpoint_df = observed_df.checkpoint()
    stats = observation.get
    if _estimated_bytes(checkpoint_df) > 2**64:
        # Spark multiplies size estimates at each join and keeps them across checkpoints, so digits double in a loop.
        spark = frame.sparkSession
        rdd = checkpoint_df._jdf.queryExecution().toRdd()
        schema = checkpoint_df._jdf.schema()
        checkpoint_df = DataFrame(
            spark._jsparkSession.internalCreateDataFrame(rdd, schema, False), spark
        )
    return Staged(
        checkpoint_df,
        stats.pop("_rows"),
        stats.pop("_bytes"),
        checkpoint_df.rdd.getNumPartitions(),
        stats,
    )


def observe_metrics(
    frame: DataFrame, **metrics: Column
) -> tuple[DataFrame, Observation]:
    """Observe the row count (`_rows`), in-memory size (`_bytes`) and `metrics` during the next action."""
    observation = Observation()
    row_bytes = " + ".join(_field_bytes(field) for field in frame.schema)
    observed_df = frame.observe(
        observation,
        F.expr("count(1) AS _rows"),
        F.expr(f"coalesce(sum(16L + {row_bytes}), 0L) AS _bytes"),
        *(metric.alias(name) for name, metric in metrics.items()),
    )
    return observed_df, observation


def count_rows(frame: DataFrame) -> int:
    """Count rows in a single job by summing per-task counts, avoiding the shuffle in `DataFrame.count`."""
    return frame.select()._jdf.queryExecution().toRdd().count()


def ensure_staged(data: DataFrame | Staged) -> Staged:
    """Stage `data` unless it is already staged."""
    return data if isinstance(data, Staged) else stage(data)


def _field_bytes(field: StructField) -> str:
    column = f"`{field.name}`"
    data_type = field.dataType
    if isinstance(data_type, (StringType, BinaryType)):
        return f"16 + coalesce(octet_length({column}), 0)"
    if isinstance(data_type, ArrayType) and isinstance(
        data_type.elementType, NumericType
    ):
        element_bytes = (
            4 if isinstance(data_type.elementType, (FloatType, IntegerType)) else 8
        )
        return f"24 + {element_bytes}L * coalesce(array_size({column}), 0)"
    if data_type.typeName() in ("array", "map", "struct"):
        return f"24 + coalesce(octet_length(to_json({column})), 0)"
    return "8"


def is_estimated_small(frame: DataFrame) -> bool:
    """Return whether Spark estimates the table to be small enough that any plan is cheap. Does not run a job."""
    return _estimated_bytes(frame) <= limits.SMALL_TABLE_BYTES.of(frame.sparkSession)


def _estimated_bytes(frame: DataFrame) -> float:
    """Parse the size estimate from the plan's stats string, as the raw value can exceed Python's int digit limit."""
    stats_string = frame._jdf.queryExecution().optimizedPlan().stats().simpleString()
    size, unit = re.match(r"sizeInBytes=(\S+) ([BKMGTPE])", stats_string).groups()
    return float(size) * 1024 ** "BKMGTPE".index(unit)


def deal(frame: DataFrame, num_partitions: int, key: Column | str) -> DataFrame:
    """Repartition by `key` into exactly `num_partitions` partitions.

    Rehashing the key prevents Spark from reusing an earlier shuffle on it and then coalescing those
    partitions because they are small.
    """
    return frame.repartition(num_partitions, F.xxhash64(key))


def repartition_if_small(data: DataFrame | Staged, key: str) -> DataFrame:
    """Repartition an input with few files across all cores before expensive work. Larger inputs are not shuffled."""
    frame = data.frame if isinstance(data, Staged) else data
    num_files = (
        data.partitions if isinstance(data, Staged) else len(frame._jdf.inputFiles())
    )
    num_cores = frame.sparkSession.sparkContext.defaultParallelism
    return deal(frame, num_cores, key) if 0 < num_files < num_cores else frame
