"""Size thresholds for choosing between a cheap execution plan and a scalable one.

None of them affects exact results. Each is read from the session config as ``spark.vectorloom.<name>``.
"""

from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class Limit:
    """An integer Spark config option with a default value."""

    name: str
    default: int

    @property
    def key(self) -> str:
        return f"spark.vectorloom.{self.name}"

    def of(self, spark: SparkSession) -> int:
        return int(spark.conf.get(self.key, str(self.default)))


# Maximum size of a broadcast dataset. Anything larger is shuffled.
BROADCAST_BYTES = Limit("broadcastBytes", 64 << 20)

# Vectors per block, the unit in which a task compares two sets of vectors. Each side of a tile spans a few blocks.
BLOCK_ROWS = Limit("blockRows", 16_384)

# Maximum rows per key sent to a single task. Skewed keys above this limit are split.
ROWS_PER_KEY = Limit("rowsPerKey", 25_000)

# Maximum edges per group for finding connected components in one task. Larger groups need several distributed passes.
EDGES_PER_GROUP = Limit("edgesPerGroup", 2_000_000)

# Target size of each key range in a stored table. A merge rewrites the affected ranges.
RANGE_BYTES = Limit("rangeBytes", 128 << 20)

# Tables up to this size use a plain join. For larger ones, avoiding a shuffle is worth the extra steps.
SMALL_TABLE_BYTES = Limit("smallTableBytes", 256 << 20)
