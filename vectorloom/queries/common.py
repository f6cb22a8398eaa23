"""Settings and helpers shared by the predefined queries."""

from dataclasses import replace
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vectorloom.encoders import HashingEncoder
from vectorloom.entities import Entity
from vectorloom.operators.flags import PENDING_FLAG_COLUMN
from vectorloom.operators.staging import is_estimated_small, stage
from vectorloom.plans.views import read_entity_rows
from vectorloom.settings import Files, Settings
from vectorloom.sources.files import FileStore
from vectorloom.sources.folders import new_folder_path
from vectorloom.sources.store import Store

RUN_TIME = datetime(2026, 1, 1, tzinfo=UTC)
NEXT_DAY = datetime(2026, 1, 2, tzinfo=UTC)


def create_working_store(spark: SparkSession, data_dir: str, **overrides) -> FileStore:
    """Create a store that reads its initial tables from `data_dir` and writes to a new folder."""
    defaults = Settings(
        Files(data_dir, new_folder_path(spark, "tables")),
        HashingEncoder(),
        run_time=RUN_TIME,
    )
    return FileStore(spark, replace(defaults, **overrides))


def reopen_next_day(store: FileStore) -> FileStore:
    """Reopen the store as a separate job would on `NEXT_DAY`, sharing no state other than the persisted tables."""
    return FileStore(store.spark, replace(store.settings, run_time=NEXT_DAY))


def read_stored_flags(store: Store, entity: Entity) -> DataFrame:
    """Read each source row's pending flag, with the key column renamed to match the vector table."""
    return read_entity_rows(store, entity, PENDING_FLAG_COLUMN).toDF(
        entity.vector_key, PENDING_FLAG_COLUMN
    )


def vectors_with_flags(store: Store, entity: Entity) -> DataFrame:
    """Return the stored vector table with each row's pending flag, which is null for orphaned vectors."""
    key = entity.vector_key
    vectors = store.vectors(entity)
    flags = read_stored_flags(store, entity)
    if is_estimated_small(vectors):
        return vectors.join(flags, key, "left")
    # The flags of a large source table cannot be broadcast, but the keys without exactly one cleared flag usually can.
    key_flags = vectors.select(key).distinct().join(flags, key, "left")
    key_flags = key_flags.withColumn(
        "_flags", F.count("*").over(Window.partitionBy(key))
    )
    flag_overrides = stage(
        key_flags.filter(
            ~F.col(PENDING_FLAG_COLUMN).eqNullSafe(False) | (F.col("_flags") > 1)
        )
    )
    pending_flag = F.when(F.isnull("_flags") & F.isnotnull(key), False).otherwise(
        F.col(PENDING_FLAG_COLUMN)
    )
    return (
        vectors.join(flag_overrides.join_side, key, "left")
        .withColumn(PENDING_FLAG_COLUMN, pending_flag)
        .drop("_flags")
    )
