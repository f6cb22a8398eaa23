"""A store provides access to a deployment's source tables, vector tables and settings. Every job takes one."""

from abc import ABC, abstractmethod
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vectorloom.encoders import Encoder, get_encoder
from vectorloom.entities import Entity
from vectorloom.functions.vectors import to_vector
from vectorloom.operators import flags
from vectorloom.operators.joins import filter_by_keys
from vectorloom.operators.relations import build_fingerprint_column
from vectorloom.session import create_local_df
from vectorloom.settings import Settings
from vectorloom.sources import schemas
from vectorloom.sources.tables import Table


class IncompatibleEncoderError(ValueError):
    """The encoder's vectors cannot be compared with the stored ones."""


@dataclass(frozen=True)
class VectorSpace:
    """An entity's vector table and the model that populated it. `model` is None if it was never recorded."""

    model: str | None
    dimension: int
    vector_table: str


class Store(ABC):
    """Storage interface for refresh and search jobs."""

    def __init__(self, spark: SparkSession, settings: Settings):
        self.spark = spark
        self.settings = settings

    @abstractmethod
    def source(self, name: str) -> DataFrame:
        """Read a source table or feed with its actual schema. Missing tables and columns are not filled in."""

    @abstractmethod
    def vectors(self, entity: Entity) -> DataFrame:
        """Read the entity's vector table, which is empty before its first write."""

    @abstractmethod
    def mark_all_pending(self, entity: Entity) -> None:
        """Set the pending flag on every row, adding the column if it is missing."""

    @abstractmethod
    def save(self, entity: Entity, encoded_df: DataFrame, count: int) -> int:
        """Upsert `count` vector rows and clear their pending flags. A flag is never cleared without a saved vector.

        `encoded_df` also contains each source row's `fingerprint` at read time. Returns the number of vector rows
        written, including existing rows in rewritten partitions.
        """

    @abstractmethod
    def log_failures(self, entity: Entity, failures: DataFrame, count: int) -> None:
        """Record the errors for `count` rows that failed to encode."""

    @abstractmethod
    def failures(self, entity: Entity) -> DataFrame:
        """Return the latest error for each row that has ever failed."""

    def source_rows(self, name: str, keys: DataFrame, count: int) -> DataFrame:
        """Return the source rows matching any of the `count` keys."""
        return filter_by_keys(self.source(name), keys, count)

    def vector_space(self, entity: Entity) -> VectorSpace:
        return VectorSpace(
            None, self.settings.dimension, self.settings.table_name(entity.vector_table)
        )

    def encoder_for(self, entity: Entity) -> Encoder:
        """Return the entity's recorded encoder, falling back to the configured one. Raise on a dimension mismatch."""
        encoder, space = self.settings.encoder, self.vector_space(entity)
        if encoder is None:
            raise IncompatibleEncoderError(
                "this job needs an encoder, and the settings have none"
            )
        if space.model is not None:
            encoders_by_name = {
                enc.name: enc for enc in (encoder, *self.settings.further_encoders)
            }
            encoder = encoders_by_name.get(space.model) or get_encoder(
                space.model, space.dimension
            )
        if encoder.dimension != space.dimension:
            raise IncompatibleEncoderError(
                f"{space.vector_table} holds {space.dimension}-dimension vectors of {space.model or 'its model'}, "
                f"not {encoder.dimension}-dimension vectors of {encoder.name}"
            )
        return encoder

    def _fitting(self, entity: Entity) -> Column:
        """Return the `embedding` column with a check that fails the write if its dimension differs from the table's."""
        return to_vector(F.col("embedding"), self.vector_space(entity).dimension)

    def _failure_table(self, entity: Entity) -> str:
        return f"{self.settings.table_name(entity.vector_table)}_failures"


class TableStore(Store):
    """A store backed by Spark tables, without multi-table transactions.

    Vectors are therefore written before flags. An interruption between the two leaves the rows pending, and the next
    run repeats the idempotent upsert.
    """

    @abstractmethod
    def source_table(self, name: str, key: Sequence[str] = ()) -> Table:
        """Return a source table for reading and writing."""

    @abstractmethod
    def result_table(self, name: str, key: Sequence[str], schema: str) -> Table:
        """Return an output table stored alongside the vector tables."""

    def entity_table(self, entity: Entity) -> Table:
        return self.source_table(entity.table, [entity.key])

    def vector_table(self, entity: Entity, *extra_columns: str) -> Table:
        """Return the entity's current vector table. A job may declare `extra_columns` to store with each vector."""
        schema = ", ".join([schemas.vectors(entity), *extra_columns])
        return self.result_table(
            self.vector_space(entity).vector_table, [entity.vector_key], schema
        )

    def source(self, name: str) -> DataFrame:
        return self.source_table(name).read_whole()

    def source_rows(self, name: str, keys: DataFrame, count: int) -> DataFrame:
        return self.source_table(name, keys.columns).holding(keys, count)

    def vectors(self, entity: Entity) -> DataFrame:
        return self.vector_table(entity).read()

    def mark_all_pending(self, entity: Entity) -> None:
        table = self.entity_table(entity)
        table.replace(flags.mark_all_pending(table.read_whole()))

    def save(self, entity: Entity, encoded_df: DataFrame, count: int) -> int:
        vectors_df = encoded_df.withColumn("embedding", self._fitting(entity)).drop(
            "fingerprint"
        )
        rows_written = self.vector_table(entity).merge(vectors_df, count)
        self.clear_flags(
            entity,
            encoded_df.select(
                F.col(entity.vector_key).alias(entity.key), "fingerprint"
            ),
            count,
        )
        return rows_written

    def clear_flags(self, entity: Entity, processed_df: DataFrame, count: int) -> None:
        """Mark rows as processed in the current table, preserving updates and deletes made since they were read."""
        fingerprint = (
            build_fingerprint_column(entity)
            if "fingerprint" in processed_df.columns
            else None
        )
        self.entity_table(entity).update(
            processed_df,
            count,
            lambda rows, keys: flags.mark_processed(
                rows, keys, entity.key, fingerprint
            ),
        )

    def log_failures(self, entity: Entity, failures: DataFrame, count: int) -> None:
        self._failure_log(entity).merge(failures, count)

    def failures(self, entity: Entity) -> DataFrame:
        return self._failure_log(entity).read()

    def vector_space(self, entity: Entity) -> VectorSpace:
        models = self._current_models()
        model_row = (
            models.exists()
            and models.read()
            .filter(F.col("entity") == entity.name)
            .drop("entity")
            .first()
        )
        return VectorSpace(*model_row) if model_row else super().vector_space(entity)

    def set_vector_space(self, entity: Entity, space: VectorSpace) -> None:
        """Use `space` for all subsequent reads and writes of the entity's vectors."""
        row = (entity.name, space.model, space.dimension, space.vector_table)
        self._current_models().merge(
            create_local_df(self.spark, [row], schemas.CURRENT_MODELS_SCHEMA), 1
        )

    def _current_models(self) -> Table:
        return self.result_table(
            "current_models", ["entity"], schemas.CURRENT_MODELS_SCHEMA
        )

    def _failure_log(self, entity: Entity) -> Table:
        return self.result_table(
            self._failure_table(entity),
            [entity.vector_key],
            schemas.failure_log_schema(entity),
        )
