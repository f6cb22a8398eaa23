"""Views of an entity's rows and vectors with the key aliased to `id`, as the operators expect.

A vector is searchable if it is valid and its source row exists, whether or not that row is pending.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vectorloom.entities import Entity
from vectorloom.functions.vectors import is_valid_vector
from vectorloom.operators.flags import ensure_flag
from vectorloom.operators.staging import is_estimated_small, stage
from vectorloom.sources.store import Store


def read_entity_rows(store: Store, entity: Entity, *columns: Column | str) -> DataFrame:
    """Read the entity's key as `id`, along with the given `columns` of its source table."""
    return ensure_flag(store.source(entity.table)).select(
        F.col(entity.key).alias("id"), *columns
    )


def read_stored_vectors(store: Store, entity: Entity) -> DataFrame:
    """Read all `(id, embedding)` rows from the entity's vector table."""
    return store.vectors(entity).select(
        F.col(entity.vector_key).alias("id"), "embedding"
    )


def read_searchable_vectors(
    store: Store, entity: Entity, *columns: Column | str
) -> DataFrame:
    """Read the valid `(id, embedding)` rows that have a source row, along with the given source `columns`."""
    stored_vectors = read_stored_vectors(store, entity)
    source_rows = read_entity_rows(store, entity, *columns)
    valid_vectors = stored_vectors.filter(
        is_valid_vector("embedding", store.vector_space(entity).dimension)
    )
    if columns:
        return valid_vectors.join(source_rows, "id")
    if is_estimated_small(valid_vectors):
        return valid_vectors.join(source_rows, "id", "left_semi")
    # The keys of a large source table cannot be broadcast, but the keys of orphaned vectors usually can.
    orphan_keys = stage(
        stored_vectors.select("id").join(source_rows, "id", "left_anti")
    )
    return valid_vectors.join(orphan_keys.join_side, "id", "left_anti")
