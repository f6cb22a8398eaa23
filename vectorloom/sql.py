"""Similarity search in plain Spark SQL, for queries migrated from a vector database."""

from vectorloom.sources.store import Store

_DOT = "aggregate(zip_with({0}, {1}, (x, y) -> double(x) * y), 0D, (total, product) -> total + product)"
_COSINE = f"try_divide({_DOT.format('a', 'b')}, sqrt({_DOT.format('a', 'a')} * {_DOT.format('b', 'b')}))"

# SQL functions over vectors a and b, equivalent to the column functions of the same names.
_SQL_FUNCTION_BODIES = {
    "cosine_similarity": f"""
        IF(array_size(a) <> array_size(b), raise_error('cannot compare vectors of different dimensions'),
           transform(array(nanvl({_COSINE}, NULL)), c -> IF(abs(c) > 1, sign(c), c))[0])""",
    "cosine_distance": "1 - cosine_similarity(a, b)",
}


def register_functions_and_views(store: Store) -> None:
    """Register ``cosine_similarity``, ``cosine_distance`` and temporary views of the tables in their current state."""
    for entity in store.settings.entities:
        store.source(entity.table).createOrReplaceTempView(entity.table)
        store.vectors(entity).createOrReplaceTempView(entity.vector_table)
    for name, body in _SQL_FUNCTION_BODIES.items():
        store.spark.sql(
            f"CREATE OR REPLACE TEMPORARY FUNCTION {name}(a ARRAY<FLOAT>, b ARRAY<FLOAT>) RETURN {body}"
        )
