"""Declared table schemas. Any additional columns in stored tables are preserved."""

from pyspark.sql.types import DataType, IntegralType, NumericType, StructType

from vectorloom.entities import Entity
from vectorloom.operators.flags import PENDING_FLAG_COLUMN

SOURCE_SCHEMAS = {
    "survey_comments": (
        "id bigint, question_text string, comment_text string, category string, embedding_needed boolean, "
        "course_id bigint, updated_at timestamp"
    ),
    "survey_ratings": (
        "id bigint, question_text string, category string, course_mean double, embedding_needed boolean, "
        "course_id bigint"
    ),
    "instructors": "id bigint, name string, embedding_needed boolean",
    "courses": (
        "id bigint, course_id string, course_name string, subject string, catalog_section string, "
        "semester string, year int, enrollment int, responses int, embedding_needed boolean"
    ),
    "course_instructors": "course_id bigint, instructor_id bigint",
    "comment_changes": (
        "change_id bigint, comment_id bigint, change_type string, changed_at timestamp, received_at timestamp, "
        "question_text string, comment_text string, category string, course_id bigint"
    ),
    "late_comments": (
        "id bigint, question_text string, comment_text string, category string, course_id bigint, updated_at timestamp"
    ),
    "search_requests": (
        "request_id bigint, requested_at timestamp, entity string, query_text string, example_comment_id bigint, "
        "subject string, opened_course_id bigint"
    ),
    "vector_imports": "import_id bigint, comment_id bigint, vector_text string, created_at timestamp",
}

# One row per entity that has switched models: its active vector table and the encoder that populated it.
CURRENT_MODELS_SCHEMA = (
    "entity string, model string, dimension int, vector_table string"
)


class SchemaMismatchError(ValueError):
    """A stored table does not match its declared schema."""


def vectors(entity: Entity) -> str:
    """Return the schema of an entity's vector table. `created_at` is the time the vector was last written."""
    return f"{entity.vector_key} {entity.key_type}, embedding array<float>, created_at timestamp"


def failure_log_schema(entity: Entity) -> str:
    """Return the schema of an entity's encoding failure log."""
    return f"{entity.vector_key} {entity.key_type}, attempts int, error string, failed_at timestamp"


def resolve_read_schema(
    table: str, actual_schema: StructType, declared_schema: StructType
) -> StructType:
    """Return the read schema for a stored table: its actual columns, using declared types where available.

    Numeric columns keep their stored width, which determines their string format. Incompatible types raise an error.
    """
    fields, mismatches = [], []
    for actual in actual_schema:
        expected = (
            declared_schema[actual.name]
            if actual.name in declared_schema.names
            else actual
        )
        if _type_family(actual.dataType) != _type_family(expected.dataType):
            mismatches.append(
                f"{actual.name} is {actual.dataType.simpleString()}, not {expected.dataType.simpleString()}"
            )
        fields.append(actual if isinstance(actual.dataType, NumericType) else expected)
    if mismatches:
        raise SchemaMismatchError(f"{table}: {'; '.join(mismatches)}")
    return StructType(fields)


def check_columns(
    table: str, actual_schema: StructType, declared_schema: StructType
) -> None:
    """Raise unless all declared columns exist with compatible types. Only the pending flag may be missing."""
    actual_columns = resolve_read_schema(table, actual_schema, declared_schema).names
    if missing := [
        name
        for name in declared_schema.names
        if name not in (*actual_columns, PENDING_FLAG_COLUMN)
    ]:
        raise SchemaMismatchError(f"{table} lacks {', '.join(missing)}")


def _type_family(data_type: DataType) -> str:
    if isinstance(data_type, NumericType):
        return "integer" if isinstance(data_type, IntegralType) else "fraction"
    # Many tools write timestamps without a time zone. Treat them as UTC.
    return data_type.simpleString().removesuffix("_ntz")
