"""Queries that import and export vectors as text."""

from pyspark.sql import DataFrame, SparkSession

from vectorloom.entities import COMMENTS
from vectorloom.plans import transfer
from vectorloom.queries import sql_parts as sql
from vectorloom.queries.common import read_stored_flags, create_working_store


def parse_vector_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each import into a typed vector, with a status giving the reason for any failure."""
    store = create_working_store(spark, data_dir)
    imports_df = store.source("vector_imports").select("import_id", "vector_text")
    return transfer.parse_imports(imports_df, store.settings.dimension).select(
        "import_id", "status", "embedding"
    )


PARSED_IMPORTS_SQL = r"""
    SELECT import_id,
           CASE WHEN vector_text IS NULL THEN 'missing'
                WHEN NOT regexp_full_match(shape, '\[(#(,#)*)?\]') OR contains(vector_text, '#') THEN 'malformed'
                WHEN len(numbers) <> 384 THEN 'wrong_length'
                WHEN len([x FOR x IN numbers IF isfinite(x)]) < 384 THEN 'out_of_range'
                ELSE 'ok' END AS status,
           IF(status = 'ok', numbers, NULL) AS embedding
    FROM (
        SELECT DISTINCT import_id, vector_text,
               regexp_replace(regexp_replace(vector_text, '-?(0|[1-9]\d*)(\.\d+)?([eE][+-]?\d+)?', '#', 'g'),
                              '[ \t\n\r]', '', 'g') AS shape,
               [TRY_CAST(x AS FLOAT) FOR x IN regexp_extract_all(vector_text, '[-+.0-9eE]+')] AS numbers
        FROM vector_imports)"""

LATEST_VALID_IMPORTS_SQL = f"""
    SELECT comment_id, import_id, embedding, created_at AS computed_at
    FROM vector_imports JOIN ({PARSED_IMPORTS_SQL}) USING (import_id)
    WHERE status = 'ok' AND comment_id IN (SELECT id FROM survey_comments)
    QUALIFY row_number() OVER (PARTITION BY comment_id ORDER BY created_at DESC, import_id DESC) = 1"""


def merge_imported_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert externally computed comment vectors and return the vector table with the pending flags."""
    store = create_working_store(spark, data_dir)
    transfer.merge_imports(store, store.source("vector_imports"))
    vectors_df = store.vector_table(COMMENTS, "import_id bigint").read()
    return vectors_df.select("comment_id", "import_id", "embedding", "created_at").join(
        read_stored_flags(store, COMMENTS), "comment_id", "left"
    )


VECTORS_AFTER_IMPORTS_SQL = f"""
    SELECT comment_id, import_id, coalesce(w.embedding, v.embedding) AS embedding,
           IF(import_id IS NULL, created_at, {sql.RUN_TIME}) AS created_at,
           IF(import_id IS NULL, embedding_needed, false) AS embedding_needed
    FROM comment_embeddings v FULL JOIN ({LATEST_VALID_IMPORTS_SQL}) w USING (comment_id)
    LEFT JOIN survey_comments ON id = comment_id"""


def export_vector_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the comment vectors as CSV files for bulk loading and read the files back."""
    store = create_working_store(spark, data_dir)
    transfer.export_csv(store, COMMENTS, store.folder("export"))
    return transfer.read_csv(spark, COMMENTS, store.folder("export"))
