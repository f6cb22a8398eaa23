"""Document keys and helpers for joining per-document results back to input rows.

A document is identified by its id and text. Rows that match on both are duplicates: they count as one document, and
each receives that document's result. Null text is treated as empty, and a null id sorts first.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vectorloom.operators.staging import repartition_if_small

KEY_COLUMN_NAMES = ["doc", "variant"]
KEY_SCHEMA = "doc long, variant int"

NULL_ID_SENTINEL = -(1 << 63)


def text_or_empty(column: Column | str = "text") -> Column:
    return F.coalesce(column, F.lit(""))


def document_key(doc_id: Column, text: Column) -> list[Column]:
    """Return the key columns: a non-null id and a hash that distinguishes different texts with the same id."""
    return [
        F.coalesce(doc_id.cast("long"), F.lit(NULL_ID_SENTINEL)).alias("doc"),
        F.hash(text_or_empty(text)).alias("variant"),
    ]


def with_document_key(docs: DataFrame, *extra_columns: Column) -> DataFrame:
    """Select `doc_id`, the document key, a non-null `text` and any `extra_columns`."""
    doc_id = F.col("doc_id").cast("long")
    return docs.select(
        doc_id.alias("doc_id"),
        *document_key(doc_id, F.col("text")),
        text_or_empty().alias("text"),
        *extra_columns
    )


def with_key_repartitioned(docs: DataFrame, *extra_columns: Column) -> DataFrame:
    """Apply `with_document_key`, then repartition if the input has too few files to use all cores."""
    return repartition_if_small(with_document_key(docs, *extra_columns), "doc_id")


def key_join_condition(docs: DataFrame, results: DataFrame) -> Column:
    """Build the condition for joining `docs` to `results` on the document key, regardless of their other columns."""
    doc, variant = document_key(docs["doc_id"], docs["text"])
    return (doc == results["doc"]) & (variant == results["variant"])


def anti_join_by_key(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """Return the rows of `docs` whose key is not in `rejected`, preserving all columns."""
    keys = rejected.select(*KEY_COLUMN_NAMES)
    return docs.join(keys, key_join_condition(docs, keys), "left_anti")
