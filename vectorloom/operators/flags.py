"""Track pending work with a nullable flag that indicates whether a source row needs a new embedding."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PENDING_FLAG_COLUMN = "embedding_needed"


def is_pending() -> Column:
    """Match rows whose flag is true or null. Unlike coalesce, this allows predicate pushdown to Parquet and JDBC."""
    return F.expr(f"{PENDING_FLAG_COLUMN} IS NULL OR {PENDING_FLAG_COLUMN} = true")


def ensure_flag(rows: DataFrame) -> DataFrame:
    """If the flag column is missing, add it with every row marked as pending."""
    return rows if PENDING_FLAG_COLUMN in rows.columns else mark_all_pending(rows)


def pending(rows: DataFrame) -> DataFrame:
    return ensure_flag(rows).filter(is_pending())


def mark_all_pending(rows: DataFrame) -> DataFrame:
    return rows.withColumn(PENDING_FLAG_COLUMN, F.lit(True))


def mark_pending(rows: DataFrame, keys: DataFrame, key: str) -> DataFrame:
    """Set the flag on rows whose key appears in `keys`, which must not contain duplicate keys."""
    rows = ensure_flag(rows)
    joined = rows.join(keys.select(key, F.lit(True).alias("_marked")), key, "left")
    return joined.withColumn(
        PENDING_FLAG_COLUMN, F.coalesce("_marked", PENDING_FLAG_COLUMN)
    ).select(*rows.columns)


def mark_processed(
    rows: DataFrame, processed: DataFrame, key: str, fingerprint: Column | None = None
) -> DataFrame:
    """Clear the flag on rows whose key appears in `processed`, which must not contain duplicate keys.

    If `fingerprint` is given, `processed` must have a `fingerprint` column with its value at encoding time. Rows
    whose fingerprint no longer matches were modified after encoding and remain pending.
    """
    rows = ensure_flag(rows)
    if fingerprint is None:
        fingerprint = F.lit(0)
        processed = processed.withColumn("fingerprint", F.lit(0))
    joined = rows.join(
        processed.select(key, F.col("fingerprint").alias("_encoded")), key, "left"
    )
    flag = F.when(F.isnull("_encoded"), F.col(PENDING_FLAG_COLUMN)).otherwise(
        fingerprint != F.col("_encoded")
    )
    return joined.withColumn(PENDING_FLAG_COLUMN, flag).select(*rows.columns)
