"""Import and export vectors serialised as text, for exchange with external systems."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vectorloom.entities import COMMENTS, Entity
from vectorloom.functions.vector_text import format_vector, parse_numbers, read_vector
from vectorloom.functions.vectors import is_finite
from vectorloom.operators.joins import skew_aware_join
from vectorloom.operators.ranking import latest_per_key
from vectorloom.operators.staging import Staged, repartition_if_small, stage
from vectorloom.sources import schemas
from vectorloom.sources.store import Store, TableStore
from vectorloom.sources.tables import Table

# Ordering columns for deduplication: the import with the greatest values is kept for each comment.
IMPORT_ORDER = ["created_at", "import_id"]

CSV_OPTIONS = {
    "header": True,
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSSXXX",
    "timeZone": "UTC",
}


def parse_vectors(
    df: DataFrame, dimension: int, column: str = "vector_text"
) -> DataFrame:
    """Parse vector text, adding a `status` and, if it is 'ok', an `embedding`. Invalid text never fails the job.

    Invalid rows get the first status that applies: 'missing', 'malformed', 'wrong_length' or 'out_of_range'.
    """
    text = F.col(column)
    # Use a generator so the array is parsed only once. Otherwise Catalyst would inline the expression at every use.
    df = df.withColumn("embedding", F.explode(F.array(parse_numbers(text))))
    status = (
        F.when(text.isNull(), "missing")
        .when(F.isnull("embedding"), "malformed")
        .when(F.size("embedding") != dimension, "wrong_length")
        .when(~is_finite("embedding"), "out_of_range")
        .otherwise("ok")
    )
    return df.withColumn("status", status).withColumn(
        "embedding", F.expr("IF(status = 'ok', embedding, NULL)")
    )


def parse_imports(imports: DataFrame, dimension: int) -> DataFrame:
    """Deduplicate redelivered imports and parse them with `parse_vectors`."""
    return parse_vectors(
        repartition_if_small(imports.distinct(), "import_id"), dimension
    )


def validate_imports(store: Store, imports: DataFrame) -> Staged:
    """Run `parse_imports`, then mark otherwise valid imports as 'unknown_comment' if their comment does not exist."""
    parsed = stage(parse_imports(imports, store.vector_space(COMMENTS).dimension))
    known_comments = store.source_rows(
        COMMENTS.table, parsed.frame.select("comment_id").toDF("id"), parsed.rows
    )
    known_comments = known_comments.select("id", F.lit(True)).toDF(
        "comment_id", "known"
    )
    status = F.expr("IF(status = 'ok' AND known IS NULL, 'unknown_comment', status)")
    validated = skew_aware_join(
        parsed.frame, known_comments, ["comment_id"], "left", "import_id"
    ).withColumn("status", status)
    return replace(parsed, frame=validated.drop("known"))


def get_latest_valid_imports(validated: DataFrame) -> DataFrame:
    """Return the latest valid import for each comment."""
    accepted = validated.filter(F.col("status") == "ok").select(
        "comment_id", "embedding", *IMPORT_ORDER
    )
    return latest_per_key(accepted, ["comment_id"], IMPORT_ORDER)


def quarantine_rejected(store: TableStore, validated: DataFrame) -> None:
    """Upsert rejected imports into the quarantine table."""
    table = get_quarantine_table(store)
    rejected = validated.filter(F.col("status") != "ok").withColumnRenamed(
        "status", "reason"
    )
    staged = stage(rejected.select(*table.schema.names))
    table.merge(staged.frame, staged.rows)


def get_quarantine_table(store: TableStore) -> Table:
    """Return the table of rejected imports and their rejection reasons, keyed by `import_id`."""
    return store.result_table(
        "rejected_imports",
        ["import_id"],
        f"{schemas.SOURCE_SCHEMAS['vector_imports']}, reason string",
    )


def merge_imports(store: TableStore, imports: DataFrame) -> DataFrame:
    """Upsert each comment's latest valid import with its `import_id`, and clear the comment's pending flag.

    Returns the upserted comment IDs.
    """
    validated = validate_imports(store, imports)
    quarantine_rejected(store, validated.frame)
    latest_imports = stage(
        get_latest_valid_imports(validated.frame).withColumn(
            "created_at", F.lit(store.settings.now())
        )
    )
    if latest_imports.rows:
        store.vector_table(COMMENTS).merge(latest_imports.frame, latest_imports.rows)
        store.clear_flags(
            COMMENTS,
            latest_imports.frame.select(F.col("comment_id").alias("id")),
            latest_imports.rows,
        )
    return latest_imports.frame.select("comment_id")


def export_csv(store: Store, entity: Entity, folder: str) -> None:
    """Export the entity's full vector table to a new `folder` of CSV files compatible with PostgreSQL's COPY."""
    vectors = repartition_if_small(store.vectors(entity), entity.vector_key)
    df = vectors.select(
        entity.vector_key, format_vector("embedding").alias("vector_text"), "created_at"
    )
    df.write.options(**CSV_OPTIONS).csv(folder)


def read_csv(spark: SparkSession, entity: Entity, folder: str) -> DataFrame:
    """Read a CSV export and parse each `vector_text` into an `embedding`."""
    schema = f"{entity.vector_key} {entity.key_type}, vector_text string, created_at timestamp"
    df = spark.read.options(**CSV_OPTIONS, mode="FAILFAST", enforceSchema=False).csv(
        folder, schema
    )
    return df.select(
        entity.vector_key,
        "vector_text",
        read_vector("vector_text").alias("embedding"),
        "created_at",
    )
