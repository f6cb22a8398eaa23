"""Queries that run the pipeline entry point in each of its modes."""

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vectorloom.encoders import DEFAULT_MODEL, HashingEncoder, SentenceModel
from vectorloom.entities import COMMENTS
from vectorloom.operators.flags import PENDING_FLAG_COLUMN, is_pending
from vectorloom.operators.joins import union_all
from vectorloom.plans import changes
from vectorloom.plans.report import COURSE_PHRASE, INSTRUCTOR_PHRASE
from vectorloom.plans.requests import answer_phrases
from vectorloom.plans.run import run, schedule_rebuild, summarise
from vectorloom.plans.views import read_entity_rows
from vectorloom.queries import sql_parts as sql
from vectorloom.queries.common import create_working_store
from vectorloom.queries.searches import hits_by_example_sql, hits_by_phrase_sql
from vectorloom.sources.store import Store


def _run_and_count(store: Store, **options) -> DataFrame:
    summary_df = summarise(store, run(store, **options))
    return summary_df.select(
        "entity", "found", "processed", "vectors", "pending", "checksum"
    )


def run_counts_sql(
    selected_entities: Collection[str] = tuple(sql.TABLES), rebuild: bool = False
) -> str:
    """Build SQL for the expected counts after a run over `selected_entities`."""
    pending_filter = "true" if rebuild else sql.PENDING

    def build_counts_sql(entity: str, table: str, *_: str) -> str:
        refresh_filter = f"{pending_filter} AND {entity in selected_entities}"
        return f"""
            SELECT '{entity}' AS entity, count(*) FILTER (fresh) AS found, count(*) FILTER (fresh) AS processed,
                   count(*) AS vectors, (SELECT count(*) FROM {table} WHERE {pending_filter} AND NOT ({refresh_filter})) AS pending,
                   coalesce(sum(list_sum([abs(CAST(x AS DOUBLE)) * i FOR x, i IN embedding])) FILTER (fresh), 0)
                   AS checksum
            FROM {sql.upserted(entity, f"(SELECT * FROM {sql.TEXTS[entity]} WHERE {refresh_filter})")}"""

    return sql.for_each_entity(build_counts_sql)


def incremental_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the default incremental refresh of all four entities and return the run counts."""
    return _run_and_count(create_working_store(spark, data_dir))


INCREMENTAL_RUN_COUNTS_SQL = run_counts_sql()


def selected_entities_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh only the comments and ratings."""
    return _run_and_count(
        create_working_store(spark, data_dir), only=["comments", "ratings"]
    )


SELECTED_RUN_COUNTS_SQL = run_counts_sql(["comments", "ratings"])


def full_rebuild(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mark all rows as pending and re-embed them, for example after a model change."""
    return _run_and_count(create_working_store(spark, data_dir), rebuild=True)


FULL_REBUILD_COUNTS_SQL = run_counts_sql(rebuild=True)


def rebuild_selected_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the instructors and courses, leaving all comments and ratings pending for a later run."""
    return _run_and_count(
        create_working_store(spark, data_dir),
        only=["instructors", "courses"],
        rebuild=True,
    )


SELECTED_REBUILD_COUNTS_SQL = run_counts_sql(["instructors", "courses"], rebuild=True)


def refresh_with_pretrained_model(
    spark: SparkSession, data_dir: str, model: str = DEFAULT_MODEL
) -> DataFrame:
    """Run the default refresh with a sentence-transformers model. Raise if the model cannot be loaded."""
    return _run_and_count(
        create_working_store(spark, data_dir, encoder=SentenceModel(model))
    )


def search_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run in report-only mode and return each vector table's row count and the results of three sample searches."""
    return run(create_working_store(spark, data_dir), report_only=True).report.rows


def _report_section_sql(section: str, hits_sql: str, display_expr: str) -> str:
    return f"SELECT '{section}', rank, id, {display_expr}, printf('%.4f', round(similarity, 4)), NULL FROM ({hits_sql})"


_TABLE_SIZES_SQL = sql.for_each_entity(
    lambda entity, table, vector_table, key: f"SELECT '{vector_table}' AS section, count(*) AS vectors FROM {vector_table}"
)
_SEARCH_SECTIONS = [
    _report_section_sql(
        "comments",
        hits_by_example_sql("comments", "comment_text"),
        "comment_text[1:100] || '...'",
    ),
    _report_section_sql(
        "instructors",
        hits_by_phrase_sql("instructors", INSTRUCTOR_PHRASE, "name"),
        "name",
    ),
    _report_section_sql(
        "courses",
        hits_by_phrase_sql("courses", COURSE_PHRASE, "course_name"),
        "course_name",
    ),
]

SEARCH_REPORT_SQL = f"""
    SELECT section, 0 AS rank, CAST(NULL AS BIGINT) AS id, CAST(NULL AS VARCHAR) AS shown,
           CAST(NULL AS VARCHAR) AS score, vectors
    FROM ({_TABLE_SIZES_SQL})
    UNION ALL (
        SELECT 'seed', 0, id, comment_text[1:50] || '...', NULL, NULL
        FROM {sql.searchable("comments")} ORDER BY id LIMIT 1)
    UNION ALL {" UNION ALL ".join(_SEARCH_SECTIONS)}"""


def mark_all_pending(spark: SparkSession, data_dir: str) -> DataFrame:
    """Schedule a rebuild without running it and return each row's pending flag before and after."""
    store = create_working_store(spark, data_dir)

    def read_flags(column) -> DataFrame:
        entities = store.settings.entities
        return union_all(
            read_entity_rows(store, entity, F.lit(entity.name).alias("entity"), column)
            for entity in entities
        )

    previous_df = read_flags(is_pending().alias("was_pending"))
    schedule_rebuild(store)
    return previous_df.join(read_flags(PENDING_FLAG_COLUMN), ["entity", "id"])


FLAGS_BEFORE_AND_AFTER_SQL = sql.for_each_entity(
    lambda entity, table, *_: f"""
        SELECT '{entity}' AS entity, id, s.{sql.PENDING} AS was_pending, true AS embedding_needed FROM {table} s"""
)


def run_after_model_switch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Migrate only the comments to a new model, load late-arriving comments, refresh, and run all search requests."""
    store = create_working_store(spark, data_dir)
    changes.switch_model(store, COMMENTS, HashingEncoder(128))
    changes.merge_source_rows(store, COMMENTS, store.source("late_comments").distinct())
    run(store)
    hits_df = answer_phrases(
        store, store.source("search_requests"), store.settings.entities
    )
    vector_spaces = {
        entity.name: store.vector_space(entity) for entity in store.settings.entities
    }
    dimension = F.coalesce(
        *(
            F.when(F.col("entity") == name, space.dimension)
            for name, space in vector_spaces.items()
        )
    )
    return hits_df.select(
        "request_id", "rank", "entity", "id", dimension.alias("dimension"), "similarity"
    )


def _hits_after_model_switch_sql(entity: str, table: str, _: str, key: str) -> str:
    dimension = 128 if entity == "comments" else 384
    upserted_sql = sql.upserted(entity, sql.pending_texts(entity))
    vectors_sql = (
        f"(SELECT id, embedding FROM {upserted_sql} v JOIN {table} ON id = v.{key})"
    )
    if entity == "comments":
        vectors_sql = sql.with_embedding(
            f"(SELECT id, {sql.COMMENT_TEXT} AS text FROM {sql.CURRENT_COMMENTS})",
            dimension=128,
        )
    requests_sql = sql.with_embedding(
        f"(SELECT * FROM {sql.REQUESTS} WHERE entity = '{entity}')",
        "query_text",
        dimension,
    )
    usable_filter = sql.is_usable_vector(dimension=dimension)
    scored_sql = f"""
        SELECT request_id, entity, id, {dimension} AS dimension,
               {sql.cosine("r.embedding", "c.embedding")} AS similarity
        FROM (SELECT * FROM {requests_sql} WHERE {usable_filter}) r, (SELECT * FROM {vectors_sql} WHERE {usable_filter}) c"""
    return f"SELECT request_id, rank, entity, id, dimension, similarity FROM {sql.top_k(scored_sql, 3, 'request_id')}"


HITS_AFTER_MODEL_SWITCH_SQL = sql.for_each_entity(_hits_after_model_switch_sql)
