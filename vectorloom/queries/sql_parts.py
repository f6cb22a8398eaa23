"""SQL fragments for the DuckDB reference queries. They share no code with the Spark implementation they validate."""

RUN_TIME = "TIMESTAMPTZ '2026-01-01 00:00:00+00'"
NEXT_DAY = "TIMESTAMPTZ '2026-01-02 00:00:00+00'"
PENDING = "embedding_needed IS NOT FALSE"

# Entity name -> (source table, vector table, vector table key column).
TABLES = {
    "comments": ("survey_comments", "comment_embeddings", "comment_id"),
    "ratings": ("survey_ratings", "rating_embeddings", "rating_id"),
    "instructors": ("instructors", "instructor_embeddings", "instructor_id"),
    "courses": ("courses", "course_embeddings", "course_id"),
}


def _format_template(template: str, *fields: str) -> str:
    values = ", ".join(
        f"coalesce(CAST({field} AS VARCHAR), 'None')" for field in fields
    )
    return f"format('{template}', {values})"


COMMENT_TEXT = _format_template(
    "Question: {}. Comment: {}. Category: {}",
    "question_text",
    "comment_text",
    "category",
)
_RATING_TEXT = _format_template(
    "Question: {}. Category: {}. Score: {}/5.0",
    "question_text",
    "category",
    "course_mean",
)
_INSTRUCTOR_TEXT = _format_template(
    "Instructor: {}. Teaches courses: {}", "name", "course_list"
)
_COURSE_TEXT = _format_template(
    "Course code: {} Course name: {}. Subject: {}. Section: {}. Term: {} {}. "
    "Enrollment: {} students, {} responses. Instructors: {}",
    *"course_id course_name subject catalog_section semester year enrollment responses".split(),
    "nullif(instructor_list, '')",
)


def build_text_queries(
    comments: str, ratings: str, instructors: str, courses: str, links: str
) -> dict[str, str]:
    """Build one subquery per entity that selects all rows with their embedding text, given the five source tables."""
    return {
        "comments": f"(SELECT *, {COMMENT_TEXT} AS text FROM {comments})",
        "ratings": f"(SELECT *, {_RATING_TEXT} AS text FROM {ratings})",
        "instructors": f"""(
            SELECT *, {_INSTRUCTOR_TEXT} AS text
            FROM {instructors} LEFT JOIN (
                SELECT id, string_agg(DISTINCT label, ' | ' ORDER BY label) AS course_list
                FROM (
                    SELECT l.instructor_id AS id,
                           c.course_id || ': ' || c.course_name || ' (' || c.semester || ' ' || c.year || ')' AS label
                    FROM {links} l JOIN {courses} c ON c.id = l.course_id)
                GROUP BY id) USING (id))""",
        "courses": f"""(
            SELECT *, {_COURSE_TEXT} AS text
            FROM {courses} LEFT JOIN (
                SELECT l.course_id AS id, string_agg(DISTINCT name, ', ' ORDER BY name) AS instructor_list
                FROM {links} l JOIN {instructors} i ON i.id = l.instructor_id
                GROUP BY l.course_id) USING (id))""",
    }


TEXTS = build_text_queries(
    "survey_comments", "survey_ratings", "instructors", "courses", "course_instructors"
)

# Comments after merging the late-arriving rows, excluding the pending flag.
CURRENT_COMMENTS = """(
    SELECT DISTINCT * FROM late_comments
    UNION ALL BY NAME
    SELECT * EXCLUDE (embedding_needed) FROM survey_comments ANTI JOIN late_comments USING (id))"""

LATEST_CHANGES = f"""(
    SELECT *, {COMMENT_TEXT} AS text FROM comment_changes
    QUALIFY row_number() OVER (PARTITION BY comment_id ORDER BY changed_at DESC, change_id DESC) = 1)"""

REQUESTS = "(SELECT DISTINCT * FROM search_requests)"


def for_each_entity(build_query) -> str:
    """Combine ``build_query(entity, table, vector_table, vector_key)`` for all four entities with UNION ALL."""
    return "\nUNION ALL\n".join(
        f"({build_query(entity, *table_spec)})" for entity, table_spec in TABLES.items()
    )


def pending_texts(entity: str) -> str:
    return f"(SELECT * FROM {TEXTS[entity]} WHERE {PENDING})"


def words(text_col: str) -> str:
    return rf"regexp_extract_all(lower({text_col}), '[\p{{L}}\p{{N}}]+')"


def with_embedding(relation: str, text_col: str = "text", dimension: int = 384) -> str:
    """Build a subquery that adds the hashing encoder's `embedding` of `text_col` to `relation`."""
    return f"""(
        WITH given AS MATERIALIZED (SELECT row_number() OVER () AS line, * FROM {relation}),
        hashes AS (
            SELECT line, CAST('0x' || md5(word)[1:8] AS BIGINT) AS h
            FROM (SELECT line, unnest({words(text_col)}[1:256]) AS word FROM given)),
        counts AS (
            SELECT line, h % {dimension} AS slot, CAST(sum(IF(h < 2147483648, 1, -1)) AS DOUBLE) AS n
            FROM hashes GROUP BY ALL),
        sparse AS (
            SELECT line, map(list(slot), list(n)) AS slots, sqrt(sum(n * n)) AS norm
            FROM counts WHERE n <> 0 GROUP BY line)
        SELECT given.* EXCLUDE (line),
               CAST([coalesce(slots[slot] / norm, 0) FOR slot IN range({dimension})] AS FLOAT[]) AS embedding
        FROM given LEFT JOIN sparse USING (line))"""


def phrase_vector(phrase: str) -> str:
    """Build a scalar subquery that returns the embedding of `phrase`."""
    phrase_sql = "(SELECT '{}' AS text)".format(phrase.replace("'", "''"))
    return f"(SELECT embedding FROM {with_embedding(phrase_sql)})"


def is_usable_vector(vector_col: str = "embedding", dimension: int = 384) -> str:
    return (
        f"coalesce(len({vector_col}) = {dimension} AND len([x FOR x IN {vector_col} IF isfinite(x)]) = {dimension} "
        f"AND len([x FOR x IN {vector_col} IF x <> 0]) > 0, false)"
    )


def cosine(left: str, right: str) -> str:
    return (
        f"list_cosine_similarity(CAST({left} AS DOUBLE[]), CAST({right} AS DOUBLE[]))"
    )


def with_vectors(entity: str) -> str:
    """Build an inner join of the entity's source and vector tables, with unusable embeddings set to null."""
    table, vector_table, key = TABLES[entity]
    return f"""(
        SELECT s.*, IF({is_usable_vector()}, embedding, NULL) AS embedding FROM {table} s JOIN {vector_table} v ON v.{key} = s.id)"""


def searchable(entity: str) -> str:
    return f"(SELECT * FROM {with_vectors(entity)} WHERE embedding IS NOT NULL)"


def top_k(
    query: str,
    k: int,
    partition_by: str = "",
    score: str = "similarity",
    key: str = "id",
) -> str:
    """Build a subquery for the `k` highest-scoring rows of `query` per `partition_by` group, with their `rank`."""
    partition_clause = f"PARTITION BY {partition_by}" if partition_by else ""
    order_clause = f"ORDER BY round({score}, 9) DESC NULLS LAST, {key}"
    ranked_sql = f"SELECT CAST(row_number() OVER ({partition_clause} {order_clause}) AS INTEGER) AS rank, * FROM ({query})"
    return f"(SELECT * FROM ({ranked_sql}) WHERE rank <= {k})"


def upserted(entity: str, relation: str) -> str:
    """Build a subquery for the vector table after upserting embeddings of `relation`. `fresh` marks upserted rows."""
    _, vector_table, key = TABLES[entity]
    return f"""(
        SELECT id AS {key}, embedding, {RUN_TIME} AS created_at, true AS fresh FROM {with_embedding(relation)}
        UNION ALL
        SELECT {key}, embedding, created_at, false FROM {vector_table} WHERE {key} NOT IN (SELECT id FROM {relation}))"""


def vectors_with_flags(entity: str, relation: str) -> str:
    """Build a query that adds each source row's post-refresh pending flag to the result of `upserted`."""
    table, _, key = TABLES[entity]
    return f"""
        SELECT v.{key}, embedding, created_at, IF(fresh, false, embedding_needed) AS embedding_needed
        FROM {upserted(entity, relation)} v LEFT JOIN {table} s ON s.id = v.{key}"""
