"""Check each built-in query that has an exact result against its reference SQL."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.comparison import assert_same_rows, run_sql
from tests.doubles import LARGE_SCALE_CONF
from vectorloom.queries import (
    feedback,
    maintenance,
    refreshes,
    runs,
    searches,
    texts,
    transfer,
)

REFERENCE_SQL = {
    texts.comment_texts: texts.COMMENT_TEXTS_SQL,
    texts.rating_texts: texts.RATING_TEXTS_SQL,
    texts.instructor_texts: texts.INSTRUCTOR_TEXTS_SQL,
    texts.course_texts: texts.COURSE_TEXTS_SQL,
    refreshes.refresh_comment_vectors: refreshes.REFRESHED_COMMENT_VECTORS_SQL,
    refreshes.refresh_rating_vectors: refreshes.REFRESHED_RATING_VECTORS_SQL,
    refreshes.refresh_instructor_vectors: refreshes.REFRESHED_INSTRUCTOR_VECTORS_SQL,
    refreshes.refresh_course_vectors: refreshes.REFRESHED_COURSE_VECTORS_SQL,
    refreshes.refresh_custom_table: refreshes.REFRESHED_DOCUMENT_VECTORS_SQL,
    refreshes.encode_distinct_rating_texts: refreshes.DISTINCT_RATING_TEXTS_SQL,
    refreshes.pending_vector_shift: refreshes.VECTOR_DRIFT_SQL,
    refreshes.switch_model: refreshes.SWITCHED_COMMENT_VECTORS_SQL,
    runs.incremental_run: runs.INCREMENTAL_RUN_COUNTS_SQL,
    runs.selected_entities_run: runs.SELECTED_RUN_COUNTS_SQL,
    runs.full_rebuild: runs.FULL_REBUILD_COUNTS_SQL,
    runs.rebuild_selected_entities: runs.SELECTED_REBUILD_COUNTS_SQL,
    runs.search_report: runs.SEARCH_REPORT_SQL,
    runs.mark_all_pending: runs.FLAGS_BEFORE_AND_AFTER_SQL,
    searches.similar_comments: searches.SIMILAR_COMMENTS_SQL,
    searches.similar_ratings: searches.SIMILAR_RATINGS_SQL,
    searches.search_instructors: searches.INSTRUCTOR_HITS_SQL,
    searches.search_courses: searches.COURSE_HITS_SQL,
    searches.embed_and_search_courses: searches.FRESH_COURSE_HITS_SQL,
    searches.search_all_entities: searches.ALL_ENTITY_HITS_SQL,
    searches.comments_matching_phrase: searches.MATCHING_COMMENTS_SQL,
    searches.hybrid_comment_search: searches.HYBRID_COMMENT_HITS_SQL,
    feedback.course_feedback_profiles: feedback.COURSE_PROFILES_SQL,
    feedback.unusual_comments: feedback.OUTLIER_COMMENTS_SQL,
    feedback.tag_comment_themes: feedback.COMMENT_THEMES_SQL,
    feedback.instructor_theme_share: feedback.INSTRUCTOR_THEME_SHARE_SQL,
    feedback.subject_feedback_drift: feedback.SUBJECT_DRIFT_SQL,
    feedback.similar_comment_groups: feedback.COMMENT_GROUPS_SQL,
    maintenance.validate_source_tables: maintenance.SOURCE_VIOLATIONS_SQL,
    maintenance.vector_coverage_audit: maintenance.VECTOR_COVERAGE_SQL,
    maintenance.flag_stale_comments: maintenance.STALE_COMMENTS_SQL,
    maintenance.propagate_pending_flags: maintenance.PROPAGATED_FLAGS_SQL,
    maintenance.purge_orphan_vectors: maintenance.PURGE_COUNTS_SQL,
    maintenance.apply_comment_changes: maintenance.CHANGED_COMMENTS_SQL,
    transfer.parse_vector_text: transfer.PARSED_IMPORTS_SQL,
    transfer.merge_imported_vectors: transfer.VECTORS_AFTER_IMPORTS_SQL,
    refreshes.small_refresh_of_large_table: refreshes.VECTORS_AFTER_LATE_COMMENTS_SQL,
    refreshes.upsert_beside_another_writer: refreshes.VECTORS_AFTER_CONCURRENT_WRITES_SQL,
    runs.run_after_model_switch: runs.HITS_AFTER_MODEL_SWITCH_SQL,
}


@pytest.fixture(scope="module")
def results(request, spark, sample_dir, awkward_dir):
    """Map each selected case to a future of (rows, data_dir). Cases run concurrently, as small jobs underuse cores."""
    large_scale_session = spark.newSession()
    for option, value in LARGE_SCALE_CONF.items():
        large_scale_session.conf.set(option, value)
    setups = {
        "sample": (spark, sample_dir),
        "awkward_as_if_huge": (large_scale_session, awkward_dir),
    }

    def run_query(query, tables):
        session, data_dir = setups[tables]
        return query(session, data_dir).toArrow(), data_dir

    cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    with ThreadPoolExecutor(4) as pool:
        yield {
            (case["query"], case["tables"]): pool.submit(run_query, **case)
            for case in cases
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("query", REFERENCE_SQL, ids=lambda query: query.__name__)
@pytest.mark.parametrize("tables", ["sample", "awkward_as_if_huge"])
def test_query_matches_reference_sql(results, query, tables):
    rows, data_dir = results[query, tables].result()
    assert_same_rows(rows, run_sql(REFERENCE_SQL[query], data_dir))
