"""Streaming queries that serve search requests and update saved searches as new vectors arrive."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from vectorloom.entities import Entity
from vectorloom.functions.vectors import is_valid_vector
from vectorloom.operators.joins import broadcast_if_small, filter_by_keys
from vectorloom.operators.neighbours import find_nearest_neighbours
from vectorloom.operators.ranking import ranking_order, first_per_group
from vectorloom.operators.staging import stage
from vectorloom.plans.requests import (
    answer_phrases,
    encoded_questions,
    entity_candidates,
)
from vectorloom.plans.search import DEFAULT_TOP_K
from vectorloom.sources.store import TableStore
from vectorloom.sources.tables import Table
from vectorloom.streaming.batches import StreamConfig


def get_search_results_table(store: TableStore) -> Table:
    """Return the table of hits for all requests processed by `serve_search_requests`."""
    schema = "request_id bigint, rank int, entity string, id bigint, similarity double"
    return store.result_table("search_answers", ["request_id", "rank"], schema)


def serve_search_requests(
    store: TableStore,
    entities: Sequence[Entity],
    requests: DataFrame,
    config: StreamConfig,
    k: int = DEFAULT_TOP_K,
) -> StreamingQuery:
    """Run text search requests against `entities` and upsert the hits into the search results table.

    Searches use a snapshot of the vectors taken at startup. Requests are deduplicated against the results table,
    so there is no streaming state to grow or expire. A query that cannot be encoded fails the stream instead of
    being skipped.
    """
    results_table = get_search_results_table(store)
    candidates = stage(entity_candidates(store, entities))

    def process_batch(batch: DataFrame) -> None:
        staged = stage(batch)
        if not staged.rows:
            return
        processed = results_table.holding(
            staged.frame.select("request_id"), staged.rows
        )
        processed = processed.filter("rank = 1").select("request_id")
        pending = staged.frame.join(
            broadcast_if_small(processed, staged.rows), "request_id", "left_anti"
        )
        hits = stage(
            answer_phrases(store, stage(pending).frame, entities, k, candidates)
        )
        results_table.merge(hits.frame, hits.rows)

    entity_requests = requests.filter(
        F.col("entity").isin([entity.name for entity in entities])
    )
    return config.start(
        entity_requests.select("request_id", "entity", "query_text"), process_batch
    )


def get_top_hits_table(store: TableStore, entity: Entity) -> Table:
    """Return the table of hits updated by `maintain_top_hits`."""
    schema = f"query_text string, rank int, id {entity.key_type}, similarity double"
    return store.result_table(
        f"{entity.name}_standing_hits", ["query_text", "rank"], schema
    )


def maintain_top_hits(
    store: TableStore,
    entity: Entity,
    phrases: DataFrame,
    vectors: DataFrame,
    config: StreamConfig,
    k: int = DEFAULT_TOP_K,
) -> StreamingQuery:
    """Maintain the top `k` hits for each `query_text` in `phrases` over a stream of the entity's new `vectors`.

    The overall top `k` can be computed from the previous hits and the new batch, so no vector is read twice.
    """
    hits_table = get_top_hits_table(store, entity)
    dimension = store.vector_space(entity).dimension
    queries = encoded_questions(
        store, entity, phrases.dropna(subset="query_text"), ["query_text"]
    )

    def process_batch(batch: DataFrame) -> None:
        staged = stage(batch)
        source_ids = store.source_rows(
            entity.table, staged.frame.select("id").toDF(entity.key), staged.rows
        )
        source_ids = source_ids.select(entity.key).toDF("id")
        candidates = staged.view(lambda df: filter_by_keys(df, source_ids, staged.rows))
        hits = (
            find_nearest_neighbours(queries, candidates, k, ["query_text"])
            .unionByName(hits_table.read())
            .repartition("query_text")
        )
        hits = hits.groupBy("query_text", "id").agg(
            F.max("similarity").alias("similarity")
        )
        hits_table.replace(
            first_per_group(hits, ["query_text"], ranking_order(), k).select(
                *hits_table.schema.names
            )
        )

    valid_vectors = vectors.filter(is_valid_vector("embedding", dimension)).select(
        F.col(entity.vector_key).alias("id"), "embedding"
    )
    return config.start(valid_vectors, process_batch)
