"""Single-query search over an entity, using a phrase or the stored vector of an example row.

Vectors are scored map-side, so only keys and scores are shuffled. Orphaned vectors are dropped before the limit is
applied, so they do not count towards it.
"""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from vectorloom.entities import Entity
from vectorloom.functions.text import shared_word_count
from vectorloom.functions.vectors import is_valid_vector, meets_threshold, similarity_to
from vectorloom.operators.embedding import encode_texts
from vectorloom.operators.joins import broadcast_if_small, union_all
from vectorloom.operators.ranking import top_k
from vectorloom.plans.views import read_entity_rows, read_stored_vectors
from vectorloom.sources.store import IncompatibleEncoderError, Store

DEFAULT_TOP_K = 3

# Number of lowest keys to try as a seed before falling back to a full vector scan.
MAX_SEED_CANDIDATES = 32

# The standard constant for reciprocal rank fusion (Cormack et al., 2009).
RRF_RANK_CONSTANT = 60


def encode_phrases(store: Store, entity: Entity, phrases: Sequence[str]) -> np.ndarray:
    """Encode a small number of phrases with the entity's encoder, without applying its text template."""
    encoder = store.encoder_for(entity)
    encoder.load()
    return encode_texts(phrases, encoder, store.settings.policy).complete()


def score_by_vector(store: Store, entity: Entity, query: Sequence[float]) -> DataFrame:
    """Return the `id` and `similarity` to `query` of every stored vector, including orphans."""
    dimension = store.vector_space(entity).dimension
    if len(query) != dimension:
        raise IncompatibleEncoderError(
            f"the {entity.name} have {dimension} dimensions, and the query {len(query)}"
        )
    return read_stored_vectors(store, entity).select(
        "id", similarity_to("embedding", query).alias("similarity")
    )


def score_by_phrase(store: Store, entity: Entity, phrase: str) -> DataFrame:
    """Encode `phrase` and score every stored vector against it with `score_by_vector`."""
    return score_by_vector(store, entity, encode_phrases(store, entity, [phrase])[0])


def search_by_vector(
    store: Store,
    entity: Entity,
    query: Sequence[float],
    k: int = DEFAULT_TOP_K,
    excluded=None,
) -> DataFrame:
    """Return the `k` rows nearest to `query`, omitting the key `excluded`.

    The result has `rank`, `id`, the `entity.shown` columns and `similarity`.
    """
    scored = score_by_vector(store, entity, query)
    if excluded is not None:
        scored = scored.filter(F.col("id") != excluded)
    top_scores = top_k(
        scored.join(read_entity_rows(store, entity), "id", "left_semi"), k
    )
    hits = read_entity_rows(store, entity, *entity.shown).join(
        broadcast_if_small(top_scores, k), "id"
    )
    return (
        hits.select("rank", "id", *entity.shown, "similarity").orderBy("rank").limit(k)
    )


def search_by_phrase(
    store: Store, entity: Entity, phrase: str, k: int = DEFAULT_TOP_K
) -> DataFrame:
    """Return the top `k` matches for `phrase`, with the same schema as `search_by_vector`."""
    return search_by_vector(
        store, entity, encode_phrases(store, entity, [phrase])[0], k
    )


def search_by_example(
    store: Store, entity: Entity, key=None, k: int = DEFAULT_TOP_K
) -> DataFrame:
    """Return the `k` nearest neighbours of the seed row `key`, with the seed's key as `seed_id`.

    The seed defaults to the first row with a valid vector. It is excluded from the results, but other rows with an
    identical vector are not. The result is empty if no seed is found.
    """
    return search_by_seed(store, entity, find_seed(store, entity, key), k)


def search_by_seed(
    store: Store, entity: Entity, seed: Row | None, k: int = DEFAULT_TOP_K
) -> DataFrame:
    """Search like `search_by_example`, using a seed row returned by `find_seed`."""
    if seed is None:
        seed = Row(id=None, embedding=np.zeros(store.vector_space(entity).dimension))
        k = 0
    hits = search_by_vector(store, entity, seed.embedding, k, excluded=seed.id)
    return hits.select(
        "rank", F.lit(seed.id).cast(entity.key_type).alias("seed_id"), *hits.columns[1:]
    )


def find_seed(store: Store, entity: Entity, key=None) -> Row | None:
    """Return the searchable row with the given `key` (the lowest searchable key by default), or None.

    The row has `id`, `embedding` and the `entity.shown` columns.
    """
    vectors = read_stored_vectors(store, entity)
    source_rows = read_entity_rows(store, entity, *entity.shown)
    is_valid = is_valid_vector("embedding", store.vector_space(entity).dimension)

    def find_first_match(key_filter: Column) -> Row | None:
        return (
            vectors.filter(key_filter & is_valid)
            .join(source_rows, "id")
            .orderBy("id")
            .first()
        )

    if key is not None:
        return find_first_match(F.col("id") == key)
    # Reading only keys is cheap, and filtering on them lets the scan skip nearly all vectors.
    candidates = (
        vectors.select("id")
        .join(source_rows, "id", "left_semi")
        .orderBy("id")
        .take(MAX_SEED_CANDIDATES)
    )
    seed = find_first_match(F.col("id") <= candidates[-1].id) if candidates else None
    if seed is None and len(candidates) == MAX_SEED_CANDIDATES:
        key = (
            vectors.filter(is_valid)
            .join(source_rows, "id", "left_semi")
            .agg(F.min("id"))
            .first()[0]
        )
        return find_first_match(F.col("id") == key)
    return seed


def across_entities(store: Store, phrase: str, k: int = DEFAULT_TOP_K) -> DataFrame:
    """Return the top `k` hits per entity, with each hit's title in the `shown` column."""

    def search_entity(entity: Entity) -> DataFrame:
        display_text = F.col(entity.title or "id").cast("string").alias("shown")
        hits = search_by_phrase(store, entity, phrase, k)
        return hits.select(
            F.lit(entity.name).alias("entity"), "rank", "id", display_text, "similarity"
        )

    return union_all(map(search_entity, store.settings.entities))


def find_all_matches(
    store: Store, entity: Entity, phrase: str, threshold: float, *columns: str
) -> DataFrame:
    """Return every row whose similarity to `phrase` is at least `threshold`.

    `has_keyword` is false for rows that a keyword search on the title would have missed.
    """
    matches = score_by_phrase(store, entity, phrase).filter(
        meets_threshold("similarity", threshold)
    )
    hits = matches.join(
        read_entity_rows(store, entity, F.col(entity.title).alias("_title"), *columns),
        "id",
    )
    return hits.select(
        "id",
        *columns,
        "similarity",
        (shared_word_count("_title", phrase) > 0).alias("has_keyword"),
    )


def hybrid_search(
    store: Store, entity: Entity, phrase: str, k: int = 10, num_candidates: int = 100
) -> DataFrame:
    """Return the top `k` rows by reciprocal rank fusion of vector similarity and keyword overlap with the title.

    Each ranking contributes up to `num_candidates` rows.
    """
    scored = score_by_phrase(store, entity, phrase).join(
        read_entity_rows(store, entity), "id", "left_semi"
    )
    vector_ranks = (
        top_k(scored, num_candidates)
        .filter(F.isnotnull("similarity"))
        .select("id", F.col("rank").alias("vector_rank"))
    )
    keyword_counts = read_entity_rows(
        store, entity, shared_word_count(entity.title, phrase).alias("words")
    )
    keyword_ranks = (
        top_k(keyword_counts, num_candidates, "words")
        .filter("words > 0")
        .select("id", F.col("rank").alias("keyword_rank"))
    )

    rrf_score = sum(
        F.coalesce(1 / (RRF_RANK_CONSTANT + F.col(rank)), F.lit(0.0))
        for rank in ("vector_rank", "keyword_rank")
    )
    return top_k(
        vector_ranks.join(keyword_ranks, "id", "full").withColumn("score", rrf_score),
        k,
        "score",
    )
