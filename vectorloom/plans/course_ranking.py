"""Learning to rank course search results from click data.

A single course embedding mixes the name, code, term and instructors. The model uses the query's similarity to each
of these fields, subject similarity and enrollment as separate signals, and learns a weight for each.
The score is still a dot product, so every course is ranked for every request, with no candidate generation step.
"""

from collections.abc import Callable
from dataclasses import dataclass, replace
from itertools import chain

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vectorloom.entities import COURSES
from vectorloom.functions import matrices
from vectorloom.functions.text import normalize_label
from vectorloom.operators import blocks, sums, tiles
from vectorloom.operators.blocks import Block
from vectorloom.operators.embedding import encode_texts, repartition_for_encoding
from vectorloom.operators.joins import skew_aware_join
from vectorloom.operators.linear_models import (
    NUM_FOLDS,
    assign_fold,
    compute_out_of_fold_sums,
)
from vectorloom.operators.neighbours import make_top_k_reducer
from vectorloom.operators.ranking import ranking_order, first_per_group
from vectorloom.operators.staging import Staged, repartition_if_small, stage
from vectorloom.plans.requests import course_searches
from vectorloom.plans.search import DEFAULT_TOP_K
from vectorloom.plans.texts import with_texts
from vectorloom.plans.views import read_searchable_vectors
from vectorloom.sources.models import load_arrays, report_evaluation, save_arrays
from vectorloom.sources.store import Store

# The query phrase is compared with the stored vector and with these fields. Subject and enrollment are signals too.
PHRASE_FIELDS = ["course_name", "course_id", "term", "instructor_list"]
SIGNALS = ["stored_vector", *PHRASE_FIELDS, "subject", "enrollment"]

# Weights equivalent to plain cosine ranking. The model falls back to these when click data is sparse.
COSINE_BASELINE_WEIGHTS = np.eye(len(SIGNALS))[0]

# Strength of the regularization towards the cosine baseline, as an equivalent number of clicks.
PRIOR_WEIGHT = 0.1

# Divisor that scales log enrollment to roughly [0, 1], comparable to the cosine similarities.
POPULARITY_SCALE = 10

# Columns that determine a request's hits. `model` is the fold whose weights rank it, or NUM_FOLDS for plain cosine.
QUERY_KEY = ["query_text", "subject", "model"]


@dataclass(frozen=True)
class LearnedRanking:
    """The `hits` for each request, and the held-out hit rates at k of the learned model and the cosine baseline."""

    hits: DataFrame
    learned_success: float | None
    cosine_success: float | None


def train_ranker(
    store: Store, requests: DataFrame, model_folder: str, k: int = DEFAULT_TOP_K
) -> LearnedRanking:
    """Train and save a ranking model, and return out-of-fold results for each course search."""
    searches = stage(
        _prepare_search_requests(requests, "opened_course_id").withColumn(
            "model", assign_fold("request_id")
        )
    ).frame
    clicks = searches.dropna(subset="opened_course_id")
    baseline = clicks.withColumn("model", F.lit(NUM_FOLDS))
    courses = _build_course_features(store)
    queries = _build_query_features(store, searches.unionByName(baseline))

    *fold_weights, final_weights = _fit_ranking_weights(
        clicks, queries, courses, store.vector_space(COURSES).dimension
    )
    save_arrays(store.spark, model_folder, dict(zip(SIGNALS, final_weights)))
    hits = stage(
        _get_top_courses(
            queries, courses, np.stack([*fold_weights, COSINE_BASELINE_WEIGHTS]), k
        )
    )

    ranked_courses = hits.view(
        lambda rows: rows.withColumnRenamed("id", "opened_course_id")
    )
    outcomes = skew_aware_join(
        clicks.unionByName(baseline),
        ranked_courses,
        [*QUERY_KEY, "opened_course_id"],
        "left",
        "request_id",
    )
    is_hit = F.isnotnull("rank").cast("int")
    is_baseline = F.col("model") == NUM_FOLDS
    learned_hit_rate, cosine_hit_rate = outcomes.agg(
        F.avg(F.when(~is_baseline, is_hit)), F.avg(F.when(is_baseline, is_hit))
    ).first()
    report_evaluation(
        store.spark,
        model_folder,
        {"learned_success": learned_hit_rate, "cosine_success": cosine_hit_rate},
    )
    return LearnedRanking(
        _join_hits_to_requests(searches, hits), learned_hit_rate, cosine_hit_rate
    )


def rank_courses(
    store: Store, requests: DataFrame, model_folder: str, k: int = DEFAULT_TOP_K
) -> DataFrame:
    """Rank courses for new searches using the model saved by `train_ranker`."""
    saved_weights = load_arrays(store.spark, model_folder)
    weights = np.array([[saved_weights[signal] for signal in SIGNALS]])
    searches = _prepare_search_requests(requests).withColumn("model", F.lit(0))
    return _join_hits_to_requests(
        searches,
        stage(
            _get_top_courses(
                _build_query_features(store, searches),
                _build_course_features(store),
                weights,
                k,
            )
        ),
    )


def _prepare_search_requests(requests: DataFrame, *columns: str) -> DataFrame:
    subject = F.coalesce(normalize_label("subject"), F.lit("")).alias("subject")
    searches = course_searches(requests).dropna(subset="query_text")
    return searches.select("request_id", "query_text", subject, *columns).distinct()


def _join_hits_to_requests(searches: DataFrame, hits: Staged) -> DataFrame:
    return skew_aware_join(searches, hits, QUERY_KEY, spread_by="request_id").select(
        "request_id", "rank", "id", "score"
    )


def _make_field_encoder(store: Store) -> Callable[[np.ndarray], np.ndarray]:
    """Return a function that encodes short, repetitive texts as unit vectors, and empty texts as zero vectors."""
    encoder = store.encoder_for(COURSES)
    policy = store.settings.policy

    def encode(texts: np.ndarray) -> np.ndarray:
        encoder.load()
        unique_texts, inverse_indices = np.unique(texts, return_inverse=True)
        vectors = matrices.l2_normalize(
            encode_texts(unique_texts.tolist(), encoder, policy).complete()
        )
        return (vectors * (unique_texts != "")[:, None]).astype(np.float32)[
            inverse_indices
        ]

    return encode


def _build_course_features(store: Store) -> Staged:
    """Build `phrase_sides` (concatenated embeddings), `subject_side` and `popularity` for each searchable course."""
    encode = _make_field_encoder(store)
    fields = with_texts(store, COURSES, store.source(COURSES.table)).select(
        "id",
        "course_name",
        "course_id",
        F.concat_ws(" ", "semester", "year").alias("term"),
        "instructor_list",
        normalize_label("subject").alias("subject"),
        (F.log1p(F.greatest("enrollment", F.lit(0))) / POPULARITY_SCALE).alias(
            "popularity"
        ),
    )

    def encode_fields(block: Block) -> Block:
        field_vectors = [
            matrices.l2_normalize(block["embedding"]).astype(np.float32),
            *(encode(block[name]) for name in PHRASE_FIELDS),
        ]
        return block | {
            "phrase_sides": np.hstack(field_vectors),
            "subject_side": encode(block["subject"]),
        }

    courses = repartition_if_small(
        read_searchable_vectors(store, COURSES).join(
            fields.fillna("").hint("merge"), "id"
        ),
        "id",
    )
    schema = "id bigint, popularity double, phrase_sides array<float>, subject_side array<float>"
    return stage(blocks.map_blocks(courses, encode_fields, schema))


def _build_query_features(store: Store, searches: DataFrame) -> Staged:
    """Encode `phrase` and `wanted_subject` for each distinct query, dropping queries with a zero phrase vector."""
    encode = _make_field_encoder(store)

    def encode_queries(block: Block) -> Block:
        block |= {
            "phrase": encode(block["query_text"]),
            "wanted_subject": encode(block["subject"]),
        }
        return blocks.take(block, block["phrase"].any(axis=1))

    queries = repartition_for_encoding(
        searches.select(*QUERY_KEY).distinct(), F.struct(*QUERY_KEY)
    )
    schema = blocks.extend_schema(
        queries, QUERY_KEY, "phrase array<float>, wanted_subject array<float>"
    )
    return stage(blocks.map_blocks(queries, encode_queries, schema))


def _reshape_field_vectors(courses: Block) -> np.ndarray:
    """Reshape `phrase_sides` to (course, signal, dimension)."""
    return courses["phrase_sides"].reshape(
        blocks.length(courses), len(PHRASE_FIELDS) + 1, -1
    )


def _fit_ranking_weights(
    clicks: DataFrame, queries: Staged, courses: Staged, dimension: int
) -> list[np.ndarray]:
    """Fit pairwise least-squares weights with a target margin of 1 for the clicked course: per fold, then overall."""
    if not courses.rows:
        return [COSINE_BASELINE_WEIGHTS] * (NUM_FOLDS + 1)
    broadcast_moments = clicks.sparkSession.sparkContext.broadcast(
        compute_course_moments(courses, dimension)
    )

    def build_normal_equations(block: Block) -> np.ndarray:
        clicked_signals = np.column_stack(
            [
                np.einsum("id,ifd->if", block["phrase"], _reshape_field_vectors(block)),
                matrices.rowwise_dot(block["wanted_subject"], block["subject_side"]),
                block["popularity"],
            ]
        )
        mean, covariance = compute_signal_moments(block, *broadcast_moments.value)
        margins = clicked_signals - mean
        pair_terms = np.concatenate(
            [margins[:, :, None] * margins[:, None] + covariance, margins[:, None]],
            axis=1,
        )
        return np.tensordot(
            (block["model"] == np.arange(NUM_FOLDS)[:, None]) * block["count"],
            pair_terms,
            1,
        )

    pairs = clicks.groupBy(*QUERY_KEY, F.col("opened_course_id").alias("id")).count()
    clicked_courses = courses.frame.join(
        pairs.select("id").distinct(), "id", "left_semi"
    )
    pairs = stage(
        skew_aware_join(
            skew_aware_join(pairs, queries, QUERY_KEY),
            clicked_courses,
            ["id"],
            spread_by="query_text",
        )
    )
    fold_sums = sums.total(
        pairs, build_normal_equations, (NUM_FOLDS, len(SIGNALS) + 1, len(SIGNALS))
    )
    prior = PRIOR_WEIGHT * np.eye(len(SIGNALS))
    return [
        np.linalg.solve(
            train_sums[:-1] + prior, train_sums[-1] + prior @ COSINE_BASELINE_WEIGHTS
        )
        for train_sums in compute_out_of_fold_sums(fold_sums)
    ]


def compute_course_moments(
    courses: Staged, dimension: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the mean and covariance of the concatenated course features. Every signal is linear in these features."""
    num_features = (len(SIGNALS) - 1) * dimension + 1

    def compute_partial_sums(block: Block) -> np.ndarray:
        features = np.column_stack(
            [block["phrase_sides"], block["subject_side"], block["popularity"]]
        )
        return np.vstack([features.T @ features, features.sum(axis=0)])

    # A task's partial sums are as large as `num_features` course rows, so it should process many more rows than that.
    num_partitions = min(courses.partitions, 1 + courses.rows // (8 * num_features))
    coalesced = replace(
        courses, frame=courses.frame.coalesce(num_partitions), partitions=num_partitions
    )
    raw_moments = (
        sums.total(coalesced, compute_partial_sums, (num_features + 1, num_features))
        / courses.rows
    )
    return raw_moments[-1], raw_moments[:-1] - np.outer(
        raw_moments[-1], raw_moments[-1]
    )


def compute_signal_moments(
    queries: Block, mean: np.ndarray, covariance: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each query's signal mean and covariance over all courses, given the output of `compute_course_moments`."""
    factors = [queries["phrase"]] * (len(SIGNALS) - 2) + [
        queries["wanted_subject"],
        np.ones((blocks.length(queries), 1)),
    ]
    offsets = np.arange(len(SIGNALS)) * queries["phrase"].shape[1]
    stacked_factors = np.hstack(factors)
    projections = (
        factor @ submatrix
        for factor, submatrix in zip(
            factors, np.split(covariance, offsets[1:]), strict=True
        )
    )
    means, *covariances = (
        np.add.reduceat(stacked_factors * row, offsets, axis=1)
        for row in chain([mean], projections)
    )
    return means, np.stack(covariances, axis=1)


def _get_top_courses(
    queries: Staged, courses: Staged, model_weights: np.ndarray, k: int
) -> DataFrame:
    """Return the top `k` courses for each query, scored with the row of `model_weights` indexed by its `model`."""

    def get_tile_top_k(query_block: Block, course_block: Block) -> Block:
        hit_blocks = []
        for model in np.unique(query_block["model"]):
            group, weights = (
                blocks.take(query_block, query_block["model"] == model),
                model_weights[model],
            )
            query_matrix = np.column_stack(
                [
                    group["phrase"],
                    group["wanted_subject"],
                    np.ones(blocks.length(group)),
                ]
            )
            course_matrix = np.column_stack(
                [
                    np.einsum(
                        "f,ifd->id", weights[:-2], _reshape_field_vectors(course_block)
                    ),
                    weights[-2] * course_block["subject_side"],
                    weights[-1] * course_block["popularity"],
                ]
            )
            query_indices, course_indices, scores = matrices.top_k_matches(
                query_matrix, course_matrix, k
            )
            query_keys = {name: group[name][query_indices] for name in QUERY_KEY}
            hit_blocks.append(
                query_keys | {"id": course_block["id"][course_indices], "score": scores}
            )
        return blocks.concatenate(hit_blocks)

    schema = blocks.extend_schema(queries.frame, QUERY_KEY, "id bigint, score double")
    # Tiles sort queries by their columns. With `model` first, each block needs only a few weighted course matrices.
    queries = queries.view(
        lambda rows: rows.select("model", *rows.drop("model").columns)
    )
    if queries.is_small:
        queries = queries.view(
            lambda rows: rows.repartitionById(
                len(model_weights), F.col("model").cast("int")
            )
        )
    hits = tiles.compare(
        queries,
        courses,
        get_tile_top_k,
        schema,
        summary=make_top_k_reducer(k, QUERY_KEY, "score"),
    )
    return first_per_group(hits, QUERY_KEY, ranking_order("score"), k)
