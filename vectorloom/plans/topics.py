"""Topic clustering and principal component analysis (PCA) of feedback vectors."""

from dataclasses import asdict

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vectorloom.entities import Entity
from vectorloom.functions.text import words
from vectorloom.operators import kmeans
from vectorloom.operators.projection import Projection
from vectorloom.operators.ranking import ranking_order, first_per_group
from vectorloom.operators.staging import repartition_if_small, stage
from vectorloom.plans.views import read_entity_rows, read_searchable_vectors
from vectorloom.sources.models import load_arrays, save_arrays
from vectorloom.sources.store import Store


def discover_topics(
    store: Store, entity: Entity, model_folder: str, num_topics: int = 10
) -> DataFrame:
    """Cluster the entity's vectors with k-means and save the centroids.

    Returns each row's `id`, `topic` and `similarity` to that topic.
    """
    vectors = stage(repartition_if_small(read_searchable_vectors(store, entity), "id"))
    empty_matrix = np.zeros((0, store.vector_space(entity).dimension))
    clustering = (
        kmeans.fit(vectors, num_topics)
        if vectors.rows
        else kmeans.Clustering(empty_matrix, empty_matrix, np.zeros(0))
    )
    save_arrays(store.spark, model_folder, asdict(clustering))
    return kmeans.assign(vectors.frame, clustering).withColumnRenamed(
        "cluster", "topic"
    )


def assign_topics(vectors: DataFrame, model_folder: str) -> DataFrame:
    """Assign new, valid `(id, embedding)` rows to the topics saved by `discover_topics`."""
    clustering = kmeans.Clustering(**load_arrays(vectors.sparkSession, model_folder))
    return kmeans.assign(vectors, clustering).withColumnRenamed("cluster", "topic")


def describe_topics(
    store: Store,
    entity: Entity,
    assignments: DataFrame,
    num_keywords: int = 8,
    num_examples: int = 3,
) -> DataFrame:
    """Return a `name`, `keywords` and the distinct `examples` nearest the centroid for each topic in `assignments`.

    Words are scored as p * log(p / q), where p and q are their relative document frequencies within the topic and
    overall. This favours words that are common in the topic and rare outside it, and needs no stop word list.
    """
    texts = stage(
        assignments.join(
            read_entity_rows(store, entity, F.col(entity.title).alias("text")), "id"
        )
    )
    topic_sizes = stage(texts.frame.groupBy("topic").agg(F.count("*").alias("size")))

    word_counts = texts.frame.select(
        "topic", F.explode(F.array_distinct(words("text"))).alias("word")
    )
    word_counts = (
        word_counts.groupBy("topic", "word")
        .count()
        .join(topic_sizes.join_side, "topic")
    )
    topic_freq = F.col("count") / F.col("size")
    overall_freq = F.sum("count").over(Window.partitionBy("word")) / texts.rows
    word_scores = word_counts.select(
        "topic", "word", (topic_freq * F.log(topic_freq / overall_freq)).alias("score")
    )
    top_keywords = first_per_group(
        word_scores, ["topic"], ranking_order("score", "word"), num_keywords
    )

    distinct_texts = texts.frame.filter(F.trim("text") != "").groupBy("topic", "text")
    distinct_texts = distinct_texts.agg(
        F.max("similarity").alias("similarity"), F.min("id").alias("id")
    )
    top_examples = first_per_group(
        distinct_texts, ["topic"], ranking_order(), num_examples
    )

    def collect_ranked_lists(df: DataFrame, **source_by_alias: str) -> DataFrame:
        ranked = F.sort_array(
            F.collect_list(F.struct("rank", *source_by_alias.values()))
        )
        return df.groupBy("topic").agg(
            *(ranked[source].alias(alias) for alias, source in source_by_alias.items())
        )

    summaries = topic_sizes.frame.join(
        collect_ranked_lists(top_keywords, keywords="word"), "topic", "left"
    )
    summaries = summaries.join(
        collect_ranked_lists(top_examples, example_ids="id", examples="text"),
        "topic",
        "left",
    )
    topic_name = F.coalesce(
        F.array_join(F.slice("keywords", 1, 3), " / "),
        F.concat(F.lit("topic "), "topic"),
    )
    return summaries.select(
        "topic", topic_name.alias("name"), "size", "keywords", "example_ids", "examples"
    )


def fit_pca(
    store: Store, entity: Entity, model_folder: str, num_components: int = 32
) -> DataFrame:
    """Fit PCA on the entity's vectors, save the model, and return each row's projected coordinates."""
    vectors = stage(repartition_if_small(read_searchable_vectors(store, entity), "id"))
    projection = Projection.fit(
        vectors, store.vector_space(entity).dimension, num_components
    )
    save_arrays(store.spark, model_folder, asdict(projection))
    return projection.apply(vectors.frame)


def apply_pca(vectors: DataFrame, model_folder: str) -> DataFrame:
    """Project new, valid `(id, embedding)` rows onto the principal components saved by `fit_pca`."""
    return Projection(**load_arrays(vectors.sparkSession, model_folder)).apply(vectors)
