"""Build the input texts for a refresh and estimate the encoding workload."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vectorloom.entities import Entity
from vectorloom.operators.flags import pending
from vectorloom.operators.joins import union_all
from vectorloom.operators.relations import (
    build_fingerprint_column,
    filter_links,
    get_source_fields,
    build_text_column,
    with_related_list,
)
from vectorloom.operators.staging import is_estimated_small, stage
from vectorloom.sources.store import Store

# Log2 of the number of HyperLogLog buckets. Keeps the standard error of distinct text counts under 1%.
SKETCH_BITS = 14


def with_texts(
    store: Store, entity: Entity, df: DataFrame, links: DataFrame | None = None
) -> DataFrame:
    """Return the key, template fields, `text` and `fingerprint` for the entity rows in `df`.

    Related rows are included regardless of their own pending flags. `links` overrides the store's link table.
    """
    df = df.select(*dict.fromkeys([entity.key, *get_source_fields(entity)]))
    if relation := entity.relation:
        links = filter_links(
            df,
            entity.key,
            relation,
            store.source(relation.link_table) if links is None else links,
        )
        related = store.source(relation.related_table)
        if not is_estimated_small(related):
            # Read and label only the related rows referenced by these links.
            staged_links = stage(links)
            links = staged_links.frame
            related_keys = staged_links.frame.select(relation.related_column).toDF(
                relation.related_key
            )
            related = store.source_rows(
                relation.related_table, related_keys, staged_links.rows
            )
        df = with_related_list(df, entity.key, relation, links, related)
    return df.withColumns(
        {
            "text": build_text_column(entity),
            "fingerprint": build_fingerprint_column(entity),
        }
    )


def pending_texts(store: Store, entity: Entity) -> DataFrame:
    """Return the key, related list (if any) and `text` of each pending row, as a dry run of a refresh."""
    related_columns = [entity.relation.field] if entity.relation else []
    return with_texts(store, entity, pending(store.source(entity.table))).select(
        entity.key, *related_columns, "text"
    )


def estimate_work(store: Store) -> DataFrame:
    """Profile each entity's pending texts: count, total length, and approximate cardinality and length percentiles."""

    def compute_text_stats(entity: Entity) -> DataFrame:
        texts = pending_texts(store, entity).select(
            F.length("text").alias("length"), F.xxhash64("text").alias("hash")
        )
        stats = texts.agg(
            F.count("*").alias("pending"),
            F.coalesce(F.sum("length"), F.lit(0)).alias("total_length"),
            F.hll_sketch_estimate(F.hll_sketch_agg("hash", SKETCH_BITS)).alias(
                "distinct_texts"
            ),
            F.percentile_approx("length", [0.5, 0.99]).alias("lengths"),
        )
        percentiles = {
            "median_length": F.col("lengths")[0],
            "p99_length": F.col("lengths")[1],
        }
        return (
            stats.select(F.lit(entity.name).alias("entity"), "*")
            .withColumns(percentiles)
            .drop("lengths")
        )

    return union_all(map(compute_text_stats, store.settings.entities))
