"""Text rendering for an entity's rows, including the list of related rows if the template uses one."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vectorloom.entities import Entity, Relation
from vectorloom.functions.text import (
    placeholder_if_empty,
    render_template,
    render_template_or_null,
    template_fields,
)
from vectorloom.operators.joins import skew_aware_join


def get_source_fields(entity: Entity) -> list[str]:
    """Return the columns of the entity's source table that its template references."""
    relation_field = entity.relation.field if entity.relation else None
    return [name for name in template_fields(entity.template) if name != relation_field]


def filter_links(
    df: DataFrame, key: str, relation: Relation, links_df: DataFrame
) -> DataFrame:
    """Return the links whose owner key is present in `df`."""
    own_col = relation.own_column
    related_col = relation.related_column
    return skew_aware_join(
        links_df.select(own_col, related_col),
        df.select(key).toDF(own_col),
        [own_col],
        "left_semi",
        spread_by=related_col,
    )


def with_related_list(
    df: DataFrame,
    key: str,
    relation: Relation,
    links_df: DataFrame,
    related_df: DataFrame,
) -> DataFrame:
    """Add `relation.field`: the distinct labels of each row's related rows in code-point order, or null.

    Only keys and labels are shuffled, and either join key may be skewed. Labels are deduplicated on (owner, label)
    first, so even a row with a third of all links sends only its distinct labels to the aggregating task.
    For a small `df`, pre-filter the links with `filter_links`.
    """
    pairs_df = links_df.select(relation.own_column, relation.related_column).toDF(
        "owner", "related"
    )
    labels_df = (
        related_df.select(relation.related_key, render_template_or_null(relation.label))
        .toDF("related", "label")
        .dropna()
    )
    label_lists_df = (
        skew_aware_join(pairs_df, labels_df, ["related"], spread_by="owner")
        .select("owner", "label")
        .distinct()
        .groupBy(F.col("owner").alias(key))
        .agg(
            F.array_join(
                F.sort_array(F.collect_list("label")), relation.separator
            ).alias(relation.field)
        )
    )
    return df.join(label_lists_df, key, "left")


def build_text_column(entity: Entity) -> Column:
    """Build the text to embed. If the entity has a relation, apply `with_related_list` first."""
    if entity.relation is None:
        return render_template(entity.template)
    return render_template(
        entity.template,
        **{entity.relation.field: placeholder_if_empty(entity.relation.field)}
    )


def build_fingerprint_column(entity: Entity) -> Column:
    """Hash the rendered text, excluding the related list, for change detection."""
    overrides = {entity.relation.field: F.lit("")} if entity.relation else {}
    return F.xxhash64(render_template(entity.template, **overrides))
