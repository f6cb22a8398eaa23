"""Near-duplicate detection using MinHash with locality-sensitive hashing (LSH).

Documents whose MinHash values match across a whole band share a bucket. A candidate pair from a bucket becomes an edge
if it passes a signature prefilter and then an exact shingle set comparison. Three steps avoid comparing all pairs:

1. Documents with identical shingle sets are linked to the one with the lowest id, which represents them from then on.
2. Each bucket member is compared with the bucket's lowest id. This usually connects the whole bucket.
3. If a bucket still has several components, each member selects its top candidates from the other components. Buckets
   with truncated candidate lists are retried with a larger quota until no cross-component pair is left unchecked.

A large cluster of near duplicates therefore costs a few comparisons per member, and no edge that would merge two
components is missed.
"""

from collections.abc import Callable, Iterator
from dataclasses import replace
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vectorloom.llm import batches, documents
from vectorloom.llm.batches import Batches, Columns
from vectorloom.llm.documents import KEY_COLUMN_NAMES, KEY_SCHEMA
from vectorloom.llm.minhash import MinHash
from vectorloom.llm.scratch import MaterializedTable, Scratch
from vectorloom.llm.stars import connected_components
from vectorloom.operators.joins import skew_aware_join
from vectorloom.operators.staging import stage

_BATCH_BYTES = 1 << 17
_PAIR_KEY = ["doc", "other"]
_PAIR_SCHEMA = "doc long, other long"


def near_duplicate_groups(
    docs: DataFrame, method: MinHash = MinHash(), block_rows: int = 512
) -> DataFrame:
    """Return `doc_id`, `n_shingles`, `component_id` (the component's lowest id) and a `kept` flag for each row.

    A text shorter than one shingle counts as a single shingle. A null or wordless text has no shingles and no edges.
    The similarity threshold is inclusive. Rows that share an id form one node with the edges of all their texts. A
    row with a null id has no edges and is kept. Empty input returns no rows. `block_rows` is the number of bucket
    members that a task compares at once; it does not affect the result.
    """
    texts = documents.with_key_repartitioned(docs).withColumn(
        "text", F.col("text").cast("binary")
    )
    schema = f"doc_id long, {KEY_SCHEMA}, n_shingles long, content binary, profile binary, buckets array<long>"
    with Scratch(docs.sparkSession) as scratch:
        signatures = scratch.save(
            batches.map_batches(
                texts, partial(_compute_signatures, method=method), schema
            )
        ).frame
        eligible = signatures.filter("doc_id IS NOT NULL AND n_shingles > 0")
        duplicates = _find_exact_duplicates(eligible, scratch)
        unique_docs = eligible.join(
            duplicates.view(lambda df: df.select(*KEY_COLUMN_NAMES)).join_side,
            KEY_COLUMN_NAMES,
            "left_anti",
        )
        roots = _build_components(
            docs,
            unique_docs,
            duplicates.frame.select(*_PAIR_KEY),
            method,
            block_rows,
            scratch,
        )

        with_roots = signatures.join(
            roots.join_side, F.col("doc") == F.col("node"), "left"
        )
        component_id = F.coalesce("root", "doc_id").alias("component_id")
        return stage(
            with_roots.select(
                "doc_id",
                "n_shingles",
                component_id,
                F.isnull("root").alias("kept"),
                *KEY_COLUMN_NAMES,
            )
        ).frame


def drop_near_duplicates(docs: DataFrame, method: MinHash = MinHash()) -> DataFrame:
    """Keep the document with the lowest id in each group, preserving all columns and deduplicating its rows."""
    groups = near_duplicate_groups(docs, method)
    duplicate_counts = (
        groups.groupBy(*KEY_COLUMN_NAMES, "kept")
        .count()
        .filter("count > 1 OR NOT kept")
    )
    duplicate_keys = stage(duplicate_counts, repeated=F.count_if("kept"))
    kept_docs = documents.anti_join_by_key(docs, duplicate_keys.frame)
    if not duplicate_keys.metrics["repeated"]:
        return kept_docs
    kept_keys = duplicate_keys.frame.filter("kept")
    duplicate_rows = docs.join(
        kept_keys, documents.key_join_condition(docs, kept_keys), "left_semi"
    )
    by_document = duplicate_rows.groupBy(
        *documents.document_key(F.col("doc_id"), F.col("text"))
    )
    deduplicated = by_document.agg(F.first(F.struct("*")).alias("row"))
    return kept_docs.union(deduplicated.select("row.*"))


def _find_exact_duplicates(
    signatures: DataFrame, scratch: Scratch
) -> MaterializedTable:
    """Return the key of each document that shares its shingle set with a lower id, with the lowest id as `other`."""
    content_counts = signatures.groupBy("content").agg(
        F.min("doc").alias("other"), F.count("*").alias("count")
    )
    duplicated = scratch.save(content_counts.filter("count > 1"))
    matches = skew_aware_join(
        signatures.select(*KEY_COLUMN_NAMES, "content"),
        duplicated,
        ["content"],
        spread_by="doc",
        counts=duplicated.frame,
    )
    return scratch.save(
        matches.filter("doc > other").select(*KEY_COLUMN_NAMES, "other")
    )


def _build_components(
    docs: DataFrame,
    unique_docs: DataFrame,
    duplicate_edges: DataFrame,
    method: MinHash,
    block_rows: int,
    scratch: Scratch,
) -> MaterializedTable:
    """Compute connected components over `duplicate_edges` and the edges between `unique_docs` that share a bucket."""
    doc_buckets = unique_docs.select("doc", F.explode("buckets").alias("bucket"))
    bucket_stats = doc_buckets.groupBy("bucket").agg(
        F.min("doc").alias("other"), F.count("*").alias("count")
    )
    shared_buckets = scratch.save(bucket_stats.filter("count > 1"))
    members = scratch.save(
        skew_aware_join(
            doc_buckets,
            shared_buckets,
            ["bucket"],
            spread_by="doc",
            counts=shared_buckets.frame,
        )
    )
    min_id_pairs = scratch.save(
        members.frame.select(*_PAIR_KEY).distinct().coalesce(members.tasks)
    )

    candidate_ids = min_id_pairs.join_side.select("doc")
    profiles = unique_docs.select("doc", "profile").join(
        candidate_ids, "doc", "left_semi"
    )
    profiles = scratch.save(profiles.distinct().coalesce(members.tasks))
    texts = documents.with_document_key(docs).select(
        "doc", F.col("text").cast("binary")
    )
    texts = scratch.save(texts.join(candidate_ids, "doc", "left_semi").distinct())

    checked_pairs = min_id_pairs.frame.filter("doc > other")
    prefiltered = _filter_pairs(
        checked_pairs, profiles, partial(_prefilter_pairs, method=method), scratch
    )
    edges = _filter_pairs(
        prefiltered.frame, texts, partial(_verify_pairs, method=method), scratch
    )
    roots = connected_components(duplicate_edges.union(edges.frame), scratch)

    # Each bucket's lowest id has already been compared with every member, so exclude it from later rounds.
    members = members.view(lambda df: df.filter("count > 2 AND doc > other"))
    quota = 2
    while (
        members := _get_multi_component_buckets(members, roots, block_rows, scratch)
    ).rows:
        candidates = _generate_candidate_pairs(members.frame, profiles, method, quota)
        candidates = scratch.save(candidates, has_more=F.bool_or("has_more"))
        if not candidates.rows:
            break
        new_pairs = (
            candidates.frame.select(*_PAIR_KEY)
            .distinct()
            .join(checked_pairs, _PAIR_KEY, "left_anti")
        )
        new_pairs = scratch.save(
            new_pairs.coalesce(candidates.tasks + min_id_pairs.tasks)
        ).frame
        edges = _filter_pairs(
            new_pairs, texts, partial(_verify_pairs, method=method), scratch
        )
        if edges.rows:
            roots = connected_components(roots.frame.union(edges.frame), scratch)
        if not candidates.metrics["has_more"]:
            break
        pending_buckets = (
            candidates.frame.filter("has_more").select("bucket").distinct()
        )
        pending_buckets = scratch.save(pending_buckets.coalesce(candidates.tasks))
        members = replace(
            members,
            frame=skew_aware_join(
                members.frame, pending_buckets, ["bucket"], spread_by="doc"
            ),
        )
        checked_pairs = checked_pairs.union(new_pairs)
        quota = 16 * quota
    return roots


def _filter_pairs(
    pairs: DataFrame,
    features: MaterializedTable,
    filter_fn: Callable[[Batches], Iterator[Columns]],
    scratch: Scratch,
) -> MaterializedTable:
    """Join `features` to both sides of each pair as `first` and `second`, and keep the pairs that pass `filter_fn`."""
    joined = skew_aware_join(
        pairs,
        features.view(lambda df: df.toDF("other", "second")),
        ["other"],
        spread_by="doc",
    )
    joined = joined.join(features.join_side.toDF("doc", "first"), "doc")
    return scratch.save(batches.map_batches(joined, filter_fn, _PAIR_SCHEMA))


def _get_multi_component_buckets(
    members: MaterializedTable,
    roots: MaterializedTable,
    block_rows: int,
    scratch: Scratch,
) -> MaterializedTable:
    """Return the members of buckets that span several components, each with its `root` and assigned `block`.

    The first `minor_blocks` of a bucket's `blocks` hold all components except the largest.
    """
    with_roots = members.frame.select("bucket", "doc").join(
        roots.join_side, F.col("doc") == F.col("node"), "left"
    )
    with_roots = with_roots.select(
        "bucket", "doc", F.coalesce("root", "doc").alias("root")
    )
    bucket_stats = (
        with_roots.groupBy("bucket", "root")
        .count()
        .groupBy("bucket")
        .agg(
            F.sum("count").alias("count"),
            F.max("count").alias("most"),
            F.max_by("root", "count").alias("largest"),
        )
    )
    multi_component = scratch.save(
        bucket_stats.filter("count > most").coalesce(members.tasks)
    )
    if not multi_component.rows:
        return multi_component
    minor_blocks = F.ceil((F.col("count") - F.col("most")) / block_rows)
    major_blocks = F.ceil(F.col("most") / block_rows)
    doc_hash = F.xxhash64("doc")
    block = F.when(
        F.col("root") == F.col("largest"), minor_blocks + F.pmod(doc_hash, major_blocks)
    ).otherwise(F.pmod(doc_hash, minor_blocks))
    joined = skew_aware_join(
        with_roots,
        multi_component,
        ["bucket"],
        spread_by="doc",
        counts=multi_component.frame,
    )
    block_columns = [
        block.alias("block"),
        minor_blocks.alias("minor_blocks"),
        (minor_blocks + major_blocks).alias("blocks"),
    ]
    return scratch.save(joined.select("bucket", "doc", "root", *block_columns))


def _generate_candidate_pairs(
    members: DataFrame, profiles: MaterializedTable, method: MinHash, quota: int
) -> DataFrame:
    """Return each member's top `quota` candidates per tile (a pair of blocks), with `has_more` set if truncated.

    Blocks of the largest component are never paired with each other, as their members are already connected.
    """
    num_partners = F.when(
        F.col("block") < F.col("minor_blocks"), F.col("blocks")
    ).otherwise(F.col("minor_blocks"))
    replicated = members.join(profiles.join_side, "doc").withColumn(
        "partner", F.explode(F.sequence(F.lit(0), num_partners - 1))
    )
    tile = F.xxhash64(
        "bucket", F.least("block", "partner"), F.greatest("block", "partner")
    ).alias("tile")
    side = F.sign(F.col("block") - F.col("partner")).alias("side")
    replicated = replicated.select(tile, side, "bucket", "doc", "root", "profile")
    partitioned = replicated.repartition("tile").sortWithinPartitions("tile", "doc")
    select_candidates = partial(_select_tile_candidates, method=method, quota=quota)
    return batches.map_batches(
        partitioned, select_candidates, f"{_PAIR_SCHEMA}, bucket long, has_more boolean"
    )


def _compute_signatures(stream: Batches, method: MinHash) -> Iterator[Columns]:
    for batch in batches.split_by_bytes(stream, _BATCH_BYTES):
        shingle_sets = method.shingle_sets(batch["text"])
        sizes = np.array([len(shingles) for shingles in shingle_sets])
        keys = batch.select(["doc_id", *KEY_COLUMN_NAMES])
        yield batches.batch_to_columns(keys.filter(sizes == 0)) | {
            "n_shingles": sizes[sizes == 0]
        }
        if shingle_sets := [shingles for shingles in shingle_sets if len(shingles)]:
            profiles, buckets = method.sign(shingle_sets)
            yield batches.batch_to_columns(keys.filter(sizes > 0)) | {
                "n_shingles": sizes[sizes > 0],
                "content": [
                    xxhash.xxh3_128_digest(shingles.tobytes())
                    for shingles in shingle_sets
                ],
                "profile": [profile.tobytes() for profile in profiles],
                "buckets": batches.to_list_array(
                    buckets.ravel(), np.arange(len(shingle_sets) + 1) * method.bands
                ),
            }


def _decode_profiles(column: pa.Array, method: MinHash) -> np.ndarray:
    return batches.flat_bytes(column)[0].view(method.profile_type)


def _prefilter_pairs(stream: Batches, method: MinHash) -> Iterator[Columns]:
    for batch in stream:
        is_candidate = (
            method.promise(
                _decode_profiles(batch["first"], method),
                _decode_profiles(batch["second"], method),
            )
            > 0
        )
        yield {name: batch[name].filter(is_candidate) for name in _PAIR_KEY}


def _verify_pairs(stream: Batches, method: MinHash) -> Iterator[Columns]:
    for batch in batches.split_by_bytes(stream, _BATCH_BYTES, "first"):
        is_similar = list(
            map(
                method.are_alike,
                method.shingle_sets(batch["first"]),
                method.shingle_sets(batch["second"]),
            )
        )
        yield {name: batch[name].filter(is_similar) for name in _PAIR_KEY}


def _select_tile_candidates(
    stream: Batches, method: MinHash, quota: int
) -> Iterator[Columns]:
    for batch in batches.rebatch_by_group(stream, "tile"):
        tile, side, bucket, doc, root = (
            batch[name].to_numpy() for name in ("tile", "side", "bucket", "doc", "root")
        )
        profiles = _decode_profiles(batch["profile"], method)
        pairs = []
        for rows in np.split(
            np.arange(len(tile)), np.flatnonzero(batches.run_start_mask(tile))[1:]
        ):
            left_rows = rows[side[rows] <= 0]
            right_rows = rows[side[rows] >= 0]
            right_profiles = profiles[right_rows]
            for row in left_rows:
                scores = method.promise(profiles[row], right_profiles) * (
                    root[right_rows] != root[row]
                )
                num_candidates = np.count_nonzero(scores)
                for candidate in right_rows[
                    np.argsort(-scores, kind="stable")[: min(quota, num_candidates)]
                ]:
                    pairs.append(
                        (
                            *sorted([doc[row], doc[candidate]]),
                            bucket[row],
                            num_candidates > quota,
                        )
                    )
        lower_ids, higher_ids, bucket_ids, has_more = np.unique(
            np.array(pairs, np.int64).reshape(-1, 4), axis=0
        ).T
        yield {
            "doc": higher_ids,
            "other": lower_ids,
            "bucket": bucket_ids,
            "has_more": has_more.astype(bool),
        }
