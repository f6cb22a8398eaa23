"""Exact all-pairs comparison of two sets of vectors, without materializing a row per pair.

Each group is divided into splits of bounded size. A *tile* pairs one query split with one candidate split: a task
buffers one side, streams the other, compares them block by block, and keeps only a running aggregate, such as each
query's top matches. A skewed group, even one with a third of all rows, just produces more tiles, which are
distributed across the cluster.

Compute cost is still O(queries * candidates) per group, which is unavoidable for exact results in hundreds of
dimensions. `indexes.cells` keeps the groups small when approximate results are acceptable.
"""

import json
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise
from math import ceil, isqrt

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from vectorloom import limits
from vectorloom.functions.matrices import chunk_slices
from vectorloom.operators import blocks
from vectorloom.operators.blocks import Block
from vectorloom.operators.staging import (
    Staged,
    repartition_if_small,
    stage,
    ensure_staged,
)

# Takes a query block and a candidate block sorted by `id`. On the diagonal of `compare_within` they are the same block.
Kernel = Callable[[Block, Block], Block | None]

# Map-side reduction of a kernel's results for a bounded set of queries.
Reducer = Callable[[Iterable[Block | None]], Iterable[Block | None]]

# Blocks per side of a tile. Tiles are large because each vector is shuffled once per tile it belongs to.
BLOCKS_PER_TILE = 4

# A group smaller than a tile still gets at least this many splits if it has enough work for that many cores.
TARGET_PARALLEL_SPLITS = 4

# With at least this many queries, comparing a candidate costs more than shuffling it to an idle core.
MIN_QUERIES_FOR_SHUFFLE = 2048

# Each task gets about TARGET_TASK_ROWS tile rows, or as few as MIN_TASK_ROWS if cores would otherwise be idle.
MIN_TASK_ROWS = 512
TARGET_TASK_ROWS = 50_000
MAX_TASKS = 200_000

# The groups a query searches within a bundle are encoded as a bitmask in one positive bigint.
MAX_GROUPS_PER_BUNDLE = 63

# A bundle's queries are streamed rather than buffered, so a tile can take this many times more of them.
STREAMED_SIDE_FACTOR = 3

_TILE_COLUMNS = ["_group", "_row", "_column"]


def compare(
    queries: DataFrame | Staged,
    candidates: DataFrame | Staged,
    kernel: Kernel,
    schema: StructType,
    within: str | None = None,
    summary: Reducer = iter,
    bundles: Sequence[Sequence[int]] = (),
) -> DataFrame:
    """Run `kernel` so that each query-candidate pair is compared exactly once.

    If `within` is set, pairs must match on that column, which must not contain nulls. For queries it may be an
    array of groups. If the measured size of the queries is small, they are broadcast and the candidates are
    scanned in place; otherwise both sides are shuffled into tiles, grouped by `bundles` if provided.
    """
    queries = ensure_staged(queries)
    if not queries.is_small and bundles:
        return compare_in_bundles(
            queries, candidates, kernel, schema, within, summary, bundles
        )
    if not queries.is_small:
        return compare_in_tiles(queries, candidates, kernel, schema, within, summary)
    if queries.rows >= MIN_QUERIES_FOR_SHUFFLE:
        candidates = repartition_if_small(candidates, "id")
    elif isinstance(candidates, Staged):
        candidates = candidates.frame
    broadcast_queries = candidates.sparkSession.sparkContext.broadcast(
        _index_queries_by_group(queries.frame.toArrow(), within)
    )
    block_rows = limits.BLOCK_ROWS.of(candidates.sparkSession)

    def scan(partition: Iterator[Block]) -> Iterator[Block | None]:
        query_block, indices_by_group = broadcast_queries.value
        chunk_size = blocks.get_block_size(query_block, block_rows)
        for block in blocks.resize_blocks(partition, block_rows):
            if within is None:
                block = blocks.sort_by(block, ["id"])
                yield from (
                    kernel(blocks.take(query_block, chunk), block)
                    for chunk in chunk_slices(blocks.length(query_block), chunk_size)
                )
                continue
            for group in blocks.regroup_by_key(
                [blocks.sort_by(block, [within, "id"])], [within]
            ):
                query_idx = indices_by_group.get(group[within][0], ())
                for indices in (
                    query_idx[chunk]
                    for chunk in chunk_slices(len(query_idx), chunk_size)
                ):
                    yield kernel(
                        blocks.take(query_block, indices)
                        | {within: group[within][:1].repeat(len(indices))},
                        group,
                    )

    return blocks.map_partitions(
        candidates, lambda partition: summary(scan(partition)), schema, block_rows
    )


def _index_queries_by_group(
    queries: pa.Table, within: str | None
) -> tuple[Block, dict]:
    """Return the queries as a single block, and a mapping from each group to its row indices."""
    if within is None:
        return blocks.to_block(queries), {}
    groups = queries[within].combine_chunks()
    row_indices = np.arange(len(queries))
    if pa.types.is_list(groups.type):
        groups, row_indices = groups.flatten(), pc.list_parent_indices(groups)
    grouped = (
        pa.table({"group": groups, "row": row_indices})
        .group_by("group")
        .aggregate([("row", "list")])
    )
    return blocks.to_block(queries.drop_columns(within)), {
        group.as_py(): indices.values.to_numpy()
        for group, indices in zip(grouped["group"], grouped["row_list"])
    }


def compare_in_tiles(
    queries: DataFrame | Staged,
    candidates: DataFrame | Staged,
    kernel: Kernel,
    schema: StructType,
    within: str | None = None,
    summary: Reducer = iter,
) -> DataFrame:
    """Compare by shuffling both sides into tiles, for inputs that are too large to broadcast."""
    queries, candidates = ensure_staged(queries).frame, ensure_staged(candidates).frame
    if within:
        if isinstance(queries.schema[within].dataType, ArrayType):
            queries = queries.withColumn(within, F.explode(within))
        queries = queries.withColumn(
            within, F.col(within).cast(candidates.schema[within].dataType)
        )
    key_cols = [
        field.name
        for field in queries.schema
        if not isinstance(field.dataType, ArrayType)
    ]

    spark = queries.sparkSession
    group_cols = [within] if within else []
    tagged_df = queries.select(*group_cols, F.lit(True).alias("asks")).union(
        candidates.select(*group_cols, F.lit(False))
    )
    num_queries = F.count_if("asks")
    num_candidates = F.count_if(~F.col("asks"))
    rows = _cost_aware_split_count(spark, num_queries, num_candidates)
    columns = _cost_aware_split_count(spark, num_candidates, num_queries)
    grid = _Grid(
        tagged_df,
        within,
        rows,
        columns,
        shuffled=num_queries * columns + num_candidates * rows,
    )

    left_df = grid.attach(queries).withColumns(
        {
            "_row": _assign_split("_rows", *key_cols),
            "_column": _explode_splits("_columns"),
        }
    )
    right_df = grid.attach(candidates).withColumns(
        {"_row": _explode_splits("_rows"), "_column": _assign_split("_columns", "id")}
    )

    def compare_tile(
        buffered: Iterable[Block], streamed: Iterator[Block]
    ) -> Iterable[Block | None]:
        return summary(
            kernel(query_block, candidate_block)
            for candidate_block in streamed
            for query_block in buffered
        )

    return _cogroup_tiles(
        grid, (left_df, key_cols), (right_df, ["id"]), compare_tile, schema
    )


def compare_in_bundles(
    queries: DataFrame | Staged,
    candidates: DataFrame | Staged,
    kernel: Kernel,
    schema: StructType,
    within: str,
    summary: Reducer,
    bundles: Sequence[Sequence[int]],
) -> DataFrame:
    """Like `compare_in_tiles`, for queries that each hold an array of many group IDs, numbered from 0.

    Each group belongs to one of the `bundles`, which hold up to MAX_GROUPS_PER_BUNDLE groups each. A query is shuffled
    and reduced once per bundle it searches, so groups that are searched together should share a bundle.
    """
    queries, candidates = ensure_staged(queries).frame, (
        candidates.frame if isinstance(candidates, Staged) else candidates
    )
    spark = queries.sparkSession
    key_cols = [
        field.name
        for field in queries.schema
        if not isinstance(field.dataType, ArrayType)
    ]
    group_slots = {
        group: [bundle_id, 1 << bit]
        for bundle_id, groups in enumerate(bundles)
        for bit, group in enumerate(groups)
    }
    slot_lookup = F.from_json(
        F.lit(json.dumps([group_slots[group] for group in range(len(group_slots))])),
        "array<array<bigint>>",
    )

    def set_group_bit(mask: Column, group: Column) -> Column:
        return F.when(
            slot_lookup[group][0] == F.col("_bundle"),
            mask.bitwiseOR(slot_lookup[group][1]),
        ).otherwise(mask)

    queries = queries.withColumn(
        "_bundle",
        F.explode(
            F.array_distinct(F.transform(within, lambda group: slot_lookup[group][0]))
        ),
    )
    queries = queries.withColumn(
        "_bits", F.aggregate(within, F.lit(0).cast("bigint"), set_group_bit)
    ).drop(within)
    candidates = candidates.withColumns(
        {
            "_bundle": slot_lookup[F.col(within)][0],
            "_bit": slot_lookup[F.col(within)][1],
        }
    )

    tagged_df = queries.select("_bundle", F.lit(True).alias("asks")).union(
        candidates.select("_bundle", F.lit(False))
    )
    num_queries = F.count_if("asks")
    num_candidates = F.count_if(~F.col("asks"))
    max_parallel_splits = F.lit(
        ceil(2 * spark.sparkContext.defaultParallelism / len(bundles))
    )
    parallel_splits = F.least(
        F.ceil(num_queries / MIN_QUERIES_FOR_SHUFFLE), max_parallel_splits
    )
    rows = F.greatest(
        _min_split_count(spark, num_queries / STREAMED_SIDE_FACTOR), parallel_splits
    )
    columns = _min_split_count(spark, num_candidates)
    grid = _Grid(
        tagged_df,
        "_bundle",
        rows,
        columns,
        shuffled=num_queries * columns + num_candidates * rows,
    )
    left_df = grid.attach(queries).withColumns(
        {
            "_row": _assign_split("_rows", *key_cols),
            "_column": _explode_splits("_columns"),
        }
    )
    right_df = grid.attach(candidates).withColumns(
        {"_row": _explode_splits("_rows"), "_column": _assign_split("_columns", "id")}
    )

    def search(block: Block, buffered: Iterable[Block]) -> Iterator[Block | None]:
        for group in (
            chunk
            for _, chunks in blocks.stream_groups(buffered, [within])
            for chunk in chunks
        ):
            if len(query_idx := np.flatnonzero(block["_bits"] & group["_bit"][0])):
                yield kernel(
                    blocks.take(block, query_idx)
                    | {within: group[within][:1].repeat(len(query_idx))},
                    group,
                )

    def compare_tile(
        buffered: Iterable[Block], streamed: Iterator[Block]
    ) -> Iterator[Block | None]:
        for block in streamed:
            yield from summary(search(block, buffered))

    return _cogroup_tiles(
        grid, (right_df, [within, "id"]), (left_df, []), compare_tile, schema
    )


def _cogroup_tiles(
    grid: "_Grid",
    buffered: tuple[DataFrame, Sequence[str]],
    streamed: tuple[DataFrame, Sequence[str]],
    compare_tile: Callable[[Iterable[Block], Iterator[Block]], Iterable[Block | None]],
    schema: StructType,
) -> DataFrame:
    """Cogroup two (DataFrame, sort keys) inputs by tile and apply `compare_tile`. Only `buffered` is re-iterable."""
    tagged_dfs, alias_maps, sort_cols = [], [], []
    for side, (df, keys) in enumerate([buffered, streamed]):
        alias_maps.append(
            {
                f"_{side}_{name}": name
                for name in df.drop(*_TILE_COLUMNS, "_rows", "_columns").columns
            }
        )
        aliased_cols = (
            F.col(name).alias(alias) for alias, name in alias_maps[side].items()
        )
        tagged_dfs.append(
            df.select(
                *_TILE_COLUMNS, "_columns", F.lit(side).alias("_side"), *aliased_cols
            )
        )
        sort_cols += [f"_{side}_{key}" for key in keys]
    combined_df = grid.deal(
        tagged_dfs[0].unionByName(tagged_dfs[1], allowMissingColumns=True),
        F.expr("_row * _columns + _column"),
    )
    block_rows = limits.BLOCK_ROWS.of(combined_df.sparkSession)

    def read_batch(batch: pa.RecordBatch) -> Iterator[Block]:
        tile_keys = blocks.to_block(batch.select([*_TILE_COLUMNS, "_side"]))
        sides = [
            batch.select(list(aliases)).rename_columns(list(aliases.values()))
            for aliases in alias_maps
        ]
        for start, stop in pairwise(
            [*blocks.run_starts(tile_keys, ["_side"]).tolist(), len(batch)]
        ):
            yield blocks.to_block(
                sides[tile_keys["_side"][start]][start:stop]
            ) | blocks.take(tile_keys, slice(start, stop))

    def process_tiles(partition: Iterator[Block]) -> Iterator[Block | None]:
        for _, tile in blocks.stream_groups(partition, _TILE_COLUMNS):
            with blocks.Shelf() as buffer:
                for (is_streamed,), chunks in blocks.stream_groups(tile, ["_side"]):
                    if not is_streamed:
                        buffer.extend(blocks.resize_blocks(chunks, block_rows))
                    elif buffer:
                        yield from compare_tile(
                            buffer, blocks.resize_blocks(chunks, block_rows)
                        )

    return blocks.map_partitions(
        combined_df.sortWithinPartitions(*_TILE_COLUMNS, "_side", *sort_cols),
        process_tiles,
        schema,
        read=read_batch,
    )


def compare_within(
    vectors: DataFrame | Staged,
    kernel: Kernel,
    schema: StructType,
    within: str | None = None,
    summary: Reducer = iter,
    both_ways: bool = True,
) -> DataFrame:
    """Self-join variant of `compare`. Each pair of splits is shuffled once, which halves the shuffle volume.

    For a symmetric kernel, set `both_ways=False` to halve the computation as well.
    """
    vectors = ensure_staged(vectors).frame
    num_splits = _split_count(vectors.sparkSession, F.count("*"))
    grid = _Grid(
        vectors, within, num_splits, num_splits, shuffled=F.count("*") * num_splits
    )
    tiles_df = (
        grid.attach(vectors)
        .withColumns(
            {"_own": _assign_split("_rows", "id"), "_other": _explode_splits("_rows")}
        )
        .withColumns(
            {"_row": F.least("_own", "_other"), "_column": F.greatest("_own", "_other")}
        )
    )
    partitioned_df = grid.deal(tiles_df, F.expr("_column * (_column + 1) div 2 + _row"))
    block_rows = limits.BLOCK_ROWS.of(vectors.sparkSession)

    def compare_tile(
        row: int, column: int, tile: Iterator[Block], buffer: blocks.Shelf
    ) -> Iterator[Block | None]:
        for (split,), chunks in blocks.stream_groups(tile, ["_own"]):
            for block in blocks.resize_blocks(chunks, block_rows):
                for buffered_block in buffer if split == column else ():
                    yield kernel(buffered_block, block)
                    if both_ways:
                        yield kernel(block, buffered_block)
                if row == column:
                    yield kernel(block, block)
                if split == row:
                    buffer.extend([block])

    def process_tiles(partition: Iterator[Block]) -> Iterator[Block | None]:
        for (_, row, column), tile in blocks.stream_groups(partition, _TILE_COLUMNS):
            with blocks.Shelf() as buffer:
                yield from summary(compare_tile(row, column, tile, buffer))

    return blocks.map_partitions(
        partitioned_df.sortWithinPartitions(*_TILE_COLUMNS, "_own", "id"),
        process_tiles,
        schema,
    )


class _Grid:
    """The tile layout of each group: its split counts along `_rows` and `_columns`, computed in one aggregation.

    `rows`, `columns` and `shuffled` (the number of rows shuffled to the tiles) are per-group aggregates over `df`.
    """

    def __init__(
        self,
        df: DataFrame,
        within: str | None,
        rows: Column,
        columns: Column,
        shuffled: Column,
    ):
        self.within, observation = within, Observation()
        shapes = df.groupBy(*filter(None, [within]))
        shapes = shapes.agg(
            rows.alias("_rows"), columns.alias("_columns"), shuffled.alias("sent")
        )
        shapes = shapes.observe(
            observation,
            *(F.sum(name).alias(name) for name in ("_rows", "_columns", "sent")),
        )
        # Filter out single-tile groups, leaving at most one entry per few thousand rows.
        self.split = stage(shapes.filter("_rows * _columns > 1").drop("sent"))
        self.totals = observation.get
        shuffled_rows = self.totals["sent"] or 0
        num_cores = min(
            df.sparkSession.sparkContext.defaultParallelism,
            ceil(shuffled_rows / MIN_TASK_ROWS),
        )
        self.tasks = min(
            max(num_cores, shuffled_rows // TARGET_TASK_ROWS, 1), MAX_TASKS
        )

    def attach(self, vectors: DataFrame) -> DataFrame:
        """Add each row's `_group` and that group's grid dimensions, `_rows` and `_columns`."""
        if self.within is None:
            shape = {name: F.lit(self.totals[name]) for name in ("_rows", "_columns")}
            return vectors.withColumns(shape | {"_group": F.lit(0)})
        joined_df = vectors.join(self.split.join_side, self.within, "left").fillna(
            1, ["_rows", "_columns"]
        )
        return joined_df.withColumn("_group", F.col(self.within))

    def deal(self, tiles_df: DataFrame, tile_index: Column) -> DataFrame:
        """Assign each group's tiles to consecutive partitions, which balances load better than hash partitioning."""
        partition_id = F.pmod(
            F.hash("_group").cast("long") + tile_index, F.lit(self.tasks)
        ).cast("int")
        return (
            tiles_df.withColumn("_task", partition_id)
            .drop("_rows", "_columns", "_other")
            .repartitionById(self.tasks, "_task")
        )


def _split_count(spark: SparkSession, rows: Column) -> Column:
    block_rows = limits.BLOCK_ROWS.of(spark)
    max_parallel_splits = max(
        TARGET_PARALLEL_SPLITS, isqrt(spark.sparkContext.defaultParallelism)
    )
    parallel_splits = F.least(
        F.ceil(rows * 2 * TARGET_PARALLEL_SPLITS / block_rows),
        F.lit(max_parallel_splits),
    )
    return F.greatest(_min_split_count(spark, rows), parallel_splits)


def _cost_aware_split_count(
    spark: SparkSession, rows: Column, other_rows: Column
) -> Column:
    """Return a split count that adds parallelism only if the other side lacks it, as each split reshuffles that side."""
    target_tiles = max(TARGET_PARALLEL_SPLITS**2, spark.sparkContext.defaultParallelism)
    parallel_splits = F.least(
        _split_count(spark, rows),
        F.ceil(target_tiles / _split_count(spark, other_rows)),
    )
    return F.greatest(_min_split_count(spark, rows), parallel_splits)


def _min_split_count(spark: SparkSession, rows: Column) -> Column:
    return F.greatest(F.ceil(rows / max_rows_per_side(spark)), F.lit(1))


def max_rows_per_side(spark: SparkSession) -> int:
    """Return the approximate maximum number of rows a task buffers per tile."""
    return BLOCKS_PER_TILE * limits.BLOCK_ROWS.of(spark)


def _assign_split(num_splits_col: str, *key_cols: str) -> Column:
    """Assign each row to a split by hashing `key_cols`, so the assignment is deterministic across task retries."""
    return F.pmod(F.xxhash64(*key_cols), F.col(num_splits_col))


def _explode_splits(num_splits_col: str) -> Column:
    return F.explode(F.sequence(F.lit(0), F.col(num_splits_col) - 1))
