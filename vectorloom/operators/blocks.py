"""Apply NumPy functions to a DataFrame in blocks of bounded size.

A block maps column names to arrays of equal length. Vector and binary columns become matrices, so their values
must be non-null and of equal length. Numeric input columns must not contain nulls; NaN becomes null on output.
A binary `embedding` column from `pack_embeddings` produces the same matrix as a float array column.
"""

import pickle
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import groupby, pairwise
from tempfile import TemporaryFile

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import BinaryType, StructField, StructType

from vectorloom.session import as_struct, ship_package

Block = dict[str, np.ndarray]

# A block of this many vectors fits in the CPU cache. Smaller results are buffered until they reach this size.
CACHE_ROWS = 1024

# Computing on a block uses several times its size in memory, so blocks of wide rows hold fewer rows.
BLOCK_BYTES = 16 << 20

# Beyond this many rows per block, matrix multiplication uses more memory and is no faster.
PRODUCT_ROWS = 5000


class Shelf:
    """A re-iterable block buffer that keeps the first block in memory and spills the rest to an anonymous temp file.

    Reading a spilled block is much cheaper than multiplying two blocks.
    """

    def __init__(self):
        self._first = None
        self._file = None
        self._bounds = [0]

    def __enter__(self) -> "Shelf":
        return self

    def __exit__(self, *_) -> None:
        if self._file:
            self._file.close()

    def __bool__(self) -> bool:
        return self._first is not None

    def __iter__(self) -> Iterator[Block]:
        if self:
            yield self._first
        for offset in self._bounds[:-1]:
            self._file.seek(offset)
            yield pickle.load(self._file)

    def extend(self, blocks: Iterable[Block]) -> None:
        for block in blocks:
            if not self:
                self._first = block
                continue
            self._file = self._file or TemporaryFile()
            self._file.seek(self._bounds[-1])
            pickle.dump(block, self._file, pickle.HIGHEST_PROTOCOL)
            self._bounds.append(self._file.tell())


def map_blocks(
    df: DataFrame, func: Callable[[Block], Block | None], schema: StructType | str
) -> DataFrame:
    """Apply `func` to each block independently."""
    return map_partitions(df, lambda blocks: map(func, blocks), schema)


def map_partitions(
    df: DataFrame,
    func: Callable[[Iterator[Block]], Iterable[Block | None]],
    schema: StructType | str,
    block_size: int = CACHE_ROWS,
    read: Callable[[pa.RecordBatch], Iterable[Block]] = lambda batch: [to_block(batch)],
) -> DataFrame:
    """Apply `func` to each partition's iterator of blocks, using `read` to convert Arrow batches to blocks."""
    schema = as_struct(schema)
    arrow_schema = to_arrow_schema(schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer, buffered_rows = [], 0
        chunks = (
            batch.slice(start, block_size)
            for batch in batches
            for start in range(0, len(batch), block_size)
        )
        for result in func(block for chunk in chunks for block in read(chunk)):
            if result is not None and length(result):
                buffer.append(result)
                buffered_rows += length(result)
            if buffered_rows >= CACHE_ROWS:
                yield to_batch(concatenate(buffer), arrow_schema)
                buffer, buffered_rows = [], 0
        if buffer:
            yield to_batch(concatenate(buffer), arrow_schema)

    ship_package(df.sparkSession)
    return df.mapInArrow(process_partition, schema)


def pack_embeddings(vectors: DataFrame) -> DataFrame:
    """Convert the `embedding` column to binary, packed as little-endian float32 values.

    Spark reads, writes and converts arrays element by element, but handles binary values in bulk.
    """
    fields = [
        StructField(field.name, BinaryType()) if field.name == "embedding" else field
        for field in vectors.schema
    ]

    def cast_to_float32(block: Block) -> Block:
        return block | {"embedding": np.asarray(block["embedding"], "<f4")}

    return map_blocks(vectors, cast_to_float32, StructType(fields))


def extend_schema(
    df: DataFrame, columns: Sequence[str], extra_fields: StructType | str
) -> StructType:
    """Build a schema from the given `columns` of `df`, followed by `extra_fields`."""
    return StructType(
        [df.schema[name] for name in columns] + as_struct(extra_fields).fields
    )


def length(block: Block) -> int:
    return len(next(iter(block.values())))


def take(block: Block, indexer: slice | np.ndarray) -> Block:
    return {name: values[indexer] for name, values in block.items()}


def concatenate(blocks: Sequence[Block]) -> Block:
    if len(blocks) == 1:
        return blocks[0]
    return {
        name: np.concatenate([block[name] for block in blocks]) for name in blocks[0]
    }


def sort_by(block: Block, keys: Sequence[str]) -> Block:
    order = np.lexsort([block[key] for key in reversed(keys)])
    return block if (order[1:] > order[:-1]).all() else take(block, order)


def run_starts(block: Block, keys: Sequence[str]) -> np.ndarray:
    """Return the start index of each run of consecutive rows with equal `keys`."""
    is_start = np.zeros(length(block), bool)
    is_start[:1] = True
    for key in keys:
        is_start[1:] |= block[key][1:] != block[key][:-1]
    return np.flatnonzero(is_start)


def regroup_by_key(blocks: Iterable[Block], keys: Sequence[str]) -> Iterator[Block]:
    """Regroup sorted blocks into one block per value of `keys`. The caller must ensure each group fits in memory.

    For many small groups this is much faster than ``applyInArrow``, which opens a stream per group.
    """
    return (concatenate(list(chunks)) for _, chunks in stream_groups(blocks, keys))


def stream_groups(
    blocks: Iterable[Block], keys: Sequence[str]
) -> Iterator[tuple[list, Iterator[Block]]]:
    """Group sorted blocks by `keys`, streaming each group's rows in chunks so that groups can be of any size."""
    chunks = (
        take(block, slice(start, stop))
        for block in blocks
        for start, stop in pairwise([*run_starts(block, keys).tolist(), length(block)])
    )
    return groupby(chunks, lambda chunk: [chunk[key][0] for key in keys])


def get_block_size(block: Block, max_rows: int) -> int:
    """Return the number of rows to compare at once, based on the row width of `block` and capped at `max_rows`."""
    row_bytes = sum(values[:1].nbytes for values in block.values())
    return max(1, min(max_rows, PRODUCT_ROWS, BLOCK_BYTES // max(row_bytes, 1)))


def resize_blocks(blocks: Iterable[Block], max_rows: int) -> Iterator[Block]:
    """Rebatch rows into blocks sized by `get_block_size`, preserving row order."""
    chunks, rows_needed = [], 0
    for block in blocks:
        start, num_rows = 0, length(block)
        while start < num_rows:
            rows_needed = rows_needed or get_block_size(block, max_rows)
            chunk_size = min(rows_needed, num_rows - start)
            chunks.append(
                block
                if chunk_size == num_rows
                else take(block, slice(start, start + chunk_size))
            )
            start = start + chunk_size
            rows_needed = rows_needed - chunk_size
            if not rows_needed:
                full_block, chunks = concatenate(chunks), []
                yield full_block
                del full_block
    if chunks:
        yield concatenate(chunks)


def to_block(batch: pa.RecordBatch | pa.Table) -> Block:
    block = {
        name: _to_numpy(column)
        for name, column in zip(batch.column_names, batch.columns)
    }
    if "embedding" in block and block["embedding"].dtype == np.uint8:
        block["embedding"] = block["embedding"].view("<f4")
    return block


def _to_numpy(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if pa.types.is_list(column.type):
        values = column.flatten().to_numpy(zero_copy_only=False)
    elif pa.types.is_binary(column.type) or pa.types.is_large_binary(column.type):
        values = np.frombuffer(b"".join(column.to_pylist()), np.uint8)
    else:
        return column.to_numpy(zero_copy_only=False)
    return values.reshape(len(column), len(values) // max(len(column), 1))


def to_batch(block: Block, schema: pa.Schema) -> pa.RecordBatch:
    return pa.record_batch(
        [_to_arrow(block[field.name], field.type) for field in schema], schema=schema
    )


def _to_arrow(values: np.ndarray, arrow_type: pa.DataType) -> pa.Array:
    if values.ndim == 1:
        return pa.array(values, arrow_type, from_pandas=True)
    num_rows, width = values.shape
    if pa.types.is_binary(arrow_type):
        row_type = pa.binary(width * values.itemsize)
        return pa.Array.from_buffers(
            row_type, num_rows, [None, pa.py_buffer(values.tobytes())]
        ).cast(arrow_type)
    offsets = pa.array(np.arange(num_rows + 1) * width, pa.int32())
    return pa.ListArray.from_arrays(
        offsets, pa.array(values.ravel(), arrow_type.value_type), arrow_type
    )
