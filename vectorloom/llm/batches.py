"""Running NumPy code over the Arrow batches of a DataFrame, in portions of bounded size."""

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from vectorloom.session import as_struct, ship_package

type Batches = Iterable[pa.RecordBatch]
type Columns = dict[str, object]


def map_batches(
    frame: DataFrame,
    work: Callable[[Batches], Iterable[Columns]],
    schema: StructType | str,
) -> DataFrame:
    """Stream each partition through `work`, which yields the columns of `schema` by name. Those left out are null."""
    ship_package(frame.sparkSession)
    struct = as_struct(schema)
    fields = to_arrow_schema(struct)

    def run(batches: Batches) -> Iterator[pa.RecordBatch]:
        for columns in work(batch for batch in batches if batch.num_rows):
            if rows := len(next(iter(columns.values()))):
                absent = {
                    field.name: pa.nulls(rows, field.type)
                    for field in fields
                    if field.name not in columns
                }
                yield pa.RecordBatch.from_pydict(columns | absent, fields)

    return frame.mapInArrow(run, struct)


def batch_to_columns(batch: pa.RecordBatch) -> Columns:
    return dict(zip(batch.column_names, batch.columns, strict=True))


def split_by_bytes(
    batches: Batches, size: int, column: str = "text"
) -> Iterator[pa.RecordBatch]:
    """Cut batches so that each holds about `size` bytes of `column`. A longer value is never cut."""
    for batch in batches:
        _, bounds = flat_bytes(batch[column])
        for first, end in slices_by_size(bounds, size):
            yield batch.slice(first, end - first)


def rebatch_by_bytes(
    batches: Batches, size: int, column: str
) -> Iterator[pa.RecordBatch]:
    """Cut a stream anew into batches of about `size` bytes of `column`, at rows that do not depend on how it came."""
    held, passed = [], 0
    for batch in batches:
        bounds = flat_bytes(batch[column])[1] + passed
        for first, end in slices_by_size(bounds, size):
            held.append(batch.slice(first, end - first))
            if bounds[end] // size > bounds[first] // size:
                yield pa.concat_batches(held)
                held = []
        passed = bounds[-1]
    if held:
        yield pa.concat_batches(held)


def rebatch_by_group(batches: Batches, column: str) -> Iterator[pa.RecordBatch]:
    """Cut a stream that is sorted by `column` anew, so that no group is split. Groups must be of bounded size."""
    held = None
    for batch in batches:
        rows = batch if held is None else pa.concat_batches([held, batch])
        keys = rows[column].to_numpy()
        if last := int(np.searchsorted(keys, keys[-1])):
            yield rows.slice(0, last)
        held = rows.slice(last)
    if held is not None:
        yield held


def slices_by_size(bounds: np.ndarray, size: int) -> Iterator[tuple[int, int]]:
    """Ranges of the items between `bounds` that start within the same multiple of `size`."""
    return pairwise(
        [*np.flatnonzero(run_start_mask(bounds[:-1] // size)).tolist(), len(bounds) - 1]
    )


def flat_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string or binary array, not copied, and the bounds of its values in them."""
    wide = pa.types.is_large_string(values.type) or pa.types.is_large_binary(
        values.type
    )
    _, offsets, data = values.buffers()
    bounds = np.frombuffer(
        offsets, np.int64 if wide else np.int32, values.offset + len(values) + 1
    )[values.offset :]
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds.astype(np.int64) - bounds[0],
    )


def to_binary_array(data: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """The elements of `data` between consecutive `bounds` as binary values, not copied."""
    offsets = pa.array(bounds * data.itemsize, pa.int32()).buffers()[1]
    return pa.Array.from_buffers(
        pa.binary(), len(bounds) - 1, [None, offsets, pa.py_buffer(data)]
    )


def to_list_array(values, bounds: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), values)


def lengths_to_offsets(lengths) -> np.ndarray:
    """Where items of these lengths start when laid end to end, and where the last ends."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The numbers from each start, as many as its length, one range after the other."""
    bounds = lengths_to_offsets(lengths)
    return np.repeat(starts - bounds[:-1], lengths) + np.arange(bounds[-1])


def count_per_segment(flags: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    return np.diff(np.searchsorted(np.flatnonzero(flags), bounds))


def run_start_mask(*columns: np.ndarray) -> np.ndarray:
    """Whether each row differs from the one before it. The first row does."""
    starts = np.ones(len(columns[0]), bool)
    starts[1:] = np.logical_or.reduce([column[1:] != column[:-1] for column in columns])
    return starts


def splitmix64(values: np.ndarray) -> np.ndarray:
    """The SplitMix64 finaliser: a one-to-one map of unsigned 64-bit numbers in which every bit affects all others."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def odd_constants(count: int, seed: int) -> np.ndarray:
    """Random-looking odd 64-bit numbers that are the same on every machine."""
    return splitmix64(
        np.arange(1, count + 1, dtype=np.uint64) + np.uint64(seed << 32)
    ) | np.uint64(1)
