"""Encode a text column on the executors, with per-row failure isolation."""

import time
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from vectorloom.encoders import Encoder
from vectorloom.functions.matrices import chunk_slices
from vectorloom.operators.blocks import CACHE_ROWS
from vectorloom.operators.joins import skew_aware_join
from vectorloom.operators.staging import Staged, deal, stage
from vectorloom.session import as_struct, ship_package
from vectorloom.settings import EncodingPolicy

ENCODED_SCHEMA = "embedding array<float>, attempts int, error string"

# Tasks should be large enough to amortise startup overhead, but small enough to rerun in minutes after executor loss.
MIN_TASK_ROWS = 500
MAX_TASK_ROWS = 100_000


class EncodingError(RuntimeError):
    """Raised when texts fail to encode in a job that requires all of them to succeed."""


def embed(
    texts: DataFrame,
    encoder: Encoder,
    policy: EncodingPolicy = EncodingPolicy(),
    text_column: str = "text",
    keep_text: bool = False,
) -> DataFrame:
    """Add `embedding`, `attempts` and `error` to each row. Exactly one of `embedding` and `error` is null.

    A row fails if, on every attempt, the encoder raises or returns anything other than `encoder.dimension` finite
    values. Failure to load the encoder fails the job. Stage the result before reusing it to avoid re-encoding.
    """
    passthrough_fields = [
        field for field in texts.schema if keep_text or field.name != text_column
    ]
    schema = StructType(passthrough_fields + as_struct(ENCODED_SCHEMA).fields)
    passthrough_columns = [field.name for field in passthrough_fields]
    output_columns = schema.names

    def encode_batch(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        result = encode_texts(batch[text_column].to_pylist(), encoder, policy)
        # Vectors are copied on output, so emit them in small chunks to limit memory use.
        for chunk in chunk_slices(len(batch), CACHE_ROWS):
            yield pa.record_batch(
                batch[chunk].select(passthrough_columns).columns
                + result.take(chunk).to_arrow(),
                output_columns,
            )

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder.load()
        for batch in batches:
            yield from encode_batch(batch)

    ship_package(texts.sparkSession)
    return texts.mapInArrow(encode_batches, schema)


def embed_distinct(
    texts: DataFrame,
    key: str,
    encoder: Encoder,
    policy: EncodingPolicy,
    num_rows: int | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Like `embed` for `num_rows` input rows, but encode each distinct `text` only once.

    The second DataFrame holds the deduplicated, encoded texts, each with its row `count` and minimum key, `first_key`.
    """
    deduplicated = texts.groupBy("text").agg(
        F.count("*").alias("count"), F.min(key).alias("first_key")
    )
    encoded = stage(
        embed(
            repartition_for_encoding(deduplicated, "text", num_rows),
            encoder,
            policy,
            keep_text=True,
        )
    )
    vectors = encoded.view(lambda df: df.drop("count", "first_key"))
    joined = skew_aware_join(
        repartition_for_encoding(texts, key, num_rows),
        vectors,
        ["text"],
        spread_by=key,
        counts=encoded.frame,
    )
    return joined.drop("text"), encoded.frame


def repartition_for_encoding(
    texts: DataFrame, key: Column | str, num_rows: int | None = None
) -> DataFrame:
    """Repartition `num_rows` texts by encoding cost, which Spark's size-based partitioning greatly underestimates."""
    num_tasks = texts.sparkSession.sparkContext.defaultParallelism
    if num_rows is not None:
        num_tasks = max(
            min(num_tasks, ceil(num_rows / MIN_TASK_ROWS)),
            ceil(num_rows / MAX_TASK_ROWS),
            1,
        )
    return deal(texts, num_tasks, key)


def stage_encoded(encoded: DataFrame) -> Staged:
    """Run the encoder once and stage its output. The `failed` metric counts the rows without an embedding."""
    return stage(encoded, failed=F.count("error"), first_error=F.min("error"))


def stage_encoded_or_raise(encoded: DataFrame) -> Staged:
    """Like `stage_encoded`, but raise `EncodingError` if any row failed. Use in jobs that cannot retry rows later."""
    result = stage_encoded(encoded)
    if result.metrics["failed"]:
        raise EncodingError(
            "{failed} texts could not be encoded: {first_error}".format(
                **result.metrics
            )
        )
    return result.view(lambda df: df.drop("attempts", "error"))


def split_failures(encoded: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split the encoder output into successful rows and failed rows."""
    has_error = F.isnotnull("error")
    return encoded.filter(~has_error).drop("attempts", "error"), encoded.filter(
        has_error
    ).drop("embedding")


@dataclass
class EncodedTexts:
    """Per-text encoding results for one batch."""

    vectors: np.ndarray
    attempts: np.ndarray
    errors: list[str | None]

    def complete(self) -> np.ndarray:
        """Return the vectors, or raise `EncodingError` if any text failed."""
        if error := next(filter(None, self.errors), None):
            raise EncodingError(error)
        return self.vectors

    def take(self, row_slice: slice) -> "EncodedTexts":
        return EncodedTexts(
            self.vectors[row_slice], self.attempts[row_slice], self.errors[row_slice]
        )

    def to_arrow(self) -> list[pa.Array]:
        errors = pa.array(self.errors, pa.string())
        succeeded = errors.is_null().to_numpy(zero_copy_only=False)
        offsets = pa.array(
            np.append(0, np.cumsum(succeeded)) * self.vectors.shape[1], pa.int32()
        )
        vectors = pa.ListArray.from_arrays(
            offsets, self.vectors[succeeded].ravel(), mask=errors.is_valid()
        )
        return [vectors, pa.array(self.attempts), errors]


def encode_texts(
    texts: Sequence[str], encoder: Encoder, policy: EncodingPolicy = EncodingPolicy()
) -> EncodedTexts:
    """Encode a bounded list of texts in the current process. Failed rows share one delay per retry round.

    Each text is first encoded in a batch. If that fails, it is tried individually up to `max_attempts` times.
    """
    result = EncodedTexts(
        np.zeros((len(texts), encoder.dimension), np.float32),
        np.zeros(len(texts), np.int32),
        [None] * len(texts),
    )
    # Models pad each batch to its longest text, so sort by length to reduce padding.
    pending_indices = sorted(
        range(len(texts)), key=lambda index: len(texts[index] or "")
    )
    for attempt in range(1, policy.max_attempts + 1):
        result.attempts[pending_indices] = attempt
        for chunk in chunk_slices(
            len(pending_indices), policy.batch_size if attempt == 1 else 1
        ):
            _encode_batch_with_fallback(
                texts, pending_indices[chunk], encoder, attempt, result
            )
        pending_indices = [index for index in pending_indices if result.errors[index]]
        if not pending_indices or attempt == policy.max_attempts:
            break
        time.sleep(policy.retry_delay)
    return result


def _encode_batch_with_fallback(
    texts: Sequence[str],
    indices: list[int],
    encoder: Encoder,
    attempt: int,
    result: EncodedTexts,
) -> None:
    """Encode the texts at `indices` in one call. On failure, encode each individually to isolate the bad rows."""
    batch = [texts[index] for index in indices]
    error = None
    try:
        output = (
            encoder.encode(batch)
            if attempt == 1
            else encoder.encode_again(batch, attempt)
        )
        result.vectors[indices] = _validate_encoder_output(
            output, len(indices), encoder.dimension
        )
    except Exception as exc:
        error = f"{type(exc).__name__}: {exc}"
    if error and len(indices) > 1:
        for index in indices:
            _encode_batch_with_fallback(texts, [index], encoder, attempt, result)
    else:
        for index in indices:
            result.errors[index] = error


def _validate_encoder_output(
    output: Sequence[Sequence[float]], num_rows: int, dimension: int
) -> np.ndarray:
    vectors = np.asarray(output, np.float32)
    if vectors.shape != (num_rows, dimension):
        raise ValueError(
            f"expected vectors of shape {(num_rows, dimension)}, not {vectors.shape}"
        )
    if not np.isfinite(vectors).all():
        raise ValueError("the vector has elements that are not finite")
    return vectors
