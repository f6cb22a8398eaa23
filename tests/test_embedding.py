import math

import pyarrow as pa
import pytest
from pyspark.errors import PythonException

from tests.datasets import collect_sorted_rows
from tests.doubles import FakeEncoder, UnloadableEncoder, toy_vector
from vectorloom import Encoder, EncodingPolicy
from vectorloom.operators.blocks import CACHE_ROWS
from vectorloom.operators.embedding import (
    embed,
    embed_distinct,
    encode_texts,
    split_failures,
)
from vectorloom.session import create_local_df


class ScriptedEncoder(Encoder):
    """Stub encoder that returns a preset response per text and attempt, or raises it if it is an exception."""

    name, dimension = "scripted", 2

    def __init__(self, **answers):
        self.answers, self.calls = answers, []

    def encode(self, texts):
        return self.encode_again(texts, 1)

    def encode_again(self, texts, attempt):
        self.calls.append(list(texts))
        responses = [
            self.answers.get(text, [[1, 2]] * attempt)[attempt - 1] for text in texts
        ]
        for response in responses:
            if isinstance(response, Exception):
                raise response
        return responses


@pytest.fixture
def waits(monkeypatch):
    sleep_durations = []
    monkeypatch.setattr("time.sleep", sleep_durations.append)
    return sleep_durations


@pytest.mark.parametrize("batch_size", [1, 2, 32])
def test_retries_and_failures_are_isolated_per_row(waits, batch_size):
    encoder = ScriptedEncoder(
        twice=[OSError(), OSError(), [3, 4]],
        always=[OSError("first"), OSError("second"), OSError("third")],
        short=[[1]] * 3,
        nan=[[1, math.nan], [5, 6]],
    )
    result = encode_texts(
        ["fine", "twice", "always", "short", "nan", "twice"],
        encoder,
        EncodingPolicy(batch_size),
    )
    assert result.attempts.tolist() == [1, 3, 3, 3, 2, 3]
    assert result.to_arrow()[0].to_pylist() == [
        [1, 2],
        [3, 4],
        None,
        None,
        [5, 6],
        [3, 4],
    ]
    assert result.errors[2] == "OSError: third" and "shape" in result.errors[3]
    assert waits == [5, 5]


@pytest.mark.parametrize("batch_size", [1, 5, 32])
def test_text_is_encoded_in_one_batch_then_individually_per_attempt(waits, batch_size):
    encoder = ScriptedEncoder(bad=[OSError()] * 3, worse=[OSError()] * 3)
    texts = ["bad", "worse", *map(str, range(38))]
    encode_texts(texts, encoder, EncodingPolicy(batch_size))
    for text in texts:
        call_sizes = [len(call) for call in encoder.calls if text in call]
        assert call_sizes.count(1) <= 3 and len(call_sizes) - call_sizes.count(1) <= 1
    assert encoder.calls.count(["bad"]) == 3


def test_no_retry_delay_after_success_or_final_attempt(waits):
    encode_texts(["fine"], ScriptedEncoder())
    encode_texts(
        ["bad"], ScriptedEncoder(bad=[OSError()]), EncodingPolicy(max_attempts=1)
    )
    assert waits == []


def test_batches_texts_by_length():
    encoder = ScriptedEncoder()
    encode_texts(
        ["aaaa", "b", "ccccc", "dd", "eee"], encoder, EncodingPolicy(batch_size=2)
    )
    assert encoder.calls == [["b", "dd"], ["eee", "aaaa"], ["ccccc"]]


def test_embedding_preserves_other_columns_and_separates_failures(spark):
    texts_df = create_local_df(
        spark,
        [(1, "a b", None), (2, "POISON", 5), (3, None, 6)],
        "id int, text string, extra int",
    )
    embedded_df, failed_df = split_failures(
        embed(
            texts_df.coalesce(1), FakeEncoder("POISON"), EncodingPolicy(retry_delay=0)
        )
    )
    assert collect_sorted_rows(embedded_df) == [(1, None, toy_vector("a b"))]
    assert collect_sorted_rows(failed_df.select("id", "extra", "attempts")) == [
        (2, 5, 3),
        (3, 6, 3),
    ]


def test_encoder_load_error_fails_job(spark):
    with pytest.raises(PythonException, match="no model files"):
        embed(
            create_local_df(spark, [("a",)], "text string"), UnloadableEncoder()
        ).collect()


def test_distinct_texts_are_encoded_once(spark, tmp_path, either_plan):
    texts = ["same"] * 20 + ["Same", "same "]
    encoder = FakeEncoder(diary=tmp_path / "diary")
    df = create_local_df(spark, enumerate(texts), "id int, text string")
    embedded_df, distinct_df = embed_distinct(df, "id", encoder, EncodingPolicy())
    assert collect_sorted_rows(embedded_df.select("id", "embedding")) == list(
        enumerate(map(toy_vector, texts))
    )
    text_counts = collect_sorted_rows(distinct_df.select("text", "count", "first_key"))
    assert text_counts == [("Same", 1, 20), ("same", 20, 0), ("same ", 1, 21)]
    assert encoder.seen() == ["Same", "same", "same "]


def test_splits_large_input_batch_into_small_output_batches(spark, monkeypatch):
    texts = ["a" * (1 + key % 7) for key in range(3000)]
    df = create_local_df(spark, [], "id bigint, text string")
    batch = pa.record_batch({"id": range(3000), "text": texts})
    monkeypatch.setattr(
        type(df), "mapInArrow", lambda _, function, schema: list(function([batch]))
    )
    batches = embed(df, FakeEncoder())
    encoded = pa.Table.from_batches(batches).to_pydict()
    assert max(map(len, batches)) <= CACHE_ROWS
    assert encoded["id"] == list(range(3000)) and encoded["embedding"] == [
        toy_vector(text) for text in texts
    ]
