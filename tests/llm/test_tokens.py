import json
from collections import Counter
from itertools import accumulate

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tests.llm import corpora, plain
from vectorloom.llm import queries, tokenizing
from vectorloom.llm.token_counts import count_tokens
from vectorloom.llm.token_files import (
    TokenFileConfig,
    read_document,
    read_token_files,
    write_token_files,
)
from vectorloom.llm.token_format import Shard
from vectorloom.llm.tokenizing import Vocabulary
from vectorloom.session import create_local_df

FRAGMENTS = [*"ab Z  \n\n\t.,'1é日🙂Σİ\u00a0\u2003\u3000\u0301\x85\x00"]
FRAGMENTS += ["'s", "'ll", " the", "<|endoftext|>", "<|", "\r\n"]


@pytest.fixture(scope="module", params=["bytes", "words", "unknown kind"])
def library(request, byte_vocabulary, word_vocabulary):
    """Return a vocabulary and its reference Hugging Face tokenizer."""
    vocabulary = word_vocabulary if request.param == "words" else byte_vocabulary
    if request.param == "unknown kind":
        definition = json.loads(vocabulary.definition)
        definition["pre_tokenizer"]["add_prefix_space"] = True
        vocabulary = Vocabulary(json.dumps(definition))
    return vocabulary, Tokenizer.from_str(vocabulary.definition)


@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join),
        min_size=1,
        max_size=8,
    )
)
@settings(deadline=None, max_examples=300)
def test_per_word_encoding_matches_full_text_encoding(library, texts):
    vocabulary, tokenizer = library
    tokens = vocabulary.encode(pa.array(["sliced off", *texts])[1:], spans=True)
    char_offset = 0
    for text, start, end in zip(texts, tokens.bounds, tokens.bounds[1:], strict=False):
        expected = tokenizer.encode(text, add_special_tokens=False)
        assert tokens.ids[start:end].tolist() == expected.ids
        spans = zip(
            tokens.starts[start:end] - char_offset,
            tokens.ends[start:end] - char_offset,
            strict=True,
        )
        assert list(spans) == expected.offsets
        char_offset += len(text)


@pytest.mark.parametrize(
    "limits", [{"REMEMBERED_WORDS": 7}, {"REMEMBERED_TOKENS": 150, "PORTION_BYTES": 1}]
)
def test_word_cache_overflow_does_not_change_encoding(
    byte_vocabulary, monkeypatch, limits
):
    for name, limit in limits.items():
        monkeypatch.setattr(tokenizing, name, limit)
    uncached_vocabulary = Vocabulary(byte_vocabulary.definition + " " * len(limits))
    rows = [(i, corpora.generate_text(i % 3, 30)) for i in range(6)]
    assert [
        uncached_vocabulary.encode(pa.array([text])).ids.tolist() for _, text in rows
    ] == plain.token_ids(uncached_vocabulary, rows)


def test_token_files_round_trip_with_edge_case_rows(
    spark, tmp_path, byte_vocabulary, scattered
):
    rows = [
        (1_000 - 37 * i, corpora.generate_text(i, 40)) for i in range(60)
    ] + corpora.edge_case_rows()
    folder = str(tmp_path / "token files")
    config = TokenFileConfig(dictionary_bytes=2_000, task_documents=7, shard_bytes=600)
    manifest = write_token_files(
        corpora.create_documents_df(spark, rows),
        folder,
        byte_vocabulary,
        70_000,
        config,
    ).collect()
    actual = sorted(
        read_token_files(spark, folder).collect(), key=lambda row: row.start
    )

    expected = plain.token_ids(byte_vocabulary, rows, 70_000)
    assert Counter(
        (row.doc_id, *memoryview(row.ids).cast("I")) for row in actual
    ) == Counter(
        (doc_id, *ids) for (doc_id, _), ids in zip(rows, expected, strict=True)
    )
    assert [row.doc_id for row in actual] == [
        None,
        None,
        *sorted(doc_id for doc_id, _ in rows if doc_id is not None),
    ]
    assert [row.start for row in actual] == [
        0,
        *accumulate(row.n_tokens for row in actual[:-1]),
    ]
    assert len(manifest) > 15
    assert read_document(spark, folder, rows[7][0]).tolist() == expected[7]
    with pytest.raises(KeyError):
        read_document(spark, folder, 999)
    with pytest.raises(FileExistsError):
        write_token_files(
            corpora.create_documents_df(spark, rows), folder, byte_vocabulary, 0
        )

    (dictionary_path,) = (tmp_path / "token files").glob("dictionary-*")
    assert dictionary_path.stat().st_size > 0
    dictionary_path.write_bytes(b"another dictionary")
    with pytest.raises(ValueError, match="not the dictionary"), Shard(
        f"{folder}/{manifest[0].file}"
    ):
        pass


def test_empty_table_produces_no_files_or_counts(spark, tmp_path, byte_vocabulary):
    docs = corpora.create_documents_df(spark, [])
    assert not write_token_files(docs, str(tmp_path), byte_vocabulary, 0).collect()
    assert not read_token_files(spark, str(tmp_path)).collect()
    assert not count_tokens(docs, F.array("text"), byte_vocabulary).collect()


@pytest.mark.parametrize(
    "rule, separator",
    [("majority", ""), ("first", ""), ("last", ""), ("majority", "\n\n")],
)
def test_attributes_tokens_to_fields_by_rule(spark, byte_vocabulary, rule, separator):
    rows = [
        (1, ["in", "formation"]),
        (2, ["inter", "n", "ational", " é🙂"]),
        (3, ["th", None, "", "at"]),
    ]
    rows += [(4, []), (5, None)] + [
        (doc_id, ["Title ", text]) for doc_id, text in corpora.edge_case_rows()
    ]
    tokenizer = Tokenizer.from_str(byte_vocabulary.definition)
    expected = []
    select_field = {
        "first": min,
        "last": max,
        "majority": lambda indices: max(sorted(set(indices)), key=indices.count),
    }[rule]
    for doc_id, fields in rows:
        fields = [field or "" for field in fields or []]
        separator_padding = [None] * len(separator)
        char_to_field = [
            index
            for i, field in enumerate(fields)
            for index in [i] * len(field) + separator_padding
        ]
        spans = tokenizer.encode(
            separator.join(fields), add_special_tokens=False
        ).offsets
        token_fields = [
            [index for index in char_to_field[start:end] if index is not None]
            for start, end in spans
        ]
        counts = Counter(
            select_field(indices) if indices else None for indices in token_fields
        )
        field_counts = tuple(counts[i] for i in range(len(fields)))
        expected.append(
            (
                doc_id,
                len(spans),
                field_counts,
                counts[None],
                sum(len(set(indices)) > 1 for indices in token_fields),
            )
        )

    docs = corpora.with_conflicting_columns(
        create_local_df(spark, rows, "doc_id long, fields array<string>")
    )
    actual = count_tokens(
        docs, F.col("fields"), byte_vocabulary, separator, rule
    ).collect()
    assert Counter(
        (*row[:2], tuple(row.part_tokens), *row[3:]) for row in actual
    ) == Counter(expected)


def test_reports_on_sample_data(spark, sample_dir, sample_documents, byte_vocabulary):
    rows = sorted(sample_documents)
    ids = plain.token_ids(byte_vocabulary, rows, 0)
    rows_with_offsets = zip(
        rows, accumulate(map(len, ids), initial=0), ids, strict=False
    )
    expected = [
        (row[0], start, len(token_ids), plain.crc32(token_ids))
        for row, start, token_ids in rows_with_offsets
    ]
    assert (
        sorted(map(tuple, queries.token_file_report(spark, sample_dir).collect()))
        == expected
    )

    counts = sorted(queries.sentence_token_counts(spark, sample_dir).collect())
    assert [row.n_tokens for row in counts] == [len(token_ids) - 1 for token_ids in ids]
    assert all(row.n_tokens == sum(row.sentence_tokens) for row in counts)
