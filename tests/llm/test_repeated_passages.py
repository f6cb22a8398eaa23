import os
from collections import Counter
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm import corpora, plain
from tests.llm.corpora import generate_text
from vectorloom.llm import queries, suffix_arrays
from vectorloom.llm.repeated_passages import remove_repeated_passages


def collect_deduplicated_rows(spark, rows, **options):
    result = remove_repeated_passages(
        corpora.create_documents_df(spark, rows), **options
    ).collect()
    return Counter(
        (row.doc_id, row.n_bytes, tuple(map(tuple, row.spans)), bytes(row.kept))
        for row in result
    )


@given(
    st.lists(st.integers(0, 2), max_size=150), st.integers(1, 6), st.integers(1, 400)
)
@settings(deadline=None, max_examples=60)
def test_suffix_and_lcp_arrays_match_naive_sort(text, copies, max_lcp):
    symbols = [*text * copies, 256]
    suffix_array = suffix_arrays.build_suffix_array(np.array(symbols))
    assert suffix_array.tolist() == sorted(
        range(len(symbols)), key=lambda start: symbols[start:]
    )
    prefix_lengths = [
        len(os.path.commonprefix([symbols[a:], symbols[b:]]))
        for a, b in zip(suffix_array, suffix_array[1:], strict=False)
    ]
    lcp_array = suffix_arrays.build_lcp_array(np.array(symbols), suffix_array, max_lcp)
    assert lcp_array.tolist() == [
        0,
        *(min(length, max_lcp) for length in prefix_lengths),
    ]


@given(
    st.lists(
        st.sets(st.tuples(*[st.sampled_from([0, 1, 200])] * 3).map(bytes), min_size=1),
        max_size=9,
    )
)
@settings(deadline=None)
def test_merge_finds_prefixes_shared_across_runs(runs):
    dtype = np.dtype([("prefix", "S3"), ("run", "<i4")])
    arrays = [
        np.array([(prefix, run_id) for prefix in sorted(run)], dtype)
        for run_id, run in enumerate(runs)
    ]
    prefix_counts = Counter(
        prefix for array in arrays for prefix in array["prefix"].tolist()
    )
    actual = {
        record
        for shared in suffix_arrays.find_shared_prefixes(arrays)
        for record in shared.tolist()
    }
    assert actual == {
        record
        for array in arrays
        for record in array.tolist()
        if prefix_counts[record[0]] > 1
    }


def test_removes_known_duplicates_and_handles_edge_case_rows(spark):
    passage = generate_text("passage", 80).replace("é", "e")
    rows = [
        (1, f"<{passage[:200]}>"),
        (2, f"[{passage[:200]}]"),
        (3, f"<{passage[250:449]}>"),
        (4, f"[{passage[250:449]}]"),
        (5, "a" * 200),
        (6, "b" * 201),
        (7, "xyz" * 60_000),
        (8, "c" * 150),
        (9, "c" * 150),
        (10, corpora.edge_case_rows()[3][1][70_000:150_000]),
        *corpora.edge_case_rows(),
    ]
    result = collect_deduplicated_rows(spark, rows)
    assert result == Counter(plain.remove_repeated_spans(rows, 200))
    assert {doc_id for doc_id, _, spans, _ in result if spans} == {1, 2, 6, 7, 10, 904}


def test_removes_duplicates_across_shards(spark, scattered):
    rng = Random(1)
    shared_passage = generate_text("common", 12)
    noise = (
        "".join(rng.choices("ab\x00é", [8, 8, 1, 1], k=rng.randint(0, 300)))
        for _ in range(40)
    )
    rows = list(enumerate(noise))
    rows += [
        (100 + i, f"{generate_text(i, 3)} {shared_passage} {generate_text(i % 7, 3)}")
        for i in range(40)
    ]
    assert collect_deduplicated_rows(
        spark, rows, min_bytes=14, shard_bytes=40
    ) == Counter(plain.remove_repeated_spans(rows, 14))


def test_empty_table(spark):
    assert not collect_deduplicated_rows(spark, [])


def test_rejects_shard_size_too_large_for_sort_keys(spark):
    with pytest.raises(ValueError):
        collect_deduplicated_rows(spark, [], shard_bytes=1 << 21)


def test_report_on_sample_data(spark, sample_dir, sample_documents):
    expected = [
        (
            doc_id,
            size,
            size - len(retained_bytes),
            len(spans),
            plain.sha256(retained_bytes),
        )
        for doc_id, size, spans, retained_bytes in plain.remove_repeated_spans(
            sample_documents, 200
        )
    ]
    assert Counter(
        map(tuple, queries.repeated_passage_report(spark, sample_dir).collect())
    ) == Counter(expected)
