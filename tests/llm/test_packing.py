from collections import Counter, defaultdict
from itertools import combinations_with_replacement

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm import corpora, plain
from vectorloom.llm import queries
from vectorloom.llm.packing import PackingConfig, pack_documents
from vectorloom.llm.packing_plan import (
    exact_fit_patterns,
    non_negative_least_squares,
    pack_greedily,
    plan_packing,
)


def collect_packed_tokens(sequences):
    """Return a Counter of (doc_id, document length, position in document, token ID) for all packed tokens."""
    token_counts = Counter()
    for sequence in sequences:
        ids = iter(np.frombuffer(sequence.input_ids, f"<u{sequence.id_bytes}").tolist())
        for piece in sequence.pieces:
            positions = range(piece.start, piece.start + piece.length)
            token_counts.update(
                (piece.doc_id, piece.doc_tokens, position, next(ids))
                for position in positions
            )
        assert not list(ids)
    return token_counts


def expected_tokens(vocabulary, rows):
    documents = zip(rows, plain.token_ids(vocabulary, rows, 1), strict=True)
    return Counter(
        (row[0], len(ids), position, token)
        for row, ids in documents
        for position, token in enumerate(ids)
    )


def test_lists_all_exact_fit_patterns_up_to_max_depth():
    sizes = range(12, 0, -1)
    expected = {
        pattern
        for depth in (1, 2, 3)
        for pattern in combinations_with_replacement(sizes, depth)
        if sum(pattern) == 12
    }
    assert sorted(exact_fit_patterns(12, 3, 12)) == sorted(expected)


@pytest.mark.parametrize("seed", range(5))
def test_least_squares_satisfies_optimality_conditions(seed):
    rng = np.random.default_rng(seed)
    matrix = rng.random((15, 40))
    target = rng.normal(1, 2, 15)
    solution = non_negative_least_squares(matrix, target)
    gradient = (target - matrix @ solution) @ matrix
    assert (
        solution.min() >= 0
        and gradient.max() < 1e-6
        and np.abs(gradient[solution > 0]).max() < 1e-6
    )


@given(st.lists(st.integers(0, 3) | st.integers(0, 10**10), min_size=1, max_size=24))
@settings(deadline=None)
def test_plan_allocates_one_slot_per_item(counts):
    histogram = np.array([0, *counts])
    plan = plan_packing(histogram)
    assert all(sum(pattern) <= len(counts) for pattern in plan)
    slots = [
        sum(count * pattern.count(size) for pattern, count in plan.items())
        for size in range(len(histogram))
    ]
    assert slots == histogram.tolist()


def test_least_squares_uses_fewer_sequences_than_greedy_packing():
    histogram = np.bincount([4] * 600 + [3] * 1_200, minlength=11)
    assert plan_packing(histogram) == {(4, 3, 3): 600}
    assert pack_greedily(histogram).total() == 700


def test_packs_each_token_exactly_once_with_edge_case_rows(
    spark, word_vocabulary, scattered
):
    rows = [
        (i, corpora.generate_text(i, i % 40)) for i in range(100)
    ] + corpora.edge_case_rows()
    rows += [(200, "cat " * 127), (201, "cat " * 128)]
    sequences = pack_documents(
        corpora.create_documents_df(spark, rows),
        word_vocabulary,
        1,
        PackingConfig(128, 32),
    ).collect()
    assert collect_packed_tokens(sequences) == expected_tokens(word_vocabulary, rows)
    assert sorted(row.sequence_id for row in sequences) == list(range(len(sequences)))
    assert all(
        row.n_tokens == sum(piece.length for piece in row.pieces) <= 128
        for row in sequences
    )


def test_splits_documents_that_cannot_share_a_sequence(spark, word_vocabulary):
    rows = [(i, "cat " * 34) for i in range(200)]
    sequences = pack_documents(
        corpora.create_documents_df(spark, rows),
        word_vocabulary,
        1,
        PackingConfig(64, 64),
    ).collect()
    assert collect_packed_tokens(sequences) == expected_tokens(word_vocabulary, rows)
    assert max(row.n_tokens for row in sequences) == 64
    assert len(sequences) <= 200 * 35 / 64 * 1.005 + 1


def test_empty_table(spark, word_vocabulary):
    assert not pack_documents(
        corpora.create_documents_df(spark, []), word_vocabulary, 1
    ).collect()


def test_report_on_sample_data(spark, sample_dir, sample_documents, word_vocabulary):
    ids = dict(
        zip(
            dict(sample_documents),
            plain.token_ids(word_vocabulary, sample_documents, 1),
            strict=True,
        )
    )
    pieces = queries.packed_piece_report(spark, sample_dir).collect()
    tokens_per_doc = defaultdict(int)
    tokens_per_sequence = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece.start):
        assert (piece.start, piece.doc_tokens) == (
            tokens_per_doc[piece.doc_id],
            len(ids[piece.doc_id]),
        )
        assert piece.ids_crc32 == plain.crc32(
            ids[piece.doc_id][piece.start : piece.start + piece.length]
        )
        tokens_per_doc[piece.doc_id] += piece.length
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == tokens_per_sequence[piece.sequence_id]
        tokens_per_sequence[piece.sequence_id] += piece.length
    assert tokens_per_doc == {
        doc_id: len(token_ids) for doc_id, token_ids in ids.items()
    }
    assert max(tokens_per_sequence.values()) <= 2048
    assert sum(tokens_per_sequence.values()) > 0.99 * 2048 * len(tokens_per_sequence)
