from collections import Counter
from random import Random

import numpy as np
import pyarrow as pa

from tests.llm import corpora, plain
from tests.llm.corpora import generate_text
from vectorloom.llm import queries
from vectorloom.llm.minhash import MinHash
from vectorloom.llm.near_duplicates import drop_near_duplicates, near_duplicate_groups
from vectorloom.llm.scratch import Scratch
from vectorloom.llm.stars import connected_components
from vectorloom.session import create_local_df


def groups(spark, rows, **options):
    return Counter(
        row[:4]
        for row in near_duplicate_groups(
            corpora.create_documents_df(spark, rows), **options
        ).collect()
    )


def apply_random_edits(text, rng, num_edits):
    words = text.split()
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = rng.choice(["one", "other"])
    return " ".join(words)


def test_connected_components_on_chain_star_and_random_graphs(spark):
    rng = Random(3)
    chain = rng.sample(range(100, 130), 30)
    edges = [
        *zip(chain, chain[1:], strict=False),
        *((250, leaf) for leaf in range(200, 300)),
    ]
    edges += [(rng.randrange(60), rng.randrange(60)) for _ in range(40)]
    with Scratch(spark) as scratch:
        actual = connected_components(
            create_local_df(spark, edges, "a long, b long"), scratch
        ).frame.collect()
    expected = [
        (node, root)
        for node, root in plain.find_component_roots(edges).items()
        if node != root
    ]
    assert sorted(map(tuple, actual)) == sorted(expected)


def test_pairs_at_threshold_share_lsh_bucket_and_pass_signature_filter():
    minhash = MinHash()
    word_lists = [generate_text(seed, 84).split() for seed in range(1_000)]
    full_sets, truncated_sets = (
        minhash.shingle_sets(pa.array([" ".join(words[:end]) for words in word_lists]))
        for end in (84, 64)
    )
    (full_signatures, full_buckets), (truncated_signatures, truncated_buckets) = (
        minhash.sign(full_sets),
        minhash.sign(truncated_sets),
    )
    assert all(map(minhash.are_alike, full_sets, truncated_sets))
    assert (full_buckets == truncated_buckets).any(axis=1).all()
    assert minhash.promise(full_signatures, truncated_signatures).all()
    assert (
        abs(
            minhash.promise(full_signatures, truncated_signatures).mean()
            / minhash.hashes
            - 0.75
        )
        < 0.01
    )
    assert not minhash.promise(full_signatures, np.roll(truncated_signatures, 1)).any()


def test_threshold_transitive_matches_short_texts_and_edge_cases(spark):
    words_a, words_b, words_c = (generate_text(seed, 104).split() for seed in "abc")
    rows = [
        (1, words_a),
        (2, words_a[:79]),
        (3, words_b),
        (4, words_b[:78]),
        (7, words_c),
        (6, words_c[:84]),
        (5, words_c[:68]),
    ]
    rows = [(doc_id, " ".join(words)) for doc_id, words in rows]
    rows += [
        (8, "Two Words"),
        (9, "two\n words"),
        (10, "twowords"),
        (11, "É"),
        (12, "é"),
        (13, ""),
    ]
    rows += [(14, generate_text("no id", 80))]
    rows += [
        (20, generate_text("one text", 80)),
        (950, generate_text("another text", 79)),
        *corpora.edge_case_rows(),
    ]
    actual = groups(spark, rows)
    assert actual == Counter(plain.near_duplicate_groups(rows))
    assert {row[0]: row[2] for row in actual if not row[3]} == {
        2: 1,
        6: 5,
        7: 5,
        9: 8,
        906: 20,
        950: 20,
    }


def test_finds_all_matches_in_large_cluster_near_threshold(spark, scattered):
    rng = Random(4)
    base_text = generate_text("crowd", 70)
    rows = [
        (doc_id, apply_random_edits(base_text, rng, rng.choice([1, 2, 2, 2, 3])))
        for doc_id in range(90)
    ]
    expected = plain.near_duplicate_groups(rows)
    assert 5 < sum(is_kept for *_, is_kept in expected) < 60
    assert groups(spark, rows, block_rows=4) == Counter(expected)


def test_keeps_one_row_per_group_and_preserves_columns(spark):
    rows = [
        (1, generate_text("a", 50)),
        (2, generate_text("a", 49)),
        (3, generate_text("b", 50)),
        (3, generate_text("b", 50)),
        (4, None),
        (5, None),
    ]
    docs = corpora.create_documents_df(spark, rows)
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert sorted(row.doc_id for row in deduplicated_df.collect()) == [1, 3, 4, 5]


def test_empty_table(spark):
    assert not groups(spark, [])


def test_components_match_reference_on_sample_data(spark, sample_dir, sample_documents):
    actual = queries.near_duplicate_components(spark, sample_dir).collect()
    assert Counter(map(tuple, actual)) == Counter(
        plain.near_duplicate_groups(sample_documents)
    )
