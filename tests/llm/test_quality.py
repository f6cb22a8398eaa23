from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm import corpora, plain
from tests.llm.corpora import generate_text
from vectorloom.llm import queries, sketches
from vectorloom.llm.quality import QualityRules, filter_by_quality, evaluate_quality
from vectorloom.session import create_local_df

COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def table(spark, rows):
    return corpora.with_conflicting_columns(
        create_local_df(
            spark, rows, "doc_id long, text string, lang string, source string"
        )
    )


def generate_symbol_heavy_text(seed):
    return generate_text(seed, 60).replace(" ", "# ", 30)


def test_sketches_merge_exactly_and_approximate_quantiles(spark):
    values = np.append(np.random.default_rng(1).lognormal(size=3_000), np.zeros(500))
    rows = [(1, i % 3, value) for i, value in enumerate(values)]
    rows = create_local_df(spark, rows, "g int, part int, value double")
    full_sketch = sketches.build_sketches(rows, ["g"])
    assert sorted(
        sketches.merge(sketches.build_sketches(rows, ["g", "part"]), ["g"]).collect()
    ) == sorted(full_sketch.collect())
    estimated = sketches.estimate_quantiles(
        full_sketch, ["g"], low=0.1, middle=0.5, high=0.99
    ).first()
    exact = np.quantile(values, [0.1, 0.5, 0.99], method="inverted_cdf")
    assert [estimated.low, estimated.middle, estimated.high] == pytest.approx(
        exact, rel=sketches.RELATIVE_ERROR
    )


def test_quality_counts_for_edge_case_rows(spark):
    rows = [
        *corpora.edge_case_rows(),
        (1, "a b c d e " * 2 + generate_text(1, 40)),
        (2, "a b c d e " * 2 + generate_text(2, 39)),
        (3, "x\nx\n\n \n \nx \nx"),
        (4, "<#> a a a a a a"),
        (5, "a b c d e A b c d e abcdefghijklmnopq abcdefghijklmnopr"),
    ]
    actual = evaluate_quality(
        table(spark, [(*row, None, None) for row in rows])
    ).collect()
    assert Counter(
        (row.doc_id, *(row[name] for name in COUNT_COLUMNS)) for row in actual
    ) == Counter((doc_id, *plain.quality_counts(text)) for doc_id, text in rows)
    assert {row.doc_id for row in actual if row.kept} == {1, 5, 904, 905, 906, None}


def test_uses_per_group_thresholds_with_fallback_for_small_groups(spark, scattered):
    rows = [(i, generate_text(i, 60), "en", "news") for i in range(100)]
    rows += [(100 + i, generate_symbol_heavy_text(-i), "en", None) for i in range(20)]
    rows += [
        (200 + i, generate_symbol_heavy_text(f"m{i}"), "maths", f"site {i}")
        for i in range(10)
    ]
    rows += [
        (301, generate_symbol_heavy_text("a"), "en", "news"),
        (302, generate_symbol_heavy_text("b"), "en", "rare"),
    ]
    rows += [(303, generate_symbol_heavy_text("c"), "xx", "x")]
    docs = table(spark, rows)
    filtered_df = filter_by_quality(docs, QualityRules(min_group=10))
    assert filtered_df.columns == docs.columns
    assert {row[0] for row in rows} - {row.doc_id for row in filtered_df.collect()} == {
        301,
        302,
        303,
    }


def test_empty_table(spark):
    assert not evaluate_quality(table(spark, [])).collect()


def test_verdicts_match_sample_labels(spark, sample_dir, sample_documents):
    verdicts = {
        row.doc_id: row for row in queries.quality_verdicts(spark, sample_dir).collect()
    }
    assert len(verdicts) == len(sample_documents)
    for doc_id, text in sample_documents:
        assert tuple(
            verdicts[doc_id][name] for name in COUNT_COLUMNS
        ) == plain.quality_counts(text)
    labels = (
        queries.read_table(spark, sample_dir, "labels")
        .filter(F.isnotnull("quality"))
        .collect()
    )
    labeled_verdicts = [
        (row.quality, verdicts[row.doc_id].kept)
        for row in labels
        if not verdicts[row.doc_id].base_failed
    ]
    assert np.mean([passed for quality, passed in labeled_verdicts if quality]) >= 0.99
    assert (
        np.mean([passed for quality, passed in labeled_verdicts if not quality]) <= 0.1
    )
