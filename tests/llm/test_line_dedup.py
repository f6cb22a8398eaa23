from collections import Counter
from random import Random

from tests.comparison import assert_matches_sql
from tests.llm import corpora, plain
from tests.llm.corpora import generate_text
from vectorloom.llm import queries
from vectorloom.llm.line_dedup import (
    build_keep_bitmaps,
    decode_bitmap,
    remove_common_lines,
)

BOILERPLATE_LINE = "All rights reserved by whoever wrote this page"


def collect_texts(df):
    return Counter((row.doc_id, row.text or "") for row in df.collect())


def expected_texts(rows):
    return Counter(
        (doc_id, text) for doc_id, _, _, text in plain.without_common_lines(rows)
    )


def test_thresholds_case_normalization_and_edge_cases(spark):
    rare_line = generate_text("rare", 12)
    short_line = "é" * 39
    long_line = "é" * 40
    rows = [
        (
            doc_id,
            f"{short_line}\n {BOILERPLATE_LINE.upper()}\t\r\n{long_line}\n{rare_line}\n",
        )
        for doc_id in range(4)
    ]
    rows += [
        (7, f"{BOILERPLATE_LINE}\n{short_line}\n{BOILERPLATE_LINE}"),
        (None, f"{long_line}\n{long_line.upper()}"),
        rows[0],
        *corpora.edge_case_rows(),
    ]
    docs = corpora.create_documents_df(spark, rows)
    result_df = remove_common_lines(docs)
    assert result_df.columns == docs.columns
    assert collect_texts(result_df) == expected_texts(rows)
    rows_by_id = {row.doc_id: row for row in result_df.collect()}
    assert (rows_by_id[0].text, rows_by_id[7].text, rows_by_id[901].text) == (
        f"{short_line}\n{rare_line}\n",
        rows[4][1],
        None,
    )
    assert {rows_by_id[0][name] for name in corpora.CONFLICTING_COLUMNS} == {"extra"}


def test_deduplicates_lines_across_partitions_and_batches(spark, scattered):
    rng = Random(2)
    line_pool = [generate_text(seed, 12) for seed in range(40)]
    rows = [
        (doc_id, "\n".join(rng.choices(line_pool, [40] + [1] * 39, k=6)))
        for doc_id in range(60)
    ]
    assert collect_texts(
        remove_common_lines(corpora.create_documents_df(spark, rows))
    ) == expected_texts(rows)


def test_bitmaps_are_compact_and_mark_kept_lines(spark):
    rows = [
        (0, "x\n" * 20_000 + BOILERPLATE_LINE),
        *((doc_id, BOILERPLATE_LINE) for doc_id in range(1, 5)),
    ]
    bitmaps = {
        row.doc: row
        for row in build_keep_bitmaps(
            corpora.create_documents_df(spark, rows)
        ).collect()
    }
    assert sorted(bitmaps) == [0, 1, 2, 3]
    assert len(bitmaps[0].keep) < 50
    assert decode_bitmap(bitmaps[0].keep, bitmaps[0].n_lines).tolist() == [
        True
    ] * 20_000 + [False]


def test_empty_table(spark):
    assert not collect_texts(
        remove_common_lines(corpora.create_documents_df(spark, []))
    )


def test_report_matches_reference_on_sample_data(spark, sample_dir, sample_documents):
    cleaned_rows = plain.without_common_lines(sample_documents)
    expected = [
        (*counts, plain.sha256(text.encode())) for *counts, text in cleaned_rows
    ]
    report_df = queries.common_line_report(spark, sample_dir)
    assert Counter(map(tuple, report_df.collect())) == Counter(expected)
    assert_matches_sql(report_df, queries.COMMON_LINE_REPORT_SQL, sample_dir)
