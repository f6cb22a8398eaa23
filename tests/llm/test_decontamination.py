from collections import Counter

import pytest

from tests.llm import corpora
from tests.llm.corpora import generate_text
from vectorloom.llm import queries
from vectorloom.llm.decontamination import decontaminate, flag_contamination
from vectorloom.session import create_local_df

# These benchmark questions are synthetic.
TRIP_TEMPLATE = (
    "{0} walks {2} {4} to meet {1}, and then {1} walks {3} {4} back with {0}. "
    "How far does {0} walk if {1} takes {2} breaks?"
)
ARITHMETIC_ITEM = "What is 12 + 7 - 3 * 41 / 2 + 18 - 5 + 100?"
SHORT_ITEM = "Which planet has the longest nights?"
LONG_ITEM = generate_text("item", 60)
BENCHMARK_ITEMS = [
    (1, TRIP_TEMPLATE.format("Alice", "Bob", 3, 12, "miles")),
    (2, ARITHMETIC_ITEM),
    (3, SHORT_ITEM),
    (4, LONG_ITEM),
    (4, LONG_ITEM),
    (5, "Yes or no?"),
    (6, None),
    (7, ""),
    (None, generate_text("item without id", 20)),
]
CASES = {
    "verbatim": (BENCHMARK_ITEMS[0][1], ([1], False)),
    "upper case": (BENCHMARK_ITEMS[0][1].upper(), ([1], False)),
    "lower case": (BENCHMARK_ITEMS[0][1].lower(), ([1], False)),
    "title case": (BENCHMARK_ITEMS[0][1].title(), ([1], False)),
    "other spacing": (
        BENCHMARK_ITEMS[0][1].replace(" ", " |\n").replace(",", ""),
        ([1], False),
    ),
    "other values": (
        TRIP_TEMPLATE.format("Chen", "Dara", "four", "1,250.5", "km"),
        ([1], True),
    ),
    "two rewordings": (
        TRIP_TEMPLATE.format("Chen", "Dara", 4, 5, "km")
        + TRIP_TEMPLATE.format("Eli", "Fay", 6, 7, "feet"),
        ([1], True),
    ),
    "names merged": (TRIP_TEMPLATE.format("Chen", "Chen", 4, 5, "km"), None),
    "roles mixed": (
        TRIP_TEMPLATE.replace("does {0}", "does {1}").format(
            "Chen", "Dara", 4, 5, "km"
        ),
        None,
    ),
    "same sum": (ARITHMETIC_ITEM, ([2], False)),
    "another sum": ("What is 1 + 2 - 9 * 4 / 6 + 8 - 11 + 10?", None),
    "short item": (SHORT_ITEM, ([3], False)),
    "thirteen words": (" ".join(LONG_ITEM.split()[20:33]), ([4], False)),
    "twelve words": (" ".join(LONG_ITEM.split()[20:32]), None),
    "insertions": (
        " also ".join(
            " ".join(LONG_ITEM.split()[start : start + 10])
            for start in range(0, 60, 10)
        ),
        ([4], False),
    ),
    "too common": ("Yes or no?", None),
    "two items": (f"{ARITHMETIC_ITEM} {SHORT_ITEM}", ([2, 3], False)),
    "item without id": (BENCHMARK_ITEMS[-1][1], ([], False)),
}


def create_benchmark_df(spark, items=BENCHMARK_ITEMS):
    return corpora.with_conflicting_columns(
        create_local_df(spark, items, "item_id long, text string")
    )


@pytest.fixture(scope="module")
def rows():
    case_rows = enumerate(
        f"{generate_text(name, 30)} {text} {generate_text(name * 2, 30)}"
        for name, (text, _) in CASES.items()
    )
    return [
        *case_rows,
        *corpora.edge_case_rows(),
        (800, f"{generate_text('very long', 30_000)} {SHORT_ITEM}"),
        (None, LONG_ITEM),
    ]


@pytest.fixture(scope="module")
def flags(spark, rows):
    return flag_contamination(
        corpora.create_documents_df(spark, rows), create_benchmark_df(spark)
    ).collect()


@pytest.mark.parametrize("name", CASES)
def test_contamination_flags_match_expected(flags, name):
    (row,) = [row for row in flags if row.doc_id == list(CASES).index(name)]
    assert ((row.item_ids, row.reworded) if row.contaminated else None) == CASES[name][
        1
    ]


def test_preserves_all_rows_without_false_positives_on_edge_cases(flags, rows):
    assert Counter(row.doc_id for row in flags) == Counter(doc_id for doc_id, _ in rows)
    other_flagged_ids = [
        row.doc_id
        for row in flags
        if row.contaminated and row.doc_id not in range(len(CASES))
    ]
    assert Counter(other_flagged_ids) == Counter([800, None])


def test_drops_contaminated_rows_with_broadcast_disabled(spark, scattered):
    docs = corpora.create_documents_df(
        spark,
        [
            (1, SHORT_ITEM),
            (1, SHORT_ITEM),
            (1, "other text"),
            (2, None),
            (None, ARITHMETIC_ITEM),
        ],
    )
    clean_df = decontaminate(docs, create_benchmark_df(spark))
    assert clean_df.columns == docs.columns
    assert {row[:2] for row in clean_df.collect()} == {(1, "other text"), (2, None)}


def test_empty_tables(spark):
    assert not flag_contamination(
        corpora.create_documents_df(spark, []), create_benchmark_df(spark)
    ).collect()
    assert (
        not flag_contamination(
            corpora.create_documents_df(spark, [(1, LONG_ITEM)]),
            create_benchmark_df(spark, []),
        )
        .first()
        .contaminated
    )


def test_flags_sample_data_without_python_udfs(spark, sample_dir, sample_documents):
    items = [
        text.lower() for (text,) in corpora.read_rows(sample_dir, "benchmark", "text")
    ]
    flagged_df = queries.benchmark_contamination(spark, sample_dir)
    expected = {
        doc_id
        for doc_id, text in sample_documents
        if any(map(text.lower().__contains__, items))
    }
    assert {row.doc_id for row in flagged_df.collect() if row.contaminated} == expected
    plan = flagged_df._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "Arrow" not in plan
