"""Helpers for building small synthetic corpora and their DataFrames."""

from random import Random

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from vectorloom.session import create_local_df

# Column names that the operators use internally.
CONFLICTING_COLUMNS = """
    doc variant start end spans family anchor keep kept n_lines n_words count root node other hash words template
    item_id size rank task ids part parts group host path rule verdict trust n_tokens
""".split()


def generate_text(seed, num_words):
    """Generate a text of random words. Texts from different seeds share no phrases."""
    rng = Random(seed)
    return " ".join(
        "".join(rng.choices("abcdefghiklmnoprstuvé", k=rng.randint(3, 8)))
        for _ in range(num_words)
    )


def edge_case_rows():
    """Return rows covering null, empty, blank and very long texts, duplicate rows, duplicate ids and null ids."""
    return [
        (901, None),
        (902, ""),
        (903, " \t\n\x0b\x0c\r"),
        (904, "\n".join(generate_text(f"long {line}", 60) for line in range(500))),
        (905, generate_text("twice", 80)),
        (905, generate_text("twice", 80)),
        (906, generate_text("one text", 80)),
        (906, generate_text("another text", 80)),
        (None, generate_text("no id", 80)),
        (None, None),
        (-907, "日本語 \x00 🙂 e\u0301 no\u00a0break " * 3),
    ]


def with_conflicting_columns(df):
    """Add any `CONFLICTING_COLUMNS` missing from `df`, to test for column name collisions."""
    return df.withColumns(
        {name: F.lit("extra") for name in CONFLICTING_COLUMNS if name not in df.columns}
    )


def create_documents_df(spark, rows):
    return with_conflicting_columns(
        create_local_df(spark, rows, "doc_id long, text string")
    )


def read_rows(folder, table_name, *columns):
    table = pq.read_table(f"{folder}/{table_name}.parquet", columns=list(columns))
    return list(zip(*table.to_pydict().values(), strict=True))
