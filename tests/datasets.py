"""Small test datasets. All names, comments and corrupted texts are synthetic."""

import json
import random
from datetime import UTC, datetime, timedelta
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from vectorloom import HashingEncoder
from vectorloom.entities import BUILT_IN_ENTITIES
from vectorloom.session import as_struct
from vectorloom.sources import schemas

EXPORTED_TABLES = ("survey_ratings", "courses")
SCHEMAS = (
    schemas.SOURCE_SCHEMAS
    | {entity.vector_table: schemas.vectors(entity) for entity in BUILT_IN_ENTITIES}
    | {"documents": "doc_id bigint, text string, lang string, source string"}
    | {
        f"{name}_export": schemas.SOURCE_SCHEMAS[name].replace(
            ", embedding_needed boolean", ""
        )
        for name in EXPORTED_TABLES
    }
    | {"instructors_export": "id bigint, name string, course_id bigint"}
)

PAST_TIMESTAMP = datetime(2024, 1, 1, tzinfo=UTC)
NOW = datetime(2026, 1, 1, tzinfo=UTC)

CAMPUS_TABLES = {
    "survey_comments": [
        (1, "Best part?", "Clear labs", "Positive", True, 10, PAST_TIMESTAMP),
        (2, "Best part?", None, None, None, 10, PAST_TIMESTAMP),
        (3, "Pace", "Too fast", "Negative", False, 12, PAST_TIMESTAMP),
        (4, "Pace", "", "Neutral", True, None, None),
        (5, "Pace", "POISON", "Neutral", None, 12, PAST_TIMESTAMP),
        (6, "Pace", "Fine", "Positive", False, 77, PAST_TIMESTAMP),
        (7, "Pace", "Très bien ", "Positive", True, 13, PAST_TIMESTAMP),
    ],
    "survey_ratings": [
        (1, "Prepared", "Teaching", 4.7, True, 10),
        (2, "Prepared", "Teaching", 4.0, None, 10),
        (3, "Workload", "Course", None, True, 12),
        (4, "Workload", "Course", 3.25, False, 12),
        (5, "Prepared", "Teaching", 4.7, True, 13),
    ],
    "instructors": [
        (1, "Ada", True),
        (2, "Bo", None),
        (3, "Cy", True),
        (4, "Ada", False),
        (5, "", False),
    ],
    "courses": [
        (10, "CS101", "Intro", "CS", "001", "Fall", 2023, 150, 120, True),
        (11, "CS101", "Intro", "CS", "002", "Fall", 2023, 90, 60, False),
        (12, "CS201", "Trees", "CS", "001", "Spring", 2024, 80, None, None),
        (13, "MA100", "Sets", "Math", "001", None, 2024, 30, 10, True),
        (14, "PH100", "Waves", "Physics", "001", "Fall", 2024, 0, 0, True),
        (15, "AR100", "Ink", "Art", "001", "Fall", 2024, 5, 5, True),
    ],
    "course_instructors": [
        (12, 1),
        (10, 1),
        (11, 1),
        (13, 2),
        (13, 1),
        (10, 4),
        (15, 5),
        (12, 1),
        (77, 3),
        (14, 88),
    ],
    "comment_embeddings": [
        (1, [1, 0, 0], PAST_TIMESTAMP),
        (2, [1, 1, 0], PAST_TIMESTAMP),
        (3, [2, 0, 0], PAST_TIMESTAMP),
        (4, [1, 0, 1], PAST_TIMESTAMP),
        (5, [-1, 0, 0], PAST_TIMESTAMP),
        (6, [0, 0, 0], PAST_TIMESTAMP),
        (99, [1, 0, 0], PAST_TIMESTAMP),
    ],
}


def create_arrow_table(rows, schema: str) -> pa.Table:
    struct = as_struct(schema)
    return pa.Table.from_pylist(
        [dict(zip(struct.names, row, strict=True)) for row in rows],
        to_arrow_schema(struct),
    )


def write(folder: Path, tables: dict) -> str:
    """Write each table (rows or an Arrow table) to `folder` as Parquet, skipping None entries."""
    folder.mkdir(parents=True, exist_ok=True)
    for name, rows in tables.items():
        if rows is not None:
            table = (
                rows
                if isinstance(rows, pa.Table)
                else create_arrow_table(rows, SCHEMAS[name])
            )
            pq.write_table(table, folder / f"{name}.parquet")
    return str(folder)


def collect_sorted_rows(df) -> list[tuple]:
    """Collect rows as tuples, sorted by each column in turn with nulls first. Timestamps keep their time zone."""
    rows = list(zip(*(column.to_pylist() for column in df.toArrow().columns)))
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def collect_as_dict(df, key: str, value: str) -> dict:
    return dict(collect_sorted_rows(df.select(key, value)))


def generate_edge_case_tables() -> dict:
    """Generate every table, with 384-dimensional vectors and the data quality issues found in real exports.

    A third of the comments belong to one course, a third of the vectors are duplicates, and keys are too large to
    represent exactly as floats.
    """
    rng = random.Random(7)
    np_rng = np.random.default_rng(7)
    words = "homework workload crushing broken lab equipment harsh grading feedback computer science".split()
    words += ["pace", "été", "実験"]
    edge_case_texts = [
        None,
        "",
        " ",
        "None",
        "🙂",
        'a "b"\n\tc\\',
        "bad \N{REPLACEMENT CHARACTER} byte",
        "LAB_equipment",
    ]

    def random_text(max_words=6):
        if rng.random() < 0.2:
            return rng.choice(edge_case_texts)
        return " ".join(rng.choices(words, k=rng.randint(1, max_words)))

    def random_flag():
        return rng.choice([True, False, False, None])

    def random_timestamp(*extra_choices):
        return rng.choice(
            [
                PAST_TIMESTAMP
                + timedelta(
                    minutes=30 * rng.randrange(9), microseconds=rng.randrange(2)
                ),
                *extra_choices,
            ]
        )

    def random_skewed_key(keys, *extra_choices):
        return keys[0] if rng.random() < 1 / 3 else rng.choice([*keys, *extra_choices])

    def random_vector():
        embedding = HashingEncoder().encode([" ".join(rng.sample(words[:7], 3))])[0]
        return np.round(embedding + np_rng.normal(0, 0.015, 384), 3).tolist()

    def generate_embedding_rows(keys):
        base = random_vector()
        invalid_vectors = [
            None,
            [],
            [0.0] * 384,
            base[1:],
            *([value, *base[1:]] for value in (None, np.nan, np.inf, -np.inf)),
        ]
        doubled = [2 * x for x in base]
        vectors = invalid_vectors + [
            rng.choice(
                [base, base, doubled, random_vector(), random_vector(), random_vector()]
            )
            for _ in keys
        ]
        rows = [
            (key, vector, random_timestamp(None, NOW))
            for key, vector in zip(keys, vectors)
            if key % 9
        ]
        return [*rows, (-99, base, PAST_TIMESTAMP)]

    def random_vector_json():
        valid = json.dumps(random_vector())
        suffix = valid[valid.index(",") :]
        invalid = [
            None,
            "",
            "[]",
            "[1]",
            valid[:-1],
            valid + "x",
            valid.replace(",", ""),
            json.dumps([0] * 384),
        ]
        prefixes = [
            "[NaN",
            "[null",
            '["1"',
            "[1e39",
            "[-4e38",
            "[01",
            "[.5",
            "[+1",
            " [\n1E-2 ",
            "[-0",
            "[3.4e38",
        ]
        return rng.choice(
            [valid, valid, rng.choice(invalid), rng.choice(prefixes) + suffix]
        )

    def generate_change_event(change_id):
        operation = rng.choice(["insert", "update", "update", "delete"])
        event_time = random_timestamp()
        fields = (
            [None] * 4
            if operation == "delete"
            else [
                rng.choice(questions),
                random_text(),
                "Praise",
                rng.choice(course_ids),
            ]
        )
        delay = timedelta(seconds=rng.choice([0, 3600, 3600.000001, 90_000]))
        return (
            change_id,
            random_skewed_key(comment_ids, 5, 6, 7),
            operation,
            event_time,
            event_time + delay,
            *fields,
        )

    def shuffle_with_duplicates(rows):
        return rng.sample(rows + rows[::5], k=len(rows + rows[::5]))

    comment_ids, rating_ids, instructor_ids, course_ids = (
        [-3, *range(2**60, 2**60 + n)] for n in (120, 40, 30, 60)
    )
    questions = ["Why?", " why? ", "How?", "", None]
    subjects = ["Art", " ART ", "Law", "", None]
    entities = [
        "comments",
        "ratings",
        "instructors",
        "courses",
        "courses",
        "courses",
        "COURSES",
        None,
    ]
    scores = [None, 4.0, 3.25, 82 / 21, -1.0, 99.0, 0.0, 5.0]
    comment_rows = [
        (
            key,
            rng.choice(questions),
            random_text(),
            rng.choice(["Praise", "praise ", "Concern", "", None]),
            random_flag(),
        )
        + (random_skewed_key(course_ids[:25], 404, None), random_timestamp(None))
        for key in comment_ids
    ]
    tables = {
        "survey_comments": [
            *comment_rows,
            (
                8,
                "Why?",
                "filler " * 700 + "homework",
                None,
                True,
                course_ids[0],
                PAST_TIMESTAMP,
            ),
        ],
        "survey_ratings": [
            (
                key,
                rng.choice(questions),
                random_text(1),
                rng.choice(scores),
                random_flag(),
                rng.choice(course_ids[:25]),
            )
            for key in rating_ids
        ],
        "instructors": [
            (
                key,
                rng.choice([random_text(2), "Zoë", "zoë", "ﬁnn", "𠮷田", "Lee, A"]),
                random_flag(),
            )
            for key in instructor_ids
        ],
        "courses": [
            (
                key,
                rng.choice(["A1", "a1", "B2", f"C{key % 50}", None]),
                random_text(3),
                rng.choice(subjects),
                "001",
            )
            + (
                rng.choice(["Fall", "Spring", None]),
                rng.choice([2019, 2021, 2022, None]),
            )
            + (rng.choice([0, -1, 30, None]), 7, random_flag())
            for key in course_ids
        ],
        "course_instructors": shuffle_with_duplicates(
            [
                (rng.choice([*course_ids, 404]), random_skewed_key(instructor_ids, 404))
                for _ in range(70)
            ]
        ),
        "comment_embeddings": [
            *generate_embedding_rows(comment_ids),
            (8, random_vector(), PAST_TIMESTAMP),
        ],
        "rating_embeddings": generate_embedding_rows(rating_ids),
        "instructor_embeddings": generate_embedding_rows(instructor_ids),
        "course_embeddings": generate_embedding_rows(course_ids),
        "comment_changes": shuffle_with_duplicates(
            [generate_change_event(change_id) for change_id in range(90)]
        ),
        "search_requests": shuffle_with_duplicates(
            [
                (
                    request_id,
                    PAST_TIMESTAMP,
                    rng.choice(entities),
                    rng.choice([random_text(2), random_text(2), "lab"]),
                )
                + (
                    random_skewed_key(comment_ids[20:], 404, None),
                    rng.choice(subjects),
                    rng.choice([*course_ids, 404, None]),
                )
                for request_id in range(120)
            ]
        ),
        "vector_imports": shuffle_with_duplicates(
            [
                (
                    import_id,
                    random_skewed_key(comment_ids, 404, None),
                    random_vector_json(),
                    random_timestamp(),
                )
                for import_id in range(150)
            ]
        ),
        "documents": [
            (key, random_text(400), rng.choice(["en", None]), random_text(1))
            for key in range(20)
        ],
    }

    def generate_export_rows(table, flag_index, update_index):
        """Build a later snapshot without the flag column, with some rows deleted or updated and a deleted id reused."""
        rows = [
            row[:flag_index] + row[flag_index + 1 :]
            for row in tables[table]
            if row[0] % 11
        ]
        rows = [
            (
                (*row[:update_index], random_text(1), *row[update_index + 1 :])
                if row[0] % 5 == 0
                else row
            )
            for row in rows
        ]
        return shuffle_with_duplicates([*rows, (-99, *rows[0][1:])])

    names_by_id = {key: name for key, name, _ in tables["instructors"] if key % 11}
    instructor_rows = [
        (key, names_by_id[key], course_id)
        for course_id, key in tables["course_instructors"][6:]
        if key in names_by_id
    ]
    instructor_rows += [
        *((key, name, None) for key, name in names_by_id.items()),
        (-3, "Zed", None),
        (1, None, -3),
    ]
    late_comment_rows = generate_export_rows("survey_comments", 4, 2)
    return tables | {
        "late_comments": [
            (*row[:4], row[4] if row[0] % 3 else 404, row[5])
            for row in late_comment_rows
        ],
        "survey_ratings_export": generate_export_rows("survey_ratings", 4, 2),
        "courses_export": generate_export_rows("courses", 9, 2),
        "instructors_export": instructor_rows,
    }
