from dataclasses import replace
from math import ceil

import pyarrow as pa
import pytest

from tests.comparison import run_sql
from tests.datasets import CAMPUS_TABLES, NOW, SCHEMAS
from tests.doubles import toy_vector
from vectorloom import COMMENTS, COURSES, INSTRUCTORS, RATINGS
from vectorloom.plans import search
from vectorloom.plans.changes import merge_source_rows
from vectorloom.plans.texts import pending_texts
from vectorloom.queries import sql_parts
from vectorloom.queries.texts import estimate_encoding_work

PENDING_TEXTS = {
    COMMENTS: {
        1: "Question: Best part?. Comment: Clear labs. Category: Positive",
        2: "Question: Best part?. Comment: None. Category: None",
        4: "Question: Pace. Comment: . Category: Neutral",
        5: "Question: Pace. Comment: POISON. Category: Neutral",
        7: "Question: Pace. Comment: Très bien . Category: Positive",
    },
    RATINGS: {
        1: "Question: Prepared. Category: Teaching. Score: 4.7/5.0",
        2: "Question: Prepared. Category: Teaching. Score: 4.0/5.0",
        3: "Question: Workload. Category: Course. Score: None/5.0",
        5: "Question: Prepared. Category: Teaching. Score: 4.7/5.0",
    },
    INSTRUCTORS: {
        1: "Instructor: Ada. Teaches courses: CS101: Intro (Fall 2023) | CS201: Trees (Spring 2024)",
        2: "Instructor: Bo. Teaches courses: None",
        3: "Instructor: Cy. Teaches courses: None",
    },
    COURSES: {
        10: "Course code: CS101 Course name: Intro. Subject: CS. Section: 001. Term: Fall 2023. "
        "Enrollment: 150 students, 120 responses. Instructors: Ada",
        12: "Course code: CS201 Course name: Trees. Subject: CS. Section: 001. Term: Spring 2024. "
        "Enrollment: 80 students, None responses. Instructors: Ada",
        13: "Course code: MA100 Course name: Sets. Subject: Math. Section: 001. Term: None 2024. "
        "Enrollment: 30 students, 10 responses. Instructors: Ada, Bo",
        14: "Course code: PH100 Course name: Waves. Subject: Physics. Section: 001. Term: Fall 2024. "
        "Enrollment: 0 students, 0 responses. Instructors: None",
        15: "Course code: AR100 Course name: Ink. Subject: Art. Section: 001. Term: Fall 2024. "
        "Enrollment: 5 students, 5 responses. Instructors: None",
    },
}


class SimulatedInterruption(Exception):
    pass


def expected_vectors(entity, excluded_keys=()):
    refreshed_rows = {
        key: (key, toy_vector(text), NOW)
        for key, text in PENDING_TEXTS[entity].items()
        if key not in excluded_keys
    }
    return sorted(
        (
            {row[0]: row for row in CAMPUS_TABLES.get(entity.vector_table, [])}
            | refreshed_rows
        ).values()
    )


def test_encoding_estimates_are_accurate_on_sample_tables(spark, sample_dir):
    for (
        entity,
        count,
        total_length,
        approx_distinct,
        median,
        p99,
    ) in estimate_encoding_work(spark, sample_dir).collect():
        texts = run_sql(
            f"SELECT text FROM {sql_parts.pending_texts(entity)}", sample_dir
        )["text"].to_pylist()
        lengths = sorted(map(len, texts))
        assert (count, total_length) == (len(texts), sum(lengths))
        assert approx_distinct == pytest.approx(len(set(texts)), rel=0.03)
        assert (median, p99) == tuple(
            lengths[ceil(quantile * count) - 1] for quantile in (0.5, 0.99)
        )
