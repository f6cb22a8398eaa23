"""Search report: a smoke test that stored vectors exist and return sensible search results."""

import logging
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vectorloom.entities import COMMENTS, COURSES, INSTRUCTORS, Entity
from vectorloom.functions.text import format_score, preview, render_template
from vectorloom.operators.staging import count_rows
from vectorloom.plans import search
from vectorloom.session import run_concurrently, create_local_df
from vectorloom.sources.store import Store

log = logging.getLogger(__name__)

REPORT_SCHEMA = "section string, rank int, id bigint, shown string, score string, vectors bigint, details string"

# Query phrases for the sample searches.
INSTRUCTOR_PHRASE = "Professor who teaches Computer Science"
COURSE_PHRASE = "Introduction to Computer Science"

# Comment preview lengths, in characters.
SEED_PREVIEW_CHARS = 50
HIT_PREVIEW_CHARS = 100


@dataclass(frozen=True)
class Report:
    """A small DataFrame of report rows, including each hit's `details`, and the errors of any failed sections."""

    detailed: DataFrame
    errors: dict[str, str]

    @property
    def rows(self) -> DataFrame:
        return self.detailed.drop("details")

    def __str__(self) -> str:
        """Format the report as human-readable text, one line per row."""
        row_items = (row.asDict().items() for row in self.detailed.collect())
        return "\n".join(
            "  ".join(f"{name}={value!r}" for name, value in row if value is not None)
            for row in row_items
        )


def build_search_report(store: Store) -> Report:
    """Count each vector table's rows, search comments by example, and search instructors and courses by phrase.

    Sections run concurrently, and a failure in one does not stop the others. Phrase searches are skipped if no
    encoder is configured. No tables are modified.
    """
    entities = {entity.name: entity for entity in store.settings.entities}
    sections = {
        entity.vector_table: partial(_count, store, entity)
        for entity in entities.values()
    }
    if COMMENTS.name in entities:
        sections[COMMENTS.name] = partial(
            _build_seed_section, store, entities[COMMENTS.name]
        )
    for name, phrase in (
        (INSTRUCTORS.name, INSTRUCTOR_PHRASE),
        (COURSES.name, COURSE_PHRASE),
    ):
        if name in entities and store.settings.encoder is not None:
            sections[name] = partial(
                _build_phrase_section, store, entities[name], phrase
            )

    errors = {}

    def try_build_section(
        section: tuple[str, Callable[[], list[tuple]]],
    ) -> list[tuple]:
        name, build_section = section
        try:
            return build_section()
        except Exception as error:
            log.warning("the report has no section on %s: %s", name, error)
            errors[name] = str(error)
            return []

    rows = [
        row
        for section in run_concurrently(
            store.spark, try_build_section, list(sections.items())
        )
        for row in section
    ]
    return Report(create_local_df(store.spark, rows, REPORT_SCHEMA), errors)


def _count(store: Store, entity: Entity) -> list[tuple]:
    return [
        (
            store.vector_space(entity).vector_table,
            0,
            None,
            None,
            None,
            count_rows(store.vectors(entity)),
            None,
        )
    ]


def _build_seed_section(store: Store, entity: Entity) -> list[tuple]:
    seed = search.find_seed(store, entity)
    if seed is None:
        return []
    seed_preview = create_local_df(
        store.spark, [(seed[entity.title],)], "text string"
    ).select(preview("text", SEED_PREVIEW_CHARS))
    hits = _collect_report_rows(
        entity,
        search.search_by_seed(store, entity, seed),
        preview(entity.title, HIT_PREVIEW_CHARS),
    )
    return [("seed", 0, seed.id, seed_preview.first()[0], None, None, None), *hits]


def _build_phrase_section(store: Store, entity: Entity, phrase: str) -> list[tuple]:
    return _collect_report_rows(
        entity, search.search_by_phrase(store, entity, phrase), F.col(entity.title)
    )


def _collect_report_rows(
    entity: Entity, hits: DataFrame, display_text: Column
) -> list[tuple]:
    details = render_template(
        "; ".join(
            f"{name}: {{{name}}}" for name in entity.shown if name != entity.title
        )
    )
    formatted_hits = hits.select(
        "rank",
        "id",
        display_text,
        format_score("similarity"),
        F.lit(None),
        F.nullif(details, F.lit("")),
    )
    return [(entity.name, *hit) for hit in formatted_hits.collect()]
