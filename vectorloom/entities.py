"""Entity definitions: the source table, key and text template used to embed each row."""

from dataclasses import dataclass


@dataclass(frozen=True)
class Relation:
    """A many-to-many relation, joined through a link table and aggregated into one template field.

    `label` is a template over the related table. Related rows with a null in any label column are skipped.
    """

    field: str
    link_table: str
    own_column: str
    related_column: str
    related_table: str
    label: str
    separator: str
    related_key: str = "id"


@dataclass(frozen=True)
class Entity:
    """A source table with one embedding per row. Its key must be unique and non-null.

    `title` is the column that labels a row in search results, and `shown` lists the columns a search returns.
    Set `repetitive` for low-cardinality texts to deduplicate them before encoding.
    """

    name: str
    table: str
    template: str
    vector_table: str
    vector_key: str
    key: str = "id"
    key_type: str = "bigint"
    relation: Relation | None = None
    title: str | None = None
    shown: tuple[str, ...] = ()
    repetitive: bool = False

    @property
    def source_tables(self) -> tuple[str, ...]:
        """The tables its texts are built from: the entity table, then the link and related tables, if any."""
        return (
            (self.table, self.relation.link_table, self.relation.related_table)
            if self.relation
            else (self.table,)
        )


# The templates define the exact encoder input: changing even one character requires a rebuild.
COMMENT_TEMPLATE = (
    "Question: {question_text}. Comment: {comment_text}. Category: {category}"
)
RATING_TEMPLATE = (
    "Question: {question_text}. Category: {category}. Score: {course_mean}/5.0"
)
INSTRUCTOR_TEMPLATE = "Instructor: {name}. Teaches courses: {course_list}"
COURSE_TEMPLATE = (
    "Course code: {course_id} Course name: {course_name}. Subject: {subject}. Section: {catalog_section}. "
    "Term: {semester} {year}. Enrollment: {enrollment} students, {responses} responses. "
    "Instructors: {instructor_list}"
)
COURSE_LABEL = "{course_id}: {course_name} ({semester} {year})"

# In this table, course_id is a foreign key to courses.id, whereas courses.course_id is a code such as CS101.
ASSIGNMENTS_TABLE = "course_instructors"

COMMENTS = Entity(
    name="comments",
    table="survey_comments",
    template=COMMENT_TEMPLATE,
    vector_table="comment_embeddings",
    vector_key="comment_id",
    title="comment_text",
    shown=("question_text", "comment_text", "category"),
)

RATINGS = Entity(
    name="ratings",
    table="survey_ratings",
    template=RATING_TEMPLATE,
    vector_table="rating_embeddings",
    vector_key="rating_id",
    title="question_text",
    shown=("question_text", "category", "course_mean"),
    repetitive=True,
)

INSTRUCTORS = Entity(
    name="instructors",
    table="instructors",
    template=INSTRUCTOR_TEMPLATE,
    vector_table="instructor_embeddings",
    vector_key="instructor_id",
    relation=Relation(
        field="course_list",
        link_table=ASSIGNMENTS_TABLE,
        own_column="instructor_id",
        related_column="course_id",
        related_table="courses",
        label=COURSE_LABEL,
        separator=" | ",
    ),
    title="name",
    shown=("name",),
)

COURSES = Entity(
    name="courses",
    table="courses",
    template=COURSE_TEMPLATE,
    vector_table="course_embeddings",
    vector_key="course_id",
    relation=Relation(
        field="instructor_list",
        link_table=ASSIGNMENTS_TABLE,
        own_column="course_id",
        related_column="instructor_id",
        related_table="instructors",
        label="{name}",
        separator=", ",
    ),
    title="course_name",
    shown=("course_id", "course_name", "subject"),
)

# Listed in refresh order.
BUILT_IN_ENTITIES = (COMMENTS, RATINGS, INSTRUCTORS, COURSES)
