"""Column expressions for rendering rows as embedding input and formatting text for display."""

from collections.abc import Callable
from functools import reduce
from operator import or_
from string import Formatter

from pyspark.sql import Column
from pyspark.sql import functions as F

from vectorloom.encoders import WORD

# Substituted for null values in the text to embed.
NULL_PLACEHOLDER = "None"

WORD_PATTERN = r"[\p{L}\p{N}]+"


def template_fields(template: str) -> list[str]:
    """Return the distinct column names referenced by a template's ``{placeholders}``."""
    return list(
        dict.fromkeys(name for _, name, _, _ in Formatter().parse(template) if name)
    )


def render_template(template: str, **fields: Column) -> Column:
    """Render a template from the columns it names, or from overrides in `fields`. Null columns render as "None"."""
    return _fill_template(
        template,
        lambda name: fields.get(
            name, F.expr(f"coalesce(string(`{name}`), '{NULL_PLACEHOLDER}')")
        ),
    )


def render_template_or_null(template: str) -> Column:
    """Render a template, returning null if any of its columns is null."""
    return _fill_template(template, lambda name: F.expr(f"string(`{name}`)"))


def _fill_template(template: str, resolve_field: Callable[[str], Column]) -> Column:
    parts = []
    for literal, name, format_spec, conversion in Formatter().parse(template):
        if name == "" or format_spec or conversion:
            raise ValueError(
                f"only plain column names may stand in braces: {template!r}"
            )
        if literal:
            parts.append(F.lit(literal))
        if name:
            parts.append(resolve_field(name))
    return F.concat(*parts)


def placeholder_if_empty(text: Column | str) -> Column:
    """Replace null or empty text with `NULL_PLACEHOLDER`."""
    return F.coalesce(F.nullif(text, F.lit("")), F.lit(NULL_PLACEHOLDER))


def preview(text: Column | str, length: int) -> Column:
    """Truncate text for display, always appending an ellipsis. Nulls are preserved."""
    return F.concat(F.substring(text, 1, length), F.lit("..."))


def format_score(score: Column | str) -> Column:
    """Format a score to four decimal places, rounding half away from zero. Nulls are preserved."""
    return F.when(F.isnotnull(score), F.format_string("%.4f", score))


def normalize_label(text: Column | str) -> Column:
    """Trim and lowercase a label to remove variation from manual entry."""
    return F.lower(F.trim(text))


def words(text: Column | str) -> Column:
    """Tokenize text into lowercase alphanumeric words."""
    return F.regexp_extract_all(F.lower(text), F.lit(WORD_PATTERN), 0)


def shared_word_count(text: Column | str, phrase: str) -> Column:
    """Count the distinct words of `phrase` that occur as whole words in the text. Returns 0 for null text."""
    terms = sorted(set(WORD.findall(phrase.lower())))
    # Prefilter by substring, which is far cheaper than tokenizing and eliminates most rows.
    has_substring = reduce(
        or_, (F.lower(text).contains(term) for term in terms), F.lit(False)
    )
    return F.when(
        has_substring, F.size(F.array_intersect(F.lit(terms), words(text)))
    ).otherwise(0)
