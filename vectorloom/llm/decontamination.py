"""Detect benchmark questions in a corpus, including variants with different numbers, names or units.

Each text is normalized to a template in which those words are typed placeholders (slots). Corpus and benchmark windows
are then joined on their template hashes. A match must fill the slots consistently: "Ann gives Bob 3 pens, so Ann
has ..." matches "Eve gives Dan 7 pens, so Eve has ...", but not "Eve gives Dan 7 pens, so Dan has ...", which is a
different question.

Implemented entirely with column expressions; no Python runs on the executors.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vectorloom.llm import documents
from vectorloom.llm.documents import KEY_COLUMN_NAMES
from vectorloom.operators.joins import skew_aware_join
from vectorloom.operators.staging import stage

# Spelled-out numbers.
NUMBER_WORDS = """
    zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen sixteen seventeen
    eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety hundred thousand million billion dozen
""".split()

# Units of length, mass, volume, time, currency and angle. Unit names also match with a plural "s".
UNIT_SYMBOLS = """
    mm cm m km ft yd mi feet inches mg g kg lb lbs oz ml l gal ms sec min h hr hrs mph kph usd eur gbp
""".split()
UNIT_NAMES = """
    millimeter centimeter meter kilometer millimetre centimetre metre kilometre inch foot yard mile gram kilogram ounce
    pound ton tonne milliliter liter litre cup pint quart gallon second minute hour day week month year cent dollar euro
    degree percent
""".split()

# Words that often start a sentence or question and are not treated as names when capitalized.
FUNCTION_WORDS = """
    a after all an and are as at before but by calculate can compute did do does each every find for from given he her
    his how if in is it its let of on or she so suppose that the their then there these they this to was we were what
    when where which while who why with you
""".split()

_WORD = r"[0-9]+(?:[.,][0-9]+){0,8}|[\p{L}\p{M}]+"
_NUMBER, _UNIT, _NAME = 1, 2, 3


@dataclass(frozen=True)
class ContaminationRules:
    """Thresholds for deciding whether a document is contaminated by a benchmark item.

    Each window has `window` words, and a shorter item forms a single window. Items with fewer than `min_words` words
    are skipped as too generic. A window with fewer than `fixed_words` non-slot words must match verbatim. A document
    is contaminated if matches cover `share` of the item's words, or `long_match` words without insertion or deletion.
    """

    window: int = 8
    min_words: int = 5
    fixed_words: int = 3
    share: float = 0.7
    long_match: int = 13


def find_contaminated_pairs(
    docs: DataFrame,
    benchmark: DataFrame,
    rules: ContaminationRules = ContaminationRules(),
) -> DataFrame:
    """Return one row per contaminated pair of document and `benchmark` item (`item_id`, `text`).

    The output has the document key, `item_id`, `share` (fraction of the item matched) and `reworded` (whether a slot
    value changed). Matching ignores case, punctuation and whitespace. Null and empty texts never match, on either side.
    Duplicate rows count once, a null `item_id` is treated as a regular id, and thresholds are inclusive.
    """
    item_windows = stage(
        _build_item_windows(benchmark, rules), widths=F.collect_set("width")
    )
    doc_windows = _explode_windows(
        _build_templates(documents.with_key_repartitioned(docs), *KEY_COLUMN_NAMES),
        sorted(item_windows.metrics["widths"]),
        rules,
    )
    doc_windows = doc_windows.select(
        *KEY_COLUMN_NAMES,
        "hash",
        F.col("at").alias("found_at"),
        F.col("words").alias("found"),
    )
    if (
        not item_windows.is_small
        and (
            item_hashes := stage(item_windows.frame.select("hash").distinct())
        ).is_small
    ):
        # The hashes alone are small enough to broadcast, so filter out nearly all corpus windows before the shuffle.
        doc_windows = doc_windows.join(item_hashes.join_side, "hash", "left_semi")
    window_matches = skew_aware_join(
        doc_windows, item_windows, ["hash"], spread_by="doc"
    )

    def align_word(expected: Column, index: Column) -> Column:
        fields = {
            "at": F.col("at") + index,
            "slot": F.col("slots")[index],
            "expected": expected,
        }
        return F.struct(
            *(value.alias(name) for name, value in fields.items()),
            F.col("found")[index].alias("found"),
        )

    # Matches with the same offset between document and item position belong to one occurrence of the item.
    item_columns = ["item_id", "item", "item_words"]
    aligned_words = window_matches.select(
        *KEY_COLUMN_NAMES,
        *item_columns,
        (F.col("found_at") - F.col("at")).alias("shift"),
        (F.col("found") == F.col("words")).alias("verbatim"),
        F.explode(F.transform("words", align_word)).alias("cell"),
    ).filter("cell.slot > 0 OR cell.found = cell.expected")
    verbatim_positions = F.collect_set(F.when(F.col("verbatim"), F.col("cell.at")))
    occurrences = (
        aligned_words.repartition(*KEY_COLUMN_NAMES)
        .groupBy(*KEY_COLUMN_NAMES, *item_columns, "shift")
        .agg(F.collect_set("cell").alias("cells"), verbatim_positions.alias("same"))
        .withColumn("slots", F.filter("cells", lambda cell: cell["slot"] > 0))
        .withColumn("consistent", _has_consistent_substitutions(F.col("slots")))
        .withColumn(
            "matched",
            F.when(F.col("consistent"), F.array_distinct("cells.at")).otherwise(
                F.col("same")
            ),
        )
    )
    is_reworded = F.col("consistent") & F.exists(
        "slots", lambda slot: slot["found"] != slot["expected"]
    )
    pair_stats = occurrences.groupBy(*KEY_COLUMN_NAMES, *item_columns).agg(
        (
            F.size(F.array_distinct(F.flatten(F.collect_set("matched"))))
            / F.col("item_words")
        ).alias("share"),
        F.max(F.size("matched")).alias("longest"),
        F.bool_or(is_reworded).alias("reworded"),
    )
    is_contaminated = (F.col("share") >= rules.share) | (
        F.col("longest") >= rules.long_match
    )
    return pair_stats.filter(is_contaminated).select(
        *KEY_COLUMN_NAMES, "item_id", "share", "reworded"
    )


def flag_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    rules: ContaminationRules = ContaminationRules(),
) -> DataFrame:
    """Return each row's `doc_id`, `contaminated` flag, matched `item_ids`, and whether any match is `reworded`.

    Rows with a null id are checked like any other. An empty benchmark flags nothing, and empty input returns no rows.
    """
    matches_by_doc = find_contaminated_pairs(docs, benchmark, rules).groupBy(
        *KEY_COLUMN_NAMES
    )
    matches_by_doc = matches_by_doc.agg(
        F.sort_array(F.collect_set("item_id")).alias("item_ids"),
        F.bool_or("reworded").alias("reworded"),
    )
    joined = documents.with_document_key(docs).join(
        matches_by_doc, KEY_COLUMN_NAMES, "left"
    )
    return joined.select(
        "doc_id",
        F.isnotnull("item_ids").alias("contaminated"),
        F.coalesce("item_ids", F.array()).alias("item_ids"),
        F.coalesce("reworded", F.lit(False)).alias("reworded"),
    )


def decontaminate(
    docs: DataFrame,
    benchmark: DataFrame,
    rules: ContaminationRules = ContaminationRules(),
) -> DataFrame:
    """Drop contaminated rows, preserving all columns."""
    return documents.anti_join_by_key(
        docs,
        stage(
            find_contaminated_pairs(docs, benchmark, rules).select(*KEY_COLUMN_NAMES)
        ).frame,
    )


def _build_templates(texts: DataFrame, *passthrough_columns: str) -> DataFrame:
    """Tokenize each `text` into lowercase `words` and a `template` holding each word's slot type or else its hash."""
    units = [*UNIT_SYMBOLS, *UNIT_NAMES, *(f"{name}s" for name in UNIT_NAMES)]

    def to_template_token(raw_word: Column, word: Column) -> Column:
        is_mixed_case = (raw_word != word) & (raw_word != F.upper(raw_word))
        return (
            F.when((word < ":") | word.isin(NUMBER_WORDS), _NUMBER)
            .when(word.isin(units), _UNIT)
            .when(is_mixed_case & ~word.isin(FUNCTION_WORDS), _NAME)
            .otherwise(F.xxhash64(word))
        )

    tokenized = texts.select(
        *passthrough_columns,
        F.regexp_extract_all("text", F.lit(_WORD), 0).alias("written"),
    )
    tokenized = tokenized.withColumn(
        "words", F.transform("written", lambda raw_word: F.lower(raw_word))
    )
    return tokenized.select(
        *passthrough_columns,
        "words",
        F.zip_with("written", "words", to_template_token).alias("template"),
    )


def _explode_windows(
    templates: DataFrame, widths: list[int | Column], rules: ContaminationRules
) -> DataFrame:
    """Return one row per sliding window of each width, with its start offset (`at`), `words` and `hash`."""
    with_width = templates.withColumn(
        "width", F.explode(F.array(*map(F.lit, widths or [rules.window])))
    )
    max_offset = F.size("words") - F.col("width")
    with_offset = with_width.withColumn(
        "at", F.explode(F.when(max_offset >= 0, F.sequence(F.lit(0), max_offset)))
    )
    words, template = (
        F.slice(name, F.col("at") + 1, F.col("width")) for name in ("words", "template")
    )
    n_fixed_words = sum(
        (
            (F.col("width") > position)
            & ~_is_slot(F.get("template", F.col("at") + position))
        ).cast("int")
        for position in range(rules.window)
    )
    window_hash = F.when(
        n_fixed_words >= rules.fixed_words, F.xxhash64(template)
    ).otherwise(F.xxhash64(words))
    return with_offset.withColumns({"hash": window_hash, "words": words})


def _build_item_windows(benchmark: DataFrame, rules: ContaminationRules) -> DataFrame:
    """Build the benchmark item windows, with `slots` holding each word's slot type (zero for non-slot words).

    Name detection relies on capitalization, so lowercase and title-case variants of each item are included too.
    """
    items = (
        benchmark.select("item_id", F.xxhash64("text").alias("item"), "text")
        .filter("text IS NOT NULL")
        .distinct()
    )
    slots = F.transform(
        "template",
        lambda token: F.when(_is_slot(token), token).otherwise(0).cast("int"),
    )
    title_cased = F.initcap(F.array_join("words", " "))
    case_variants = _build_templates(items, "item_id", "item", "text").select(
        "item_id",
        "item",
        slots.alias("slots"),
        F.explode(F.array("text", F.lower("text"), title_cased)).alias("text"),
    )
    templates = _build_templates(case_variants, "item_id", "item", "slots").withColumn(
        "item_words", F.size("slots")
    )
    valid_templates = templates.filter(
        (F.col("item_words") >= rules.min_words)
        & (F.col("item_words") == F.size("words"))
    )
    windows = _explode_windows(
        valid_templates, [F.least("item_words", F.lit(rules.window))], rules
    )
    slots = F.slice("slots", F.col("at") + 1, F.col("width")).alias("slots")
    return windows.select(
        "hash", "width", "item_id", "item", "item_words", "at", "words", slots
    ).distinct()


def _is_slot(token: Column) -> Column:
    return (token >= _NUMBER) & (token <= _NAME)


def _has_consistent_substitutions(slots: Column) -> Column:
    """Check that equal values in the item have equal replacements and that distinct names remain distinct."""

    def has_conflict(left: Column, right: Column) -> Column:
        same_expected = left["expected"] == right["expected"]
        same_found = left["found"] == right["found"]
        both_names = (left["slot"] == _NAME) & (right["slot"] == _NAME)
        return (same_expected & ~same_found) | (
            both_names & same_found & ~same_expected
        )

    return ~F.exists(
        slots, lambda left: F.exists(slots, lambda right: has_conflict(left, right))
    )
