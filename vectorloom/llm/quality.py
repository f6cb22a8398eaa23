"""Filter low-quality documents using adaptive thresholds per language and source.

Typical word lengths and symbol ratios differ between German and English, or between news and code. Each signal
therefore gets a quantile sketch per language and source, and a document is rejected if it lies far outside its group's
interquartile range (IQR). Unlike a fixed percentile cutoff, this rejects nothing in a clean group.
"""

import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vectorloom.llm import batches, documents, sketches, words
from vectorloom.llm.batches import Batches, Columns
from vectorloom.llm.documents import KEY_COLUMN_NAMES, KEY_SCHEMA
from vectorloom.operators.joins import skew_aware_join
from vectorloom.operators.staging import stage

SYMBOLS = b"#*$%&|<>"
REPEAT_WINDOW = 5

_BATCH_BYTES = 1 << 19
_CHARACTER_CLASSES = {
    "word_chars": bytes(
        code
        for code in range(256)
        if code not in words.WHITE_SPACE and code >> 6 != 0b10
    ),
    "n_symbols": SYMBOLS,
    "n_capitals": string.ascii_uppercase.encode(),
    "n_punctuation": string.punctuation.encode(),
}
COUNT_COLUMNS = (
    "n_words",
    *_CHARACTER_CLASSES,
    "n_lines",
    "n_dup_lines",
    "n_repeat_words",
)


@dataclass(frozen=True)
class Signal:
    """A ratio of two `COUNT_COLUMNS`, checked against an upper threshold and, if `two_sided`, a lower one.

    Many signals are zero in most clean texts, so `least_spread` sets a floor on the IQR.
    """

    name: str
    numerator: str
    denominator: str
    least_spread: float
    two_sided: bool = False

    @property
    def value(self) -> Column:
        return F.try_divide(self.numerator, self.denominator)


SIGNALS = (
    Signal("word_length", "word_chars", "n_words", 0.75, two_sided=True),
    Signal("symbols", "n_symbols", "n_words", 0.04),
    Signal("capitals", "n_capitals", "word_chars", 0.1),
    Signal("punctuation", "n_punctuation", "word_chars", 0.06),
    Signal("duplicate_lines", "n_dup_lines", "n_lines", 0.14),
)


@dataclass(frozen=True)
class QualityRules:
    """Configuration for document quality checks.

    A text fails the base rules if it has fewer than `min_words` words, or more than `max_repeat_percent` of them in
    repeated n-grams. The remaining texts determine the thresholds, which lie `reach` IQRs beyond the quartiles. A
    group with fewer than `min_group` such texts falls back to its language's sketch, then to the corpus sketch. Ratios
    are noisy in texts of fewer than `steady_words` words, so their margin is scaled by `sqrt(steady_words / n_words)`.
    """

    signals: tuple[Signal, ...] = SIGNALS
    min_words: int = 10
    max_repeat_percent: int = 20
    reach: float = 3.0
    min_group: int = 100
    steady_words: int = 50


def evaluate_quality(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return `COUNT_COLUMNS`, `base_failed`, `faults` and `kept` per row of `doc_id`, `text`, `lang` and `source`.

    `faults` lists the signals outside their thresholds; a value equal to a threshold passes. A null or empty text has
    no words and fails the base rules. A null language or source forms its own group. Duplicate rows and rows with a
    null id are each counted and evaluated. Empty input returns no rows.
    """
    is_too_short = F.col("n_words") < rules.min_words
    is_repetitive = 100 * F.col("n_repeat_words") > rules.max_repeat_percent * F.col(
        "n_words"
    )
    features = stage(
        count_features(docs).withColumn("base_failed", is_too_short | is_repetitive)
    ).frame
    thresholds = compute_thresholds(
        sketch_signals(features.filter("NOT base_failed"), rules), rules
    )

    threshold_map = F.map_from_entries(
        F.collect_list(F.struct("signal", F.struct("lower", "upper", "margin")))
    )
    group_thresholds = thresholds.groupBy(_null_safe_join_key("lang", "source")).agg(
        threshold_map.alias("limits")
    )
    joined = skew_aware_join(
        features.select("*", _null_safe_join_key("lang", "source")),
        group_thresholds,
        ["group"],
        "left",
        spread_by="doc",
    )

    margin_scale = F.sqrt(
        F.greatest(F.try_divide(F.lit(rules.steady_words), "n_words"), F.lit(1.0))
    )
    violations = []
    for signal in rules.signals:
        threshold = F.col("limits")[signal.name]
        too_high = (
            signal.value > threshold["upper"] + threshold["margin"] * margin_scale
        )
        too_low = signal.value < threshold["lower"] - threshold["margin"] * margin_scale
        violations.append(
            F.when(too_high | too_low if signal.two_sided else too_high, signal.name)
        )
    evaluated = joined.select(
        *features.columns, F.array_compact(F.array(*violations)).alias("faults")
    )
    return evaluated.withColumn("kept", ~F.col("base_failed") & (F.size("faults") == 0))


def filter_by_quality(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the rows that pass `evaluate_quality`, preserving all columns."""
    return documents.anti_join_by_key(
        docs, evaluate_quality(docs, rules).filter("NOT kept")
    )


def count_features(docs: DataFrame) -> DataFrame:
    """Compute `COUNT_COLUMNS` over each full text. Words are split on ASCII whitespace; characters are code points.

    `n_lines` counts non-blank lines, and `n_dup_lines` counts those that duplicate an earlier line. `n_repeat_words`
    counts the words covered by 5-grams that occur more than once in the text, including the first occurrence.
    """
    group_columns = [F.col(name).cast("string") for name in ("lang", "source")]
    texts = documents.with_key_repartitioned(docs, *group_columns).withColumn(
        "text", F.col("text").cast("binary")
    )
    count_schema = ", ".join(f"{name} long" for name in COUNT_COLUMNS)
    return batches.map_batches(
        texts,
        _count,
        f"doc_id long, {KEY_SCHEMA}, lang string, source string, {count_schema}",
    )


def sketch_signals(
    features: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Build a quantile sketch per `lang`, `source` and `signal`. Sketches can be stored and merged across loads."""
    values = F.array(
        *(
            F.struct(F.lit(signal.name).alias("signal"), signal.value.alias("value"))
            for signal in rules.signals
        )
    )
    return sketches.build_sketches(
        features.select("lang", "source", F.inline(values)),
        ["lang", "source", "signal"],
    )


def compute_thresholds(
    signal_sketches: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the `lower` and `upper` quartiles and the allowed `margin` per `lang`, `source` and `signal`."""
    signal_sketches = stage(signal_sketches).frame

    def estimate_quartiles(alias: str, *group_columns: str) -> DataFrame:
        keys = [*group_columns, "signal"]
        quartiles = sketches.estimate_quantiles(
            sketches.merge(signal_sketches, keys), keys, lower=0.25, upper=0.75
        )
        has_enough_samples = F.col("count") >= (rules.min_group if group_columns else 0)
        return quartiles.select(
            *keys, F.when(has_enough_samples, F.struct("lower", "upper")).alias(alias)
        )

    group_quartiles = estimate_quartiles("own", "lang", "source").select(
        "*", _null_safe_join_key("lang")
    )
    # Safe to broadcast: the corpus-level quartiles have one row per signal.
    fallback = estimate_quartiles("language", "lang").join(
        F.broadcast(estimate_quartiles("corpus")), "signal"
    )
    fallback = fallback.select(
        _null_safe_join_key("lang"),
        "signal",
        F.coalesce("language", "corpus").alias("wider"),
    )
    resolved = skew_aware_join(
        group_quartiles, fallback, ["group", "signal"], spread_by="source"
    ).withColumn("q", F.coalesce("own", "wider"))

    min_iqr = F.coalesce(
        *(
            F.when(F.col("signal") == signal.name, signal.least_spread)
            for signal in rules.signals
        )
    )
    margin = rules.reach * F.greatest(F.col("q.upper") - F.col("q.lower"), min_iqr)
    return resolved.select(
        "lang", "source", "signal", "q.lower", "q.upper", margin.alias("margin")
    )


def _null_safe_join_key(*columns: str) -> Column:
    """Build a join key that is non-null even when some of the columns are null."""
    return F.to_json(F.struct(*columns)).alias("group")


def _count(stream: Batches) -> Iterator[Columns]:
    for batch in batches.split_by_bytes(stream, _BATCH_BYTES):
        data, offsets = batches.flat_bytes(batch["text"])
        histograms = np.array(
            [np.bincount(text, minlength=256) for text in np.split(data, offsets[1:-1])]
        )
        counts = {
            name: histograms[:, list(codes)].sum(axis=1)
            for name, codes in _CHARACTER_CLASSES.items()
        }
        hashes, word_offsets = words.word_hashes(data, offsets)
        lines_per_doc = [
            list(filter(bytes.strip, text.split(b"\n")))
            for text in batch["text"].to_pylist()
        ]
        counts["n_words"] = np.diff(word_offsets)
        counts["n_lines"] = [len(lines) for lines in lines_per_doc]
        counts["n_dup_lines"] = [
            len(lines) - len(set(lines)) for lines in lines_per_doc
        ]
        counts["n_repeat_words"] = _count_repeated_words(hashes, word_offsets)
        yield {
            name: batch[name]
            for name in ("doc_id", *KEY_COLUMN_NAMES, "lang", "source")
        } | counts


def _count_repeated_words(hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    ngram_hashes, ngram_offsets = words.window_hashes(hashes, offsets, REPEAT_WINDOW)
    ngram_counts = np.diff(ngram_offsets)
    doc_scoped_hashes = ngram_hashes + np.arange(
        len(ngram_counts), dtype=np.uint64
    ).repeat(ngram_counts)
    _, inverse_indices, occurrences = np.unique(
        doc_scoped_hashes, return_inverse=True, return_counts=True
    )
    starts = batches.concat_ranges(offsets[:-1], ngram_counts)[
        occurrences[inverse_indices] > 1
    ]
    is_repeated = np.zeros(len(hashes), bool)
    is_repeated[starts[:, None] + np.arange(REPEAT_WINDOW)] = True
    return batches.count_per_segment(is_repeated, offsets)
