"""Pipeline that turns raw documents into packed training sequences.

Each stage takes `(spark, docs, sf_dir)`, where `sf_dir` is the input table directory. Every stage except the last
preserves its input columns, including any extra ones. All stages accept an empty DataFrame.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vectorloom.llm.decontamination import decontaminate
from vectorloom.llm.line_dedup import remove_common_lines
from vectorloom.llm.near_duplicates import drop_near_duplicates
from vectorloom.llm.packing import pack_documents
from vectorloom.llm.quality import filter_by_quality
from vectorloom.llm.queries import WORD_END_ID, WORD_VOCABULARY, read_table
from vectorloom.llm.tokenizing import Vocabulary
from vectorloom.sources import folders


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out low-quality documents, including null and empty texts. A null language or source is allowed."""
    return filter_by_quality(docs)


def line_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines shared by many documents and recompute `n_chars`. Rows are kept even if their text becomes empty."""
    cleaned_df = remove_common_lines(docs)
    if "n_chars" not in docs.columns:
        return cleaned_df
    return cleaned_df.withColumn(
        "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)
    )


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row per near-duplicate group, choosing the lowest id. Texts without words never match other texts."""
    return drop_near_duplicates(docs)


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item from the `benchmark` table. Null and empty texts are kept."""
    return decontaminate(docs, read_table(spark, sf_dir, "benchmark"))


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all rows into sequences of at most 2,048 tokens, each listing its `doc_ids`. Null text counts as empty."""
    sequences_df = pack_documents(docs, Vocabulary.load(WORD_VOCABULARY), WORD_END_ID)
    return sequences_df.withColumn("doc_ids", F.col("pieces.doc_id"))


STAGES = [
    ("quality_rules", quality_rules),
    ("line_dedup", line_dedup),
    ("near_dedup", near_dedup),
    ("decontamination", decontamination),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run `STAGES` on the `documents` table and return the packed sequences.

    Each stage's output is written to its own subdirectory of `output_dir` and read back as the next stage's input.
    `output_dir` defaults to a new directory under `spark.checkpoint.dir`. Rerunning with the same `output_dir`
    resumes after the last completed stage.
    """
    output_dir = output_dir or folders.new_folder_path(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for name, stage_fn in STAGES:
        attempt_dirs = [
            f"{output_dir}/{name}/{attempt}"
            for attempt in folders.list_folder(spark, f"{output_dir}/{name}")
        ]
        if not attempt_dirs or not folders.exists(
            spark, f"{attempt_dirs[-1]}/_SUCCESS"
        ):
            attempt_dirs.append(f"{output_dir}/{name}/{len(attempt_dirs):03}")
            stage_fn(spark, docs, sf_dir).write.parquet(attempt_dirs[-1])
        docs = spark.read.parquet(attempt_dirs[-1])
    return docs
