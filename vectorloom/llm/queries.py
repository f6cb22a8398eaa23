"""Queries of the form `(spark, data_dir)` that run the corpus operators on full tables with production settings.

`data_dir` contains `documents.parquet`, `pages.parquet` and `benchmark.parquet`. Where an operator returns texts or
token ids, its query returns their digests, which are small enough to compare between runs.
"""

import zlib
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vectorloom.llm import batches, documents, line_dedup
from vectorloom.llm.batches import Batches, Columns
from vectorloom.llm.decontamination import flag_contamination
from vectorloom.llm.main_text import extract_main_text
from vectorloom.llm.near_duplicates import near_duplicate_groups
from vectorloom.llm.packing import pack_documents
from vectorloom.llm.quality import evaluate_quality
from vectorloom.llm.repeated_passages import remove_repeated_passages
from vectorloom.llm.token_counts import count_tokens, split_sentences
from vectorloom.llm.token_files import read_token_files, write_token_files
from vectorloom.llm.tokenizing import Vocabulary
from vectorloom.llm.url_filter import ALLOW, BLOCK, Rule, classify_urls
from vectorloom.sources.folders import new_folder_path

BYTE_VOCABULARY = "byte_bpe_50k.json"
BYTE_END_ID = 0
WORD_VOCABULARY = "word_bpe_49k.json"
WORD_END_ID = 1

URL_RULES = (
    Rule(BLOCK, "net"),
    Rule(ALLOW, "example.net", "/en/"),
    Rule(BLOCK, "example.com", "/de/"),
    Rule(ALLOW, "org", "/fr/"),
)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def repeated_passage_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's byte count in duplicated 200-byte substrings, and a digest of the remaining text."""
    cleaned = remove_repeated_passages(read_table(spark, data_dir, "documents"))
    return cleaned.select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page using `URL_RULES`, falling back to the trust and distrust propagated to its host."""
    return classify_urls(read_table(spark, data_dir, "pages"), URL_RULES)


def token_file_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write compressed token files, read them back, and report each document's offset, length and checksum."""
    output_dir = new_folder_path(spark, "tokens")
    write_token_files(
        read_table(spark, data_dir, "documents"),
        output_dir,
        Vocabulary.load(BYTE_VOCABULARY),
        BYTE_END_ID,
    )
    return read_token_files(spark, output_dir).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's feature counts and whether it meets the thresholds for its language and source."""
    count_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    evaluated = evaluate_quality(read_table(spark, data_dir, "documents"))
    return evaluated.select("doc_id", *count_columns, "base_failed", "kept", "faults")


def page_main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page, removing boilerplate such as menus, notices and comments."""
    return extract_main_text(read_table(spark, data_dir, "pages"))


def sentence_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count tokens per document and sentence. A token spanning two sentences counts for the one it overlaps most."""
    token_counts = count_tokens(
        read_table(spark, data_dir, "documents"),
        split_sentences(),
        Vocabulary.load(BYTE_VOCABULARY),
    )
    return token_counts.select(
        "doc_id",
        "n_tokens",
        "n_crossing",
        F.col("part_tokens").alias("sentence_tokens"),
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark item, either verbatim or with different numbers, names or units."""
    return flag_contamination(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group, using five-word shingles and a similarity threshold of 0.75."""
    return near_duplicate_groups(read_table(spark, data_dir, "documents")).drop(
        *documents.KEY_COLUMN_NAMES
    )


def packed_piece_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack the documents into 2,048-token sequences, and report each packed piece's position and checksum."""
    sequences = pack_documents(
        read_table(spark, data_dir, "documents"),
        Vocabulary.load(WORD_VOCABULARY),
        WORD_END_ID,
    )
    schema = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"
    return batches.map_batches(sequences, _piece_checksums, schema)


def common_line_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate lines shared by five or more documents, and report dropped line counts and cleaned text digests."""
    docs = read_table(spark, data_dir, "documents").select(
        "doc_id", documents.text_or_empty().alias("text")
    )
    bitmaps = line_dedup.build_keep_bitmaps(docs)
    cleaned = line_dedup.apply_bitmaps(docs, bitmaps, "n_lines", "n_dropped")
    return cleaned.select(
        "doc_id",
        F.coalesce("n_lines", F.regexp_count("text", F.lit("\n")) + 1).alias("n_lines"),
        F.coalesce("n_dropped", F.lit(0)).alias("n_dropped"),
        F.sha2("text", 256).alias("kept_sha256"),
    )


COMMON_LINE_REPORT_SQL = r"""
    WITH lines AS (
        SELECT doc_id, unnest(parts) AS line, generate_subscripts(parts, 1) AS position
        FROM (SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS parts FROM documents)),
    keyed AS (
        SELECT *, translate(regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g'),
                            'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS key
        FROM lines),
    common AS (
        SELECT key, max(doc_id) AS keeper FROM keyed WHERE length(key) >= 40
        GROUP BY key HAVING count(DISTINCT doc_id) >= 5)
    SELECT doc_id, count(*) AS n_lines, count(*) FILTER (keeper <> doc_id) AS n_dropped,
           sha256(coalesce(string_agg(line, chr(10) ORDER BY position) FILTER (coalesce(keeper, doc_id) = doc_id), ''))
           AS kept_sha256
    FROM keyed LEFT JOIN common USING (key) GROUP BY doc_id"""


def _piece_checksums(stream: Batches) -> Iterator[Columns]:
    for batch in batches.split_by_bytes(stream, 4 << 20, "input_ids"):
        data, sequence_offsets = batches.flat_bytes(batch["input_ids"])
        id_bytes = batch["id_bytes"][0].as_py()
        token_ids = data.view(f"<u{id_bytes}").astype("<u4")
        pieces, rows = (
            batch["pieces"].flatten(),
            batch["pieces"].value_parent_indices().to_numpy(),
        )
        offsets = batches.lengths_to_offsets(pieces.field("length").to_numpy())
        yield {field.name: pieces.field(field.name) for field in pieces.type} | {
            "ids_crc32": np.array(
                [
                    zlib.crc32(token_ids[start:end])
                    for start, end in pairwise(offsets.tolist())
                ]
            ),
            "sequence_id": batch["sequence_id"].take(rows),
            "offset": offsets[:-1] - sequence_offsets[rows] // id_bytes,
        }
