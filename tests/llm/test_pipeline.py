from pathlib import Path

import pytest

import corpus_pipeline
from tests.llm import corpora
from tests.llm.corpora import generate_text
from vectorloom.llm.scratch import Scratch
from vectorloom.session import create_local_df
from vectorloom.sources import folders

BOILERPLATE_LINE = "This line is repeated at the foot of many documents"
BENCHMARK_ITEM = generate_text("item", 20)


def write_tables(spark, folder, rows):
    rows_with_metadata = [
        (doc_id, text, "en", None, len(text or "")) for doc_id, text in rows
    ]
    docs = create_local_df(
        spark,
        rows_with_metadata,
        "doc_id long, text string, lang string, source string, n_chars int",
    )
    corpora.with_conflicting_columns(docs).write.parquet(f"{folder}/documents.parquet")
    create_local_df(
        spark, [(1, BENCHMARK_ITEM)], "item_id long, text string"
    ).write.parquet(f"{folder}/benchmark.parquet")
    return str(folder)


def test_each_stage_reads_previous_stage_output(spark, tmp_path):
    rows = [(i, f"{generate_text(i, 60)}\n{BOILERPLATE_LINE}") for i in range(6)]
    rows += [
        (10, "buy now " * 40),
        (11, generate_text(0, 58)),
        (12, f"{generate_text(12, 40)} {BENCHMARK_ITEM}"),
    ]
    rows += [(13, generate_text(13, 60).replace(" ", "$$ ")), *corpora.edge_case_rows()]
    data_dir = write_tables(spark, tmp_path / "input", rows)
    output_dir = tmp_path / "output"
    sequences = corpus_pipeline.run(spark, data_dir, str(output_dir)).collect()

    stage_dfs = {
        name: spark.read.parquet(f"{output_dir}/{name}/000")
        for name, _ in corpus_pipeline.STAGES[:-1]
    }
    assert all(
        df.dtypes == spark.read.parquet(f"{data_dir}/documents.parquet").dtypes
        for df in stage_dfs.values()
    )
    docs_by_stage = {
        name: {row.doc_id: row for row in df.collect()}
        for name, df in stage_dfs.items()
    }
    clean_ids = {*range(6), 904, 905, 906, None}
    assert (
        set(docs_by_stage["quality_rules"])
        == set(docs_by_stage["line_dedup"])
        == clean_ids | {11, 12}
    )
    assert (
        docs_by_stage["line_dedup"][0].text,
        docs_by_stage["line_dedup"][0].n_chars,
    ) == (generate_text(0, 60), len(generate_text(0, 60)))
    assert docs_by_stage["line_dedup"][5].text.endswith(BOILERPLATE_LINE)
    assert set(docs_by_stage["near_dedup"]) == clean_ids | {12}
    assert (
        set(docs_by_stage["decontamination"])
        == clean_ids
        == {doc_id for row in sequences for doc_id in row.doc_ids}
    )

    # A rerun ignores a newer, incomplete attempt at the last stage and does not recompute the earlier stages.
    (output_dir / "packing" / "001").mkdir()
    assert corpus_pipeline.run(spark, data_dir, str(output_dir)).count() == len(
        sequences
    )
    assert sorted(path.parent.name for path in output_dir.glob("*/00[12]")) == [
        "packing",
        "packing",
    ]


def test_empty_table(spark, tmp_path):
    assert not corpus_pipeline.run(spark, write_tables(spark, tmp_path, [])).collect()


def test_scratch_tables_are_cleaned_up_on_error(spark):
    with pytest.raises(RuntimeError), Scratch(spark) as scratch:
        file, *_ = scratch.save(spark.range(3)).frame.inputFiles()
        assert Path(folders.get_shared_folder(spark)).name in file
        raise RuntimeError
    assert not folders.exists(spark, file)
