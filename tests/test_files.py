import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.datasets import collect_sorted_rows
from vectorloom import limits
from vectorloom.session import create_local_df
from vectorloom.sources import files, folders
from vectorloom.sources.files import ConcurrentWriteError, FileTable

SCHEMA = "id bigint, value string"


@pytest.fixture
def table(spark, tmp_path):
    file_table = FileTable(spark, str(tmp_path / "table"), ["id"], SCHEMA)
    file_table.replace(spark.range(100).withColumn("value", F.lit("old")))
    return file_table


def create_changes_df(table, **values):
    """Build a DataFrame of changes: `k1="a"` upserts key 1, and `k1=None` deletes it."""
    rows = [(int(name[1:]), value, value is None) for name, value in values.items()]
    return create_local_df(table.spark, rows, f"{SCHEMA}, _removed boolean")


def read_table_as_dict(table):
    rows = collect_sorted_rows(table.read())
    assert rows == collect_sorted_rows(table.read_whole()) and len(rows) == len(
        dict(rows)
    )
    return dict(rows)


def test_missing_table_is_empty_unless_required(spark, tmp_path):
    assert FileTable(spark, str(tmp_path), ["id"], SCHEMA).read().dtypes == [
        ("id", "bigint"),
        ("value", "string"),
    ]
    with pytest.raises(FileNotFoundError):
        FileTable(spark, str(tmp_path), ["id"], SCHEMA, required=True).read()


def test_merge_is_idempotent(table, either_plan):
    for _ in range(2):
        table.merge(
            create_changes_df(table, k0=None, k1="new", k100="added", k404=None), 4
        )
        assert read_table_as_dict(table) == dict.fromkeys(range(1, 100), "old") | {
            1: "new",
            100: "added",
        }


def test_merge_rewrites_only_affected_ranges(table):
    assert table.merge(create_changes_df(table, k0="first"), 1) == 100
    before = table.range_folders()
    assert table.merge(create_changes_df(table, k1=None, k500="added"), 2) <= 30
    after = table.range_folders()
    assert len(before) == len(after) == files.MIN_RANGES
    assert [old == new for old, new in zip(before, after)] == [
        False,
        *[True] * 6,
        False,
    ]
    assert set(table.superseded()) >= {before[0], before[-1]}
    assert read_table_as_dict(table) == dict.fromkeys(range(2, 100), "old") | {
        0: "first",
        500: "added",
    }


def test_range_folders_are_readable_as_plain_parquet(table):
    for changes in (
        {"k0": None, "k1": None},
        {"k1": "back", "k70": "first"},
        {"k70": "second"},
    ):
        table.merge(create_changes_df(table, **changes), len(changes))
    rows = [
        row
        for folder in table.range_folders()
        for row in pq.read_table(folder, partitioning=None).to_pylist()
    ]
    assert sorted(tuple(row.values()) for row in rows) == sorted(
        read_table_as_dict(table).items()
    )


def test_oversized_range_is_split_and_empty_range_has_no_folder(table, configure):
    table.merge(table.spark.range(50).withColumn("_removed", F.lit(True)), 50)
    configure({limits.RANGE_BYTES.key: 100_000})
    before = table.range_folders()
    table.merge(table.spark.range(100, 2000).withColumn("value", F.lit("new")), 1900)
    assert len(before) < files.MIN_RANGES and set(before[:-1]) < set(
        table.range_folders()
    )
    assert len(table.range_folders()) > 15
    assert read_table_as_dict(table) == dict.fromkeys(
        range(50, 100), "old"
    ) | dict.fromkeys(range(100, 2000), "new")


@pytest.mark.parametrize(
    "key",
    ["id", "concat('é', id)", "timestamp_millis(id * 400)", "date_from_unix_date(id)"],
)
def test_key_lookup_prunes_unrelated_ranges(spark, tmp_path, key):
    df = spark.range(200).selectExpr(f"{key} AS key", "id AS value")
    table = FileTable(spark, str(tmp_path), ["key"], df.schema)
    table.merge(df, 200)
    matched_df = table.holding(df.filter("id = 77").select("key"), 1)
    assert [row.value for row in matched_df.collect()] == [77] and len(
        matched_df.inputFiles()
    ) == 1


def test_failed_write_leaves_table_unchanged(table):
    with pytest.raises(Exception, match="disk full"):
        table.replace(
            table.read().withColumn(
                "value", F.expr("IF(id = 99, raise_error('disk full'), '')")
            )
        )
    assert read_table_as_dict(table) == dict.fromkeys(range(100), "old")
    table.merge(create_changes_df(table, k1="new"), 1)
    assert read_table_as_dict(table)[1] == "new"


def test_rejects_write_based_on_stale_read(table):
    stale_df = table.read_whole()
    FileTable(table.spark, table.folder, ["id"], SCHEMA).merge(
        create_changes_df(table, k1="theirs"), 1
    )
    with pytest.raises(ConcurrentWriteError):
        table.replace(stale_df)
    table.merge(create_changes_df(table, k2="ours"), 1)
    assert read_table_as_dict(table) == dict.fromkeys(range(100), "old") | {
        1: "theirs",
        2: "ours",
    }


def test_reads_have_snapshot_isolation(table):
    snapshot_df = table.read()
    table.replace(snapshot_df.limit(0))
    assert (snapshot_df.count(), table.read().count()) == (100, 0)


def test_working_folders_are_under_shared_folder(spark):
    shared_folder = spark.conf.get(
        "spark.checkpoint.dir", None
    ) or folders.get_shared_folder(spark)
    first = folders.new_folder_path(spark, "test")
    second = folders.new_folder_path(spark, "test")
    assert first != second and shared_folder.rstrip("/") in first


@pytest.fixture
def rebalanced(monkeypatch):
    """Record the number of rows shuffled by each large write."""
    row_counts = []
    original_rebalance = files._rebalanced

    def count_and_rebalance(df):
        row_counts.append(df.count())
        return original_rebalance(df)

    monkeypatch.setattr(files, "_rebalanced", count_and_rebalance)
    return row_counts


def create_table_with_initial_rows(df, folder):
    df.withColumn("value", F.lit("old")).write.parquet(str(folder / "delivered"))
    initial_files = files.DataFiles(str(folder / "delivered"))
    return FileTable(
        df.sparkSession, str(folder / "table"), ["id"], SCHEMA, initial=initial_files
    )


def test_large_merge_shuffles_only_changed_rows(spark, tmp_path, configure, rebalanced):
    configure({limits.RANGE_BYTES.key: 10_000})
    table = create_table_with_initial_rows(spark.range(4000, numPartitions=4), tmp_path)
    assert (
        table.merge(create_changes_df(table, k0=None, k2000="new", k9000="added"), 3)
        == 4000
    )
    assert rebalanced == [3]
    assert read_table_as_dict(table) == dict.fromkeys(range(1, 4000), "old") | {
        2000: "new",
        9000: "added",
    }


def test_unsorted_initial_data_is_rebalanced_to_avoid_small_files(
    spark, tmp_path, configure, rebalanced, monkeypatch
):
    configure({limits.RANGE_BYTES.key: 10_000, "spark.sql.files.minPartitionNum": 4})
    monkeypatch.setattr(files, "MAX_FILES_PER_RANGE", 10)
    sorted_df = spark.range(4000, numPartitions=4)
    for name, df in {
        "in_order": sorted_df,
        "scattered": sorted_df.repartition(4),
    }.items():
        table = create_table_with_initial_rows(df, tmp_path / name)
        table.merge(create_changes_df(table, k7="new"), 1)
        assert read_table_as_dict(table) == dict.fromkeys(range(4000), "old") | {
            7: "new"
        }
    assert rebalanced == [1, 4000]


def test_large_merges_from_two_writers_do_not_lose_updates(
    spark, tmp_path, configure, rebalanced
):
    configure({limits.RANGE_BYTES.key: 3000})
    table = create_table_with_initial_rows(spark.range(4000, numPartitions=4), tmp_path)
    other_writer = FileTable(spark, table.folder, ["id"], SCHEMA, initial=table.initial)
    other_writer.merge(create_changes_df(table, k1="theirs", k2="theirs"), 2)
    table.merge(create_changes_df(table, k2="ours", k3999="ours"), 2)
    assert rebalanced == [2, 2]
    assert read_table_as_dict(table) == dict.fromkeys(range(4000), "old") | {
        1: "theirs",
        2: "ours",
        3999: "ours",
    }


def test_batches_spanning_all_ranges_do_not_shuffle_existing_rows(
    spark, tmp_path, configure, rebalanced
):
    configure({limits.RANGE_BYTES.key: 20_000})
    table = create_table_with_initial_rows(spark.range(4000, numPartitions=4), tmp_path)
    for batch in range(3):
        table.merge(spark.range(batch, 4000, 200).withColumn("value", F.lit("new")), 20)
    assert rebalanced == [20, 20, 20]
    assert read_table_as_dict(table) == {
        key: "new" if key % 200 < 3 else "old" for key in range(4000)
    }


def test_large_merge_does_not_sort_existing_rows(spark, tmp_path, configure):
    configure({limits.RANGE_BYTES.key: 10_000})
    table = create_table_with_initial_rows(
        spark.range(3999, -1, -1, numPartitions=4), tmp_path
    )
    table.merge(create_changes_df(table, k0=None), 1)
    keys_per_file = [
        pq.read_table(path, partitioning=None)["id"].to_pylist()
        for path in table.read().inputFiles()
    ]
    assert all(keys == sorted(keys, reverse=True) for keys in keys_per_file)
    assert read_table_as_dict(table) == dict.fromkeys(range(1, 4000), "old")
    assert spark.conf.get("spark.sql.maxConcurrentOutputFileWriters", None) is None


def test_bulk_upsert_does_not_shuffle_existing_rows(
    spark, tmp_path, configure, rebalanced, monkeypatch
):
    configure({limits.RANGE_BYTES.key: 10_000, limits.BROADCAST_BYTES.key: 1000})
    monkeypatch.setattr(files, "NEW_ROW_BYTES", 8)
    table = create_table_with_initial_rows(spark.range(4000, numPartitions=4), tmp_path)
    table.merge(spark.range(3990, 4190).withColumn("value", F.lit("new")), 200)
    assert rebalanced == [200]
    assert read_table_as_dict(table) == dict.fromkeys(
        range(3990), "old"
    ) | dict.fromkeys(range(3990, 4190), "new")


def test_large_table_update_does_not_shuffle_existing_rows(
    spark, tmp_path, configure, rebalanced
):
    def update_matched_rows(existing_df, keys_df):
        return existing_df.join(keys_df, "id", "left").selectExpr(
            "id", "IF(seen IS NULL, value, 'new') AS value"
        )

    configure({limits.RANGE_BYTES.key: 20_000})
    table = create_table_with_initial_rows(spark.range(4000, numPartitions=4), tmp_path)
    for batch in range(2):
        table.update(
            spark.range(batch, 4000, 200).withColumn("seen", F.lit(1)),
            20,
            update_matched_rows,
        )
    assert all(count <= 20 for count in rebalanced)
    assert read_table_as_dict(table) == {
        key: "new" if key % 200 < 2 else "old" for key in range(4000)
    }
