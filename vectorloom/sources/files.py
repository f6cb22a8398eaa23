"""Tables stored as plain Parquet files, range-partitioned by key with one folder per range.

Spark cannot overwrite a path it is reading, and a partially failed overwrite loses the table. Writes are therefore
copy-on-write: affected ranges go to a new version folder, with a manifest of every range's location. A version becomes
visible only once its commit marker is written, and nothing is ever deleted.
"""

import json
import re
from bisect import bisect_right
from collections.abc import Callable, Sequence
from dataclasses import asdict, dataclass, replace
from functools import lru_cache
from math import ceil

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, StructType, TimestampType

from vectorloom import limits
from vectorloom.operators.joins import can_broadcast, broadcast_if_small, filter_by_keys
from vectorloom.operators.key_ranges import compute_range_bounds, range_index
from vectorloom.operators.merge import merge_rows
from vectorloom.operators.staging import stage
from vectorloom.session import default_option, create_local_df, wait_for_predecessors
from vectorloom.sources import folders, schemas
from vectorloom.sources.store import TableStore
from vectorloom.sources.tables import RowChange, Table

MANIFEST_FILE = "_contents.json"
COMMIT_MARKER = "_PUBLISHED"

# Partition even small tables, so that a small change rewrites only a fraction of the table at any size.
MIN_RANGES = 8
MIN_RANGE_ROWS = 10

# Estimated size of an incoming row, used to decide whether to split its range.
NEW_ROW_BYTES = 1024

# Existing rows are written without a shuffle, unless a full range would end up with more files than this.
MAX_FILES_PER_RANGE = 64

# Concurrent range writers per task in a shuffle-free write. Spark sorts the remaining rows only beyond this limit.
MAX_OPEN_RANGES = 16

_RANGE_COLUMN = "_range"


class ConcurrentWriteError(RuntimeError):
    """Another writer committed first. This write had no effect and can be retried."""


@dataclass(frozen=True)
class DataFiles:
    """An input file or folder in Parquet, ORC or JSON Lines format."""

    path: str
    format: str = "parquet"

    def read(
        self, spark: SparkSession, declared_schema: StructType | None
    ) -> DataFrame:
        """Read all columns, matching by name and validating types. For JSON, read only the declared columns."""
        if self.format != "json":
            actual_schema = _read_schema_cached(spark, self, self.stamp(spark))
            declared_schema = (
                actual_schema
                if declared_schema is None
                else schemas.resolve_read_schema(
                    self.path, actual_schema, declared_schema
                )
            )
        elif declared_schema is None:
            raise schemas.SchemaMismatchError(
                f"{self.path} is JSON, so its columns must be given in `further_columns`"
            )
        return (
            spark.read.format(self.format)
            .option("mode", "FAILFAST")
            .schema(declared_schema)
            .load(self.path)
        )

    def stamp(self, spark: SparkSession) -> str:
        return folders.stamp(spark, self.path)


@lru_cache(maxsize=256)
def _read_schema_cached(
    spark: SparkSession, files: DataFiles, fingerprint: str
) -> StructType:
    """Infer the schema, cached per `fingerprint` because reading a footer triggers a Spark job."""
    return spark.read.format(files.format).load(files.path).schema


@dataclass(frozen=True)
class Manifest:
    """Metadata for one table version. `cuts` holds the range boundaries on the `ranged_by` column.

    `folders` holds each range's location, so it has one more entry than `cuts`. `input` is the fingerprint of the
    most recently ingested input.
    """

    version: int
    schema: dict
    ranged_by: str | None
    cuts: list
    folders: list[str | None]
    input: str | None


class FileTable(Table):
    """A table backed by the latest committed version in `folder`, or by the `initial` files before the first write.

    Reads are plain scans. A merge's cost scales with the affected ranges, and it splits those that have grown.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        key: Sequence[str],
        schema: StructType | str | None = None,
        required: bool = False,
        initial: DataFiles | None = None,
    ):
        super().__init__(spark, key, schema, required)
        self.folder = folder
        self.initial = initial
        self._version_read = None

    def exists(self) -> bool:
        return bool(self.version()) or self._is_delivered()

    def version(self) -> int:
        """Return the latest committed version, or 0 if there is none."""
        newest_first = reversed(self._writes())
        return int(
            next(
                (
                    name
                    for name in newest_first
                    if folders.exists(self.spark, self._path(name, COMMIT_MARKER))
                ),
                0,
            )
        )

    def read_whole(self) -> DataFrame:
        manifest = self._contents()
        self._version_read = manifest.version
        return self._scan(manifest, range(len(manifest.folders)))

    def holding(self, keys: DataFrame, count: int) -> DataFrame:
        manifest = self._contents()
        return filter_by_keys(
            self._scan(manifest, self._touched(manifest, keys)), keys, count
        )

    def replace(self, rows: DataFrame) -> None:
        """Overwrite the table, keeping its range boundaries. Raise if another writer committed since the last read."""
        manifest, version_read, self._version_read = (
            self._contents(),
            self._version_read,
            None,
        )
        if version_read not in (None, manifest.version):
            raise ConcurrentWriteError(f"{self.folder} has changed since it was read")
        self._write(manifest, range(len(manifest.folders)), rows, [], _rebalanced)

    def range_folders(self) -> list[str]:
        """Return the current version's range folders. Any Parquet reader can load the table by reading them all."""
        return [self._path(name) for name in self._contents().folders if name]

    def superseded(self) -> list[str]:
        """Return range folders that are no longer referenced. They can be deleted while no job is using the table."""
        entries = (
            (version_dir, name)
            for version_dir in self._writes()
            for name in folders.list_folder(self.spark, self._path(version_dir))
        )
        return sorted(
            {self._path(*path) for path in entries if path[1].startswith(_RANGE_COLUMN)}
            - set(self.range_folders())
        )

    def newer_input(self) -> str | None:
        """Return the fingerprint of `initial` if it has changed since it was last ingested."""
        manifest = self._contents()
        fingerprint = (
            self.initial.stamp(self.spark)
            if manifest.version and self._is_delivered()
            else None
        )
        return None if fingerprint == manifest.input else fingerprint

    def note_input(self, fingerprint: str) -> None:
        """Record that the input with this fingerprint has been ingested."""
        self._publish(replace(self._contents(), input=fingerprint), self._next_write())

    def merge(self, changes: DataFrame, count: int) -> int:
        """Merge `changes`. Existing rows are not shuffled if clustered by range and the replaced keys can be broadcast."""
        if not count:
            return 0
        manifest = self._contents()
        replaced_keys, max_replaced = self._replaced(
            manifest, changes.select(*self.key), count
        )

        def merge_changes(rows: DataFrame, incoming_df: DataFrame) -> DataFrame:
            return merge_rows(rows, incoming_df, self.key, max_replaced, replaced_keys)

        return self._combine(
            manifest,
            changes,
            count,
            merge_changes,
            rows_stay=can_broadcast(replaced_keys, max_replaced),
        )

    def update(self, keys: DataFrame, count: int, transform: RowChange) -> None:
        """Apply `transform`. Existing rows are not shuffled if clustered by range and `keys` can be broadcast."""
        if count:
            hinted_keys = broadcast_if_small(keys, count)
            rows_stay = can_broadcast(keys, count)
            self._combine(
                self._contents(),
                keys,
                count,
                lambda rows, _: transform(rows, hinted_keys),
                rows_stay,
            )

    def _replaced(
        self, manifest: Manifest, keys: DataFrame, count: int
    ) -> tuple[DataFrame, int]:
        """Return the keys to replace and their count. If too many to broadcast, drop those not yet in the table."""
        if can_broadcast(keys, count) or not can_broadcast(keys, 0):
            return keys, count
        existing_keys = stage(
            filter_by_keys(
                self._scan(manifest, self._touched(manifest, keys)).select(*self.key),
                keys,
                count,
            )
        )
        return existing_keys.frame, existing_keys.rows

    def _rewrite(
        self,
        changes: DataFrame,
        count: int,
        transform: Callable[[DataFrame], DataFrame],
    ) -> int:
        return self._combine(
            self._contents(),
            changes,
            count,
            lambda rows, _: transform(rows),
            rows_stay=False,
        )

    def _combine(
        self,
        manifest: Manifest,
        changes: DataFrame,
        count: int,
        combine: Callable[[DataFrame, DataFrame], DataFrame],
        rows_stay: bool,
    ) -> int:
        """Rewrite the ranges affected by `changes`. `rows_stay` means `combine` does not shuffle existing rows."""
        manifest = replace(manifest, ranged_by=manifest.ranged_by or self.key[0])
        affected_ranges = self._touched(manifest, changes)
        rows = self._scan(manifest, affected_ranges)

        paths = (
            self._paths(manifest, affected_ranges)
            if manifest.version or not self._is_delivered()
            else [self.initial.path]
        )
        stored_bytes = sum(folders.size_in_bytes(self.spark, path) for path in paths)
        estimated_bytes = count * NEW_ROW_BYTES + stored_bytes
        range_bytes = limits.RANGE_BYTES.of(self.spark)
        target_range_count = max(
            ceil(estimated_bytes / range_bytes),
            MIN_RANGES - len(manifest.folders) + len(affected_ranges),
        )
        new_bounds = []
        if target_range_count >= 2 * len(affected_ranges):
            key_dfs = [
                df.select(_range_key(df, manifest.ranged_by)) for df in (rows, changes)
            ]
            new_bounds = compute_range_bounds(
                key_dfs[0].union(key_dfs[1]),
                target_range_count,
                least_rows=MIN_RANGE_ROWS,
            )
        if estimated_bytes <= range_bytes:
            return self._write(
                manifest,
                affected_ranges,
                combine(rows, changes),
                new_bounds,
                _repartition_for_write,
            )

        def assign_ranges(df: DataFrame) -> DataFrame:
            return _with_range_index(
                df, manifest.ranged_by, sorted({*manifest.cuts, *new_bounds})
            )

        if rows_stay and stored_bytes:
            estimated_files = (
                assign_ranges(rows)
                .select(_RANGE_COLUMN, F.spark_partition_id())
                .distinct()
                .count()
            )
            if estimated_files * range_bytes <= MAX_FILES_PER_RANGE * stored_bytes:
                incoming_df = _rebalanced(assign_ranges(changes)).sortWithinPartitions(
                    _RANGE_COLUMN, manifest.ranged_by
                )
                with default_option(
                    rows.sparkSession,
                    "spark.sql.maxConcurrentOutputFileWriters",
                    str(MAX_OPEN_RANGES),
                ):
                    return self._write(
                        manifest,
                        affected_ranges,
                        combine(rows, incoming_df.drop(_RANGE_COLUMN)),
                        new_bounds,
                        None,
                    )
        return self._write(
            manifest, affected_ranges, combine(rows, changes), new_bounds, _rebalanced
        )

    def _write(
        self,
        manifest: Manifest,
        affected_ranges: Sequence[int],
        rows: DataFrame,
        new_bounds: list,
        repartition: Callable[[DataFrame], DataFrame] | None,
    ) -> int:
        """Replace `affected_ranges` with `rows`, splitting the ranges further at `new_bounds`.

        `repartition` shuffles each range into a few partitions, which are then sorted. Without it, rows are written
        unsorted: vectors take many times their on-disk size in memory, so a sort would spill.
        """
        version_dir = self._next_write()
        bounds = sorted({*manifest.cuts, *new_bounds})
        observation = Observation()
        schema = rows.schema.toNullable().jsonValue()
        if bounds:
            output_df = _with_range_index(rows, manifest.ranged_by, bounds)
            if repartition:
                output_df = repartition(output_df).sortWithinPartitions(
                    _RANGE_COLUMN, manifest.ranged_by
                )
            output_df.observe(observation, F.count("*").alias("rows")).write.parquet(
                self._path(version_dir), partitionBy=_RANGE_COLUMN
            )
        else:
            rows.observe(observation, F.count("*").alias("rows")).write.parquet(
                self._path(version_dir, f"{_RANGE_COLUMN}=0")
            )

        written_entries = set(folders.list_folder(self.spark, self._path(version_dir)))
        affected_ranges = set(affected_ranges)
        range_paths = []
        for new_index, old_index in enumerate(
            [0, *(bisect_right(manifest.cuts, bound) for bound in bounds)]
        ):
            new_path = (
                f"{version_dir}/{_RANGE_COLUMN}={new_index}"
                if f"{_RANGE_COLUMN}={new_index}" in written_entries
                else None
            )
            range_paths.append(
                new_path
                if old_index in affected_ranges
                else manifest.folders[old_index]
            )
        self._publish(
            replace(manifest, schema=schema, cuts=bounds, folders=range_paths),
            version_dir,
        )
        return observation.get["rows"]

    def _publish(self, manifest: Manifest, version_dir: str) -> None:
        """Commit `manifest` as the current version. Raise if the table has changed since its base version."""
        manifest_json = json.dumps(asdict(replace(manifest, version=int(version_dir))))
        folders.write_bytes(
            self.spark, self._path(version_dir, MANIFEST_FILE), manifest_json.encode()
        )
        wait_for_predecessors()
        if self.version() != manifest.version:
            raise ConcurrentWriteError(
                f"{self.folder} changed while {version_dir} was being written"
            )
        folders.write_bytes(self.spark, self._path(version_dir, COMMIT_MARKER), b"")
        self._version_read = None

    def _contents(self) -> Manifest:
        if version := self.version():
            return Manifest(
                **json.loads(
                    folders.read_bytes(
                        self.spark, self._path(f"{version:08d}", MANIFEST_FILE)
                    )
                )
            )
        return Manifest(
            0,
            {},
            None,
            [],
            [None],
            self.initial.stamp(self.spark) if self._is_delivered() else None,
        )

    def _touched(self, manifest: Manifest, keys: DataFrame) -> Sequence[int]:
        if not manifest.cuts or manifest.ranged_by not in keys.columns:
            return range(len(manifest.folders))
        index_col = range_index(_range_key(keys, manifest.ranged_by), manifest.cuts)
        return sorted(keys.agg(F.collect_set(index_col)).first()[0])

    def _scan(self, manifest: Manifest, ranges: Sequence[int]) -> DataFrame:
        if manifest.version:
            schema = StructType.fromJson(manifest.schema)
            paths = self._paths(manifest, ranges)
            reader = self.spark.read.schema(schema).option("recursiveFileLookup", True)
            return (
                reader.parquet(*paths)
                if paths
                else create_local_df(self.spark, [], schema)
            )
        if self._is_delivered():
            return self.initial.read(self.spark, self.schema)
        if self.required:
            raise FileNotFoundError(
                f"no table at {self.initial.path if self.initial else self.folder}"
            )
        return self._empty()

    def _is_delivered(self) -> bool:
        return self.initial is not None and folders.exists(
            self.spark, self.initial.path
        )

    def _writes(self) -> list[str]:
        return [
            name
            for name in folders.list_folder(self.spark, self.folder)
            if re.fullmatch(r"\d{8}", name)
        ]

    def _next_write(self) -> str:
        return f"{max(map(int, self._writes()), default=0) + 1:08d}"

    def _paths(self, manifest: Manifest, ranges: Sequence[int]) -> list[str]:
        return [
            self._path(manifest.folders[index])
            for index in ranges
            if manifest.folders[index]
        ]

    def _path(self, *names: str) -> str:
        return "/".join([self.folder, *names])


def _with_range_index(rows: DataFrame, column: str, cuts: list) -> DataFrame:
    return rows.withColumn(_RANGE_COLUMN, range_index(_range_key(rows, column), cuts))


def _rebalanced(df: DataFrame) -> DataFrame:
    return df.hint("rebalance", _RANGE_COLUMN)


def _repartition_for_write(df: DataFrame) -> DataFrame:
    """Repartition by range index. Rebalancing splits skewed ranges, but would coalesce a small write into one task."""
    return df.repartitionById(MIN_RANGES, _RANGE_COLUMN)


def _range_key(rows: DataFrame, column: str) -> Column:
    """Cast a key column to the bigint or string used for range lookup."""
    data_type = rows.schema[column].dataType
    return F.col(column).cast(
        "bigint" if isinstance(data_type, (IntegralType, TimestampType)) else "string"
    )


class FileStore(TableStore):
    """Store implementation for `Files` settings."""

    def source_table(self, name: str, key: Sequence[str] = ()) -> FileTable:
        columns = filter(
            None,
            [
                schemas.SOURCE_SCHEMAS.get(name),
                self.settings.storage.further_columns.get(name),
            ],
        )
        return self._table(
            self.settings.table_name(name),
            key,
            ", ".join(columns) or None,
            required=True,
        )

    def result_table(self, name: str, key: Sequence[str], schema: str) -> FileTable:
        return self._table(name, key, schema, required=False)

    def folder(self, name: str) -> str:
        """Return the output folder for the named table, index or model."""
        return f"{self.settings.storage.output_folder}/{name}"

    def _table(
        self, name: str, key: Sequence[str], schema: str | None, required: bool
    ) -> FileTable:
        storage = self.settings.storage
        path = storage.locations.get(
            name, f"{storage.input_folder}/{name}.{storage.input_format}"
        )
        return FileTable(
            self.spark,
            self.folder(name),
            key,
            schema,
            required,
            DataFiles(path, storage.input_format),
        )
