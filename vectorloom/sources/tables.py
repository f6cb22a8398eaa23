"""The table interface that jobs use for reads and atomic merges."""

from abc import ABC, abstractmethod
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from vectorloom.operators.joins import broadcast_if_small, filter_by_keys
from vectorloom.operators.merge import merge_rows
from vectorloom.session import as_struct, create_local_df

# Takes table rows and a DataFrame of keys, and returns the rows with only the matching ones modified.
RowChange = Callable[[DataFrame, DataFrame], DataFrame]


class Table(ABC):
    """A table with a unique `key` that supports one writer at a time.

    With a `schema`, a table that is not `required` reads as empty until its first write. Keys and changes are evaluated
    more than once, so stage them if they are expensive to compute.
    """

    def __init__(
        self,
        spark: SparkSession,
        key: Sequence[str],
        schema: StructType | str | None,
        required: bool,
    ):
        self.spark = spark
        self.key = list(key)
        self.schema = None if schema is None else as_struct(schema)
        self.required = required or schema is None

    @abstractmethod
    def exists(self) -> bool:
        """Return whether the table exists in storage."""

    @abstractmethod
    def read_whole(self) -> DataFrame:
        """Read the table with all stored columns. Any data written back must be derived from this."""

    @abstractmethod
    def replace(self, rows: DataFrame) -> None:
        """Overwrite the table with `rows`, which may be derived from the table itself."""

    @abstractmethod
    def _rewrite(
        self,
        changes: DataFrame,
        count: int,
        transform: Callable[[DataFrame], DataFrame],
    ) -> int:
        """Apply `transform` to partitions affected by the `count` rows in `changes`; return the written row count."""

    def read(self) -> DataFrame:
        """Read the declared columns, filling any that are not yet stored with nulls."""
        return conform_to_schema(self.read_whole(), self.schema)

    def holding(self, keys: DataFrame, count: int) -> DataFrame:
        """Return rows matching any of the `count` rows in `keys`, whose columns are a prefix of the table key."""
        return filter_by_keys(self.read_whole(), keys, count)

    def merge(self, changes: DataFrame, count: int) -> int:
        """Apply `count` upserts and deletes with `merge_rows` semantics, and return the number of rows written."""
        return count and self._rewrite(
            changes, count, lambda rows: merge_rows(rows, changes, self.key, count)
        )

    def update(self, keys: DataFrame, count: int, transform: RowChange) -> None:
        """Apply `transform` to the rows matching the `count` distinct `keys`."""
        if count:
            self._rewrite(
                keys,
                count,
                lambda rows: transform(rows, broadcast_if_small(keys, count)),
            )

    def _empty(self) -> DataFrame:
        return create_local_df(self.spark, [], self.schema)


def conform_to_schema(rows: DataFrame, schema: StructType | None) -> DataFrame:
    """Select the columns of `schema` in order, filling missing columns with nulls."""
    if schema is None or rows.columns == schema.names:
        return rows
    missing = {
        field.name: F.lit(None).cast(field.dataType)
        for field in schema
        if field.name not in rows.columns
    }
    return rows.withColumns(missing).select(*schema.names)
