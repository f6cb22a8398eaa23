"""SparkSession setup and session-level utilities for jobs."""

import io
import threading
import uuid
import weakref
import zipfile
from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache
from pathlib import Path

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from vectorloom.sources import folders

RECOMMENDED_CONFIG = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # With vector columns, the default of 4,096 rows allocates buffers of tens of megabytes and doubles scan time.
    "spark.sql.parquet.columnarReaderBatchSize": "256",
    # A run compiles more classes than the default cache size of 100, and every chunk or batch reuses all of them.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Capturing the Python call site of every expression takes longer than running a small job.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_shipped_contexts = weakref.WeakSet()
_ship_lock = threading.Lock()
_default_ref_counts = Counter()
_defaults_lock = threading.Lock()
_predecessor_events: ContextVar[Sequence[threading.Event]] = ContextVar(
    "earlier_calls", default=()
)


def build_session(
    master: str | None = None, config: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended configuration. The library also works with any other session."""
    builder = SparkSession.builder.appName("vectorloom").config(
        map=RECOMMENDED_CONFIG | (config or {})
    )
    return (builder.master(master) if master else builder).getOrCreate()


@contextmanager
def default_option(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    """Temporarily set a config option unless the user has set it. Unset it when the last thread exits the context."""
    with _defaults_lock:
        if (
            is_managed := (spark, key) in _default_ref_counts
            or spark.conf.get(key, None) is None
        ):
            spark.conf.set(key, value)
            _default_ref_counts[spark, key] += 1
    try:
        yield
    finally:
        if is_managed:
            with _defaults_lock:
                _default_ref_counts[spark, key] -= 1
                if not _default_ref_counts[spark, key]:
                    del _default_ref_counts[spark, key]
                    spark.conf.unset(key)


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by the Python workers, once per application."""
    package_dir = Path(__file__).parent
    with _ship_lock:
        # If the package is not a directory, it was loaded from a --py-files archive that the workers already have.
        if spark.sparkContext in _shipped_contexts or not package_dir.is_dir():
            return
        zip_buffer = io.BytesIO()
        with zipfile.ZipFile(zip_buffer, "w") as archive:
            for module_path in package_dir.rglob("*.py"):
                archive.writestr(
                    module_path.relative_to(package_dir.parent).as_posix(),
                    module_path.read_bytes(),
                )
        zip_path = (
            f"{folders.get_shared_folder(spark)}/vectorloom-{uuid.uuid4().hex}.zip"
        )
        spark.sparkContext.addPyFile(
            folders.write_bytes(spark, zip_path, zip_buffer.getvalue())
        )
        _shipped_contexts.add(spark.sparkContext)


def as_struct(schema: StructType | str) -> StructType:
    return StructType(list(_parse_ddl(schema))) if isinstance(schema, str) else schema


@cache
def _parse_ddl(ddl: str) -> StructType:
    return StructType.fromDDL(ddl)


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame from local rows. Using Arrow avoids a Python worker job each time it is evaluated."""
    struct_type = as_struct(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def run_concurrently(spark: SparkSession, job: Callable, items: Sequence) -> list:
    """Call `job` on each item concurrently so that independent Spark jobs share the cluster.

    Results are returned in the order of `items`. The first error is raised after all calls have finished.
    """
    with ThreadPoolExecutor(max(len(items), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(job), item) for item in items
        ]
    return [future.result() for future in futures]


def run_with_ordered_commits(
    spark: SparkSession, job: Callable, items: Sequence
) -> list:
    """Run jobs like `run_concurrently`, with `wait_for_predecessors` blocking until all earlier jobs have finished.

    Every write calls `wait_for_predecessors` just before committing, so jobs overlap but tables are updated in order.
    """
    done_events = [threading.Event() for _ in items]

    def run_job(index: int):
        _predecessor_events.set(done_events[:index])
        try:
            return job(items[index])
        finally:
            done_events[index].set()

    return run_concurrently(spark, run_job, range(len(items)))


def wait_for_predecessors() -> None:
    for event in _predecessor_events.get():
        event.wait()
