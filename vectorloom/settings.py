"""Job configuration: storage locations, encoder selection and retry policy."""

import os
from collections.abc import Mapping
from dataclasses import dataclass, field
from datetime import UTC, datetime

from vectorloom.encoders import (
    DEFAULT_DIMENSION,
    DEFAULT_MODEL,
    Encoder,
    SentenceModel,
    get_encoder,
)
from vectorloom.entities import BUILT_IN_ENTITIES, Entity

# Each database save is a single transaction, so limit its size to avoid holding locks for long.
ROWS_PER_TRANSACTION = 500_000


@dataclass(frozen=True)
class Files:
    """File storage: tables are loaded from ``<input_folder>/<name>.<input_format>`` and maintained in `output_folder`.

    The input is never modified, and a run re-ingests it if it has changed. `locations` overrides the input path per
    table. JSON is read with the declared columns only, so list any additional ones in `further_columns`.
    """

    input_folder: str
    output_folder: str
    input_format: str = "parquet"
    locations: Mapping[str, str] = field(default_factory=dict)
    further_columns: Mapping[str, str] = field(default_factory=dict)


@dataclass(frozen=True)
class Catalog:
    """Catalog storage: tables in two Spark catalog namespaces. New table data is written under `output_folder`.

    With a `table_format` other than Parquet or ORC, such as Delta Lake or Iceberg, tables are updated by MERGE INTO.
    """

    output_folder: str
    source_schema: str = "sources"
    vector_schema: str = "vectors"
    table_format: str = "parquet"


@dataclass(frozen=True)
class Database:
    """Database storage: tables in two schemas of a JDBC database.

    Vectors are serialized as text. `vector_type` is the SQL type to cast them to, if they are not stored as text.
    `connections` is the maximum number of parallel tasks per table read or write.
    """

    url: str
    user: str | None = None
    password: str | None = field(default=None, repr=False)
    source_schema: str = "sources"
    vector_schema: str = "vectors"
    vector_type: str | None = None
    connections: int = 8

    @property
    def is_postgresql(self) -> bool:
        return self.url.startswith("jdbc:postgresql:")


@dataclass(frozen=True)
class EncodingPolicy:
    """Batch size per model call, maximum attempts per row, and retry delay in seconds."""

    batch_size: int = 32
    max_attempts: int = 3
    retry_delay: float = 5.0

    def __post_init__(self):
        if self.batch_size < 1 or self.max_attempts < 1:
            raise ValueError("batch_size and max_attempts must be at least 1")
        if self.retry_delay < 0:
            raise ValueError("retry_delay must not be negative")


@dataclass(frozen=True)
class Settings:
    """Configuration for a deployment.

    `dimension` is the stored vector dimension; an encoder with a different one is rejected. `table_names` maps
    the library's table names to the deployment's. A refresh saves its progress about every `rows_per_save`
    rows. `run_time` overrides the current time, for reproducible output.

    An entity that has switched models uses its recorded encoder instead of `encoder`. Recorded encoders are resolved
    by name, so only custom encoders need to be listed in `further_encoders`.
    """

    storage: Files | Catalog | Database
    encoder: Encoder | None = SentenceModel()
    dimension: int = DEFAULT_DIMENSION
    policy: EncodingPolicy = EncodingPolicy()
    entities: tuple[Entity, ...] = BUILT_IN_ENTITIES
    table_names: Mapping[str, str] = field(default_factory=dict)
    rows_per_save: int = 50_000_000
    run_time: datetime | None = None
    further_encoders: tuple[Encoder, ...] = ()

    def now(self) -> datetime:
        return self.run_time or datetime.now(UTC)

    def table_name(self, name: str) -> str:
        return self.table_names.get(name, name)

    @classmethod
    def from_environment(cls, env: Mapping[str, str] = os.environ) -> "Settings":
        """Build settings from the environment variables documented in the README."""
        dimension = int(env.get("EMBEDDING_DIM", DEFAULT_DIMENSION))
        storage = _parse_storage_settings(env, dimension)
        rows_per_save = (
            ROWS_PER_TRANSACTION if isinstance(storage, Database) else cls.rows_per_save
        )
        return cls(
            storage=storage,
            encoder=get_encoder(env.get("EMBEDDING_MODEL", DEFAULT_MODEL), dimension),
            dimension=dimension,
            policy=EncodingPolicy(
                batch_size=int(env.get("BATCH_SIZE", EncodingPolicy.batch_size)),
                max_attempts=int(env.get("MAX_RETRIES", EncodingPolicy.max_attempts)),
                retry_delay=float(env.get("RETRY_DELAY", EncodingPolicy.retry_delay)),
            ),
            table_names=_parse_table_names(env),
            rows_per_save=int(env.get("ROWS_PER_SAVE", rows_per_save)),
        )


def _parse_storage_settings(
    env: Mapping[str, str], dimension: int
) -> Files | Catalog | Database:
    schemas = {
        "source_schema": env.get("SOURCE_SCHEMA", Database.source_schema),
        "vector_schema": env.get("VECTOR_SCHEMA", Database.vector_schema),
    }
    if "INPUT_FOLDER" in env:
        if "OUTPUT_FOLDER" not in env:
            raise ValueError("INPUT_FOLDER needs an OUTPUT_FOLDER")
        return Files(
            env["INPUT_FOLDER"],
            env["OUTPUT_FOLDER"],
            env.get("INPUT_FORMAT", "parquet"),
        )
    if "DB_NAME" in env:
        server = f"{env.get('DB_HOST', 'localhost')}:{env.get('DB_PORT', '5432')}"
        return Database(
            url=f"jdbc:postgresql://{server}/{env['DB_NAME']}",
            user=env.get("DB_USER", "postgres"),
            password=env.get("DB_PASSWORD", ""),
            vector_type=f"vector({dimension})",
            **schemas,
        )
    if "OUTPUT_FOLDER" in env:
        return Catalog(
            env["OUTPUT_FOLDER"],
            table_format=env.get("TABLE_FORMAT", "parquet"),
            **schemas,
        )
    raise ValueError(
        "set INPUT_FOLDER for files, DB_NAME for PostgreSQL, or only OUTPUT_FOLDER for a catalog"
    )


def _parse_table_names(env: Mapping[str, str]) -> dict[str, str]:
    """Read per-entity table name overrides, such as COMMENT_TABLE and COMMENT_EMBEDDING_TABLE."""
    names = {}
    for entity in BUILT_IN_ENTITIES:
        prefix = entity.name.removesuffix("s").upper()
        names[entity.table] = env.get(f"{prefix}_TABLE", entity.table)
        names[entity.vector_table] = env.get(
            f"{prefix}_EMBEDDING_TABLE", entity.vector_table
        )
    return names
