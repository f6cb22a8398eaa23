"""Streaming updates to vector tables. Each batch reads and writes only the affected key ranges."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from vectorloom.entities import COMMENTS, Entity
from vectorloom.operators import embedding
from vectorloom.operators.flags import pending
from vectorloom.operators.joins import broadcast_if_small, union_all
from vectorloom.operators.merge import DELETE_FLAG_COLUMN, build_change_set
from vectorloom.operators.relations import build_text_column
from vectorloom.operators.staging import Staged, stage
from vectorloom.plans import transfer
from vectorloom.plans.changes import CHANGE_ORDER, get_latest_changes
from vectorloom.plans.refresh import log_failed_rows
from vectorloom.plans.texts import with_texts
from vectorloom.sources.store import TableStore
from vectorloom.sources.tables import Table, conform_to_schema
from vectorloom.streaming.batches import StreamConfig


def embed_new_rows(
    store: TableStore, entity: Entity, rows: DataFrame, config: StreamConfig
) -> StreamingQuery:
    """Embed newly loaded source `rows` that are flagged as pending. Each row is expected to arrive once.

    Flags are cleared after the vectors are stored, so a batch refresh reprocesses only the failed rows.
    """

    def process_batch(batch: DataFrame) -> None:
        texts = with_texts(store, entity, batch).select(
            entity.key, "fingerprint", "text"
        )
        encoded = _encode_and_log_failures(store, entity, texts)
        if success_count := encoded.rows - encoded.metrics["failed"]:
            store.save(
                entity, _extract_vectors(store, encoded).drop("text"), success_count
            )

    return config.start(pending(rows), process_batch)


def apply_comment_changes(
    store: TableStore, changes: DataFrame, config: StreamConfig
) -> StreamingQuery:
    """Sync each comment's vector and `change_id` with its latest change, tolerating late and duplicate events.

    The applied changes table also records deletes, so a late edit cannot restore a deleted vector. Changes that
    fail to encode are stored in `unapplied_changes` and retried with every batch and at startup.
    """
    vector_table = store.vector_table(COMMENTS, "change_id bigint")
    applied_schema = "comment_id bigint, changed_at timestamp, change_id bigint"
    applied_table = store.result_table(
        "applied_changes", ["comment_id"], applied_schema
    )
    backlog = store.result_table(
        "unapplied_changes", ["comment_id"], changes.schema.toNullable().toDDL()
    )

    def process_batch(batch: DataFrame) -> DataFrame | None:
        new_changes = _filter_newer_rows(
            stage(get_latest_changes(batch)), applied_table, CHANGE_ORDER
        )
        if not new_changes.rows:
            return None
        texts = new_changes.frame.filter(~F.col(DELETE_FLAG_COLUMN)).select(
            "comment_id", "change_id", build_text_column(COMMENTS)
        )
        encoded = _encode_and_log_failures(
            store, COMMENTS, texts.toDF("id", "change_id", "text"), new_changes.rows
        )
        failed_keys = _get_failed_keys(COMMENTS, encoded)
        success_count = new_changes.rows - encoded.metrics["failed"]
        deleted_keys = new_changes.frame.filter(DELETE_FLAG_COLUMN).select("comment_id")
        vector_table.merge(
            build_change_set(
                _extract_vectors(store, encoded).drop("text"), deleted_keys
            ),
            success_count,
        )
        applied_table.merge(
            new_changes.frame.select("comment_id", *CHANGE_ORDER).join(
                failed_keys, "comment_id", "left_anti"
            ),
            success_count,
        )
        return (
            new_changes.frame.join(failed_keys, "comment_id", "left_semi")
            if encoded.metrics["failed"]
            else None
        )

    return _start_with_backlog(config, changes, process_batch, backlog)


def reembed_linked_rows(
    store: TableStore, entity: Entity, links: DataFrame, config: StreamConfig
) -> StreamingQuery:
    """Re-embed a row and store its `text` whenever a link to it arrives. The entity must have a relation.

    The stream must contain the full history of the link table. Links are stored in a table because streaming state
    would hold all links for a hot key, such as a busy instructor, in a single value. Rows that fail to encode are
    retried with every batch and at startup.
    """
    link_columns = [entity.relation.own_column, entity.relation.related_column]
    vector_table = store.vector_table(entity, "text string")
    link_schema = links.select(*link_columns).schema.toDDL()
    seen_links, backlog = (
        store.result_table(f"{entity.name}_links_{suffix}", link_columns, link_schema)
        for suffix in ("seen", "unapplied")
    )

    def process_batch(batch: DataFrame) -> DataFrame | None:
        staged = stage(batch.distinct())
        if not staged.rows:
            return None
        seen_links.merge(staged.frame, staged.rows)
        entity_keys = staged.frame.select(link_columns[0])
        affected_rows = store.source_rows(
            entity.table, entity_keys.toDF(entity.key), staged.rows
        )
        texts = with_texts(
            store, entity, affected_rows, seen_links.holding(entity_keys, staged.rows)
        ).select(entity.key, "text")
        encoded = _encode_and_log_failures(store, entity, texts, staged.rows)
        vector_table.merge(
            _extract_vectors(store, encoded), encoded.rows - encoded.metrics["failed"]
        )
        failed_keys = _get_failed_keys(entity, encoded).toDF(link_columns[0])
        return (
            staged.frame.join(failed_keys, link_columns[0], "left_semi")
            if encoded.metrics["failed"]
            else None
        )

    return _start_with_backlog(
        config, links.select(*link_columns), process_batch, backlog
    )


def load_imports(
    store: TableStore, imports: DataFrame, config: StreamConfig
) -> StreamingQuery:
    """Upsert each comment's latest valid import, with its `import_id` and `computed_at`, and quarantine invalid rows."""
    vector_table = store.vector_table(
        COMMENTS, "import_id bigint", "computed_at timestamp"
    )

    def process_batch(batch: DataFrame) -> None:
        validated = transfer.validate_imports(store, batch)
        transfer.quarantine_rejected(store, validated.frame)
        latest_imports = stage(
            transfer.get_latest_valid_imports(validated.frame).withColumnRenamed(
                "created_at", "computed_at"
            )
        )
        updates = _filter_newer_rows(
            latest_imports, vector_table, ["computed_at", "import_id"]
        )
        vector_table.merge(
            updates.frame.withColumn("created_at", F.lit(store.settings.now())),
            updates.rows,
        )

    return config.start(imports, process_batch)


def _start_with_backlog(
    config: StreamConfig,
    stream: DataFrame,
    process_batch: Callable[[DataFrame], DataFrame | None],
    backlog: Table,
) -> StreamingQuery:
    """Run `process_batch` on each batch unioned with `backlog`. The failed rows it returns replace the backlog."""

    def process_with_backlog(*batches: DataFrame) -> None:
        backlog_dfs = (
            [backlog.read()]
            if backlog.exists() and not backlog.read().isEmpty()
            else []
        )
        if not batches and not backlog_dfs:
            return
        failed_rows = process_batch(union_all([*batches, *backlog_dfs]))
        if failed_rows is not None or backlog_dfs:
            backlog.replace(
                backlog_dfs[0].limit(0)
                if failed_rows is None
                else failed_rows.select(*backlog.schema.names)
            )

    process_with_backlog()
    return config.start(stream, process_with_backlog)


def _encode_and_log_failures(
    store: TableStore, entity: Entity, texts: DataFrame, row_count: int | None = None
) -> Staged:
    """Encode `texts` and return the staged output. Failed rows are logged so that they do not block the stream."""
    texts = embedding.repartition_for_encoding(
        texts, entity.key, row_count
    ).withColumnRenamed(entity.key, entity.vector_key)
    encoded = embedding.embed(
        texts, store.encoder_for(entity), store.settings.policy, keep_text=True
    )
    result = embedding.stage_encoded(encoded)
    log_failed_rows(store, entity, result)
    return result


def _extract_vectors(store: TableStore, encoded: Staged) -> DataFrame:
    return embedding.split_failures(encoded.frame)[0].withColumn(
        "created_at", F.lit(store.settings.now())
    )


def _get_failed_keys(entity: Entity, encoded: Staged) -> DataFrame:
    keys = embedding.split_failures(encoded.frame)[1].select(entity.vector_key)
    return broadcast_if_small(keys, encoded.metrics["failed"])


def _filter_newer_rows(
    incoming: Staged, table: Table, order_columns: Sequence[str]
) -> Staged:
    """Return the `incoming` rows (one per key) that are absent from `table` or newer by `order_columns`."""
    existing = conform_to_schema(
        table.holding(incoming.frame.select(table.key), incoming.rows), table.schema
    )
    joined = incoming.frame.join(
        existing.select(*table.key, F.struct(*order_columns).alias("_stored")),
        table.key,
        "left",
    )
    return stage(
        joined.filter(
            F.isnull("_stored") | (F.struct(*order_columns) > F.col("_stored"))
        ).drop("_stored")
    )
