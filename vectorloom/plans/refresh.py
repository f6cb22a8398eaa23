"""Incremental refresh: embed an entity's pending rows, store their vectors, and clear their pending flags."""

import logging
from collections.abc import Iterator
from itertools import chain, islice
from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vectorloom.encoders import Encoder
from vectorloom.entities import Entity
from vectorloom.operators import embedding
from vectorloom.operators.flags import pending
from vectorloom.operators.key_ranges import range_filters
from vectorloom.operators.staging import Staged, count_rows, stage
from vectorloom.plans.texts import with_texts
from vectorloom.sources.store import Store

log = logging.getLogger(__name__)


class Refresh:
    """A batched refresh of one entity, with progress counters that remain readable after an exception.

    `found` counts pending rows, `processed` counts rows whose vector was stored, and `failed` counts rows that could
    not be encoded. `written` also includes existing vectors that were rewritten because they share a partition with
    a new one. `stored` holds the vector keys of each saved batch.
    """

    def __init__(self, store: Store, entity: Entity):
        self.store = store
        self.entity = entity
        self.found = self.processed = self.failed = self.written = 0
        self.stored: list[DataFrame] = []
        self._instalments = self._encode_instalments()

    def get_ahead(self) -> None:
        """Eagerly encode the first batch. This modifies no tables, so it can run concurrently with other work."""
        self._instalments = chain(list(islice(self._instalments, 1)), self._instalments)

    def finish(self) -> None:
        """Encode and save the remaining batches sequentially."""
        for batch in self._instalments:
            self.save(batch)
        log.info(
            "%s: found %d, processed %d, failed %d",
            self.entity.name,
            self.found,
            self.processed,
            self.failed,
        )

    def save(self, batch: Staged) -> None:
        """Store the vectors from an encoded batch and log its failed rows."""
        batch = batch.view(
            lambda df: df.withColumnRenamed(self.entity.key, self.entity.vector_key)
        )
        if success_count := batch.rows - batch.metrics["failed"]:
            vectors, _ = embedding.split_failures(batch.frame)
            now = F.lit(self.store.settings.now())
            self.written += self.store.save(
                self.entity, vectors.withColumn("created_at", now), success_count
            )
            self.processed += success_count
            # Stage the previous batch's keys: a view would retain all of its vectors in the checkpoint folder.
            self.stored[-1:] = [stage(keys).frame for keys in self.stored[-1:]]
            self.stored.append(vectors.select(self.entity.vector_key))
        self.failed += log_failed_rows(self.store, self.entity, batch)

    def _encode_instalments(self) -> Iterator[Staged]:
        store, entity = self.store, self.entity
        encoder = store.encoder_for(entity)
        pending_rows = pending(store.source(entity.table))
        self.found = count_rows(pending_rows)
        key_ranges = range_filters(
            pending_rows, entity.key, self.found, store.settings.rows_per_save
        )
        for key_range in key_ranges:
            texts = with_texts(store, entity, pending_rows.filter(key_range)).select(
                entity.key, "fingerprint", "text"
            )
            yield embedding.stage_encoded(
                encode_rows(
                    store, entity, texts, encoder, ceil(self.found / len(key_ranges))
                )
            )


def refresh(store: Store, entity: Entity) -> Refresh:
    """Update the vectors of the entity's pending rows. Nothing is written if no rows are pending.

    A row that cannot be encoded keeps its pending flag and existing vector, and is recorded in the store's failure
    log. Results are saved in batches of about `rows_per_save` rows, so after an interruption the next refresh
    processes only the remaining rows.
    """
    job = Refresh(store, entity)
    job.finish()
    return job


def refresh_distinct_texts(store: Store, entity: Entity) -> DataFrame:
    """Refresh in a single batch and return the deduplicated encoder inputs.

    Returns each distinct pending `text` with its row `count`, `first_key` and `embedding`.
    """
    pending_rows = pending(store.source(entity.table))
    texts = with_texts(store, entity, pending_rows).select(
        entity.key, "fingerprint", "text"
    )
    encoder = store.encoder_for(entity)
    policy = store.settings.policy
    encoded, distinct_texts = embedding.embed_distinct(
        texts, entity.key, encoder, policy, pending_rows.count()
    )
    Refresh(store, entity).save(embedding.stage_encoded(encoded))
    return distinct_texts.select("text", "count", "first_key", "embedding")


def encode_rows(
    store: Store, entity: Entity, texts: DataFrame, encoder: Encoder, row_count: int
) -> DataFrame:
    """Embed approximately `row_count` texts, encoding each distinct text only once if `entity.repetitive` is set."""
    if entity.repetitive:
        return embedding.embed_distinct(
            texts, entity.key, encoder, store.settings.policy, row_count
        )[0]
    return embedding.embed(
        embedding.repartition_for_encoding(texts, entity.key, row_count),
        encoder,
        store.settings.policy,
    )


def log_failed_rows(store: Store, entity: Entity, batch: Staged) -> int:
    """Write rows that could not be encoded to the failure log and return their count."""
    if failed_count := batch.metrics["failed"]:
        log.warning(
            "%s: %d rows failed, for example with %s",
            entity.name,
            failed_count,
            batch.metrics["first_error"],
        )
        failures = embedding.split_failures(batch.frame)[1].select(
            entity.vector_key, "attempts", "error"
        )
        store.log_failures(
            entity,
            failures.withColumn("failed_at", F.lit(store.settings.now())),
            failed_count,
        )
    return failed_count
