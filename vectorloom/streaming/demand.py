"""Hourly change feed metrics: embedding workload and late-arriving changes."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from vectorloom.operators.staging import stage
from vectorloom.sources.store import TableStore
from vectorloom.sources.tables import Table
from vectorloom.streaming.batches import StreamConfig


def get_demand_table(store: TableStore) -> Table:
    """Return the table of hourly metrics maintained by `monitor_demand`."""
    schema = "window_start timestamp, change_count bigint, deletes bigint, to_embed bigint, late bigint"
    return store.result_table("embedding_demand", ["window_start"], schema)


def monitor_demand(
    store: TableStore, changes: DataFrame, stream_config: StreamConfig
) -> StreamingQuery:
    """Maintain counts per UTC hour of changes, deletes, distinct comments to embed, and changes over an hour late.

    Each change produces a change fact and, unless it is a delete, a comment fact. The metrics count each hour's distinct
    facts. The fact table is range-partitioned by hour, so a batch reads and writes only the affected hours, and late
    data is never dropped.
    """
    schema = (
        "window_start timestamp, kind string, key bigint, deletes boolean, late boolean"
    )
    fact_table = store.result_table(
        "embedding_demand_facts", ["window_start", "kind", "key"], schema
    )

    def process_batch(batch_df: DataFrame) -> None:
        batch_facts = stage(_build_demand_facts(batch_df).distinct())
        fact_table.merge(batch_facts.frame, batch_facts.rows)
        facts_by_hour = fact_table.holding(
            batch_facts.frame.select("window_start"), batch_facts.rows
        ).groupBy("window_start")
        metrics = stage(
            facts_by_hour.agg(
                F.count_if(F.col("kind") == "change").alias("change_count"),
                F.count_if("deletes").alias("deletes"),
                F.count_if(F.col("kind") == "comment").alias("to_embed"),
                F.count_if("late").alias("late"),
            )
        )
        get_demand_table(store).merge(metrics.frame, metrics.rows)

    return stream_config.start(changes, process_batch)


def _build_demand_facts(changes: DataFrame) -> DataFrame:
    return changes.selectExpr(
        "timestamp_seconds(floor(unix_micros(changed_at) / 3600000000BD) * 3600) AS window_start",
        """inline(array(
            named_struct('kind', 'change', 'key', change_id, 'deletes', change_type = 'delete',
                         'late', received_at > changed_at + INTERVAL 3600 SECONDS),
            named_struct('kind', 'comment', 'key', IF(change_type = 'delete', NULL, comment_id),
                         'deletes', false, 'late', false)
        ))""",
    ).dropna(subset="key")
