"""Exactly-once micro-batch sinks over versioned tables."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from spokeflow.sources.sinks import VersionedTable


def upsert_by_key(spark: SparkSession, path: str, keys: list[str]) -> Callable[[DataFrame, int], None]:
    """foreachBatch function for update-mode aggregations: rows of the batch replace the
    stored rows with the same key. A batch already committed is skipped."""

    def apply(batch: DataFrame, batch_id: int) -> None:
        table = VersionedTable(spark, path)
        tag = f"batch-{batch_id}"
        if table.has_tag(tag):
            return
        if table.exists():
            kept = table.read().join(batch.select(*keys), keys, "left_anti")
            merged = kept.unionByName(batch)
        else:
            merged = batch
        table.commit(merged, mode="overwrite", tag=tag)

    return apply


def run_until_caught_up(writer, checkpoint: str) -> None:
    """Process everything available now, then stop (restartable from ``checkpoint``)."""
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
