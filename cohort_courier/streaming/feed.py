"""Helpers for reading file streams and processing them with `foreachBatch`."""

from __future__ import annotations

from collections.abc import Callable
from contextlib import nullcontext

from pyspark.sql import DataFrame

from cohort_courier.plans.run import JobContext
from cohort_courier.session import session_setting
from cohort_courier.sources.workspace import temporary_tables

BatchHandler = Callable[[DataFrame, int], None]

_STATE_STORE_PARTITIONS = 8


def read_table_stream(ctx: JobContext, table: str) -> DataFrame:
    """Read a source table as a file stream."""
    return ctx.dataset.stream(table, ctx.settings.stream.files_per_batch)


def follow(
    ctx: JobContext,
    checkpoint_name: str,
    stream_df: DataFrame,
    handler: BatchHandler,
    mode: str = "append",
) -> None:
    """Call `handler` on each micro-batch until the input is exhausted or, with `stream.interval`, the query is stopped.

    Spark replays an unfinished batch after a restart, so `handler` must be idempotent.
    The "complete" output mode is meant for small aggregates and uses only a few state store partitions.
    """

    def process_batch_with_cleanup(batch_df: DataFrame, batch_id: int) -> None:
        with temporary_tables(ctx.spark):
            handler(batch_df, batch_id)

    interval = ctx.settings.stream.interval
    writer = stream_df.writeStream.outputMode(mode).option(
        "checkpointLocation", ctx.site_path(f"progress/{checkpoint_name}")
    )
    writer = (
        writer.trigger(processingTime=interval)
        if interval
        else writer.trigger(availableNow=True)
    )
    partition_override = session_setting(
        ctx.spark, "spark.sql.shuffle.partitions", _STATE_STORE_PARTITIONS
    )
    with partition_override if mode == "complete" else nullcontext():
        query = writer.foreachBatch(process_batch_with_cleanup).start()
    try:
        query.awaitTermination()
    finally:
        query.stop()
