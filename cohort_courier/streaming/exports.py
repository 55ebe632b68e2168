"""Streaming jobs that incrementally update a delivered table and a submission's row counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from cohort_courier import examples
from cohort_courier.errors import DeliveryError
from cohort_courier.model import EVENT_TABLES
from cohort_courier.operators.extracts import EXTRACTS
from cohort_courier.operators.tables import union_event_tables
from cohort_courier.plans.exporting import check_amendable
from cohort_courier.plans.run import Input, JobContext, get_table_choice
from cohort_courier.settings import Settings
from cohort_courier.sources import delimited
from cohort_courier.sources.workspace import read_or_empty
from cohort_courier.streaming.feed import read_table_stream, follow


def stream_export(
    spark: SparkSession, source: Input, settings: Settings, table: str
) -> DataFrame:
    """De-identify a built-in table's incoming rows, append them to the delivery, and return the table as read back.

    Each micro-batch writes its own folder of part files, so a retry overwrites the previous attempt. The table's
    declared row count is invalidated, since more rows are about to be appended.
    """
    ctx = JobContext(spark, source, settings.changed("output", single_files=False))
    check_amendable(ctx)
    delivery = ctx.delivery
    path = ctx.delivery.path(table)
    checkpoint_name = f"export_{table}"
    stream_df = get_table_choice(table, EXTRACTS).apply(
        read_table_stream(ctx, table), settings.tables.on_bad_time
    )
    has_records = any(
        name != delimited.HEADER_PART_FILE for name in delivery.storage.names(path)
    )
    if has_records and not delivery.storage.exists(
        ctx.site_path(f"progress/{checkpoint_name}")
    ):
        raise DeliveryError(f"{path} holds records that this stream did not write")
    delivery.begin_table(table)
    delimited.write_header(stream_df, path, delivery.dialect)

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        delimited.csv_writer(batch_df, delivery.dialect).save(
            f"{path}/load-{batch_id:010d}"
        )

    follow(ctx, checkpoint_name, stream_df, write_batch)
    return delivery.file(table).rows(stream_df.schema)


def stream_export_measurement(
    spark: SparkSession, source: Input, settings: Settings = examples.SITE
) -> DataFrame:
    """Append incoming measurements to the delivery, avoiding a full re-export of the largest table."""
    return stream_export(spark, source, settings, "measurement")


def stream_data_counts(
    spark: SparkSession, source: Input, settings: Settings = examples.SITE
) -> DataFrame:
    """Maintain daily row counts for each event table, so that counts are available for any update date.

    The state is only one count per table and calendar day, so each micro-batch overwrites the full result.
    """
    ctx = JobContext(spark, source, settings)
    path = ctx.site_path("daily_counts.parquet")
    events_df = union_event_tables(
        {table: read_table_stream(ctx, table) for table in EVENT_TABLES}
    )
    counts_df = events_df.groupBy("table_name", "event_date").agg(
        count("*").alias("row_count")
    )
    follow(
        ctx,
        "daily_counts",
        counts_df,
        lambda batch_df, _: batch_df.write.parquet(path, "overwrite"),
        "complete",
    )
    return read_or_empty(spark, path, counts_df.schema)
