"""Incremental maintenance jobs that run between submissions, using state from earlier runs in `output.site_folder`."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from cohort_courier.operators import cohort, updates
from cohort_courier.operators.comparison import find_changed_records
from cohort_courier.plans.exporting import plan_table
from cohort_courier.plans.run import Input, JobContext
from cohort_courier.settings import Settings
from cohort_courier.sources.delimited import simulate_roundtrip
from cohort_courier.sources.workspace import (
    materialise,
    store,
    read_or_empty,
    temporary_tables,
)


def merge_measurements(
    spark: SparkSession, source: Input, settings: Settings
) -> DataFrame:
    """Upsert the source measurements into the site's current table as one batch, and return the updated table."""
    ctx = JobContext(spark, source, settings)
    batch_df = ctx.table("measurement")
    target_table = ctx.site_table(
        "current/measurement.parquet", batch_df.schema, "measurement_id"
    )
    with temporary_tables(spark):
        updates.upsert_batch(target_table, batch_df, updates.MEASUREMENT_PRECEDENCE)
    return target_table.read()


def refresh_subset(
    spark: SparkSession,
    source: Input,
    settings: Settings,
    table: str,
    members: DataFrame | None = None,
) -> DataFrame:
    """Sync a table's persisted subset with a cohort, which defaults to the members of the case-control map.

    The report lists each person in the old or new cohort with their row counts before and after the refresh.
    """
    ctx = JobContext(spark, source, settings)
    source_df = ctx.table(table)
    if members is None:
        members = cohort.members(
            ctx.table("control_map"), settings.cohort.include_controls
        )
    subset_table = ctx.site_table(
        f"standing_subset/{table}.parquet", source_df.schema, "person_id"
    )
    members_path = ctx.site_path(f"standing_members/{table}.parquet")
    old_members = read_or_empty(
        spark, members_path, source_df.select("person_id").schema
    )

    changes_df = materialise(
        updates.get_membership_changes(old_members, members, subset_table.read()),
        "changes",
    )
    with temporary_tables(spark):
        updates.apply_membership_changes(subset_table, source_df, changes_df)
    store(
        changes_df.filter("change_kind != 'left'").to(old_members.schema), members_path
    )

    row_counts_df = (
        subset_table.read().groupBy("person_id").agg(count("*").alias("rows_after"))
    )
    return changes_df.join(row_counts_df, "person_id", "left").fillna(0, "rows_after")


def changes_since_delivery(
    spark: SparkSession, source: Input, settings: Settings, table: str
) -> DataFrame:
    """Return the records a new export of the table would add, remove or change relative to `output.folder`."""
    ctx = JobContext(spark, source, settings)
    current_df = simulate_roundtrip(plan_table(ctx, table).rows, ctx.delivery.dialect)
    return find_changed_records(
        ctx.delivery.file(table).rows(current_df.schema),
        current_df,
        current_df.columns[0],
    )
