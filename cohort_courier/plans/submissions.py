"""Jobs that export a full submission from the warehouse tables."""

from __future__ import annotations

import dataclasses

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit

from cohort_courier import examples
from cohort_courier.errors import SettingsError
from cohort_courier.functions.text import quoted
from cohort_courier.functions.times import utc_date
from cohort_courier.model import EVENT_TABLES, column_types
from cohort_courier.operators.extracts import EXTRACTS
from cohort_courier.operators.privacy import shift_dates
from cohort_courier.operators.quarantine import triage
from cohort_courier.operators.tables import (
    has_column,
    report_per_table,
    count_rows_per_table,
)
from cohort_courier.plans.exporting import (
    write_delivery,
    deliver_table,
    get_export_tables_among,
    get_export_tables,
    plan_table,
    plan_tables,
    run_export,
)
from cohort_courier.plans.inspection import read_delivery_as_text, build_file_inventory
from cohort_courier.plans.run import Input, JobContext, get_table_choice
from cohort_courier.settings import Settings
from cohort_courier.sources.workspace import create_small_df, store


def export_submission(
    spark: SparkSession, source: Input, settings: Settings = examples.ALL_TABLES
) -> DataFrame:
    """Write the de-identified tables, their row counts and the manifest, and return the file inventory."""
    ctx = JobContext(spark, source, settings)
    run_export(ctx)
    return build_file_inventory(ctx.delivery)


def export_with_added_tables(
    spark: SparkSession, source: Input, settings: Settings = examples.ADDED_TABLES
) -> DataFrame:
    """Write a submission including the site's custom tables, and report how many rows their SQL statements return."""
    results = run_export(JobContext(spark, source, settings))
    rows = [
        (
            position,
            name.upper(),
            "built_in" if name in EXTRACTS else "added",
            result.declared_count,
            result.record_count,
        )
        for position, (name, result) in enumerate(results.items(), start=1)
    ]
    schema = "position int, table_name string, origin string, declared_count long, record_count long"
    return create_small_df(spark, rows, schema)


def export_compatible_tables(
    spark: SparkSession, source: Input, settings: Settings = examples.SITE
) -> DataFrame:
    """Export built-in tables with compatible source schemas, and report the first mismatch for each skipped table."""
    ctx = JobContext(spark, source, settings)
    source_dfs = ctx.tables(settings.tables.built_in)
    schema_mismatches = {
        name: EXTRACTS[name].misfits(df.schema) for name, df in source_dfs.items()
    }
    results = write_delivery(
        ctx,
        [plan_table(ctx, name) for name in source_dfs if not schema_mismatches[name]],
    )
    rows = [
        (
            (name.upper(), *issues[0], None)
            if issues
            else (name.upper(), "exported", None, results[name].record_count)
        )
        for name, issues in schema_mismatches.items()
    ]
    return create_small_df(
        spark,
        rows,
        "table_name string, status string, column_name string, record_count long",
    )


def export_to_update_date(
    spark: SparkSession, source: Input, settings: Settings = examples.EVENTS_ONLY
) -> DataFrame:
    """Export rows up to the manifest's update date, and count those deferred to the next submission.

    Each configured table is filtered on its first date column, if any. Derived tables use the filtered events.
    """
    ctx, names = JobContext(spark, source, settings), get_export_tables(settings)
    update_date = lit(settings.schedule.update_date)
    input_tables = list(
        dict.fromkeys(table for name in names for table in ctx.inputs_of(name))
    )
    date_columns, deferred_dfs = {}, {}
    for stage in (input_tables, [name for name in names if ctx.is_derived(name)]):
        for name, df in ctx.tables(stage).items():
            if column := _find_date_column(name, df):
                after_cutoff = (
                    col(quoted(column)).try_cast("date") > update_date
                ).eqNullSafe(True)
                ctx, date_columns[name], deferred_dfs[name] = (
                    ctx.with_tables({name: df.filter(~after_cutoff)}),
                    column,
                    df.filter(after_cutoff),
                )
    filtered_tables = [name for name in names if name in date_columns]
    if not filtered_tables:
        raise SettingsError("this job needs a listed table that has a date")
    run_export(ctx)

    def summarise_table(name: str, rows: DataFrame) -> DataFrame:
        event_date = (
            col(quoted(date_columns[name]))
            if has_column(rows, date_columns[name])
            else lit(None)
        )
        return rows.agg(
            count("*").alias("record_count"),
            F.max(event_date.try_cast("date")).alias("last_date"),
        )

    return (
        report_per_table(
            read_delivery_as_text(ctx.delivery, filtered_tables), summarise_table
        )
        .join(
            count_rows_per_table(
                {name: deferred_dfs[name] for name in filtered_tables}, "held_count"
            ),
            "table_name",
        )
        .select(
            "table_name",
            update_date.alias("update_date"),
            "record_count",
            "held_count",
            "last_date",
        )
    )


def _find_date_column(table: str, rows: DataFrame) -> str | None:
    """Return the event start column: the first date column or, for a custom table without one, the first timestamp."""
    dtypes = column_types(table) if table in EXTRACTS else dict(rows.dtypes)
    date_columns = [
        name
        for name, dtype in dtypes.items()
        if dtype == "date" or name.lower().endswith("_date")
    ]
    timestamp_columns = [
        name
        for name, dtype in dtypes.items()
        if dtype.startswith("timestamp") and table not in EXTRACTS
    ]
    return next(iter(date_columns + timestamp_columns), None)


def export_date_shifted(
    spark: SparkSession, source: Input, settings: Settings = examples.DATE_SHIFT
) -> DataFrame:
    """Export with each person's dates shifted by a secret number of days, and declare date shifting in the manifest.

    The report lists each event's original and shifted date. It reveals the offsets and must not leave the site.
    """
    secret = settings.date_shift.reveal_secret()
    max_days = settings.date_shift.max_days
    ctx = JobContext(
        spark,
        source,
        dataclasses.replace(settings, site=settings.site.shifted_by(max_days)),
    )
    event_tables = get_export_tables_among(settings, EVENT_TABLES)
    exports = plan_tables(ctx)
    write_delivery(
        ctx,
        [
            table._replace(rows=shift_dates(table.rows, secret, max_days))
            for table in exports
        ],
    )

    def build_shift_report(name: str, rows: DataFrame) -> DataFrame:
        event = EVENT_TABLES[name]
        event_date = expr(utc_date(event.date))
        shifted_df = shift_dates(
            rows.withColumn("source_date", event_date),
            secret,
            max_days,
            keep=("source_date",),
        )
        return shifted_df.select(
            col(event.id).alias("row_id"),
            "person_id",
            "source_date",
            event_date.alias("shifted_date"),
        )

    return report_per_table(
        {table.name: table.rows for table in exports if table.name in event_tables},
        build_shift_report,
    )


def export_with_quarantine(
    spark: SparkSession,
    source: Input,
    settings: Settings = examples.SITE,
    table: str = "measurement",
) -> DataFrame:
    """Export an event table's valid rows and quarantine the invalid ones, with their status, in the site folder."""
    ctx = JobContext(spark, source, settings)
    event = get_table_choice(table, EVENT_TABLES)
    valid_df, invalid_df = triage(
        ctx.table(table), event, ctx.table("person"), settings.schedule.run_date
    )
    quarantine_df = store(invalid_df, ctx.site_path(f"quarantine/{table}.parquet"))
    deliver_table(ctx.with_tables({table: valid_df}), table)
    return valid_df.unionByName(quarantine_df).select(
        event.id, "person_id", event.date, "status"
    )
