"""Jobs that check a submission for patient privacy risks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from cohort_courier import examples
from cohort_courier.errors import DeliveryError
from cohort_courier.operators import cohort, privacy
from cohort_courier.operators.extracts import EXTRACTS
from cohort_courier.operators.tables import report_per_table
from cohort_courier.plans.exporting import (
    TableExport,
    check_no_completed_delivery,
    write_delivery,
    get_export_tables_among,
    plan_tables,
    run_export,
)
from cohort_courier.plans.inspection import read_delivery_as_text
from cohort_courier.plans.run import Input, JobContext
from cohort_courier.session import run_in_parallel
from cohort_courier.settings import Settings
from cohort_courier.sources.workspace import materialise, create_small_df


def deidentification_audit(
    spark: SparkSession, source: Input, settings: Settings = examples.WITHHOLDING
) -> DataFrame:
    """Export the configured tables and verify that every withheld column is absent or empty in the output files."""
    ctx = JobContext(spark, source, settings)
    check_no_completed_delivery(ctx, instead="audit_delivery")
    run_export(ctx)
    return _audit(ctx)


def audit_delivery(spark: SparkSession, source: Input, settings: Settings) -> DataFrame:
    """Verify that the existing delivery in `output.folder` has no values in withheld columns."""
    return _audit(JobContext(spark, source, settings))


def _audit(ctx: JobContext) -> DataFrame:
    delivered_dfs = read_delivery_as_text(
        ctx.delivery, [name for name in ctx.delivery.tables() if name in EXTRACTS]
    )
    if not delivered_dfs:
        raise DeliveryError(f"{ctx.delivery.folder} holds no built-in table")

    def audit_table(table: str) -> list[privacy.WithheldColumn]:
        return privacy.audit_withheld_columns(
            EXTRACTS[table], ctx.table(table), delivered_dfs[table]
        )

    audits = run_in_parallel(
        ctx.spark, audit_table, delivered_dfs, ctx.settings.output.parallel_tables
    )
    withheld_columns = [
        (table.upper(), column)
        for table, columns in zip(delivered_dfs, audits)
        for column in columns
    ]
    leaked_columns = [
        f"{table}.{column.column_name}"
        for table, column in withheld_columns
        if column.delivered_values
    ]
    if leaked_columns:
        raise DeliveryError(
            f"{ctx.delivery.folder} must not be sent: it has values in {', '.join(leaked_columns)}"
        )
    schema = "table_name string, column_name string, in_header boolean, source_values long, delivered_values long"
    return create_small_df(
        ctx.spark, [(table, *column) for table, column in withheld_columns], schema
    )


def identifier_leaks(
    spark: SparkSession, source: Input, settings: Settings = examples.SITE
) -> DataFrame:
    """Find free text containing the patient's own record number or street address. The report omits both values."""
    tables = JobContext(spark, source, settings).tables(
        [*privacy.FREE_TEXT_COLUMNS, "person", "location"]
    )
    person_df = tables.pop("person")
    location_df = tables.pop("location")
    return privacy.find_leaked_identifiers(tables, person_df, location_df)


def export_without_leaks(
    spark: SparkSession, source: Input, settings: Settings = examples.FREE_TEXT
) -> DataFrame:
    """Export the configured tables, redacting every free-text value that `identifier_leaks` would flag.

    Redaction runs after the site's SQL statements, so it does not affect which records are exported. For each
    file, the report counts all records, the remaining text values and the records whose ids were flagged.
    """
    ctx = JobContext(spark, source, settings)
    text_dfs = ctx.tables(get_export_tables_among(settings, privacy.FREE_TEXT_COLUMNS))
    exports = plan_tables(ctx)
    leaks_df = materialise(
        privacy.find_leaked_identifiers(text_dfs, **ctx.tables(["person", "location"])),
        "leaks",
    )
    leak_ids = {name: privacy.get_ids_with_leaks(name, leaks_df) for name in text_dfs}

    def redact_export(export: TableExport) -> TableExport:
        name = export.name
        return (
            export._replace(
                rows=privacy.redact_leaks(name, export.rows, leak_ids[name])
            )
            if name in leak_ids
            else export
        )

    def summarise_redactions(name: str, df: DataFrame) -> DataFrame:
        has_text = col(privacy.FREE_TEXT_COLUMNS[name]).isNotNull().alias("has_text")
        flagged_df = leak_ids[name].flag(
            df.select(col(f"{name}_id").cast("long"), has_text), "leaks"
        )
        return flagged_df.selectExpr(
            "count(*) AS record_count",
            "count_if(has_text) AS text_count",
            "count_if(leaks) AS blanked_count",
        )

    write_delivery(ctx, [redact_export(export) for export in exports])
    return report_per_table(
        read_delivery_as_text(ctx.delivery, text_dfs), summarise_redactions
    )


def reidentification_risk(
    spark: SparkSession, source: Input, settings: Settings = examples.SITE
) -> DataFrame:
    """Check k-anonymity by counting cohort members per exported combination of gender, birth year and zip."""
    tables = JobContext(spark, source, settings).tables(
        ["person", "location", "control_map"]
    )
    members_df = cohort.members(tables["control_map"], settings.cohort.include_controls)
    cohort_person_df = tables["person"].join(members_df, "person_id", "left_semi")
    return privacy.check_k_anonymity(
        cohort_person_df, tables["location"], settings.cohort.smallest_safe_group
    )
