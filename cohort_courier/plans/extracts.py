"""Jobs that export one part of a submission: a single de-identified table, the counts or the manifest."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cohort_courier import examples
from cohort_courier.errors import DeliveryError
from cohort_courier.operators.tables import count_rows_per_table
from cohort_courier.plans.exporting import (
    check_amendable,
    deliver_table,
    get_export_tables,
    plan_tables,
)
from cohort_courier.plans.run import Input, JobContext
from cohort_courier.settings import Settings
from cohort_courier.sources.delivery import MANIFEST, data_path
from cohort_courier.sources.workspace import materialise, create_small_df


def extract_table(
    spark: SparkSession, source: Input, settings: Settings, table: str
) -> DataFrame:
    """Export one built-in or added table with its row count, and return its rows as they were before serialisation.

    The delivery's other tables and counts are preserved, so a single table can be re-exported after a fix.
    """
    run = JobContext(spark, source, settings)
    if run.is_derived(table):
        run = run.with_tables({table: materialise(run.table(table), table)})
    return deliver_table(run, table)


def extract_person(
    spark: SparkSession, source: Input, settings: Settings = examples.SITE
) -> DataFrame:
    """Export patients, with birth dates truncated to year and month."""
    return extract_table(spark, source, settings, "person")


def extract_observation_period(
    spark: SparkSession, source: Input, settings: Settings = examples.SITE
) -> DataFrame:
    """Export observation periods, the time spans covered by each person's records."""
    return extract_table(spark, source, settings, "observation_period")


def extract_visit_occurrence(
    spark: SparkSession, source: Input, settings: Settings = examples.SITE
) -> DataFrame:
    """Export visits as is, without correcting invalid dates or references."""
    return extract_table(spark, source, settings, "visit_occurrence")


def extract_condition_occurrence(
    spark: SparkSession, source: Input, settings: Settings = examples.SITE
) -> DataFrame:
    """Export diagnoses, without provider, stop reason, visit detail or status source value."""
    return extract_table(spark, source, settings, "condition_occurrence")


def extract_drug_exposure(
    spark: SparkSession, source: Input, settings: Settings = examples.SITE
) -> DataFrame:
    """Export drug exposures, without directions (sig), stop reason, verbatim end date or visit detail."""
    return extract_table(spark, source, settings, "drug_exposure")


def extract_device_exposure(
    spark: SparkSession, source: Input, settings: Settings = examples.SITE
) -> DataFrame:
    """Export device exposures with upper-case column names, without device identifier or visit detail."""
    return extract_table(spark, source, settings, "device_exposure")


def extract_procedure_occurrence(
    spark: SparkSession, source: Input, settings: Settings = examples.SITE
) -> DataFrame:
    """Export procedures, without modifier source value or visit detail."""
    return extract_table(spark, source, settings, "procedure_occurrence")


def extract_measurement(
    spark: SparkSession, source: Input, settings: Settings = examples.SITE
) -> DataFrame:
    """Export laboratory results and vital signs, without visit detail or the raw value, unit and time strings."""
    return extract_table(spark, source, settings, "measurement")


def extract_observation(
    spark: SparkSession, source: Input, settings: Settings = examples.SITE
) -> DataFrame:
    """Export observations with their free text, without visit detail or the unit and qualifier source values."""
    return extract_table(spark, source, settings, "observation")


def extract_death(
    spark: SparkSession, source: Input, settings: Settings = examples.SITE
) -> DataFrame:
    """Export deaths, without the cause source value."""
    return extract_table(spark, source, settings, "death")


def extract_location(
    spark: SparkSession, source: Input, settings: Settings = examples.SITE
) -> DataFrame:
    """Export locations, without street addresses."""
    return extract_table(spark, source, settings, "location")


def extract_care_site(
    spark: SparkSession, source: Input, settings: Settings = examples.SITE
) -> DataFrame:
    """Export care sites, without their location or source values."""
    return extract_table(spark, source, settings, "care_site")


def extract_provider(
    spark: SparkSession, source: Input, settings: Settings = examples.SITE
) -> DataFrame:
    """Export providers, without the names, identifiers and birth years that could identify the site."""
    return extract_table(spark, source, settings, "provider")


def extract_drug_era(
    spark: SparkSession, source: Input, settings: Settings = examples.SITE
) -> DataFrame:
    """Export drug eras, each person's continuous periods of exposure to one drug."""
    return extract_table(spark, source, settings, "drug_era")


def extract_condition_era(
    spark: SparkSession, source: Input, settings: Settings = examples.SITE
) -> DataFrame:
    """Export condition eras, each person's continuous periods with one diagnosis."""
    return extract_table(spark, source, settings, "condition_era")


def manifest(
    spark: SparkSession, source: Input, settings: Settings = examples.SITE
) -> DataFrame:
    """Write MANIFEST.csv and return its one row."""
    run = JobContext(spark, source, settings)
    check_amendable(run)
    manifest_df = spark.createDataFrame(run.manifest().toArrow())
    run.delivery.write_manifest(manifest_df)
    return manifest_df


def manifest_text(
    spark: SparkSession, source: Input, settings: Settings = examples.SHIFTED_UPSTREAM
) -> DataFrame:
    """Write MANIFEST.csv and return the exact text of its header and its record."""
    run = JobContext(spark, source, settings)
    check_amendable(run)
    run.delivery.write_manifest(run.manifest())
    lines = run.delivery.top_file(MANIFEST).removesuffix("\n").split("\n", 1)
    return create_small_df(spark, enumerate(lines, start=1), "line_no int, line string")


def data_counts(
    spark: SparkSession, source: Input, settings: Settings = examples.NOTES
) -> DataFrame:
    """Write DATA_COUNTS.csv: all rows of each listed table's source, whatever its statement lets through."""
    run = JobContext(spark, source, settings)
    check_amendable(run)
    unfinished = [
        data_path(table)
        for table in run.delivery.tables()
        if not run.delivery.is_finished(table)
    ]
    if unfinished:
        raise DeliveryError(
            f"counts would make a stopped export look complete: {', '.join(unfinished)} is unfinished"
        )
    counts_df = count_rows_per_table(run.tables(get_export_tables(settings)))
    count_rows = counts_df.collect()
    actual = {table.lower(): count for table, count in count_rows}
    declared = run.delivery.declared_counts()
    changed = [
        table
        for table in run.delivery.tables()
        if declared.get(table) not in (None, actual.get(table))
    ]
    if changed and not settings.output.amend:
        raise DeliveryError(
            f"the counts of {', '.join(changed)} would change; set output.amend if they should"
        )
    run.delivery.declare(actual)
    return create_small_df(spark, count_rows, counts_df.schema)


def schema_report(
    spark: SparkSession, source: Input, settings: Settings = examples.SITE
) -> DataFrame:
    """List the columns and types of every file in the submission, as a data dictionary for the receiver."""
    rows = [
        (export.name.upper(), position, name.lower(), dtype)
        for export in plan_tables(JobContext(spark, source, settings))
        for position, (name, dtype) in enumerate(export.rows.dtypes, start=1)
    ]
    return create_small_df(
        spark,
        rows,
        "table_name string, position int, column_name string, data_type string",
    )
