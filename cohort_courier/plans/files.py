"""Jobs that write delivery files and verify their layout, raw text and contents."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit

from cohort_courier import examples
from cohort_courier.errors import DeliveryError, SettingsError
from cohort_courier.functions.text import quoted
from cohort_courier.model import SCHEMAS, column_types
from cohort_courier.operators.comparison import find_mismatched_records, verify_file
from cohort_courier.operators.extracts import EXTRACTS
from cohort_courier.operators.id_sets import id_counts
from cohort_courier.operators.profiles import count_format_losses
from cohort_courier.operators.tables import report_per_table
from cohort_courier.plans.exporting import (
    TableExport,
    check_amendable,
    check_no_completed_delivery,
    write_delivery,
    deliver_table,
    plan_table,
    plan_tables,
)
from cohort_courier.plans.inspection import build_file_inventory
from cohort_courier.plans.run import Input, JobContext, get_table_choice
from cohort_courier.session import run_in_parallel
from cohort_courier.settings import Settings
from cohort_courier.sources.delivery import data_path
from cohort_courier.sources.loading import load_file
from cohort_courier.sources.volumes import write_volumes
from cohort_courier.sources.workspace import create_small_df

log = logging.getLogger(__name__)


def compose_measurement_file(
    spark: SparkSession, source: Input, settings: Settings = examples.SITE
) -> DataFrame:
    """Export measurement, the largest table, as one file concatenated from parts, and profile that file."""
    run = JobContext(spark, source, settings.changed("output", single_files=True))
    deliver_table(run, "measurement")
    file = run.delivery.file("measurement")
    records = file.records_with_ids("id").withColumn(
        "is_header", col("record") == file.header
    )
    return id_counts(records, "id", stray_headers="is_header").select(
        lit(data_path("measurement")).alias("path"),
        lit(file.header).alias("header"),
        expr("1 + stray_headers AS header_count"),
        expr("row_count - stray_headers AS record_count"),
        "id_count",
        "lowest_id",
        "highest_id",
        lit(run.delivery.storage.summary(file.path).byte_count)
        .cast("long")
        .alias("byte_count"),
    )


def export_bounded_files(
    spark: SparkSession,
    source: Input,
    settings: Settings = examples.SMALL_FILES,
    table: str = "measurement",
) -> DataFrame:
    """Export a table as files of at most `output.max_records` records in id order, and return the file index."""
    run = JobContext(spark, source, settings)
    check_amendable(run)
    df = plan_table(run, table).rows
    return write_volumes(
        run.delivery, table, df, df.columns[0], settings.output.max_records
    )


def visit_record_text(
    spark: SparkSession, source: Input, settings: Settings = examples.SITE
) -> DataFrame:
    """Export the visits and return the raw text of each record."""
    run = JobContext(spark, source, settings)
    deliver_table(run, "visit_occurrence")
    return run.delivery.file("visit_occurrence").records_with_ids("visit_occurrence_id")


def roundtrip_table(
    spark: SparkSession, source: Input, settings: Settings, table: str
) -> DataFrame:
    """Export a table and read it back as typed rows, as the receiver will see them."""
    run = JobContext(spark, source, settings)
    df = deliver_table(run, table)
    return run.delivery.file(table).rows(df.schema)


def roundtrip_observation(
    spark: SparkSession, source: Input, settings: Settings = examples.SITE
) -> DataFrame:
    """Round-trip the observations, whose free text is the hardest case for the file format."""
    return roundtrip_table(spark, source, settings, "observation")


def roundtrip_note(
    spark: SparkSession, source: Input, settings: Settings = examples.VERBATIM_NOTES
) -> DataFrame:
    """Round-trip the notes; their text is preserved when quotes are escaped by doubling."""
    return roundtrip_table(spark, source, settings, "note")


def format_loss_report(
    spark: SparkSession, source: Input, settings: Settings = examples.CORE_TABLES
) -> DataFrame:
    """Count, before exporting, the configured tables' strings and timestamps that the site's format will alter."""
    run = JobContext(spark, source, settings)
    tables_to_check = {}
    for name, df, *_ in plan_tables(run):
        model_types = column_types(name) if name in EXTRACTS else {}
        # Withheld columns are always empty, and the data model's date columns have no fractional seconds to lose.
        lossless = [
            column
            for column, dtype in model_types.items()
            if dtype == "date" or column in EXTRACTS[name].withheld
        ]
        columns = [
            col(quoted(column)).cast(dtype.removesuffix("_ntz"))
            for column, dtype in df.dtypes
            if dtype.startswith(("string", "timestamp"))
            and column.lower() not in lossless
        ]
        if columns:
            tables_to_check[name] = df.select(columns)
    if not tables_to_check:
        raise SettingsError("this job needs a listed table that has texts or datetimes")
    return report_per_table(
        tables_to_check,
        lambda _, df: count_format_losses(df, run.delivery.dialect.trims),
    )


def verify_delivery(
    spark: SparkSession, source: Input, settings: Settings = examples.REHEARSAL
) -> DataFrame:
    """Export the configured tables, then read every file back and compare its records with the extract."""
    run = JobContext(spark, source, settings)
    check_no_completed_delivery(run, instead="recheck_delivery")
    exports = plan_tables(run)
    write_delivery(run, exports)
    return _verify_exports(run, exports)


def describe_delivery(
    spark: SparkSession, source: Input, settings: Settings
) -> DataFrame:
    """List the files in `output.folder` with actual and declared row counts. Raise if the delivery is incomplete."""
    delivery = JobContext(spark, source, settings).delivery
    if not delivery.is_complete():
        raise DeliveryError(f"{delivery.folder} holds no complete delivery")
    return build_file_inventory(delivery)


def recheck_delivery(
    spark: SparkSession, source: Input, settings: Settings
) -> DataFrame:
    """Compare the existing delivery in `output.folder` with the sources, without writing."""
    run = JobContext(spark, source, settings)
    return _verify_exports(run, plan_tables(run))


def _verify_exports(run: JobContext, exports: list[TableExport]) -> DataFrame:
    def verify_export(export: TableExport) -> tuple:
        comparison = verify_file(export.rows, run.delivery.file(export.name)).first()
        if not comparison.content_match:
            log.warning("%s differs from its extract", run.delivery.path(export.name))
        source_count = (
            comparison.extracted_count
            if export.counted is None
            else export.counted.count()
        )
        return export.name.upper(), source_count, *comparison

    schema = "table_name string, source_count long, extracted_count long, reread_count long, content_match boolean"
    return create_small_df(
        run.spark,
        run_in_parallel(
            run.spark, verify_export, exports, run.settings.output.parallel_tables
        ),
        schema,
    )


def find_mismatched_ids(
    spark: SparkSession, source: Input, settings: Settings, table: str
) -> DataFrame:
    """Return the ids whose records differ between a table's file in `output.folder` and its source."""
    run = JobContext(spark, source, settings)
    df = plan_table(run, table).rows
    return find_mismatched_records(df, run.delivery.file(table), df.columns[0])


def load_table(
    spark: SparkSession, source: Input, settings: Settings, table: str
) -> DataFrame:
    """Load a built-in table's file from `output.folder` into the site folder, quarantining malformed records.

    The report lists every record with its `status`; rejected records show only their id.
    """
    run = JobContext(spark, source, settings)
    schema = (
        get_table_choice(table, EXTRACTS)
        .apply(create_small_df(spark, [], SCHEMAS[table]))
        .schema
    )
    paths = (
        run.site_path(f"{folder}/{table}.parquet") for folder in ("loaded", "malformed")
    )
    loaded, quarantined = load_file(run.delivery.file(table), schema, *paths)
    rejected = quarantined.drop("record").withColumnRenamed("reason", "status")
    return loaded.withColumn("status", lit("loaded")).unionByName(
        rejected, allowMissingColumns=True
    )
