"""Jobs that run the SQL statements configured in a site's settings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cohort_courier import examples
from cohort_courier.operators.tables import union_all
from cohort_courier.plans.exporting import get_export_tables, run_site_statement
from cohort_courier.plans.extracts import extract_table
from cohort_courier.plans.run import Input, JobContext
from cohort_courier.settings import Settings


def export_notes(
    spark: SparkSession, source: Input, settings: Settings = examples.NOTES
) -> DataFrame:
    """Export the notes selected by the site's SQL statement. The declared count covers all notes before filtering."""
    return extract_table(spark, source, settings, "note")


def run_template(
    spark: SparkSession, source: Input, settings: Settings = examples.ACTIVITY_TEMPLATE
) -> DataFrame:
    """Run the site's SQL template once per parameter set and union the results."""
    ctx = JobContext(spark, source, settings)
    template = settings.required("template")
    visible_tables = ["pre_cohort", *get_export_tables(settings)]
    return union_all(
        run_site_statement(ctx, template.sql, visible_tables, params)[0]
        for params in template.runs
    )
