"""Jobs that run data quality checks on warehouse tables before submission. They do not write a delivery."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cohort_courier import examples
from cohort_courier.errors import SettingsError
from cohort_courier.model import EVENT_TABLES
from cohort_courier.operators import integrity, profiles
from cohort_courier.operators.chains import trace_visits
from cohort_courier.operators.tables import (
    has_column,
    report_per_table,
    union_event_tables,
)
from cohort_courier.operators.units import predict_units
from cohort_courier.plans.exporting import get_export_tables
from cohort_courier.plans.run import Input, JobContext
from cohort_courier.session import session_setting
from cohort_courier.settings import Settings
from cohort_courier.sources.workspace import materialise

_SORT_FALLBACK_THRESHOLD_KEY = (
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold"
)
_SKETCHES_PER_TASK = 8192


def check_duplicate_ids(
    spark: SparkSession, source: Input, settings: Settings = examples.EVENTS_AND_NOTES
) -> DataFrame:
    """Find duplicate row ids. One version means exact duplicates; multiple versions mean conflicting rows.

    Checks every configured table that is not derived and has a `<table>_id` column.
    """
    ctx = JobContext(spark, source, settings)
    stored_tables = ctx.tables(
        name for name in get_export_tables(settings) if not ctx.is_derived(name)
    )
    tables_with_ids = {
        name: df for name, df in stored_tables.items() if has_column(df, f"{name}_id")
    }
    if not tables_with_ids:
        raise SettingsError(
            "this job needs a listed table that has a column <table>_id"
        )
    return integrity.find_duplicate_ids(tables_with_ids)


def check_references(
    spark: SparkSession, source: Input, settings: Settings = examples.SITE
) -> DataFrame:
    """Count foreign keys that reference a missing person, visit, provider or location."""
    return integrity.count_orphaned_references(
        JobContext(spark, source, settings).tables(
            [*integrity.FOREIGN_KEYS, "provider", "location"]
        )
    )


def check_dates(
    spark: SparkSession, source: Input, settings: Settings = examples.SITE
) -> DataFrame:
    """Count invalid or inconsistent dates in each event table."""
    ctx = JobContext(spark, source, settings)
    return integrity.count_date_violations(
        ctx.tables(EVENT_TABLES), ctx.table("person"), settings.schedule.run_date
    )


def check_events_after_death(
    spark: SparkSession, source: Input, settings: Settings = examples.SITE
) -> DataFrame:
    """List people with events after their death date, which indicates a misattributed death or event."""
    ctx = JobContext(spark, source, settings)
    events_df = union_event_tables(ctx.tables(EVENT_TABLES))
    return integrity.find_events_after_death(
        events_df, ctx.table("death"), settings.checks.days_after_death
    )


def check_visit_links(
    spark: SparkSession, source: Input, settings: Settings = examples.SITE
) -> DataFrame:
    """List events that are linked to another person's visit or fall outside their visit's date range."""
    tables = JobContext(spark, source, settings).tables(EVENT_TABLES)
    visits_df = tables.pop("visit_occurrence")
    return integrity.find_visit_mismatches(union_event_tables(tables), visits_df)


def visit_chains(
    spark: SparkSession, source: Input, settings: Settings = examples.SITE
) -> DataFrame:
    """Trace each visit to the root of its chain to detect broken links and cycles."""
    return trace_visits(JobContext(spark, source, settings).table("visit_occurrence"))


def normalise_text_times(
    spark: SparkSession, source: Input, settings: Settings = examples.LENIENT_TIMES
) -> DataFrame:
    """Parse measurement time strings into timestamps, handling malformed values according to `tables.on_bad_time`."""
    measurements_df = JobContext(spark, source, settings).table("measurement")
    parsed_df = integrity.with_clock_time(
        measurements_df,
        "measurement_date",
        "measurement_time",
        "measured_at",
        settings.tables.on_bad_time,
    )
    return parsed_df.select(
        "measurement_id", "measurement_time", "measured_at", "status"
    )


def column_completeness(
    spark: SparkSession, source: Input, settings: Settings = examples.SITE
) -> DataFrame:
    """Profile column completeness in the configured tables to detect feeds that have stopped supplying values."""
    tables = JobContext(spark, source, settings).tables(get_export_tables(settings))
    return report_per_table(tables, lambda _, df: profiles.profile_completeness(df))


def unmapped_codes(
    spark: SparkSession, source: Input, settings: Settings = examples.SITE
) -> DataFrame:
    """Report the frequency of source codes that would be submitted without a standard concept."""
    return profiles.profile_unmapped_source_codes(
        JobContext(spark, source, settings).tables(EVENT_TABLES)
    )


def monthly_volume(
    spark: SparkSession, source: Input, settings: Settings = examples.SITE
) -> DataFrame:
    """Count each event table's rows by month to detect missing or duplicate loads."""
    return profiles.count_by_month(
        union_event_tables(JobContext(spark, source, settings).tables(EVENT_TABLES))
    )


def approx_person_counts(
    spark: SparkSession, source: Input, settings: Settings = examples.SITE
) -> DataFrame:
    """Estimate the number of distinct patients per concept and per event table."""
    return _compute_sketch_report(
        profiles.estimate_person_counts(
            union_event_tables(JobContext(spark, source, settings).tables(EVENT_TABLES))
        )
    )


def approx_value_quantiles(
    spark: SparkSession, source: Input, settings: Settings = examples.SITE
) -> DataFrame:
    """Compute approximate value quantiles per test and unit to detect incorrect units and outliers."""
    return _compute_sketch_report(
        profiles.compute_value_quantiles(
            JobContext(spark, source, settings).table("measurement")
        )
    )


def infer_missing_units(
    spark: SparkSession, source: Input, settings: Settings = examples.SITE
) -> DataFrame:
    """Learn each test's units from its values and predict a unit for every result."""
    return predict_units(JobContext(spark, source, settings).table("measurement"))


def _compute_sketch_report(report: DataFrame) -> DataFrame:
    """Materialise a report with one sketch per code, avoiding Spark's sort-based fallback at 128 sketches per task."""
    spark = report.sparkSession
    with session_setting(
        spark,
        _SORT_FALLBACK_THRESHOLD_KEY,
        max(int(spark.conf.get(_SORT_FALLBACK_THRESHOLD_KEY)), _SKETCHES_PER_TASK),
    ):
        return materialise(report, "sketched")
