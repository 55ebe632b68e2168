"""Jobs that build the study cohort, evaluate it, and filter the warehouse to its members."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, lit

from cohort_courier import examples
from cohort_courier.model import EVENT_TABLES
from cohort_courier.operators import balance, cohort, screening
from cohort_courier.operators.groups import find_connected_groups
from cohort_courier.operators.tables import (
    has_column,
    report_per_table,
    count_rows_per_table,
)
from cohort_courier.plans.exporting import get_export_tables
from cohort_courier.plans.inspection import read_delivery_as_text, count_people_in_files
from cohort_courier.plans.run import Input, JobContext
from cohort_courier.plans.subsetting import Derivations, export_subset, write_subset
from cohort_courier.settings import Screening, Settings
from cohort_courier.sources.workspace import materialise, create_small_df, store

_SCREENED_TABLES = ("person", "visit_occurrence", "condition_occurrence", "measurement")


def build_cohort(
    spark: SparkSession, source: Input, settings: Settings = examples.SITE
) -> DataFrame:
    """Write the cohort table to the site folder, with or without controls as configured."""
    return _write_cohort(JobContext(spark, source, settings))


def build_cohort_with_controls(
    spark: SparkSession, source: Input, settings: Settings = examples.SITE
) -> DataFrame:
    """Write the cohort of all cases and their matched controls."""
    return build_cohort(
        spark, source, settings.changed("cohort", include_controls=True)
    )


def build_cohort_cases_only(
    spark: SparkSession, source: Input, settings: Settings = examples.SITE
) -> DataFrame:
    """Write a cases-only cohort, for sites that withhold their controls."""
    return build_cohort(
        spark, source, settings.changed("cohort", include_controls=False)
    )


def subset_table(
    spark: SparkSession, source: Input, settings: Settings, table: str
) -> DataFrame:
    """Filter a table to cohort members and write it, unmasked, to the site folder's subset dataset."""
    run = JobContext(spark, source, settings)
    members = cohort.members(run.table("control_map"), settings.cohort.include_controls)
    return write_subset(run, members, [table], "subset")[table]


def subset_measurement(
    spark: SparkSession, source: Input, settings: Settings = examples.SITE
) -> DataFrame:
    """Filter measurement, the largest table, to the cohort."""
    return subset_table(spark, source, settings, "measurement")


def subset_warehouse(
    spark: SparkSession, source: Input, settings: Settings = examples.SITE
) -> DataFrame:
    """Write all configured tables filtered to the cohort, plus pre_cohort, as a source for any export job."""
    run = JobContext(spark, source, settings)
    names = get_export_tables(settings)
    subsets = write_subset(run, _write_cohort(run), names, "subset")
    if "pre_cohort" not in subsets:
        store(
            run.table("pre_cohort"),
            run.site_path(f"subset/{run.dataset.stored_name('pre_cohort')}.parquet"),
        )
    return count_rows_per_table(run.tables(names), "source_count").join(
        count_rows_per_table(subsets, "kept_count"), "table_name"
    )


def export_cohort(
    spark: SparkSession, source: Input, settings: Settings = examples.SITE
) -> DataFrame:
    """Build a submission from the case-control map: write the cohort, then write and export the filtered tables."""
    run = JobContext(spark, source, settings)
    names = get_export_tables(settings)
    export_subset(run, _write_cohort(run), "subset")
    return count_rows_per_table(run.tables(names), "source_count").join(
        count_people_in_files(run.delivery, names), "table_name"
    )


def submit_study(
    spark: SparkSession,
    source: Input,
    settings: Settings = examples.STUDY,
    derive: Derivations | None = None,
) -> DataFrame:
    """Build the same submission as `export_cohort`, and report on each delivered file.

    The report has the declared, record and distinct person counts. For a configured table missing from the
    warehouse, `derive` may provide a function that derives it from the filtered tables.
    """
    run = JobContext(spark, source, settings)
    names = list(export_subset(run, _write_cohort(run), "subset", derive))
    declared = [
        (name.upper(), count) for name, count in run.delivery.declared_counts().items()
    ]
    actual = count_people_in_files(run.delivery, names, settings.tables.person_columns)
    return create_small_df(
        spark, declared, "table_name string, declared_count long"
    ).join(actual, "table_name")


def export_cohort_with_controls(
    spark: SparkSession, source: Input, settings: Settings = examples.SITE
) -> DataFrame:
    """Export all cases and their matched controls."""
    return export_cohort(
        spark, source, settings.changed("cohort", include_controls=True)
    )


def export_cohort_cases_only(
    spark: SparkSession, source: Input, settings: Settings = examples.SITE
) -> DataFrame:
    """Export the cases; people who are only controls are excluded from every file."""
    return export_cohort(
        spark, source, settings.changed("cohort", include_controls=False)
    )


def sample_trial_submission(
    spark: SparkSession, source: Input, settings: Settings = examples.TRIAL
) -> DataFrame:
    """Export all rows for a reproducible random sample of the cohort, and count each sampled member's records."""
    run = JobContext(spark, source, settings)
    names = get_export_tables(settings)
    members = cohort.members(run.table("control_map"), settings.cohort.include_controls)
    sample = store(
        cohort.draw(members, settings.trial.share, settings.trial.key),
        run.site_path("trial_cohort.parquet"),
    )
    export_subset(run, sample, "trial")

    tables = {
        name: df
        for name, df in read_delivery_as_text(run.delivery, names).items()
        if has_column(df, "person_id")
    }
    aliases = {
        name: f"{EVENT_TABLES[name].prefix if name in EVENT_TABLES else name}_rows"
        for name in tables
    }
    return (
        report_per_table(tables, lambda _, df: df.select(col("person_id").cast("long")))
        .unionByName(sample, allowMissingColumns=True)
        .groupBy("person_id")
        .agg(
            *(
                count_if(col("table_name") == name.upper()).alias(alias)
                for name, alias in aliases.items()
            )
        )
    )


def select_cases_and_controls(
    spark: SparkSession, source: Input, settings: Settings = examples.SITE
) -> DataFrame:
    """Screen all patients, match controls to the cases, and write pre_cohort and control_map to the site folder.

    Return the case-control map, with the inclusion reason for each case and the quality of each match.
    """
    run = JobContext(spark, source, settings)
    rules = _load_screening_rules(run)
    screened = materialise(
        screening.screen(*run.tables(_SCREENED_TABLES).values(), rules), "screened"
    )
    versions = [
        lit(getattr(rules, name)).alias(name)
        for name in ("vocabulary_version", "phenotype_version")
    ]
    store(screened.select("person_id", *versions), run.site_path("pre_cohort.parquet"))
    return store(
        screening.match_controls(screened, rules.controls_per_case),
        run.site_path("control_map.parquet"),
    )


def screening_attrition(
    spark: SparkSession, source: Input, settings: Settings = examples.SITE
) -> DataFrame:
    """Count the patients included or excluded by each screening rule, to test the study's code lists."""
    run = JobContext(spark, source, settings)
    return screening.compute_attrition(
        *run.tables(_SCREENED_TABLES).values(), _load_screening_rules(run)
    )


def cohort_coverage(
    spark: SparkSession, source: Input, settings: Settings = examples.SITE
) -> DataFrame:
    """Break down each event table by cases, controls and non-members, to estimate the size of a submission."""
    run = JobContext(spark, source, settings)
    return cohort.compute_coverage(run.tables(EVENT_TABLES), run.table("control_map"))


def control_map_audit(
    spark: SparkSession, source: Input, settings: Settings = examples.SITE
) -> DataFrame:
    """Check each case-control pair for shared controls, controls who are cases, stale screening and poor matches."""
    return cohort.audit_pairs(
        **JobContext(spark, source, settings).tables(
            ["control_map", "person", "pre_cohort"]
        )
    )


def match_groups(
    spark: SparkSession, source: Input, settings: Settings = examples.SITE
) -> DataFrame:
    """Find connected components in the case-control map, so a submission can be split without breaking matches."""
    return find_connected_groups(
        JobContext(spark, source, settings).table("control_map")
    )


def case_control_balance(
    spark: SparkSession, source: Input, settings: Settings = examples.SITE
) -> DataFrame:
    """Compare cases and controls on birth year, gender and number of visits."""
    return balance.standardised_mean_differences(
        _build_cohort_features(JobContext(spark, source, settings))
    )


def case_propensity(
    spark: SparkSession, source: Input, settings: Settings = examples.SITE
) -> DataFrame:
    """Estimate each member's propensity score; separation between cases and controls indicates matching bias."""
    run = JobContext(spark, source, settings)
    return balance.estimate_propensity_scores(
        balance.build_propensity_features(
            _build_cohort_features(run), run.table("condition_occurrence")
        )
    )


def _write_cohort(run: JobContext) -> DataFrame:
    members = cohort.members(
        run.table("control_map"), run.settings.cohort.include_controls
    )
    return store(members, run.site_path("cohort.parquet"))


def _load_screening_rules(run: JobContext) -> Screening:
    rules = run.settings.required("screening")
    return (
        screening.with_code_list(rules, run.table(rules.code_table))
        if rules.code_table
        else rules
    )


def _build_cohort_features(run: JobContext) -> DataFrame:
    return balance.build_cohort_features(
        *run.tables(["control_map", "person", "visit_occurrence"]).values()
    )
