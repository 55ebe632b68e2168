"""Build OMOP derived tables for warehouses that store only the source events."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    datediff,
    greatest,
    lag,
    lit,
    when,
)

from cohort_courier import model
from cohort_courier.model import EVENT_TABLES, EventTable
from cohort_courier.operators.lookup import (
    find_hot_slots,
    sample_by_file,
    with_split_counts,
)

ERA_GAP_DAYS = 30

_ERA_KEYS = ["person_id", "concept_id"]


def derive_observation_periods(events: DataFrame) -> DataFrame:
    """Derive one observation period per person from the unioned events, spanning their first to last event date."""
    return (
        events.groupBy("person_id")
        .agg(F.min("event_date").alias("first"), F.max("event_date").alias("last"))
        .select(
            col("person_id").alias("observation_period_id"),
            "person_id",
            col("first").alias("observation_period_start_date"),
            col("last").alias("observation_period_end_date"),
            lit(model.PERIOD_FROM_ENCOUNTERS)
            .cast("long")
            .alias("period_type_concept_id"),
        )
    )


def derive_deaths(visits: DataFrame) -> DataFrame:
    """Derive one death record per person discharged as deceased, dated at the end of their latest such visit."""
    unknown_cause = lit(model.UNMAPPED).cast("long")
    return (
        visits.filter(col("discharge_to_concept_id") == model.DISCHARGED_DEAD)
        .groupBy("person_id")
        .agg(
            F.max(coalesce("visit_end_date", "visit_start_date")).alias("death_date"),
            F.max("visit_end_datetime").alias("death_datetime"),
            lit(model.DEATH_FROM_RECORD).cast("long").alias("death_type_concept_id"),
            unknown_cause.alias("cause_concept_id"),
            lit("in care").alias("cause_source_value"),
            unknown_cause.alias("cause_source_concept_id"),
        )
    )


def derive_drug_eras(exposures: DataFrame, gap_days: int = ERA_GAP_DAYS) -> DataFrame:
    """Derive drug eras per person and drug, including the number of days in each era with no exposure."""
    return _build_eras(exposures, EVENT_TABLES["drug_exposure"], gap_days).toDF(
        *model.column_types("drug_era")
    )


def derive_condition_eras(
    conditions: DataFrame, gap_days: int = ERA_GAP_DAYS
) -> DataFrame:
    """Derive condition eras per person and condition."""
    eras = _build_eras(conditions, EVENT_TABLES["condition_occurrence"], gap_days)
    return eras.drop("uncovered").toDF(*model.column_types("condition_era"))


def _build_eras(df: DataFrame, table: EventTable, gap_days: int) -> DataFrame:
    """Merge mapped events at most `gap_days` apart into eras, per person and concept.

    Regular groups are shuffled once, and all later steps are partition-local. Skewed groups are first
    pre-aggregated by start date to limit the rows sent to a single task. Both paths produce the same
    eras, so a sample of the files is enough to detect skew.
    """
    spans = _select_event_spans(df, table)
    hot_slots = find_hot_slots(
        _select_event_spans(sample_by_file(df), table), _ERA_KEYS
    )
    if not hot_slots:
        return _merge_spans(_prepare_regular_spans(spans), gap_days)
    with_splits = with_split_counts(spans, _ERA_KEYS, hot_slots)
    regular = _prepare_regular_spans(with_splits.filter("_splits = 1"))
    skewed = _preaggregate_skewed_spans(with_splits.filter("_splits > 1"))
    return _merge_spans(regular, gap_days).unionByName(_merge_spans(skewed, gap_days))


def _select_event_spans(df: DataFrame, table: EventTable) -> DataFrame:
    return df.filter(col(table.concept) != model.UNMAPPED).select(
        "person_id",
        col(table.concept).alias("concept_id"),
        col(table.id).alias("id"),
        col(table.date).alias("start"),
        greatest(table.date, table.end_date).alias("end"),
    )


def _prepare_regular_spans(spans: DataFrame) -> DataFrame:
    return _with_previous_start(spans.repartition(*_ERA_KEYS)).withColumn(
        "events", lit(1)
    )


def _preaggregate_skewed_spans(spans: DataFrame) -> DataFrame:
    deduplicated = spans.groupBy(*_ERA_KEYS, "id", "start").agg(
        F.max("end").alias("end")
    )
    return (
        _with_previous_start(deduplicated)
        .groupBy(*_ERA_KEYS, "start", "earlier_start")
        .agg(
            F.max("end").alias("end"),
            F.min("id").alias("id"),
            count("*").alias("events"),
        )
    )


def _with_previous_start(spans: DataFrame) -> DataFrame:
    """Add `earlier_start`, the previous start date for the same event ID.

    A duplicated or corrected event is counted once per era, on the row with no predecessor in that era.
    """
    event_window = Window.partitionBy(*_ERA_KEYS, "id").orderBy("start")
    return spans.withColumn("earlier_start", lag("start").over(event_window))


def _merge_spans(spans: DataFrame, gap_days: int) -> DataFrame:
    window = Window.partitionBy(*_ERA_KEYS).orderBy("start")
    gap = datediff(
        "start", F.max("end").over(window.rowsBetween(Window.unboundedPreceding, -1))
    )
    continues_era = col("distance") <= gap_days
    new_era_start = when(continues_era, None).otherwise(col("start"))
    is_duplicate = col("earlier_start") >= col("era_start")
    return (
        spans.withColumn("distance", gap)
        .withColumn("era_start", F.max(new_era_start).over(window))
        .groupBy(*_ERA_KEYS, "era_start")
        .agg(
            F.min("id").alias("id"),
            F.max("end").alias("era_end"),
            F.sum(when(is_duplicate, 0).otherwise(col("events"))).alias("events"),
            F.sum(greatest(when(continues_era, col("distance") - 1), lit(0))).alias(
                "uncovered"
            ),
        )
        .select("id", *_ERA_KEYS, "era_start", "era_end", "events", "uncovered")
    )
