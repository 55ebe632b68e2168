"""Screen patients for a study's cases and match controls to them."""

from __future__ import annotations

import dataclasses

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    datediff,
    expr,
    lag,
    lead,
    lit,
    when,
)

from cohort_courier.errors import SchemaError
from cohort_courier.functions.running import with_exclusive_running_total
from cohort_courier.operators.tables import union_all
from cohort_courier.settings import Screening
from cohort_courier.sources.workspace import materialise

# Columns on which a case and a control must match, from the strictest level to the loosest.
MATCH_LEVELS = {
    "demographics": (
        "gender_concept_id",
        "birth_decade",
        "race_concept_id",
        "ethnicity_concept_id",
    ),
    "gender_and_decade": ("gender_concept_id", "birth_decade"),
}

# Maps each `kind` in a study's code list to its screening rule. Other kinds are ignored.
CODE_KINDS = {
    "diagnosis": "certain_diagnoses",
    "related": "suggestive_diagnoses",
    "test": "tests",
    "positive": "positive_results",
}
MAX_CODES = 100_000

_RANDOM_BLOCK_BITS = 10


def with_code_list(rules: Screening, code_list: DataFrame) -> Screening:
    """Extend the rules with a (concept_id, kind) code list. Codes are collected as literals for predicate pushdown."""
    entries = code_list.filter(col("kind").isin(*CODE_KINDS)).select(
        "kind", col("concept_id").cast("long")
    )
    code_rows = sorted(entries.dropna().distinct().take(MAX_CODES + 1))
    if len(code_rows) > MAX_CODES:
        raise SchemaError(
            f"a study's code list cannot have more than {MAX_CODES} codes"
        )
    codes_by_rule = {
        rule: tuple(row.concept_id for row in code_rows if row.kind == kind)
        for kind, rule in CODE_KINDS.items()
    }
    return dataclasses.replace(
        rules,
        **{rule: getattr(rules, rule) + codes for rule, codes in codes_by_rule.items()},
    )


def screen(
    person: DataFrame,
    visits: DataFrame,
    conditions: DataFrame,
    measurements: DataFrame,
    rules: Screening,
) -> DataFrame:
    """Return the cases and eligible controls in `person`, with their `evidence` and matching columns.

    A case has a positive test, a certain diagnosis, or two different suggestive diagnoses on the same day,
    on or after the study start date. An eligible control has null evidence, was tested and had none of the
    study's diagnoses in that period, and has visits that span the minimum number of days in care.
    """
    return (
        _evaluate_criteria(visits, conditions, measurements, rules)
        .filter("exclusion IS NULL")
        .join(
            person.withColumn("birth_decade", expr("year_of_birth DIV 10")), "person_id"
        )
        .select("person_id", "evidence", *MATCH_LEVELS["demographics"])
    )


def compute_attrition(
    person: DataFrame,
    visits: DataFrame,
    conditions: DataFrame,
    measurements: DataFrame,
    rules: Screening,
) -> DataFrame:
    """Count all patients by screening outcome (case, possible control or excluded) and reason."""
    findings = _evaluate_criteria(visits, conditions, measurements, rules).withColumn(
        "seen", lit(True)
    )
    return (
        person.select("person_id")
        .join(findings, "person_id", "left")
        .selectExpr(
            "CASE WHEN evidence IS NOT NULL THEN 'case' WHEN seen AND exclusion IS NULL THEN 'possible_control' "
            "ELSE 'excluded' END AS outcome",
            "coalesce(evidence, exclusion, IF(seen, 'no_positive_test', 'never_tested')) AS reason",
        )
        .groupBy("outcome", "reason")
        .agg(count("*").alias("person_count"))
    )


def _evaluate_criteria(
    visits: DataFrame, conditions: DataFrame, measurements: DataFrame, rules: Screening
) -> DataFrame:
    """Return each tested or diagnosed person with their case `evidence` or control `exclusion` reason, if any."""
    start_date = lit(rules.start_date)
    tests = measurements.filter(
        col("measurement_concept_id").isin(*rules.tests)
        & (col("measurement_date") >= start_date)
    ).select(
        "person_id",
        col("value_as_concept_id").isin(*rules.positive_results).alias("positive"),
    )

    concept = col("condition_concept_id")
    suggestive_concept = when(concept.isin(*rules.suggestive_diagnoses), concept)
    diagnoses = (
        conditions.filter(
            concept.isin(*rules.certain_diagnoses, *rules.suggestive_diagnoses)
        )
        .filter(col("condition_start_date") >= start_date)
        .groupBy("person_id", "condition_start_date")
        .agg(
            F.max(concept.isin(*rules.certain_diagnoses)).alias("certain"),
            (F.min(suggestive_concept) < F.max(suggestive_concept)).alias("suggested"),
        )
    )
    evidence = (
        when(F.max("positive"), "positive_test")
        .when(F.max("certain"), "certain_diagnosis")
        .when(F.max("suggested"), "suggestive_diagnoses")
    )
    findings = (
        tests.unionByName(diagnoses, allowMissingColumns=True)
        .groupBy("person_id")
        .agg(
            evidence.alias("evidence"),
            count("condition_start_date").alias("days_diagnosed"),
        )
    )
    care_spans = visits.groupBy("person_id").agg(
        datediff(F.max("visit_start_date"), F.min("visit_start_date")).alias(
            "days_in_care"
        )
    )
    exclusion = (
        when(col("evidence").isNotNull(), None)
        .when(col("days_diagnosed") > 0, "inconclusive_diagnosis")
        .when(col("days_in_care") >= rules.least_days_in_care, None)
        .otherwise("too_short_in_care")
    )
    return findings.join(care_spans, "person_id", "left").select(
        "person_id", "evidence", exclusion.alias("exclusion")
    )


def match_controls(screened: DataFrame, controls_per_case: int) -> DataFrame:
    """Match controls without replacement, returning `controls_per_case` rows per case. Unfilled slots have a null control.

    Each stratum is ranked in a deterministic pseudorandom order, and the n-th open slot gets the n-th
    available control, which avoids a cross join. All first slots are filled before any second slots.
    """
    # Each available control gets one row with control_no 0; each case gets one row per control slot.
    control_no_expr = f"explode(IF(evidence IS NULL, array(0), sequence(1, {controls_per_case}))) AS control_no"
    unmatched = screened.selectExpr("*", control_no_expr)
    results = []
    for level, strata_cols in MATCH_LEVELS.items():
        paired = materialise(_pair_within_strata(unmatched, strata_cols), "pairs")
        results.append(
            paired.filter("partner_id IS NOT NULL").withColumn("matched_on", lit(level))
        )
        unmatched = paired.filter("partner_id IS NULL").drop("partner_id")
    results.append(
        unmatched.selectExpr("*", "NULL AS partner_id", "NULL AS matched_on")
    )
    case_slots = union_all(results).filter("control_no > 0")
    return case_slots.selectExpr(
        "person_id AS case_person_id",
        "partner_id AS control_person_id",
        "control_no",
        "evidence",
        "matched_on",
    )


def _pair_within_strata(
    unmatched: DataFrame, strata_cols: tuple[str, ...]
) -> DataFrame:
    """Add `partner_id` by pairing case slots and controls of equal rank in each stratum. It is null if unpaired.

    There are few strata and one may hold most people, so ranks are computed in hash buckets to avoid skew.
    """
    bucketed = unmatched.selectExpr(
        "*",
        "xxhash64(person_id) AS lot",
        f"struct({', '.join(strata_cols)}, control_no > 0 AS of_places) AS queue",
        f"struct(control_no, shiftright(xxhash64(person_id), {64 - _RANDOM_BLOCK_BITS}) AS lots) AS block",
    )
    ranked = with_exclusive_running_total(
        bucketed, "turn", lit(1), "queue", "block", ["lot", "person_id"]
    )
    pair_window = Window.partitionBy(*strata_cols, "turn").orderBy("control_no")
    partner_id = coalesce(
        lag("person_id").over(pair_window), lead("person_id").over(pair_window)
    )
    return ranked.select(*unmatched.columns, partner_id.alias("partner_id"))
