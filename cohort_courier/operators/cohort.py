"""Determine study cohort membership and filter tables to the cohort."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, lit, when

from cohort_courier.errors import SchemaError
from cohort_courier.functions.hashing import KEYED_HASH_RANGE, keyed_hash
from cohort_courier.functions.text import quoted
from cohort_courier.operators.id_sets import IdSet
from cohort_courier.operators.lookup import Lookup
from cohort_courier.operators.tables import has_column, report_per_table, union_all
from cohort_courier.sources.workspace import materialise, create_small_df

ROLES = ("case", "control", "outside")


def members(control_map: DataFrame, include_controls: bool = True) -> DataFrame:
    """Return the cohort's distinct person IDs, optionally excluding people who are only controls."""
    if include_controls:
        return get_member_roles(control_map).select("person_id")
    return control_map.select(col("case_person_id").alias("person_id")).distinct()


def get_member_roles(control_map: DataFrame) -> DataFrame:
    """Return one row per cohort member, with `is_case` true if they appear as a case in any row."""
    return (
        unpivot_control_map(control_map)
        .groupBy("person_id")
        .agg(F.max("is_case").alias("is_case"))
    )


def unpivot_control_map(control_map: DataFrame) -> DataFrame:
    """Unpivot each pair into a case row (with its `control_id`) and a control row, in a single scan."""
    stack_expr = expr(
        "stack(2, case_person_id, true, control_person_id, control_person_id, false, NULL)"
    )
    return control_map.select(
        stack_expr.alias("person_id", "is_case", "control_id")
    ).filter("person_id IS NOT NULL")


def person_columns(df: DataFrame) -> list[str]:
    """Return the columns named `person_id` or ending in `_person_id`, ignoring case."""
    return [name for name in df.columns if f"_{name}".lower().endswith("_person_id")]


def filter_to_members(
    df: DataFrame, columns: Sequence[str], member_ids: IdSet
) -> DataFrame:
    """Keep rows where `columns` has at least one non-null ID and all non-null IDs are in `member_ids`.

    If `columns` is empty, all rows are kept.
    """
    if missing := [name for name in columns if not has_column(df, name)]:
        raise SchemaError(
            f"tables.person_columns names {', '.join(missing)}, which its table does not have"
        )
    for name in columns:
        flagged = member_ids.in_column(name).flag(df, "_member")
        df = flagged.filter(col("_member") | col(quoted(name)).isNull()).drop("_member")
    return df.filter(
        " OR ".join(f"{quoted(name)} IS NOT NULL" for name in columns) or "true"
    )


def filter_to_referenced(
    df: DataFrame, key: str, referencing_tables: Iterable[DataFrame]
) -> DataFrame:
    """Filter a dimension table, such as location or provider, to rows whose key appears in `referencing_tables`."""
    foreign_keys = [
        table.select(col(key).alias(key))
        for table in referencing_tables
        if has_column(table, key)
    ]
    if not foreign_keys:
        raise SchemaError(
            f"rows cannot be cut to the cohort by {key}: none of the tables cut with them names it"
        )
    return df.join(union_all(foreign_keys).distinct(), key, "left_semi").select(
        df.columns
    )


def draw(people: DataFrame, fraction: float, hash_key: str) -> DataFrame:
    """Sample people deterministically by a keyed hash of person_id, so reruns return the same sample."""
    return people.filter(
        f"{keyed_hash(hash_key, 'person_id')} < {int(fraction * KEYED_HASH_RANGE)}"
    )


def compute_coverage(
    tables: Mapping[str, DataFrame], control_map: DataFrame
) -> DataFrame:
    """Compute row count, person count and maximum rows per person by table and role, with zeros for empty groups."""
    per_person = report_per_table(
        tables, lambda _, df: df.groupBy("person_id").agg(count("*").alias("rows"))
    )
    role = (
        when(col("is_case"), "case")
        .when(~col("is_case"), "control")
        .otherwise("outside")
    )
    counts = per_person.join(get_member_roles(control_map), "person_id", "left").select(
        "table_name", role.alias("role"), "rows"
    )
    zeros = create_small_df(
        control_map.sparkSession,
        [(t.upper(), r, 0) for t in tables for r in ROLES],
        counts.schema,
    )
    return (
        counts.unionByName(zeros)
        .groupBy("table_name", "role")
        .agg(
            F.sum("rows").alias("row_count"),
            count_if(col("rows") > 0).alias("person_count"),
            F.max("rows").alias("most_rows"),
        )
    )


def audit_pairs(
    control_map: DataFrame, person: DataFrame, pre_cohort: DataFrame
) -> DataFrame:
    """Return one row per distinct case-control pair, with its match quality indicators."""
    pairs = control_map.groupBy("case_person_id", "control_person_id").agg(
        count("*").alias("row_count")
    )
    pairs = pairs.filter("control_person_id IS NOT NULL")
    person_attributes = materialise(
        _build_person_attributes(control_map, person, pre_cohort), "people"
    )
    cases = person_attributes.selectExpr(
        "person_id AS case_person_id",
        "screened AS case_screened",
        "gender AS case_gender",
        "born AS case_born",
    )
    controls = person_attributes.withColumnRenamed("person_id", "control_person_id")
    enriched_pairs = Lookup(controls, "control_person_id").attach(
        Lookup(cases, "case_person_id").attach(pairs)
    )
    return enriched_pairs.selectExpr(
        *pairs.columns,
        "cases_of_control",
        "is_case AS control_is_case",
        "screened AND case_screened AS both_screened",
        "gender = case_gender AS same_gender",
        "abs(born - case_born) AS birth_year_gap",
    )


def _build_person_attributes(
    control_map: DataFrame, person: DataFrame, pre_cohort: DataFrame
) -> DataFrame:
    demographics = person.selectExpr(
        "person_id", "gender_concept_id AS gender", "year_of_birth AS born"
    )
    return (
        unpivot_control_map(
            control_map.select("case_person_id", "control_person_id").distinct()
        )
        .groupBy("person_id")
        .agg(
            F.max("is_case").alias("is_case"),
            count_if(~col("is_case")).alias("cases_of_control"),
        )
        .join(demographics, "person_id", "left")
        .join(
            pre_cohort.select("person_id").distinct().withColumn("screened", lit(True)),
            "person_id",
            "left",
        )
        .fillna(False, "screened")
    )
