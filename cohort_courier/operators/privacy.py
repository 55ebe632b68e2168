"""Re-identification risk checks, redaction and date shifting for extracts."""

from __future__ import annotations

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, expr, when

from cohort_courier.errors import SchemaError
from cohort_courier.functions.hashing import keyed_hash
from cohort_courier.functions.text import contains_ignore_case, quoted, trimmed_or_null
from cohort_courier.functions.times import add_days
from cohort_courier.model import column_types
from cohort_courier.operators.extracts import Extract
from cohort_courier.operators.id_sets import IdSet
from cohort_courier.operators.lookup import Lookup
from cohort_courier.operators.tables import has_column, report_per_table

# Free-text columns that are exported unmodified, by table.
FREE_TEXT_COLUMNS = {"observation": "value_as_string", "note": "note_text"}


def shift_dates(
    df: DataFrame, secret: str, max_days: int, keep: tuple[str, ...] = ()
) -> DataFrame:
    """Shift all date and timestamp columns, except those in `keep`, by a per-person offset in days.

    The offset is uniformly distributed between -max_days and max_days. It depends only on the secret
    and person_id, so it needs no lookup table and is consistent across tables and runs.
    """
    shifters = {
        "date": lambda value: f"date_add({value}, _days)",
        "timestamp": lambda value: add_days(value, "_days"),
        "timestamp_ntz": lambda value: f"{value} + make_dt_interval(_days)",
    }
    temporal_cols = {
        name: dtype
        for name, dtype in df.dtypes
        if dtype in shifters and name not in keep
    }
    if not temporal_cols:
        return df
    if not has_column(df, "person_id"):
        raise SchemaError(
            f"{', '.join(temporal_cols)} cannot be shifted in a table without person_id"
        )
    offset = f"CAST({keyed_hash(secret, 'person_id')} % {2 * max_days + 1} - {max_days} AS int)"
    shifted_cols = {
        name: expr(shifters[dtype](quoted(name)))
        for name, dtype in temporal_cols.items()
    }
    return df.withColumn("_days", expr(offset)).withColumns(shifted_cols).drop("_days")


class WithheldColumn(NamedTuple):
    """A column that must not reach the receiver, with its non-null counts in the source and the delivered file."""

    column_name: str
    in_header: bool
    source_values: int
    delivered_values: int


def audit_withheld_columns(
    extract: Extract, source: DataFrame, delivered: DataFrame
) -> list[WithheldColumn]:
    """Count the non-null values in each withheld column, including source columns that aren't in the data model."""
    unknown_cols = [
        name
        for name in map(str.lower, source.columns)
        if name not in column_types(extract.table)
    ]
    withheld_cols = [*extract.withheld, *unknown_cols]

    def count_non_nulls(df: DataFrame) -> dict[str, int]:
        present_cols = [name for name in df.columns if name.lower() in withheld_cols]
        counts = (
            df.selectExpr(*(f"count({quoted(name)})" for name in present_cols)).first()
            if present_cols
            else ()
        )
        return dict(zip(map(str.lower, present_cols), counts))

    source_counts = count_non_nulls(source)
    delivered_counts = count_non_nulls(delivered)
    return [
        WithheldColumn(
            name,
            name in delivered_counts,
            source_counts.get(name, 0),
            delivered_counts.get(name, 0),
        )
        for name in withheld_cols
    ]


def find_leaked_identifiers(
    tables: Mapping[str, DataFrame], person: DataFrame, location: DataFrame
) -> DataFrame:
    """Find rows whose free text contains the patient's own record number or street address, labelled by `kind`."""
    address_lookup = Lookup(location.select("location_id", "address_1"), "location_id")
    identifiers = address_lookup.attach(
        person.select("person_id", "person_source_value", "location_id")
    ).selectExpr(
        "person_id",
        f"{trimmed_or_null('person_source_value')} AS record_number",
        f"{trimmed_or_null('address_1')} AS street_address",
    )
    free_text = report_per_table(
        tables,
        lambda name, df: df.selectExpr(
            f"{name}_id AS row_id", "person_id", f"{FREE_TEXT_COLUMNS[name]} AS text"
        ),
    )
    match_exprs = [
        f"IF({contains_ignore_case('text', column)}, '{column}', NULL)"
        for column in identifiers.columns[1:]
    ]
    return (
        Lookup.stored(identifiers, "person_id")
        .attach(free_text.filter("text IS NOT NULL"), "inner")
        .selectExpr(
            "table_name",
            "row_id",
            "person_id",
            f"explode(array({', '.join(match_exprs)})) AS kind",
        )
        .filter("kind IS NOT NULL")
        .distinct()
    )


def get_ids_with_leaks(table: str, leaks: DataFrame) -> IdSet:
    """Return the table's ids for which any row version appears in `leaks`."""
    return IdSet.of(
        leaks.filter(col("table_name") == table.upper()), "row_id"
    ).in_column(f"{table}_id")


def redact_leaks(table: str, df: DataFrame, ids: IdSet) -> DataFrame:
    """Null out the free-text column for the given ids. Rows with a null id can't be verified, so are redacted too."""
    key = f"{table}_id"
    text_col = FREE_TEXT_COLUMNS[table]
    if not (has_column(df, key) and has_column(df, text_col)):
        raise SchemaError(
            f"leaks cannot be blanked unless the statement for {table} passes on {key} and {text_col}"
        )
    is_safe = ~col("_leaks") & col(key).isNotNull()
    return (
        ids.flag(df, "_leaks")
        .withColumn(text_col, when(is_safe, col(text_col)))
        .drop("_leaks")
    )


def check_k_anonymity(
    people: DataFrame, location: DataFrame, min_group_size: int
) -> DataFrame:
    """Count people by gender, birth year and zip, and flag groups smaller than `min_group_size`."""
    zip_lookup = Lookup(
        location.selectExpr("location_id", f"{trimmed_or_null('zip')} AS zip"),
        "location_id",
    )
    return (
        zip_lookup.attach(
            people.select("gender_concept_id", "year_of_birth", "location_id")
        )
        .groupBy("gender_concept_id", "year_of_birth", "zip")
        .agg(count("*").alias("person_count"))
        .withColumn("at_risk", col("person_count") < min_group_size)
    )
