"""Helpers for combining per-table or per-column results into a single report."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping
from functools import reduce

from pyspark.sql import DataFrame

from cohort_courier.functions.text import literal
from cohort_courier.model import EVENT_TABLES


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, dfs)


def has_column(df: DataFrame, name: str) -> bool:
    return name.lower() in map(str.lower, df.columns)


def with_table_name(table: str, df: DataFrame) -> DataFrame:
    """Prepend a `table_name` column containing the uppercased table name."""
    return df.selectExpr(f"{literal(table.upper())} AS table_name", "*")


def report_per_table(
    tables: Mapping[str, DataFrame], build_report: Callable[[str, DataFrame], DataFrame]
) -> DataFrame:
    """Build a report for each table, label it with the table name and union the results."""
    return union_all(
        with_table_name(name, build_report(name, df)) for name, df in tables.items()
    )


def count_rows_per_table(
    tables: Mapping[str, DataFrame], output_col: str = "row_count"
) -> DataFrame:
    """Return the row count of each table, including empty ones, without reading any columns."""
    return report_per_table(
        tables, lambda _, df: df.selectExpr(f"count(1) AS {output_col}")
    )


def aggregate_per_column(
    df: DataFrame, aggregates: Mapping[str, list[str]]
) -> DataFrame:
    """Compute each column's named SQL aggregates in a single pass and return one row per column."""
    structs = [
        f"struct({literal(name.lower())} AS column_name, {', '.join(exprs)})"
        for name, exprs in aggregates.items()
    ]
    return df.selectExpr(f"array({', '.join(structs)}) AS records").selectExpr(
        "inline(records)"
    )


def union_event_tables(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Union the event tables under a common schema. Spark prunes columns that aren't used downstream."""

    def select_common_columns(name: str, df: DataFrame) -> DataFrame:
        event = EVENT_TABLES[name]
        return df.selectExpr(
            f"{event.id} AS row_id",
            "person_id",
            "visit_occurrence_id",
            f"{event.concept} AS concept_id",
            f"{event.date} AS event_date",
            f"{event.time} AS event_time",
            f"{event.end_date or 'CAST(NULL AS date)'} AS end_date",
            f"{event.source_value} AS source_value",
        )

    return report_per_table(tables, select_common_columns)
