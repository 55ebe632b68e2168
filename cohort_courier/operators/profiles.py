"""Data profiles for a site to review before submitting its tables."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    bit_count,
    bit_or,
    broadcast,
    col,
    count_distinct,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    hll_union_agg,
    lag,
    lit,
    percentile_approx,
    trunc,
    when,
)

from cohort_courier.functions.bitsets import get_bit_position
from cohort_courier.functions.text import (
    ascii_upper,
    is_blank,
    is_padded,
    quoted,
    trimmed_or_null,
)
from cohort_courier.model import UNMAPPED
from cohort_courier.operators.tables import (
    aggregate_per_column,
    count_rows_per_table,
    union_event_tables,
)

# 2**14 registers give a standard error of 0.8%.
_SKETCH_BITS = 14
# A quantile's relative rank error is at most 1 / accuracy.
_QUANTILE_ACCURACY = 2000


def profile_completeness(df: DataFrame) -> DataFrame:
    """Return the null count, blank string count and fill rate of each column."""

    def build_aggregates(column: str, dtype: str) -> list[str]:
        blank_count = f"count_if({is_blank(column)})" if dtype == "string" else "0L"
        return [
            "count(*) AS row_count",
            f"count({column}) AS value_count",
            f"{blank_count} AS blank_count",
        ]

    return aggregate_per_column(
        df, {name: build_aggregates(quoted(name), dtype) for name, dtype in df.dtypes}
    ).selectExpr(
        "column_name",
        "row_count",
        "row_count - value_count AS null_count",
        "blank_count",
        "try_divide(value_count - blank_count, row_count) AS filled_share",
    )


def count_format_losses(extract: DataFrame, trims_strings: bool) -> DataFrame:
    """Count the values per string or timestamp column that a format will null, truncate or (if `trims_strings`) trim."""

    def build_aggregates(column: str, dtype: str) -> list[str]:
        nulled = trimmed = truncated = "0L"
        if dtype == "string" and trims_strings:
            nulled = f"count_if({is_blank(column)})"
            trimmed = f"count_if({is_padded(column)})"
        elif dtype == "string":
            nulled = f"count_if({column} = '')"
        else:
            truncated = f"count_if(unix_micros({column}) % 1000000 != 0)"
        counts = {
            "value": f"count({column})",
            "nulled": nulled,
            "trimmed": trimmed,
            "cut": truncated,
        }
        return [f"{count} AS {name}_count" for name, count in counts.items()]

    affected_cols = [
        (name, dtype)
        for name, dtype in extract.dtypes
        if dtype in ("string", "timestamp")
    ]
    return aggregate_per_column(
        extract,
        {name: build_aggregates(quoted(name), dtype) for name, dtype in affected_cols},
    )


def profile_unmapped_source_codes(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return each event table's unmapped source codes with their row count, person count and share of the table."""
    code_counts = (
        union_event_tables(tables)
        .filter(col("concept_id") == UNMAPPED)
        .groupBy(
            "table_name",
            expr(ascii_upper(trimmed_or_null("source_value"))).alias("source_code"),
        )
        .agg(
            F.count("*").alias("row_count"),
            count_distinct("person_id").alias("person_count"),
        )
    )
    table_counts = broadcast(count_rows_per_table(tables, "table_rows"))
    return code_counts.join(table_counts, "table_name").selectExpr(
        *code_counts.columns, "row_count / table_rows AS share"
    )


def count_by_month(events: DataFrame) -> DataFrame:
    """Count rows, distinct ids and distinct people per event table and month, with the previous month's row count.

    Distinct counts are exact and use bitmaps, so far fewer rows are shuffled than there are events.
    """
    id_bit = get_bit_position(events, "row_id")
    person_bit = get_bit_position(events, "person_id")
    stack_expr = f"stack(2, true, {id_bit.word}, {id_bit.mask}, false, {person_bit.word}, {person_bit.mask}) AS (of_ids, word, mask)"
    month_window = Window.partitionBy("table_name").orderBy("month_start")
    is_consecutive = lag("month_start").over(month_window) == add_months(
        "month_start", -1
    )
    return (
        events.withColumn("month_start", trunc("event_date", "month"))
        .selectExpr("table_name", "month_start", stack_expr)
        .groupBy("table_name", "month_start", "of_ids", "word")
        .agg(F.count("*").alias("rows"), bit_count(bit_or("mask")).alias("members"))
        .groupBy("table_name", "month_start")
        .agg(
            expr("sum(rows) FILTER (WHERE of_ids) AS row_count"),
            expr("coalesce(sum(members) FILTER (WHERE of_ids), 0) AS id_count"),
            expr("coalesce(sum(members) FILTER (WHERE NOT of_ids), 0) AS person_count"),
        )
        .withColumn(
            "previous_count",
            when(is_consecutive, lag("row_count").over(month_window)).otherwise(0),
        )
    )


def estimate_person_counts(events: DataFrame) -> DataFrame:
    """Count rows and estimate distinct people per table and concept. Table totals have a null concept."""
    sketches = events.groupBy("table_name", "concept_id").agg(
        F.count("*").alias("rows"),
        hll_sketch_agg("person_id", _SKETCH_BITS).alias("people"),
    )
    rollup_keys = explode(array("concept_id", lit(None)))
    merged = (
        sketches.withColumn("concept_id", rollup_keys)
        .groupBy("table_name", "concept_id")
        .agg(F.sum("rows").alias("row_count"), hll_union_agg("people").alias("people"))
    )
    # A merged sketch is estimated from its registers alone, so the self-union makes the result independent of row order.
    estimate = hll_sketch_estimate(hll_union("people", "people"))
    return merged.withColumn("person_estimate", estimate).drop("people")


def is_finite(value: Column) -> Column:
    """Check that a value is finite. Also false for NaN, which Spark orders above infinity."""
    return (value > float("-inf")) & (value < float("inf"))


def compute_value_quantiles(measurements: DataFrame) -> DataFrame:
    """Return the count, min, max and approximate p01, p50 and p99 of finite values per measurement concept and unit."""
    value = col("value_as_number")
    quantiles = percentile_approx(value, [0.01, 0.5, 0.99], _QUANTILE_ACCURACY)
    return (
        measurements.filter(is_finite(value))
        .groupBy("measurement_concept_id", "unit_concept_id")
        .agg(
            F.count("*").alias("value_count"),
            F.min(value).alias("lowest"),
            *(
                quantiles[index].alias(name)
                for index, name in enumerate(("p01", "p50", "p99"))
            ),
            F.max(value).alias("highest"),
        )
    )
