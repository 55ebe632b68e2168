"""Prefix sums within arbitrarily large groups, using built-in Spark functions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import spark_partition_id

from cohort_courier.functions.running import with_exclusive_running_total
from cohort_courier.sources.workspace import materialise


def with_exclusive_prefix_sum(
    df: DataFrame,
    output_col: str,
    value: Column,
    group_col: str,
    order_by: Sequence[Column | str],
) -> DataFrame:
    """Add `output_col`, the sum of `value` over the preceding rows in each group. `group_col` must not be null.

    Rows are range-partitioned into roughly equal sizes, so a large group is spread across many tasks. Ties in
    `order_by` are broken by input partition id, so even duplicate rows can be split up. The partitioned data is
    materialised because recomputing it would sample different range boundaries.
    """
    partitioned_df = df.withColumn("_origin", spark_partition_id()).repartitionByRange(
        group_col, *order_by, "_origin"
    )
    ranges_df = materialise(
        partitioned_df.withColumn("_range", spark_partition_id()).drop("_origin"),
        "ranges",
    )
    return with_exclusive_running_total(
        ranges_df, output_col, value, group_col, "_range", order_by
    ).drop("_range")
