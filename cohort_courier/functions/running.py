"""Running totals and row numbers over groups that are too large for one window partition."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import col


def with_exclusive_running_total(
    df: DataFrame,
    output_col: str,
    amount: Column,
    group_col: str,
    block_col: str,
    order_cols: Sequence[str],
) -> DataFrame:
    """Add the sum of `amount` over the group's preceding rows, ordered by `block_col` and then `order_cols`.

    Each block is summed in its own window partition; only the block totals are shuffled to one partition per group.
    Neither `group_col` nor `block_col` may contain nulls.
    """
    offsets_df = (
        df.groupBy(group_col, block_col)
        .agg(F.sum(amount).alias("_amount"))
        .select(
            group_col,
            block_col,
            _exclusive_running_sum(
                col("_amount"), Window.partitionBy(group_col).orderBy(block_col)
            ).alias("_start"),
        )
    )
    local_sum = _exclusive_running_sum(
        amount, Window.partitionBy(group_col, block_col).orderBy(*order_cols)
    )
    return (
        df.join(offsets_df, [group_col, block_col])
        .withColumn(output_col, col("_start") + local_sum)
        .drop("_start")
    )


def _exclusive_running_sum(amount: Column, window: WindowSpec) -> Column:
    return (
        F.sum(amount).over(
            window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        )
        - amount
    )
