"""SQL expressions for sets of ids stored as bitsets of 64-bit words.

Warehouses assign ids roughly sequentially, so many ids share a word. Grouping by word instead of
by id is still exact, and leaves up to 64 times fewer rows to shuffle or broadcast.
Spark's built-in bitmap functions do the same with 4 KB per bucket, which is too large for sparse ids.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.types import IntegralType

from cohort_courier.functions.text import quoted


class BitPosition(NamedTuple):
    """Maps a column's ids to bitset positions. If `whole_numbers` is false, each id gets its own word."""

    column: str
    whole_numbers: bool

    @property
    def word(self) -> str:
        """SQL for the id's word index, or null if the id is null."""
        id_expr = quoted(self.column)
        return (
            f"shiftright(CAST({id_expr} AS bigint), 6)"
            if self.whole_numbers
            else id_expr
        )

    @property
    def mask(self) -> str:
        """SQL for a bitmask with only the id's bit set, or null if the id is null."""
        id_expr = quoted(self.column)
        if not self.whole_numbers:
            return f"IF({id_expr} IS NULL, NULL, 1L)"
        return f"shiftleft(1L, CAST(CAST({id_expr} AS bigint) & 63 AS int))"


def get_bit_position(df: DataFrame, column: str) -> BitPosition:
    return BitPosition(
        column,
        isinstance(df.selectExpr(quoted(column)).schema[0].dataType, IntegralType),
    )
