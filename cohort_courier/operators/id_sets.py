"""Bitsets for counting distinct IDs and for filtering large tables by ID (e.g. to a cohort) without a shuffle."""

from __future__ import annotations

import copy

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from cohort_courier.functions.bitsets import BitPosition, get_bit_position
from cohort_courier.functions.text import quoted
from cohort_courier.operators.lookup import Lookup
from cohort_courier.sources.workspace import materialise


class IdSet:
    """A set of IDs stored as a bitset. Null is never a member.

    The bitset words are held in a Lookup, which checks their size. A broadcast fits a range of about 170 million
    IDs; wider or sparser sets fall back to a shuffle join, with skewed IDs split across partitions.
    """

    def __init__(self, rows: DataFrame, position: BitPosition, bits_expr: str) -> None:
        """Use `of` or `repeated_in` instead. `bits_expr` is the SQL aggregate that computes one bitset word."""
        words = rows.groupBy(expr(f"{position.word} AS _word")).agg(
            expr(f"{bits_expr} AS _bits")
        )
        self._words = Lookup.stored(words.filter("_bits != 0"), "_word")
        self._place = position

    @classmethod
    def of(cls, rows: DataFrame, column: str) -> IdSet:
        """Build a set from the IDs in `column`. The set filters other tables on the column of the same name."""
        position = get_bit_position(rows, column)
        return cls(rows, position, f"bit_or({position.mask})")

    @classmethod
    def repeated_in(cls, rows: DataFrame, column: str) -> IdSet:
        """Build a set of all duplicated IDs, possibly with false positives from the same bitset words.

        XOR cancels out IDs that occur twice. If those duplicates don't account for a word's row count,
        some ID occurs more than twice, so every ID present in that word is included.
        """
        position = get_bit_position(rows, column)
        present = f"bit_or({position.mask})"
        dupes = f"({present} ^ bit_xor({position.mask}))"
        return cls(
            rows,
            position,
            f"IF(count(*) = bit_count({present}) + bit_count({dupes}), {dupes}, {present})",
        )

    def in_column(self, column: str) -> IdSet:
        """Return a copy of this set that matches on a different column."""
        clone = copy.copy(self)
        clone._place = self._place._replace(column=column)
        return clone

    @property
    def fits_broadcast(self) -> bool:
        """Whether the set is small enough to broadcast, so filtering needs no shuffle."""
        return self._words.fits_broadcast

    def matching(self, rows: DataFrame) -> DataFrame:
        """Return the rows whose ID is in the set."""
        return self.flag(rows, "_found").filter("_found").drop("_found")

    def missing(self, rows: DataFrame) -> DataFrame:
        """Return the rows whose ID is null or not in the set."""
        return self.flag(rows, "_found").filter("NOT _found").drop("_found")

    def split(self, rows: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return the matched and unmatched rows. A shuffle join, if needed, runs once and is materialised for both."""
        flagged = self.flag(rows, "_found")
        if not self.fits_broadcast:
            flagged = materialise(flagged, "split")
        return flagged.filter("_found").drop("_found"), flagged.filter(
            "NOT _found"
        ).drop("_found")

    def flag(self, rows: DataFrame, output_col: str) -> DataFrame:
        """Add a boolean column indicating whether each row's ID is in the set."""
        with_bits = self._words.attach(
            rows.selectExpr("*", f"{self._place.word} AS _word")
        )
        is_member = f"_bits IS NOT NULL AND (_bits & {self._place.mask}) != 0"
        return with_bits.selectExpr(
            "* EXCEPT (_word, _bits)", f"{is_member} AS {quoted(output_col)}"
        )


def id_counts(rows: DataFrame, column: str, **conditions: str) -> DataFrame:
    """Return one row with `row_count` and the column's exact distinct `id_count`, `lowest_id` and `highest_id`.

    Each named condition adds a count of the rows that satisfy it. Only bitset words are shuffled,
    whereas COUNT(DISTINCT) would shuffle every distinct ID.
    """
    position, id_col, conditions = (
        get_bit_position(rows, column),
        quoted(column),
        {"row_count": "true", **conditions},
    )
    word_aggs = [
        f"count_if({condition}) AS {name}" for name, condition in conditions.items()
    ]
    word_aggs += [
        f"bit_or({position.mask}) AS bits",
        f"min({id_col}) AS lowest",
        f"max({id_col}) AS highest",
    ]
    return (
        rows.groupBy(expr(position.word))
        .agg(*map(expr, word_aggs))
        .selectExpr(
            *(f"coalesce(sum({name}), 0) AS {name}" for name in conditions),
            "coalesce(sum(bit_count(bits)), 0) AS id_count",
            "min(lowest) AS lowest_id",
            "max(highest) AS highest_id",
        )
    )
