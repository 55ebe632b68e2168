"""Select wide rows using a narrow decision table while shuffling as little text as possible.

Nearly every document has a unique id and a decision that fits in three bits. Packed into bitmap words of 64
consecutive ids, the decisions for about 100 million documents fit in one broadcast, which avoids shuffling the text.
Rows that cannot be resolved by id fall back to a longer join key. For a larger corpus, or one with sparser ids, the
text is shuffled once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    explode,
    expr,
    lit,
    sequence,
    struct,
)

from cohort_courier.functions.bitsets import get_bit_position
from cohort_courier.functions.hashing import row_hash
from cohort_courier.operators.lookup import Lookup

_BIT_PLANE_COLUMNS = ("_plane_0", "_plane_1", "_plane_2")
_KEY_LOOKUP_CODE = 2 ** len(_BIT_PLANE_COLUMNS) - 1


def row_key(*columns: str) -> Column:
    """Build a key that distinguishes documents with a null or duplicate `doc_id`, provided `columns` differ."""
    return concat_ws(":", "doc_id", expr(row_hash(columns))).alias("row_key")


def select_one_row_per_key(
    rows: DataFrame, selected_keys: DataFrame, join_key: str, all_keys: DataFrame
) -> DataFrame:
    """Return one row from `rows` for each key in `selected_keys`.

    All three DataFrames must have `doc_id`, and rows with the same key must have the same id. `selected_keys.n_rows`
    is the number of rows with that key. `all_keys` is a narrow table with the key of every row.
    """
    default_codes = all_keys.selectExpr("doc_id", "1 AS n_rows", "0 AS code")
    codes = _BitSlicedCodes(
        default_codes.union(selected_keys.selectExpr("doc_id", "0", "1"))
    )
    coded_rows = codes.attach(rows)
    matched_by_id = coded_rows.filter("_code = 1").select(rows.columns)
    if not codes.need_keys:
        return matched_by_id
    matched_by_key = _fetch_by_key(
        _filter_unresolved(coded_rows),
        _filter_unresolved(codes.attach(selected_keys)).select(join_key, "n_rows"),
        join_key,
        all_keys,
    )
    return matched_by_id.unionByName(matched_by_key)


def replicate_documents(
    docs: DataFrame,
    decisions: DataFrame,
    copies_agg: Column,
    key_columns: Sequence[str],
) -> DataFrame:
    """Replicate each document, with all its columns, according to its copy count in `decisions`.

    `decisions` has one row (`doc_id`, `row_key`, `copies`) per row of `docs`. For duplicate rows, the aggregate
    expression `copies_agg` combines their decisions. Documents with exactly one copy need no lookup entry.
    """
    codes = _BitSlicedCodes(
        decisions.selectExpr("doc_id", "1 AS n_rows", "copies ^ 1 AS code")
    )
    coded_docs = codes.attach(
        docs.select("doc_id", row_key(*key_columns), struct("*").alias("document"))
    )
    selected_docs = coded_docs.filter(
        f"_code NOT IN (1, {_KEY_LOOKUP_CODE})"
    ).selectExpr("document", "_code ^ 1 AS copies")
    if codes.need_keys:
        unresolved_decisions = _filter_unresolved(codes.attach(decisions))
        copy_counts = unresolved_decisions.groupBy("row_key").agg(
            count("*").alias("n_rows"), copies_agg.alias("copies")
        )
        matched_by_key = _fetch_by_key(
            _filter_unresolved(coded_docs),
            copy_counts.filter("copies > 0"),
            "row_key",
            unresolved_decisions,
        )
        selected_docs = selected_docs.union(matched_by_key.select("document", "copies"))
    return selected_docs.select("document", explode(sequence(lit(1), "copies"))).select(
        "document.*"
    )


class _BitSlicedCodes:
    """A bit-sliced index from id to a small integer code, with 64 ids per word. All-zero words are not stored.

    Built from (doc_id, n_rows, code) rows, taking the maximum code per id. An id gets _KEY_LOOKUP_CODE instead if
    its code is too large, the id is null, or its `n_rows` sum to more than one.
    """

    def __init__(self, rows: DataFrame) -> None:
        self._place = bit_position = get_bit_position(rows, "doc_id")
        code_expr = f"IF(doc_id IS NULL OR sum(n_rows) > 1, {_KEY_LOOKUP_CODE}, least(max(code), {_KEY_LOOKUP_CODE})) AS code"
        id_codes = rows.groupBy("doc_id").agg(expr(code_expr)).filter("code != 0")
        plane_exprs = [
            f"bit_or(getbit(code, {bit}) * {bit_position.mask}) AS {name}"
            for bit, name in enumerate(_BIT_PLANE_COLUMNS)
        ]
        self._words = Lookup.stored(
            id_codes.groupBy(expr(f"{bit_position.word} AS _word")).agg(
                *map(expr, plane_exprs)
            ),
            "_word",
        )

    @property
    def need_keys(self) -> bool:
        """Whether any id has _KEY_LOOKUP_CODE and so requires the fallback join by key."""
        return not self._words.rows.filter(
            f"_word IS NULL OR ({' & '.join(_BIT_PLANE_COLUMNS)}) != 0"
        ).isEmpty()

    def attach(self, rows: DataFrame) -> DataFrame:
        """Add a `_code` column with the code for each row's id."""
        code_expr = " + ".join(
            f"IF(({name} & {self._place.mask}) != 0, {2**bit}, 0)"
            for bit, name in enumerate(_BIT_PLANE_COLUMNS)
        )
        rows_with_planes = self._words.attach(
            rows.selectExpr("*", f"{self._place.word} AS _word")
        )
        return rows_with_planes.withColumn(
            "_code", expr(f"IF(doc_id IS NULL, {_KEY_LOOKUP_CODE}, {code_expr})")
        ).drop("_word", *_BIT_PLANE_COLUMNS)


def _filter_unresolved(coded_rows: DataFrame) -> DataFrame:
    return coded_rows.filter(col("_code") == _KEY_LOOKUP_CODE).drop("_code")


def _fetch_by_key(
    rows: DataFrame, selected_keys: DataFrame, join_key: str, all_keys: DataFrame
) -> DataFrame:
    """Return one row per selected key, joined with the columns of `selected_keys` except `n_rows`.

    Only keys with multiple rows are deduplicated. Each task drops its own duplicates before the shuffle, so even a
    heavily duplicated text is shuffled once per task. Hot keys are detected from `all_keys` to avoid an extra scan of
    the text.
    """
    lookup = Lookup.stored(selected_keys, join_key)
    matched_rows = lookup.attach(rows, "inner", all_keys)
    if not lookup.rows.filter("n_rows > 1").isEmpty():
        matched_rows = matched_rows.filter("n_rows = 1").unionByName(
            matched_rows.filter("n_rows > 1").dropDuplicates([join_key])
        )
    return matched_rows.drop("n_rows")
