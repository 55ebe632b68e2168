"""Reconcile delivered files with their extracts and detect changes between submissions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, lit, when

from cohort_courier.functions.hashing import row_hash, split_hash_for_sum
from cohort_courier.functions.text import quoted
from cohort_courier.sources.delimited import CORRUPT_RECORD_COLUMN, simulate_roundtrip
from cohort_courier.sources.records import DeliveredFile


def verify_file(extract: DataFrame, file: DeliveredFile) -> DataFrame:
    """Return one row with the extract and file row counts and whether their rows match, including duplicates.

    Both sides are reduced to a count and a sum of 64-bit row hashes, so no data rows are shuffled.
    """
    return _reconcile_checksums(extract, file, []).selectExpr(
        "expected_count AS extracted_count",
        "found_count AS reread_count",
        "expected_count = found_count AND same_content AS content_match",
    )


def find_mismatched_records(
    extract: DataFrame, file: DeliveredFile, key: str
) -> DataFrame:
    """Return the IDs with missing, extra or altered records in the file. Only IDs and hashes are shuffled."""
    mismatch_type = """
        CASE WHEN found_count < expected_count THEN 'lost'
             WHEN found_count > expected_count THEN 'extra'
             WHEN NOT same_content THEN 'altered' END"""
    classified = _reconcile_checksums(extract, file, [quoted(key)]).selectExpr(
        "* EXCEPT (same_content)", f"{mismatch_type} AS problem"
    )
    return classified.filter("problem IS NOT NULL")


def _reconcile_checksums(
    extract: DataFrame, file: DeliveredFile, keys: list[str]
) -> DataFrame:
    """Compare row counts and checksums by `keys`. Lossy serialisation is ignored; malformed records are mismatches."""

    def hash_rows(df: DataFrame, sign: int) -> DataFrame:
        return df.selectExpr(
            *keys, f"{row_hash(map(quoted, df.columns))} AS _hash", f"{sign} AS _sign"
        )

    expected = simulate_roundtrip(extract, file.dialect).selectExpr(
        "*", f"CAST(NULL AS string) AS {CORRUPT_RECORD_COLUMN}"
    )
    actual = file.rows(extract.schema, keep_malformed=True, by_shape=bool(keys))
    checksums_match = " AND ".join(
        f"sum(_sign * {part}) = 0" for part in split_hash_for_sum("_hash")
    )
    return (
        hash_rows(expected, -1)
        .unionByName(hash_rows(actual, 1))
        .groupBy(keys)
        .agg(
            expr("count_if(_sign < 0) AS expected_count"),
            expr("count_if(_sign > 0) AS found_count"),
            expr(f"coalesce({checksums_match}, true) AS same_content"),
        )
    )


def find_changed_records(
    previous: DataFrame, current: DataFrame, key: str
) -> DataFrame:
    """Return the IDs whose distinct rows differ between two submissions, labelled added, removed or changed."""
    combined = previous.withColumn("_current", lit(False)).unionByName(
        current.withColumn("_current", lit(True))
    )
    kind = when(col("previous_versions") == 0, "added").when(
        col("current_versions") == 0, "removed"
    )
    return (
        combined.groupBy(*map(quoted, previous.columns))
        .agg((~F.min("_current")).alias("_before"), F.max("_current").alias("_now"))
        .groupBy(quoted(key))
        .agg(
            count_if("_before").alias("previous_versions"),
            count_if("_now").alias("current_versions"),
            count("*").alias("all_versions"),
        )
        .filter("least(previous_versions, current_versions) < all_versions")
        .select(
            quoted(key),
            kind.otherwise("changed").alias("change_kind"),
            "previous_versions",
            "current_versions",
        )
    )
