"""Incremental updates to stored tables. Every update is idempotent, so an interrupted one can be rerun.

Stored rows with unaffected ids are not shuffled, as long as the affected ids can be broadcast.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, row_number, when

from cohort_courier.errors import SchemaError
from cohort_courier.functions.text import quoted
from cohort_courier.operators.id_sets import IdSet
from cohort_courier.sources.bucketed import BucketedTable
from cohort_courier.sources.workspace import materialise

# Sort order for deduplicating measurements: the version with the greatest values in these columns is kept.
MEASUREMENT_PRECEDENCE = (
    "measurement_datetime",
    "value_as_number",
    "measurement_date",
    "measurement_concept_id",
    "person_id",
)


def upsert_batch(
    table: BucketedTable, batch: DataFrame, precedence: Sequence[str]
) -> None:
    """Upsert a batch, keeping each id's top row in descending order of the SQL expressions in `precedence`.

    Nulls rank lowest and the remaining columns break ties, so the result is independent of batch order and
    boundaries, and late-arriving stale versions overwrite nothing. A batch containing a null id is
    rejected. New ids are appended; only buckets containing a superseded row are rewritten.
    """
    key = table.key
    if not batch.filter(col(key).isNull()).isEmpty():
        raise SchemaError(f"rows without a {key} cannot be merged")
    existing = table.near(batch)
    versions = batch.withColumn("_stored", lit(False)).unionByName(
        existing.withColumn("_stored", lit(True))
    )
    duplicates, unique_rows = IdSet.repeated_in(versions, key).split(versions)
    upserts = materialise(
        _deduplicate_by_precedence(duplicates, key, precedence).filter("NOT _stored"),
        "winners",
    )
    new_rows = unique_rows.filter("NOT _stored").unionByName(upserts).drop("_stored")
    _replace_rows(table, new_rows, outdated=upserts, stored=existing)


def _deduplicate_by_precedence(
    df: DataFrame, key: str, precedence: Sequence[str]
) -> DataFrame:
    # Spark keeps each task's top row per key before the shuffle, so a hot key shuffles only one row per task.
    sort_keys = [
        *precedence,
        *(quoted(name) for name in df.columns if name not in (key, *precedence)),
    ]
    rank = row_number().over(
        Window.partitionBy(key).orderBy(
            *(F.expr(expr).desc_nulls_last() for expr in sort_keys)
        )
    )
    return df.withColumn("_rank", rank).filter("_rank = 1").drop("_rank")


def _replace_rows(
    table: BucketedTable, new_rows: DataFrame, outdated: DataFrame, stored: DataFrame
) -> None:
    """Insert `new_rows` and delete existing rows with `outdated` ids. `stored` must hold all such rows or their ids."""
    if table.is_new():
        table.update(new_rows)
        return
    ids = IdSet.of(outdated, table.key)
    table.update(
        new_rows,
        table.buckets_of(ids.matching(stored)),
        keep=ids.missing,
        regroup=not ids.fits_broadcast,
    )


def append_new_rows(table: BucketedTable, df: DataFrame) -> None:
    """Append the distinct rows that are not already in the table. Only the incoming id ranges are scanned."""
    new_rows = df.distinct()
    if not table.is_new():
        flagged = IdSet.of(df, table.key).flag(table.near(df), "_namesake")
        new_rows = new_rows.subtract(
            flagged.filter(col("_namesake") | col(table.key).isNull()).select(
                df.columns
            )
        )
    table.update(materialise(new_rows, "unseen"))


def get_membership_changes(
    old_cohort: DataFrame, new_cohort: DataFrame, stored: DataFrame
) -> DataFrame:
    """Return each person in either cohort with their `change_kind` (joined, left or stayed) and stored `rows_before`.

    Anyone with stored rows counts as an existing member, so rows added by an interrupted refresh are
    neither duplicated nor orphaned by the next one.
    """
    combined = (
        old_cohort.selectExpr("person_id", "0 AS rows", "false AS new")
        .unionByName(stored.selectExpr("person_id", "1 AS rows", "false AS new"))
        .unionByName(new_cohort.selectExpr("person_id", "0 AS rows", "true AS new"))
    )
    change_kind = (
        when(F.min("new"), "joined").when(~F.max("new"), "left").otherwise("stayed")
    )
    return combined.groupBy("person_id").agg(
        change_kind.alias("change_kind"), F.sum("rows").alias("rows_before")
    )


def apply_membership_changes(
    subset: BucketedTable, source: DataFrame, changes: DataFrame
) -> None:
    """Delete the rows of people who left the cohort, and backfill the full history of members with no stored rows."""
    to_backfill = changes.filter("change_kind != 'left' AND rows_before = 0").select(
        "person_id"
    )
    to_delete = changes.filter("change_kind = 'left' AND rows_before > 0").select(
        "person_id"
    )
    _replace_rows(
        subset,
        IdSet.of(to_backfill, "person_id").matching(source),
        outdated=to_delete,
        stored=to_delete,
    )
