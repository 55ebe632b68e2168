"""Split event rows into valid rows for submission and quarantined rows that the site must fix."""

from __future__ import annotations

from datetime import date
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    coalesce,
    col,
    count,
    expr,
    lit,
    struct,
    when,
)

from cohort_courier.functions.hashing import row_digest
from cohort_courier.functions.text import quoted
from cohort_courier.model import EventTable
from cohort_courier.operators.id_sets import IdSet
from cohort_courier.sources.workspace import intermediate_path, materialise

EXPORTED = "exported"

_COPIES_PER_BLOCK = 50_000
_COPIES_PER_TASK = 500_000


class TriageResult(NamedTuple):
    """Valid (`fit`) and quarantined (`held`) rows with their `status`. Each input row is in exactly one of the two."""

    fit: DataFrame
    held: DataFrame


def triage(
    rows: DataFrame, event: EventTable, person: DataFrame, run_date: date
) -> TriageResult:
    """Split an event table into valid and quarantined rows.

    Exact duplicates after the first get the status repeat. Every other row gets the first status that applies:
    conflicting_id, unknown_person, future_date, or else EXPORTED. Suspect ids are found from three columns.
    If they can be broadcast, only suspect rows are shuffled; otherwise every row is shuffled once.
    """
    person_ids = IdSet.of(person, "person_id")
    is_future = (col(event.date).try_cast("date") > lit(run_date)).eqNullSafe(True)
    invalid_df = person_ids.flag(
        rows.select(event.id, "person_id", event.date), "_known"
    ).filter(~col("_known") | is_future)
    # Append the invalid rows' ids again so a single duplicate check finds both invalid and duplicate ids.
    suspect_ids = IdSet.repeated_in(
        rows.select(event.id).unionByName(invalid_df.select(event.id)), event.id
    )
    suspect_df, valid_df = rows, rows.filter("false")
    if suspect_ids.fits_broadcast:
        flagged = suspect_ids.flag(rows, "_suspect")
        is_suspect = col("_suspect") | col(event.id).isNull()
        suspect_df = materialise(
            flagged.filter(is_suspect).drop("_suspect"), "suspects"
        )
        valid_df = flagged.filter(~is_suspect)
    classified = _materialise_by_status(
        classify_distinct_rows(suspect_df, event, person_ids, is_future)
    )

    def with_status(df: DataFrame, status: Column | str) -> DataFrame:
        return df.select(*map(quoted, rows.columns), lit(status).alias("status"))

    is_valid = col("status") == EXPORTED
    duplicates = with_status(
        _explode_duplicates(classified.filter("repeated")), "repeat"
    )
    return TriageResult(
        fit=with_status(valid_df, EXPORTED).unionByName(
            with_status(classified.filter(is_valid), EXPORTED)
        ),
        held=duplicates.unionByName(
            with_status(classified.filter(~is_valid), col("status"))
        ),
    )


def classify_distinct_rows(
    rows: DataFrame, event: EventTable, person_ids: IdSet, is_future: Column
) -> DataFrame:
    """Deduplicate the rows, adding each row's `status` and number of `copies`.

    Validation runs on a narrow projection keyed by digest. Full rows are shuffled once, by digest, both to count
    duplicates and to join the violations. This spreads a hot id's versions and combines duplicates map-side.
    """
    hashed = rows.select(
        expr(row_digest(rows.dtypes)).alias("digest"), struct("*").alias("row")
    )
    projected = hashed.select(
        "digest", f"row.{event.id}", "row.person_id", f"row.{event.date}"
    )
    versions = materialise(projected.distinct(), "versions")
    conflicting_ids = IdSet.of(
        versions.groupBy(event.id).count().filter("count > 1"), event.id
    )
    status = (
        when(col("_conflicting"), "conflicting_id")
        .when(~col("_known"), "unknown_person")
        .when(is_future, "future_date")
    )
    violations = conflicting_ids.flag(
        person_ids.flag(versions, "_known"), "_conflicting"
    ).select("digest", status.alias("status"))
    deduplicated = hashed.groupBy("digest").agg(
        any_value("row").alias("row"), count("*").alias("copies")
    )
    classified = deduplicated.join(violations.dropna(), "digest", "left")
    return classified.select(
        "row.*", "copies", coalesce("status", lit(EXPORTED)).alias("status")
    )


def _materialise_by_status(classified: DataFrame) -> DataFrame:
    """Materialise classified rows as a partitioned table so the export and quarantine reads can prune partitions."""
    df = classified.withColumn("repeated", col("copies") > 1)
    path = intermediate_path(classified.sparkSession, "judged")
    df.write.partitionBy("status", "repeated").parquet(path)
    return classified.sparkSession.read.schema(df.schema).parquet(path)


def _explode_duplicates(duplicates: DataFrame) -> DataFrame:
    """Emit each row `copies - 1` times. Heavily duplicated rows are repartitioned in blocks to avoid task skew."""
    blocks = duplicates.selectExpr(
        "*", f"explode(sequence(2, copies, {_COPIES_PER_BLOCK})) AS first_copy"
    )
    is_hot = col("copies") > _COPIES_PER_BLOCK
    if hot_copies := duplicates.filter(is_hot).agg(F.sum("copies")).first()[0]:
        hot_blocks = blocks.filter(is_hot).repartition(
            hot_copies // _COPIES_PER_TASK + 1, *map(quoted, blocks.columns)
        )
        blocks = blocks.filter(~is_hot).unionByName(hot_blocks)
    return blocks.selectExpr(
        "*",
        f"explode(sequence(first_copy, least(copies, first_copy + {_COPIES_PER_BLOCK} - 1)))",
    )
