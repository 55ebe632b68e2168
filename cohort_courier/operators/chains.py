"""Resolve preceding-visit chains of any length using pointer jumping."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from cohort_courier.functions.graphs import CHUNK_ROWS, follow_links
from cohort_courier.operators.lookup import Lookup
from cohort_courier.session import map_batches
from cohort_courier.sources.workspace import (
    WriteCounter,
    intermediate_path,
    materialise,
    store,
    temporary_tables,
)


def trace_visits(visits: DataFrame, chunk_rows: int = CHUNK_ROWS) -> DataFrame:
    """Return, for each visit ID, the first visit in its chain, its depth and the chain's status.

    A chain is complete if it ends at a visit with no predecessor, broken if it references a missing
    visit, and circular if it enters a cycle. Duplicate visit IDs use their smallest preceding visit ID.
    """
    links = visits.groupBy(col("visit_occurrence_id").cast("long").alias("id")).agg(
        F.min("preceding_visit_occurrence_id").cast("long").alias("link"),
        F.min("person_id").alias("person_id"),
    )
    # Links rarely cross persons, so most paths resolve within one task. Unlike hash partitioning,
    # range partitioning can split a skewed person_id across partitions.
    by_person = (
        links.repartitionByRange("person_id", "id")
        .sortWithinPartitions("person_id", "id")
        .select("id", "link")
    )
    local_paths = map_batches(
        by_person,
        partial(follow_links, chunk_rows),
        "id long, last long, steps long, link long",
    )
    paths = materialise(local_paths, "walks")

    referenced_paths = paths.join(
        paths.select(col("link").alias("id")).distinct(), "id", "left_semi"
    )
    output_path = intermediate_path(visits.sparkSession, "rests")
    with temporary_tables(visits.sparkSession):
        suffixes = store(_resolve_paths(referenced_paths), output_path)
    full_paths = _extend_paths(
        paths.withColumn("open", col("link").isNotNull()), suffixes
    )
    terminates = col("last").isNotNull() & ~col("open")
    return full_paths.select(
        col("id").alias("visit_occurrence_id"),
        when(terminates, col("last")).alias("first_visit_id"),
        when(terminates, col("steps")).alias("depth"),
        when(~terminates, "circular")
        .when(col("link").isNull(), "complete")
        .otherwise("broken")
        .alias("status"),
    )


def _resolve_paths(paths: DataFrame) -> DataFrame:
    """Apply pointer jumping until no more open paths terminate. Paths that remain open are circular.

    If any open path can terminate, the one closest to its end does so in the next iteration.
    """
    paths = paths.withColumn("open", col("link").isNotNull())
    prev_open_count = None
    while True:
        open_counter = WriteCounter(paths, "open")
        paths = materialise(open_counter.rows, "walks")
        if open_counter.total in (0, prev_open_count):
            return paths
        paths = _extend_paths(paths, paths)
        prev_open_count = open_counter.total


def _extend_paths(paths: DataFrame, suffixes: DataFrame) -> DataFrame:
    """Extend each open path with the suffix that starts at its link. Paths with no matching suffix are broken."""
    renamed = suffixes.toDF(
        *("link" if name == "id" else f"rest_{name}" for name in suffixes.columns)
    )
    extended = (
        Lookup(renamed, "link")
        .attach(paths.filter("open"))
        .selectExpr(
            "id",
            "IF(rest_open IS NULL, last, rest_last) AS last",
            "steps + coalesce(1 + rest_steps, 0) AS steps",
            "IF(rest_open IS NULL, link, rest_link) AS link",
            "coalesce(rest_open, false) AS open",
        )
    )
    return extended.unionByName(paths.filter("NOT open"))
