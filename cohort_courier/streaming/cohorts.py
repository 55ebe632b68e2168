"""Streaming jobs that incrementally update the cohort and its subset.

Records never expire, so previously seen rows are looked up in the stored tables rather than
kept in streaming state, which would grow unbounded on the executors.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, when

from cohort_courier import examples
from cohort_courier.model import EVENT_TABLES
from cohort_courier.operators import cohort
from cohort_courier.operators.id_sets import IdSet
from cohort_courier.operators.updates import append_new_rows, upsert_batch
from cohort_courier.plans.run import Input, JobContext
from cohort_courier.settings import Settings
from cohort_courier.sources.workspace import materialise, temporary_tables
from cohort_courier.streaming.feed import read_table_stream, follow


def stream_cohort(
    spark: SparkSession, source: Input, settings: Settings = examples.SITE
) -> DataFrame:
    """Upsert each member's role and control count as matches arrive; a control can become a case."""
    ctx = JobContext(spark, source, settings)
    stream_df = cohort.unpivot_control_map(read_table_stream(ctx, "control_map"))
    mentions_table = ctx.site_table(
        "streamed/mentions.parquet", stream_df.schema, "person_id"
    )
    members_table = ctx.site_table(
        "streamed/cohort.parquet", _describe_members(stream_df).schema, "person_id"
    )

    def process_batch(batch_df: DataFrame, _: int) -> None:
        append_new_rows(mentions_table, batch_df)
        updates_df = _describe_members(
            IdSet.of(batch_df, "person_id").matching(mentions_table.near(batch_df))
        )
        # A case never reverts to a control and control counts never decrease, so the greater values are the latest.
        upsert_batch(
            members_table,
            materialise(updates_df, "members"),
            ["role = 'case'", "control_count"],
        )

    follow(ctx, "cohort", stream_df, process_batch)
    return members_table.read()


def _describe_members(mentions_df: DataFrame) -> DataFrame:
    role = when(F.max("is_case"), "case").otherwise("control")
    return mentions_df.groupBy("person_id").agg(
        role.alias("role"), count("control_id").alias("control_count")
    )


def stream_subset(
    spark: SparkSession, source: Input, settings: Settings, table: str
) -> DataFrame:
    """Append a table's incoming rows for cohort members, deduplicating re-sent rows however late they arrive."""
    ctx = JobContext(spark, source, settings)
    stream_df = read_table_stream(ctx, table)
    members_df = cohort.members(
        ctx.table("control_map"), settings.cohort.include_controls
    )
    subset_table = ctx.site_table(
        f"streamed/{table}.parquet", stream_df.schema, stream_df.columns[0]
    )
    with temporary_tables(spark):
        member_ids = IdSet.of(members_df, "person_id")
        follow(
            ctx,
            f"subset_{table}",
            stream_df,
            lambda batch_df, _: append_new_rows(
                subset_table, member_ids.matching(batch_df)
            ),
        )
    return subset_table.read()


def stream_cohort_subset(
    spark: SparkSession, source: Input, settings: Settings = examples.SITE
) -> DataFrame:
    """Stream the cohort's observations into the subset, and return their id, person, concept, date and values."""
    subset_df = stream_subset(spark, source, settings, "observation")
    event_table = EVENT_TABLES["observation"]
    return subset_df.select(
        event_table.id,
        "person_id",
        event_table.concept,
        event_table.date,
        "value_as_number",
        "value_as_string",
    )
