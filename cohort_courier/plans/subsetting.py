"""Filter the configured tables to a cohort and write the result as a dataset that export jobs can read."""

from __future__ import annotations

import logging
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame

from cohort_courier.errors import SchemaError
from cohort_courier.operators import cohort
from cohort_courier.operators.id_sets import IdSet
from cohort_courier.operators.tables import has_column
from cohort_courier.plans.exporting import (
    WriteResult,
    get_export_tables,
    open_journal,
    build_cache_key,
    run_export,
)
from cohort_courier.plans.run import JobContext
from cohort_courier.session import run_in_parallel
from cohort_courier.sources.dataset import Dataset
from cohort_courier.sources.journal import Journal
from cohort_courier.sources.workspace import store

log = logging.getLogger(__name__)

Derivations = Mapping[str, Callable[[Dataset], DataFrame]]

# Dimension tables that are not person-specific, ordered so that each stage can be referenced by earlier ones.
_SHARED_TABLES = (("location", "provider"), ("care_site",))


def export_subset(
    ctx: JobContext,
    members_df: DataFrame,
    dataset_name: str,
    derivations: Derivations | None = None,
) -> dict[str, WriteResult]:
    """Write and export a cohort subset. Membership must be determined by the case-control map and the settings.

    Resuming an interrupted run reuses the subset tables and files that were already completed.
    """
    subset_dfs = write_subset(
        ctx,
        members_df,
        get_export_tables(ctx.settings),
        dataset_name,
        derivations,
        open_journal(ctx),
    )
    return run_export(ctx.with_tables(subset_dfs, stored=True))


def write_subset(
    ctx: JobContext,
    members_df: DataFrame,
    names: Sequence[str],
    dataset_name: str,
    derivations: Derivations | None = None,
    journal: Journal | None = None,
) -> dict[str, DataFrame]:
    """Filter tables to the cohort and write them, under their stored names, as a dataset in the site folder.

    A row that references people is kept if all of them are members. Derived tables, including those in
    `derivations`, are built from the filtered tables. Locations, care sites and providers are kept if a retained
    row references them. Any other table is filtered by its foreign key to a parent, e.g. note terms by their note.
    """
    derivations, member_ids, subset_dfs = (
        derivations or {},
        IdSet.of(members_df, "person_id"),
        {},
    )
    derived_tables = [name for name in names if ctx.is_derived(name)]
    source_dfs = ctx.tables(
        name for name in names if name not in derived_tables and name not in derivations
    )
    configured_columns = ctx.settings.tables.person_columns
    person_columns = {
        name: configured_columns.get(name, cohort.person_columns(df))
        for name, df in source_dfs.items()
    }
    person_tables = [name for name in source_dfs if person_columns[name]]
    cache_key = journal and build_cache_key(
        ctx, ["control_map", *source_dfs, *derived_tables]
    )

    def build_table_subset(name: str) -> DataFrame:
        if name in derivations:
            return derivations[name](ctx.dataset.with_tables(subset_dfs))
        if name in derived_tables:
            extra_inputs = {
                table: member_ids.matching(ctx.table(table))
                for table in ctx.inputs_of(name)
                if table not in subset_dfs
            }
            return ctx.with_tables(subset_dfs | extra_inputs).table(name)
        df = source_dfs[name]
        if name in person_tables or name in configured_columns:
            return cohort.filter_to_members(df, person_columns[name], member_ids)
        if any(name in stage for stage in _SHARED_TABLES):
            return cohort.filter_to_referenced(df, f"{name}_id", subset_dfs.values())
        for parent in person_tables:
            if has_column(df, foreign_key := f"{parent}_id"):
                return IdSet.of(subset_dfs[parent], foreign_key).matching(df)
        raise SchemaError(
            f"{name} cannot be cut to the cohort: name its columns, or none, in tables.person_columns"
        )

    def load_or_write_table(name: str) -> DataFrame:
        path = ctx.site_path(f"{dataset_name}/{ctx.dataset.stored_name(name)}.parquet")
        if cache_key and journal.counts(path, cache_key) is not None:
            log.info("the subset of %s is kept from the stopped attempt", name)
            return ctx.spark.read.parquet(path)
        df = store(build_table_subset(name), path)
        if cache_key and name not in derivations:
            journal.record(path, cache_key, [])
        return df

    for stage in (
        person_tables,
        derived_tables,
        *_SHARED_TABLES,
        source_dfs,
        derivations,
    ):
        pending = [
            name
            for name in stage
            if name in names
            and name not in subset_dfs
            and (stage is derivations or name not in derivations)
        ]
        subset_dfs.update(
            zip(
                pending,
                run_in_parallel(
                    ctx.spark,
                    load_or_write_table,
                    pending,
                    ctx.settings.output.parallel_tables,
                ),
            )
        )
    return subset_dfs
