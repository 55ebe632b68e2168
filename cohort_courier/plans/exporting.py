"""Steps shared by all exports: plan every table, write the tables in parallel, and declare the counts last."""

from __future__ import annotations

import logging
import operator
import re
from collections.abc import Collection, Iterable, Mapping, Sequence
from functools import partial
from typing import Any, NamedTuple

from pyspark.sql import DataFrame

from cohort_courier.errors import DeliveryError, SettingsError
from cohort_courier.operators.extracts import EXTRACTS
from cohort_courier.operators.statements import run_statement
from cohort_courier.plans.run import JobContext
from cohort_courier.session import run_in_parallel
from cohort_courier.settings import Settings
from cohort_courier.sources.delimited import check_writable
from cohort_courier.sources.delivery import MANIFEST
from cohort_courier.sources.journal import Journal

log = logging.getLogger(__name__)


class TableExport(NamedTuple):
    """The rows of one output file and the source tables they are derived from.

    DATA_COUNTS.csv declares the source table's row count. `counted` holds that table when a SQL statement
    may have changed the row count; otherwise rows are counted as they are written.
    """

    name: str
    rows: DataFrame
    reads: tuple[str, ...]
    counted: DataFrame | None = None


class WriteResult(NamedTuple):
    """The result of writing a table; `reused` is true if an interrupted run had already written it."""

    record_count: int
    declared_count: int
    reused: bool = False


def get_export_tables(settings: Settings) -> list[str]:
    """Return the distinct table names to export: built-in tables, then added tables that have a definition."""
    names = list(dict.fromkeys(settings.tables.built_in + settings.tables.added))
    undefined = [
        name
        for name in names
        if name not in EXTRACTS and name not in settings.statements
    ]
    if undefined and settings.tables.on_missing_statement == "fail":
        raise SettingsError(f"[statements] has nothing for {', '.join(undefined)}")
    return [name for name in names if name not in undefined]


def get_export_tables_among(settings: Settings, choices: Collection[str]) -> list[str]:
    """Return the configured tables in `choices`. Raise if there are none, as the job needs at least one."""
    names = [name for name in get_export_tables(settings) if name in choices]
    if not names:
        raise SettingsError(
            f"this job needs one of {', '.join(choices)} among the listed tables"
        )
    return names


def plan_tables(run: JobContext) -> list[TableExport]:
    """Plan all configured tables, so that missing columns and invalid SQL fail before anything is written."""
    names = get_export_tables(run.settings)
    for name in set(run.settings.tables.added) - set(names):
        log.warning("%s has no statement and is skipped", name)
    for name in run.settings.statements.keys() & EXTRACTS.keys():
        log.warning(
            "the statement for %s is ignored: a built-in extract cannot be overridden",
            name,
        )
    return run_in_parallel(run.spark, lambda name: plan_table(run, name), names)


def plan_table(run: JobContext, name: str) -> TableExport:
    """Plan a built-in extract, or else the site's SQL, which may read its own table, earlier ones and pre_cohort."""
    if name in EXTRACTS:
        return TableExport(name, run.extract(name), (name,))
    export_tables = get_export_tables(run.settings)
    if name not in export_tables:
        raise SettingsError(f"{name} must be in tables.added and have a statement")
    allowed_tables = ["pre_cohort", *export_tables[: export_tables.index(name) + 1]]
    df, source_tables = run_site_statement(
        run, run.settings.statements[name], allowed_tables
    )
    return TableExport(name, df, (name, *source_tables), run.table(name))


def run_site_statement(
    run: JobContext,
    sql: str,
    allowed_tables: Iterable[str],
    parameters: Mapping[str, Any] | None = None,
) -> tuple[DataFrame, list[str]]:
    """Run a SQL statement and return its result and input tables: those it mentions by model or stored name."""
    parameters = run.settings.parameters | dict(parameters or {})
    tokens = set(
        re.findall(r"\w+", " ".join(map(str, [sql, *parameters.values()])).lower())
    )
    views = {
        view: name
        for name in allowed_tables
        for view in (name, run.dataset.stored_name(name))
        if view.lower() in tokens
    }
    tables = run.tables(dict.fromkeys(views.values()))
    return run_statement(
        run.spark, sql, {view: tables[name] for view, name in views.items()}, parameters
    ), list(tables)


def run_export(run: JobContext) -> dict[str, WriteResult]:
    """Export the configured tables, reusing completed ones when resuming an interrupted run."""
    return write_delivery(run, plan_tables(run), open_journal(run))


def open_journal(run: JobContext) -> Journal | None:
    """Return the delivery's journal, or None if no output folder is configured, as the run could not be resumed."""
    return Journal(run.delivery) if run.settings.output.folder else None


def write_delivery(
    run: JobContext, exports: Sequence[TableExport], journal: Journal | None = None
) -> dict[str, WriteResult]:
    """Write a full delivery: the data files and manifest in parallel, then the counts."""
    delivery = run.delivery
    for export in exports:
        check_writable(export.name, export.rows.schema)
    tasks = [partial(_write_or_reuse_table, run, export, journal) for export in exports]
    if run.settings.output.manifest:
        tasks.append(partial(delivery.write_manifest, run.manifest()))

    delivery.begin([export.name for export in exports], run.settings.output.manifest)
    results = run_in_parallel(
        run.spark, operator.call, tasks, run.settings.output.parallel_tables
    )
    results_by_table = {export.name: result for export, result in zip(exports, results)}
    if journal:
        journal.close()
    delivery.declare(
        {name: result.declared_count for name, result in results_by_table.items()}
    )
    log.info("delivery %s is complete", delivery.folder)
    return results_by_table


def check_amendable(run: JobContext) -> None:
    """Raise unless an individual file may be written to the delivery.

    A delivery with a manifest is a completed submission. It may have been filtered to a cohort or date-shifted,
    which the new file would not reflect, so changing it requires `output.amend`.
    """
    if run.delivery.top_file(MANIFEST) and not run.settings.output.amend:
        raise DeliveryError(
            f"{run.delivery.folder} holds a submission; set output.amend to change one of its files"
        )


def check_no_completed_delivery(run: JobContext, instead: str) -> None:
    """Raise if a verification job, which exports all patients with unshifted dates, would overwrite a real delivery."""
    if run.delivery.top_file(MANIFEST) or run.delivery.is_complete():
        raise DeliveryError(
            f"{run.delivery.folder} holds a delivery; check it with {instead}, or choose a new folder"
        )


def deliver_table(run: JobContext, name: str) -> DataFrame:
    """Add or replace one table and its count in the delivery, and return the table's rows."""
    check_amendable(run)
    export = plan_table(run, name)
    check_writable(name, export.rows.schema)
    counts = run.delivery.begin_table(name)
    run.delivery.declare(counts | {name: _write_table(run, export).declared_count})
    return export.rows


def _write_table(run: JobContext, export: TableExport) -> WriteResult:
    log.info(
        "writing %s with the schema %s", export.name, export.rows.schema.simpleString()
    )
    record_count = run.delivery.write_table(export.name, export.rows)
    log.info("wrote %d records to %s", record_count, run.delivery.path(export.name))
    return WriteResult(
        record_count, record_count if export.counted is None else export.counted.count()
    )


def _write_or_reuse_table(
    run: JobContext, export: TableExport, journal: Journal | None
) -> WriteResult:
    path = run.delivery.path(export.name)
    cache_key = journal and build_cache_key(run, export.reads)
    if not cache_key:
        return _write_table(run, export)
    if cached_counts := journal.counts(path, cache_key):
        log.info("%s is kept from the stopped attempt", export.name)
        return WriteResult(*cached_counts, reused=True)
    result = _write_table(run, export)
    journal.record(path, cache_key, [result.record_count, result.declared_count])
    return result


def build_cache_key(run: JobContext, source_tables: Iterable[str]) -> str | None:
    """Return a key from the settings and source table versions, or None if any input is a caller-supplied DataFrame."""
    versions = [
        run.dataset.version(input_table)
        for name in source_tables
        for input_table in run.inputs_of(name)
    ]
    return repr((run.settings, versions)) if all(versions) else None
