"""Jobs that export to a staging folder near the cluster and publish the result to the output folder."""

from __future__ import annotations

import logging
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from cohort_courier import examples
from cohort_courier.errors import DeliveryError, SettingsError
from cohort_courier.plans.exporting import write_delivery, plan_tables
from cohort_courier.plans.inspection import build_file_inventory
from cohort_courier.plans.run import Input, JobContext
from cohort_courier.settings import Settings
from cohort_courier.sources import transfer
from cohort_courier.sources.delimited import BACKSLASH, DOUBLED, HEADER_PART_FILE
from cohort_courier.sources.delivery import DATA_COUNTS, MANIFEST, Delivery, data_path
from cohort_courier.sources.workspace import shared_folder, create_small_df

log = logging.getLogger(__name__)


class PublishedFile(NamedTuple):
    """Metadata for a published file. The last three fields are None if checksum verification is disabled."""

    path: str
    byte_count: int
    crc32c: str | None
    matches: bool | None = None
    quoted_lines: int | None = None


def publish_with_checksums(
    spark: SparkSession, source: Input, settings: Settings = examples.SINGLE_FILES
) -> DataFrame:
    """Export to a new staging folder, publish it, and list each delivered file with its size and CRC-32C."""
    ctx = JobContext(spark, source, settings)
    staging = settings.staging
    exports = plan_tables(ctx)
    with ctx.delivery.storage.scratch_folder(
        staging.folder or shared_folder(spark), staging.keep
    ) as folder:
        staged = Delivery(spark, folder, ctx.delivery.dialect)
        # Fail fast: validate the destination before running the export.
        ctx.delivery.check_room(
            [export.name for export in exports], settings.output.manifest
        )
        _check_no_conflicting_parts(ctx.delivery)
        write_delivery(ctx.with_delivery(staged), exports)
        return _build_publish_report(
            ctx.delivery, publish(staged, ctx.delivery, staging.verify_checksums)
        )


def publish_staged(spark: SparkSession, source: Input, settings: Settings) -> DataFrame:
    """Publish the completed export in `staging.folder` without modifying that folder."""
    delivery = JobContext(spark, source, settings).delivery
    staging = settings.staging
    staged = Delivery(spark, staging.folder or delivery.folder, delivery.dialect)
    if staged.folder == delivery.folder:
        raise SettingsError("this job needs a staging.folder that is not output.folder")
    return _build_publish_report(
        delivery, publish(staged, delivery, staging.verify_checksums)
    )


def publish(
    staged: Delivery, delivery: Delivery, verify_checksums: bool = True
) -> list[PublishedFile]:
    """Copy a complete delivery, committing the counts file last so a failed or corrupt copy never looks complete."""
    if not staged.is_complete():
        raise DeliveryError(f"{staged.folder} holds no complete export")
    tables = list(staged.declared_counts())
    has_manifest = bool(staged.top_file(MANIFEST))
    _check_no_conflicting_parts(delivery, staged)
    delivery.begin(tables, has_manifest)
    paths = [
        *map(data_path, tables),
        *([MANIFEST] if has_manifest else []),
        DATA_COUNTS,
    ]
    temp_counts_path = f"{delivery.folder}/{DATA_COUNTS}.unverified"
    targets = {f"{staged.folder}/{path}": f"{delivery.folder}/{path}" for path in paths}
    targets[f"{staged.folder}/{DATA_COUNTS}"] = temp_counts_path

    source_checksums = transfer.copy_files(
        staged.spark, targets, delivery.single_files, verify_checksums
    ).values()
    if verify_checksums:
        scans = zip(
            paths,
            source_checksums,
            transfer.scan_files(staged.spark, targets.values()).values(),
        )
        published = [
            PublishedFile(path, *actual, actual == expected, lines)
            for path, expected, (actual, lines) in scans
        ]
        if mismatched_paths := [file.path for file in published if not file.matches]:
            raise DeliveryError(f"checksum mismatch in {', '.join(mismatched_paths)}")
    else:
        published = [
            PublishedFile(path, *checksum)
            for path, checksum in zip(paths, source_checksums)
        ]
    delivery.storage.put_in_place(temp_counts_path, f"{delivery.folder}/{DATA_COUNTS}")
    log.info("published %s as %s", staged.folder, delivery.folder)
    return published


def _build_publish_report(
    delivery: Delivery, published: list[PublishedFile]
) -> DataFrame:
    """Build the per-file report. With backslash escaping, quoted lines equal header plus records, avoiding a rescan."""
    rows = [file[:-1] for file in published]
    columns_ddl = "byte_count long, crc32c string, matches boolean"
    if delivery.dialect != BACKSLASH or published[0].quoted_lines is None:
        checksums_df = create_small_df(
            delivery.spark, rows, f"path string, {columns_ddl}"
        )
        return (
            build_file_inventory(delivery)
            .select("path", "record_count")
            .join(checksums_df, "path")
        )
    line_counts = {file.path: file.quoted_lines for file in published}
    line_counts |= {
        name: len(DOUBLED.fields(delivery.top_file(name) or ""))
        for name in (MANIFEST, DATA_COUNTS)
    }
    report_rows = [(path, line_counts[path] - 1, *rest) for path, *rest in rows]
    return create_small_df(
        delivery.spark, report_rows, f"path string, record_count long, {columns_ddl}"
    )


def _check_no_conflicting_parts(
    delivery: Delivery, staged: Delivery | None = None
) -> None:
    """Raise if the destination has part files that would not be overwritten and would mix with the new ones.

    Without `staged`, the new part count is unknown, so only the names of the existing part files are checked.
    """
    for table in () if delivery.single_files else delivery.tables():
        existing_parts = set(delivery.storage.names(delivery.path(table))) - {
            HEADER_PART_FILE
        }
        if staged and table in staged.tables():
            part_count = transfer.count_part_files(staged.spark, staged.path(table))
            overwritten_parts = map(transfer.copied_name, range(1, part_count))
        else:
            overwritten_parts = filter(
                transfer.COPIED_PART_PATTERN.fullmatch, existing_parts
            )
        if existing_parts - set(overwritten_parts):
            raise DeliveryError(
                f"{delivery.path(table)} has pieces that would stay; publish to a new folder"
            )
