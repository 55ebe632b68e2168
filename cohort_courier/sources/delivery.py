"""The folder that goes to the receiver: MANIFEST.csv, DATA_COUNTS.csv and DATAFILES/<TABLE>.csv.

A table's count is withdrawn before its file is touched and declared after the file is finished. So a
delivery is complete exactly when DATA_COUNTS.csv has a count for every data file.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession

from cohort_courier.errors import DeliveryError
from cohort_courier.functions.text import quoted
from cohort_courier.functions.times import utc_date
from cohort_courier.sources import delimited
from cohort_courier.sources.delimited import (
    BACKSLASH,
    DOUBLED,
    HEADER_PART_FILE,
    Dialect,
)
from cohort_courier.sources.records import DeliveredFile
from cohort_courier.sources.storage import Storage
from cohort_courier.sources.transfer import single_file

MANIFEST = "MANIFEST.csv"
DATA_COUNTS = "DATA_COUNTS.csv"
DATA_FOLDER = "DATAFILES"
VOLUME_INDEX = "_INDEX.csv"


def data_path(table: str) -> str:
    """Return a table's path relative to the delivery folder."""
    return f"{DATA_FOLDER}/{table.upper()}.csv"


class Delivery:
    """Reads and writes the files of one delivery folder, leaving unrelated files untouched."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        dialect: Dialect = BACKSLASH,
        single_files: bool = False,
    ) -> None:
        self.spark = spark
        self.storage = Storage(spark)
        self.folder = self.storage.qualified(folder)
        self.dialect = dialect
        self.single_files = single_files

    def path(self, table: str) -> str:
        return f"{self.folder}/{data_path(table)}"

    def check_room(self, tables: Iterable[str], include_manifest: bool) -> None:
        """Raise DeliveryError unless these tables and the optional manifest would fully overwrite an earlier delivery.

        A stale file would be sent with the new delivery unnoticed, and this run must not delete files it doesn't own.
        """
        existing_tables = self.tables()
        stale_paths = [
            *map(data_path, sorted(set(existing_tables) - set(tables))),
            *self._volume_folders(),
        ]
        if not include_manifest and self.top_file(MANIFEST):
            stale_paths.append(MANIFEST)
        if stale_paths:
            raise DeliveryError(
                f"{self.folder} holds {', '.join(stale_paths)}, which this export would not replace"
            )
        self._check_replaceable(existing_tables)

    def begin(self, tables: Iterable[str], include_manifest: bool) -> None:
        """Validate the folder and clear all row counts before the delivery is rewritten."""
        self.check_room(tables, include_manifest)
        if self.declared_counts():
            self.declare({})

    def begin_table(self, table: str) -> dict[str, int | None]:
        """Clear a table's row count before a single-table write, and return the previously declared counts."""
        self._check_replaceable([table])
        counts = self.declared_counts()
        counts |= {name: None for name in self.tables() if name not in counts}
        if counts:
            self.declare(counts | {table: None})
        return counts

    def write_table(self, table: str, df: DataFrame) -> int:
        """Write a table's data file, overwriting any existing one, and return the record count."""
        if not self.single_files:
            return delimited.write_part_files(df, self.path(table), self.dialect)
        with single_file(self.spark, self.path(table)) as parts_path:
            return delimited.write_part_files(df, parts_path, self.dialect)

    def write_manifest(self, manifest: DataFrame) -> None:
        """Write the single-row manifest, converting timestamps to UTC dates."""
        exprs = [
            utc_date(quoted(name)) if dtype == "timestamp" else quoted(name)
            for name, dtype in manifest.dtypes
        ]
        row = manifest.selectExpr(*exprs).first()
        self.storage.write_text(
            f"{self.folder}/{MANIFEST}", DOUBLED.lines([manifest.columns, row])
        )

    def declare(self, counts: Mapping[str, int | None]) -> None:
        """Write DATA_COUNTS.csv. A table that is not finished has no count."""
        rows = [
            ("table_name", "row_count"),
            *((table.upper(), count) for table, count in counts.items()),
        ]
        self.storage.write_text(f"{self.folder}/{DATA_COUNTS}", DOUBLED.lines(rows))

    def declared_counts(self) -> dict[str, int | None]:
        records = DOUBLED.fields(self.top_file(DATA_COUNTS) or "")[1:]
        return {
            table.lower(): int(count) if count else None for table, count in records
        }

    def is_complete(self) -> bool:
        """Return True if the delivery is non-empty, its counts cover exactly its data files, and all are complete."""
        counts = self.declared_counts()
        tables = self.tables()
        has_all_counts = (
            bool(counts) and None not in counts.values() and set(counts) == set(tables)
        )
        return has_all_counts and all(map(self.is_finished, tables))

    def is_finished(self, table: str) -> bool:
        """Return True if the table is fully written.

        A single file gets its final name, and a folder of part files its header, only after all records are written.
        """
        return self.storage.is_file(self.path(table)) or self.storage.exists(
            f"{self.path(table)}/{HEADER_PART_FILE}"
        )

    def top_file(self, name: str) -> str | None:
        """Read a top-level file (the manifest or the row counts), or return None if it does not exist."""
        return self.storage.read_text(f"{self.folder}/{name}")

    def tables(self) -> list[str]:
        """List the tables that have a data file in the folder, including incomplete ones."""
        stems = [
            name.removesuffix(".csv")
            for name in self.storage.names(f"{self.folder}/{DATA_FOLDER}", "[A-Z]*.csv")
        ]
        return [stem.lower() for stem in stems if stem.isupper()]

    def file(self, table: str) -> DeliveredFile:
        return DeliveredFile(self.spark, self.path(table), self.dialect)

    def _volume_folders(self) -> list[str]:
        """List the folders of size-limited volumes, identified by their index file."""
        paths = [
            f"{DATA_FOLDER}/{name}"
            for name in self.storage.names(f"{self.folder}/{DATA_FOLDER}")
        ]
        folders = [
            path
            for path in paths
            if path.isupper() and not self.storage.is_file(f"{self.folder}/{path}")
        ]
        return [
            path
            for path in folders
            if self.storage.exists(f"{self.folder}/{path}/{VOLUME_INDEX}")
        ]

    def _check_replaceable(self, tables: Iterable[str]) -> None:
        """Fail fast if a single-file output path is an existing folder, which a file cannot overwrite."""
        for path in map(self.path, tables if self.single_files else ()):
            if self.storage.exists(path) and not self.storage.is_file(path):
                raise DeliveryError(
                    f"{path} holds pieces of an earlier delivery, which a single file cannot replace"
                )
