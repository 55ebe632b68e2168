"""Access to warehouse tables by name, from files, a catalog or any installed connector."""

from __future__ import annotations

import re
from collections.abc import Iterable, Mapping

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from cohort_courier.errors import SchemaError
from cohort_courier.model import COHORT_TABLES, SCHEMAS
from cohort_courier.session import run_in_parallel
from cohort_courier.settings import Source
from cohort_courier.sources.storage import Storage

CATALOG = "catalog"


class Dataset:
    """Resolves data model table names to DataFrames, regardless of their physical name or location.

    The source's path and option values may contain {location}, {table} and {format} placeholders. Use an
    empty path for a connector that takes its table from an option. With the "catalog" format, the location
    is a database. The two cohort tables may come from a separate source.
    """

    def __init__(
        self,
        spark: SparkSession,
        source: Source,
        cohort_source: Source | None = None,
        overrides: Mapping[str, DataFrame] | None = None,
    ) -> None:
        self.spark = spark
        self._source = source
        self._cohort_source = cohort_source or source
        self.given = dict(overrides or {})
        self._opened = dict(self.given)
        self._whole_files: set[str] = set()

    def __getitem__(self, table: str) -> DataFrame:
        if table not in self._opened:
            self._opened[table] = self._open(table)
        return self._opened[table]

    def tables(self, names: Iterable[str]) -> dict[str, DataFrame]:
        """Load several tables, listing their files and reading their schemas in parallel."""
        names = list(names)
        run_in_parallel(self.spark, self.__getitem__, set(names) - set(self._opened))
        return {name: self[name] for name in names}

    def with_tables(
        self, tables: Mapping[str, DataFrame], stored: bool = False
    ) -> Dataset:
        """Return a copy of this dataset in which the given DataFrames add to or override the source tables.

        Set `stored` only if each DataFrame is an untransformed read of its files, which then determine its version.
        """
        other = Dataset(
            self.spark, self._source, self._cohort_source, self.given | dict(tables)
        )
        other._whole_files = (
            self._whole_files | tables.keys()
            if stored
            else self._whole_files - tables.keys()
        )
        return other

    def stream(self, table: str, files_per_batch: int) -> DataFrame:
        """Read a table as a stream. File sources use the model's schema or, for an added table, its current schema."""
        source = self._source_of(table)
        reader = self.spark.readStream.options(**self._options(table)).option(
            "maxFilesPerTrigger", files_per_batch
        )
        if source.format == CATALOG:
            return reader.table(self._catalog_name(table))
        path = self._fill(source.path, table)
        if Storage(self.spark).is_file(path):
            # A streaming file source needs a directory or a glob, so turn a single-file path into a glob.
            path = re.sub(r"(.)\Z", r"[\1]", path)
        return (
            reader.schema(SCHEMAS.get(table) or self[table].schema)
            .format(source.format)
            .load(path)
        )

    def stored_name(self, table: str) -> str:
        return self._source_of(table).names.get(table, table)

    def version(self, table: str) -> str | None:
        """Return a version string that changes when the table's location or files change.

        Returns None for a caller-supplied DataFrame not marked as `stored`. A connector table has no files,
        so its version reflects only its source configuration.
        """
        if table in self.given:
            return (
                repr(sorted(self[table].inputFiles()))
                if table in self._whole_files
                else None
            )
        source = self._source_of(table)
        is_file_based = source.format != CATALOG and source.path
        summary = (
            Storage(self.spark).summary(self._fill(source.path, table))
            if is_file_based
            else None
        )
        return repr(
            (source, self._options(table), summary or sorted(self[table].inputFiles()))
        )

    def _open(self, table: str) -> DataFrame:
        source = self._source_of(table)
        reader = self.spark.read.options(**self._options(table))
        try:
            if source.format == CATALOG:
                return reader.table(self._catalog_name(table))
            return reader.format(source.format).load(
                self._fill(source.path, table) or None
            )
        except AnalysisException as error:
            if error.getCondition() not in (
                "PATH_NOT_FOUND",
                "TABLE_OR_VIEW_NOT_FOUND",
            ):
                raise
            raise SchemaError(
                f"{source.location} has no table {self.stored_name(table)}"
            ) from error

    def _source_of(self, table: str) -> Source:
        return self._cohort_source if table in COHORT_TABLES else self._source

    def _catalog_name(self, table: str) -> str:
        return self._fill("{location}.{table}", table).lstrip(".")

    def _options(self, table: str) -> dict[str, str]:
        source = self._source_of(table)
        options = source.options | source.table_options.get(table, {})
        return {key: self._fill(value, table) for key, value in options.items()}

    def _fill(self, template: str, table: str) -> str:
        source = self._source_of(table)
        values = {
            "location": source.location,
            "table": self.stored_name(table),
            "format": source.format,
        }
        return re.sub(
            r"\{(location|table|format)\}", lambda match: values[match[1]], template
        )
