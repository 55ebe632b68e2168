"""Shared job context: source tables, settings and output locations."""

from __future__ import annotations

import copy
import dataclasses
from collections.abc import Iterable, Mapping
from typing import TypeVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from cohort_courier.errors import SettingsError
from cohort_courier.model import EVENT_TABLES
from cohort_courier.operators import derived
from cohort_courier.operators.extracts import EXTRACTS
from cohort_courier.operators.manifest import build_manifest
from cohort_courier.operators.tables import union_event_tables
from cohort_courier.session import run_in_parallel
from cohort_courier.settings import Settings
from cohort_courier.sources.bucketed import BucketedTable
from cohort_courier.sources.dataset import Dataset
from cohort_courier.sources.delimited import DIALECTS
from cohort_courier.sources.delivery import Delivery
from cohort_courier.sources.workspace import unique_path

Input = str | Dataset | None
Choice = TypeVar("Choice")

# Maps each derivable table to its input tables and derivation function.
_DERIVATIONS = {
    "observation_period": (
        tuple(EVENT_TABLES),
        lambda tables: derived.derive_observation_periods(union_event_tables(tables)),
    ),
    "death": (
        ("visit_occurrence",),
        lambda tables: derived.derive_deaths(tables["visit_occurrence"]),
    ),
    "drug_era": (
        ("drug_exposure",),
        lambda tables: derived.derive_drug_eras(tables["drug_exposure"]),
    ),
    "condition_era": (
        ("condition_occurrence",),
        lambda tables: derived.derive_condition_eras(tables["condition_occurrence"]),
    ),
}


def get_table_choice(table: str, choices: Mapping[str, Choice]) -> Choice:
    """Return the entry for `table`, raising `SettingsError` if the job does not support that table."""
    if table not in choices:
        raise SettingsError(
            f"this job cannot work on {table}, only on {', '.join(choices)}"
        )
    return choices[table]


class JobContext:
    """Context for a single job run. Output folders that are not configured default to paths in the shared folder."""

    def __init__(self, spark: SparkSession, source: Input, settings: Settings) -> None:
        if not isinstance(source, Dataset):
            source_settings = dataclasses.replace(
                settings.source, location=str(source or settings.source.location)
            )
            source = Dataset(spark, source_settings, settings.cohort_source)
        output = settings.output
        run_folder = unique_path(spark, "run")
        self.spark = spark
        self.dataset = source
        self.settings = settings
        self.delivery = Delivery(
            spark,
            output.folder or f"{run_folder}/delivery",
            DIALECTS[output.quoting],
            output.single_files,
        )
        self._site_folder = self.delivery.storage.qualified(
            output.site_folder or f"{run_folder}/site"
        )
        if f"{self._site_folder}/".startswith(f"{self.delivery.folder}/"):
            raise SettingsError(
                "output.site_folder holds identifying data and must lie outside output.folder"
            )

    def table(self, name: str) -> DataFrame:
        """Return a source table: stored, supplied by the caller, or derived if configured."""
        if not self.is_derived(name):
            return self.dataset[name]
        inputs, derive = _DERIVATIONS[name]
        return derive(self.dataset.tables(inputs))

    def tables(self, names: Iterable[str]) -> dict[str, DataFrame]:
        names = list(names)
        return dict(zip(names, run_in_parallel(self.spark, self.table, names)))

    def is_derived(self, name: str) -> bool:
        return name in self.settings.tables.derived and name not in self.dataset.given

    def inputs_of(self, name: str) -> tuple[str, ...]:
        """Return the names of the dataset tables that a source table depends on."""
        return _DERIVATIONS[name][0] if self.is_derived(name) else (name,)

    def extract(self, name: str) -> DataFrame:
        """Return the de-identified extract of a built-in table."""
        return EXTRACTS[name].apply(self.table(name), self.settings.tables.on_bad_time)

    def manifest(self) -> DataFrame:
        return build_manifest(
            self.table("pre_cohort"), self.settings.site, self.settings.schedule
        )

    def site_path(self, name: str) -> str:
        """Return a path in the site folder, for data that must not leave the site."""
        return f"{self._site_folder}/{name}"

    def site_table(self, name: str, schema: StructType, key: str) -> BucketedTable:
        """Open a bucketed table in the site folder for in-place updates, creating it if it doesn't exist."""
        return BucketedTable(
            self.spark, self.site_path(name), schema, key, self.settings.buckets
        )

    def with_tables(
        self, tables: Mapping[str, DataFrame], stored: bool = False
    ) -> JobContext:
        """Return a copy of this context with the given tables overridden; see `Dataset.with_tables`."""
        ctx = copy.copy(self)
        ctx.dataset = self.dataset.with_tables(tables, stored)
        return ctx

    def with_delivery(self, delivery: Delivery) -> JobContext:
        """Return a copy of this context that writes to the given delivery."""
        ctx = copy.copy(self)
        ctx.delivery = delivery
        return ctx
