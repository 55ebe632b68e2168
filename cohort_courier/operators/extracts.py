"""De-identification rules applied to the fifteen built-in tables before delivery.

An extract selects the OMOP columns in schema order and converts dates and datetimes to timestamps. It is
a plain projection, so it needs no shuffle, and column pruning ensures withheld columns are never read.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import Literal, NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.types import StructField, StructType

from cohort_courier.errors import SchemaError
from cohort_courier.functions.text import quoted
from cohort_courier.functions.times import utc_timestamp
from cohort_courier.model import column_types
from cohort_courier.settings import BadTimePolicy
from cohort_courier.sources.delimited import is_csv_compatible


class SchemaMismatch(NamedTuple):
    """A required column that is missing from the source or has an unsupported type."""

    problem: Literal["missing_column", "unsupported_type"]
    column: str


@dataclass(frozen=True)
class Extract:
    """De-identification rules for one table. Dropped columns are omitted; blanked columns are kept but set to null."""

    table: str
    dropped: tuple[str, ...] = ()
    blanked: tuple[str, ...] = ()
    blank_types: Mapping[str, str] = field(default_factory=dict)
    upper_case: bool = False

    @property
    def withheld(self) -> tuple[str, ...]:
        return self.dropped + self.blanked

    def misfits(self, schema: StructType) -> list[SchemaMismatch]:
        """Return the schema mismatches that prevent extraction, ignoring case, column order and unused columns."""
        source_fields = _fields_by_name(schema)
        return [
            SchemaMismatch(
                "unsupported_type" if name in source_fields else "missing_column", name
            )
            for name in column_types(self.table)
            if name not in self.withheld
            and not (
                name in source_fields
                and is_csv_compatible(source_fields[name].dataType)
            )
        ]

    def apply(
        self, source: DataFrame, on_bad_time: BadTimePolicy = "fail"
    ) -> DataFrame:
        """Validate the source schema and return one de-identified row per source row."""
        mismatches = self.misfits(source.schema)
        if mismatches:
            raise SchemaError(
                f"{self.table}: "
                + ", ".join(f"{problem} {column}" for problem, column in mismatches)
            )
        source_fields = _fields_by_name(source.schema)

        def build_column_expr(name: str, model_type: str) -> str:
            if name in self.blanked:
                return f"CAST(NULL AS {self.blank_types.get(name, model_type)})"
            source_col = quoted(source_fields[name].name)
            if model_type in ("date", "timestamp_ntz"):
                return utc_timestamp(
                    source_col,
                    source_fields[name].dataType,
                    f"{self.table}.{name}",
                    on_bad_time,
                )
            return source_col

        select_exprs = [
            f"{build_column_expr(name, model_type)} AS {quoted(name.upper() if self.upper_case else name)}"
            for name, model_type in column_types(self.table).items()
            if name not in self.dropped
        ]
        return source.selectExpr(*select_exprs)


def _fields_by_name(schema: StructType) -> dict[str, StructField]:
    return {column.name.lower(): column for column in schema}


_SITE_IDENTIFYING_COLUMNS = (
    "provider_name",
    "npi",
    "dea",
    "year_of_birth",
    "provider_source_value",
)

# Columns that must be withheld from the receiver, and the types and column name casing it expects.
EXTRACTS = {
    extract.table: extract
    for extract in (
        Extract(
            "person",
            dropped=("day_of_birth", "birth_datetime", "gender_source_concept_id"),
        ),
        Extract("observation_period"),
        Extract("visit_occurrence"),
        Extract(
            "condition_occurrence",
            dropped=("provider_id",),
            blanked=("stop_reason", "visit_detail_id", "condition_status_source_value"),
        ),
        Extract(
            "drug_exposure",
            dropped=("verbatim_end_date",),
            blanked=("stop_reason", "sig", "visit_detail_id"),
        ),
        Extract(
            "device_exposure",
            blanked=("unique_device_id", "visit_detail_id"),
            upper_case=True,
        ),
        Extract(
            "procedure_occurrence", blanked=("visit_detail_id", "modifier_source_value")
        ),
        Extract(
            "measurement",
            blanked=(
                "measurement_time",
                "visit_detail_id",
                "unit_source_value",
                "value_source_value",
            ),
            blank_types={"measurement_time": "timestamp"},
        ),
        Extract(
            "observation",
            blanked=("visit_detail_id", "unit_source_value", "qualifier_source_value"),
        ),
        Extract("death", blanked=("cause_source_value",)),
        Extract(
            "location", blanked=("address_1", "address_2", "location_source_value")
        ),
        Extract(
            "care_site",
            blanked=(
                "location_id",
                "care_site_source_value",
                "place_of_service_source_value",
            ),
        ),
        Extract(
            "provider",
            blanked=_SITE_IDENTIFYING_COLUMNS,
            blank_types=dict.fromkeys(_SITE_IDENTIFYING_COLUMNS, "bigint"),
        ),
        Extract("drug_era"),
        Extract("condition_era"),
    )
}
