"""Schemas for the OMOP 5.3.1 tables in a submission and the two input cohort tables."""

from __future__ import annotations

from dataclasses import dataclass

# Concept IDs from the OMOP standard vocabulary.
UNMAPPED = 0
FEMALE = 8532
DISCHARGED_DEAD = 4216643
DEATH_FROM_RECORD = 38003569
PERIOD_FROM_ENCOUNTERS = 44814724

# Table schemas as Spark DDL, with columns in OMOP order.
SCHEMAS = {
    "person": """
        person_id bigint, gender_concept_id bigint, year_of_birth bigint, month_of_birth bigint,
        day_of_birth bigint, birth_datetime timestamp_ntz, race_concept_id bigint,
        ethnicity_concept_id bigint, location_id bigint, provider_id bigint, care_site_id bigint,
        person_source_value string, gender_source_value string, gender_source_concept_id bigint,
        race_source_value string, race_source_concept_id bigint, ethnicity_source_value string,
        ethnicity_source_concept_id bigint""",
    "observation_period": """
        observation_period_id bigint, person_id bigint, observation_period_start_date date,
        observation_period_end_date date, period_type_concept_id bigint""",
    "visit_occurrence": """
        visit_occurrence_id bigint, person_id bigint, visit_concept_id bigint, visit_start_date date,
        visit_start_datetime timestamp_ntz, visit_end_date date, visit_end_datetime timestamp_ntz,
        visit_type_concept_id bigint, provider_id bigint, care_site_id bigint, visit_source_value string,
        visit_source_concept_id bigint, admitting_source_concept_id bigint, admitting_source_value string,
        discharge_to_concept_id bigint, discharge_to_source_value string,
        preceding_visit_occurrence_id bigint""",
    "condition_occurrence": """
        condition_occurrence_id bigint, person_id bigint, condition_concept_id bigint,
        condition_start_date date, condition_start_datetime timestamp_ntz, condition_end_date date,
        condition_end_datetime timestamp_ntz, condition_type_concept_id bigint,
        condition_status_concept_id bigint, stop_reason string, provider_id bigint,
        visit_occurrence_id bigint, visit_detail_id bigint, condition_source_value string,
        condition_source_concept_id bigint, condition_status_source_value string""",
    "drug_exposure": """
        drug_exposure_id bigint, person_id bigint, drug_concept_id bigint, drug_exposure_start_date date,
        drug_exposure_start_datetime timestamp_ntz, drug_exposure_end_date date,
        drug_exposure_end_datetime timestamp_ntz, verbatim_end_date date, drug_type_concept_id bigint,
        stop_reason string, refills bigint, quantity double, days_supply bigint, sig string,
        route_concept_id bigint, lot_number string, provider_id bigint, visit_occurrence_id bigint,
        visit_detail_id bigint, drug_source_value string, drug_source_concept_id bigint,
        route_source_value string, dose_unit_source_value string""",
    "device_exposure": """
        device_exposure_id bigint, person_id bigint, device_concept_id bigint,
        device_exposure_start_date date, device_exposure_start_datetime timestamp_ntz,
        device_exposure_end_date date, device_exposure_end_datetime timestamp_ntz,
        device_type_concept_id bigint, unique_device_id string, quantity bigint, provider_id bigint,
        visit_occurrence_id bigint, visit_detail_id bigint, device_source_value string,
        device_source_concept_id bigint""",
    "procedure_occurrence": """
        procedure_occurrence_id bigint, person_id bigint, procedure_concept_id bigint, procedure_date date,
        procedure_datetime timestamp_ntz, procedure_type_concept_id bigint, modifier_concept_id bigint,
        quantity bigint, provider_id bigint, visit_occurrence_id bigint, visit_detail_id bigint,
        procedure_source_value string, procedure_source_concept_id bigint, modifier_source_value string""",
    "measurement": """
        measurement_id bigint, person_id bigint, measurement_concept_id bigint, measurement_date date,
        measurement_datetime timestamp_ntz, measurement_time string, measurement_type_concept_id bigint,
        operator_concept_id bigint, value_as_number double, value_as_concept_id bigint,
        unit_concept_id bigint, range_low double, range_high double, provider_id bigint,
        visit_occurrence_id bigint, visit_detail_id bigint, measurement_source_value string,
        measurement_source_concept_id bigint, unit_source_value string, value_source_value string""",
    "observation": """
        observation_id bigint, person_id bigint, observation_concept_id bigint, observation_date date,
        observation_datetime timestamp_ntz, observation_type_concept_id bigint, value_as_number double,
        value_as_string string, value_as_concept_id bigint, qualifier_concept_id bigint,
        unit_concept_id bigint, provider_id bigint, visit_occurrence_id bigint, visit_detail_id bigint,
        observation_source_value string, observation_source_concept_id bigint, unit_source_value string,
        qualifier_source_value string""",
    "death": """
        person_id bigint, death_date date, death_datetime timestamp_ntz, death_type_concept_id bigint,
        cause_concept_id bigint, cause_source_value string, cause_source_concept_id bigint""",
    "location": """
        location_id bigint, address_1 string, address_2 string, city string, state string, zip string,
        county string, location_source_value string""",
    "care_site": """
        care_site_id bigint, care_site_name string, place_of_service_concept_id bigint, location_id bigint,
        care_site_source_value string, place_of_service_source_value string""",
    "provider": """
        provider_id bigint, provider_name string, npi string, dea string, specialty_concept_id bigint,
        care_site_id bigint, year_of_birth bigint, gender_concept_id bigint, provider_source_value string,
        specialty_source_value string, specialty_source_concept_id bigint, gender_source_value string,
        gender_source_concept_id bigint""",
    "drug_era": """
        drug_era_id bigint, person_id bigint, drug_concept_id bigint, drug_era_start_date date,
        drug_era_end_date date, drug_exposure_count bigint, gap_days bigint""",
    "condition_era": """
        condition_era_id bigint, person_id bigint, condition_concept_id bigint,
        condition_era_start_date date, condition_era_end_date date, condition_occurrence_count bigint""",
    "pre_cohort": "person_id bigint, vocabulary_version string, phenotype_version string",
    "control_map": "case_person_id bigint, control_person_id bigint",
}

COHORT_TABLES = ("pre_cohort", "control_map")


def column_types(table: str) -> dict[str, str]:
    """Return a mapping of column name to type for a table, in schema order."""
    return dict(column.split() for column in SCHEMAS[table].split(","))


@dataclass(frozen=True)
class EventTable:
    """Table-specific column names for the fields common to all event tables."""

    name: str
    prefix: str
    date: str
    end_date: str | None = None

    @property
    def id(self) -> str:
        return f"{self.name}_id"

    @property
    def concept(self) -> str:
        return f"{self.prefix}_concept_id"

    @property
    def time(self) -> str:
        return f"{self.date}time"

    @property
    def source_value(self) -> str:
        return f"{self.prefix}_source_value"


EVENT_TABLES = {
    table.name: table
    for table in (
        EventTable("visit_occurrence", "visit", "visit_start_date", "visit_end_date"),
        EventTable(
            "condition_occurrence",
            "condition",
            "condition_start_date",
            "condition_end_date",
        ),
        EventTable(
            "drug_exposure",
            "drug",
            "drug_exposure_start_date",
            "drug_exposure_end_date",
        ),
        EventTable("procedure_occurrence", "procedure", "procedure_date"),
        EventTable("measurement", "measurement", "measurement_date"),
        EventTable("observation", "observation", "observation_date"),
    )
}
