-- The source values of every withheld column; none of them is delivered.
WITH withheld AS (
    SELECT 'PERSON' AS table_name, * FROM (
        SELECT count(COLUMNS(['day_of_birth', 'birth_datetime', 'gender_source_concept_id']))
        FROM person
    ) UNPIVOT (source_values FOR column_name IN (COLUMNS(*)))
    UNION ALL SELECT 'CONDITION_OCCURRENCE', * FROM (
        SELECT count(COLUMNS(['provider_id', 'visit_detail_id', 'stop_reason', 'condition_status_source_value']))
        FROM condition_occurrence
    ) UNPIVOT (source_values FOR column_name IN (COLUMNS(*)))
    UNION ALL SELECT 'DRUG_EXPOSURE', * FROM (
        SELECT count(COLUMNS(['verbatim_end_date', 'visit_detail_id', 'stop_reason', 'sig']))
        FROM drug_exposure
    ) UNPIVOT (source_values FOR column_name IN (COLUMNS(*)))
    UNION ALL SELECT 'PROCEDURE_OCCURRENCE', * FROM (
        SELECT count(COLUMNS(['visit_detail_id', 'modifier_source_value']))
        FROM procedure_occurrence
    ) UNPIVOT (source_values FOR column_name IN (COLUMNS(*)))
    UNION ALL SELECT 'MEASUREMENT', * FROM (
        SELECT count(COLUMNS(['visit_detail_id', 'measurement_time', 'unit_source_value', 'value_source_value']))
        FROM measurement
    ) UNPIVOT (source_values FOR column_name IN (COLUMNS(*)))
    UNION ALL SELECT 'OBSERVATION', * FROM (
        SELECT count(COLUMNS(['visit_detail_id', 'unit_source_value', 'qualifier_source_value']))
        FROM observation
    ) UNPIVOT (source_values FOR column_name IN (COLUMNS(*)))
    UNION ALL SELECT 'LOCATION', * FROM (
        SELECT count(COLUMNS(['address_1', 'address_2', 'location_source_value']))
        FROM patient_location
    ) UNPIVOT (source_values FOR column_name IN (COLUMNS(*)))
    UNION ALL SELECT 'PROVIDER', * FROM (
        SELECT count(COLUMNS(['provider_name', 'npi', 'dea', 'year_of_birth', 'provider_source_value']))
        FROM provider
    ) UNPIVOT (source_values FOR column_name IN (COLUMNS(*)))
)
SELECT table_name, column_name,
       table_name <> 'PERSON' AND column_name NOT IN ('provider_id', 'verbatim_end_date') AS in_header,
       source_values, 0::BIGINT AS delivered_values
FROM withheld
