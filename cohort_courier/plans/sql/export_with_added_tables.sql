-- Built-in tables keep all rows; an added table declares its source's rows, whatever its statement selects.
SELECT 1 AS position, 'PERSON' AS table_name, 'built_in' AS origin, count(*) AS declared_count,
    count(*) AS record_count FROM person
UNION ALL SELECT 2, 'VISIT_OCCURRENCE', 'built_in', count(*), count(*) FROM visit_occurrence
UNION ALL SELECT 3, 'CONDITION_OCCURRENCE', 'built_in', count(*), count(*) FROM condition_occurrence
UNION ALL SELECT 4, 'DRUG_EXPOSURE', 'built_in', count(*), count(*) FROM drug_exposure
UNION ALL SELECT 5, 'PROCEDURE_OCCURRENCE', 'built_in', count(*), count(*) FROM procedure_occurrence
UNION ALL SELECT 6, 'MEASUREMENT', 'built_in', count(*), count(*) FROM measurement
UNION ALL SELECT 7, 'OBSERVATION', 'built_in', count(*), count(*) FROM observation
UNION ALL SELECT 8, 'LOCATION', 'built_in', count(*), count(*) FROM patient_location
UNION ALL SELECT 9, 'PROVIDER', 'built_in', count(*), count(*) FROM provider
UNION ALL SELECT 10, 'NOTE', 'added', count(*),
    count(note_text) FILTER (person_id IN (SELECT person_id FROM pre_cohort)) FROM note
UNION ALL SELECT 11, 'CONTROL_MAP', 'added', count(*),
    count(DISTINCT (case_person_id, control_person_id)) FILTER (control_person_id IS NOT NULL) FROM control_map
