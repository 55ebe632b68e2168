-- All rows of each submitted table's source.
SELECT 'PERSON' AS table_name, count(*) AS row_count FROM person
UNION ALL SELECT 'VISIT_OCCURRENCE', count(*) FROM visit_occurrence
UNION ALL SELECT 'CONDITION_OCCURRENCE', count(*) FROM condition_occurrence
UNION ALL SELECT 'DRUG_EXPOSURE', count(*) FROM drug_exposure
UNION ALL SELECT 'PROCEDURE_OCCURRENCE', count(*) FROM procedure_occurrence
UNION ALL SELECT 'MEASUREMENT', count(*) FROM measurement
UNION ALL SELECT 'OBSERVATION', count(*) FROM observation
UNION ALL SELECT 'LOCATION', count(*) FROM patient_location
UNION ALL SELECT 'PROVIDER', count(*) FROM provider
UNION ALL SELECT 'NOTE', count(*) FROM note
