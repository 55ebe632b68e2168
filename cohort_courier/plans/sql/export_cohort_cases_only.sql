-- Each table's rows before and after the cut to the cases.
WITH cohort AS (
    SELECT case_person_id AS person_id FROM control_map GROUP BY ALL
), personal AS (
    SELECT 'PERSON' AS table_name, person_id, provider_id FROM person
    UNION ALL SELECT 'VISIT_OCCURRENCE', person_id, provider_id FROM visit_occurrence
    UNION ALL SELECT 'CONDITION_OCCURRENCE', person_id, provider_id FROM condition_occurrence
    UNION ALL SELECT 'DRUG_EXPOSURE', person_id, provider_id FROM drug_exposure
    UNION ALL SELECT 'PROCEDURE_OCCURRENCE', person_id, provider_id FROM procedure_occurrence
    UNION ALL SELECT 'MEASUREMENT', person_id, provider_id FROM measurement
    UNION ALL SELECT 'OBSERVATION', person_id, provider_id FROM observation
), marked AS (
    SELECT table_name, person_id, person_id IN (FROM cohort) AS kept FROM personal
    UNION ALL
    SELECT 'LOCATION', NULL, location_id IN (SELECT location_id FROM person SEMI JOIN cohort USING (person_id))
    FROM patient_location
    UNION ALL
    SELECT 'PROVIDER', NULL, provider_id IN (SELECT provider_id FROM personal SEMI JOIN cohort USING (person_id))
    FROM provider
), listed AS (
    SELECT unnest(['PERSON', 'VISIT_OCCURRENCE', 'CONDITION_OCCURRENCE', 'DRUG_EXPOSURE', 'PROCEDURE_OCCURRENCE',
        'MEASUREMENT', 'OBSERVATION', 'LOCATION', 'PROVIDER']) AS table_name
)
SELECT table_name, count(marked.table_name) AS source_count, count(*) FILTER (kept) AS record_count,
       if(table_name IN ('LOCATION', 'PROVIDER'), NULL, count(DISTINCT person_id) FILTER (kept)) AS person_count
FROM listed LEFT JOIN marked USING (table_name)
GROUP BY table_name
