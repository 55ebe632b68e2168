-- The source codes of unmapped events.
WITH events AS (
    SELECT 'VISIT_OCCURRENCE' AS table_name, person_id, visit_concept_id AS concept_id,
        visit_source_value AS source_value FROM visit_occurrence
    UNION ALL SELECT 'CONDITION_OCCURRENCE', person_id, condition_concept_id,
        condition_source_value FROM condition_occurrence
    UNION ALL SELECT 'DRUG_EXPOSURE', person_id, drug_concept_id, drug_source_value FROM drug_exposure
    UNION ALL SELECT 'PROCEDURE_OCCURRENCE', person_id, procedure_concept_id,
        procedure_source_value FROM procedure_occurrence
    UNION ALL SELECT 'MEASUREMENT', person_id, measurement_concept_id, measurement_source_value FROM measurement
    UNION ALL SELECT 'OBSERVATION', person_id, observation_concept_id, observation_source_value FROM observation
)
SELECT table_name,
       nullif(translate(trim(source_value, ' '), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ'), '')
           AS source_code,
       count(*) AS row_count, count(DISTINCT person_id) AS person_count, count(*) / max(table_rows) AS share
FROM (SELECT *, count(*) OVER (PARTITION BY table_name) AS table_rows FROM events)
WHERE concept_id = 0
GROUP BY table_name, source_code
