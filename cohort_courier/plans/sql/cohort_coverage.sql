-- Each event table's rows and people by role.
WITH events AS (
    SELECT 'VISIT_OCCURRENCE' AS table_name, person_id FROM visit_occurrence
    UNION ALL SELECT 'CONDITION_OCCURRENCE', person_id FROM condition_occurrence
    UNION ALL SELECT 'DRUG_EXPOSURE', person_id FROM drug_exposure
    UNION ALL SELECT 'PROCEDURE_OCCURRENCE', person_id FROM procedure_occurrence
    UNION ALL SELECT 'MEASUREMENT', person_id FROM measurement
    UNION ALL SELECT 'OBSERVATION', person_id FROM observation
), histories AS (
    SELECT table_name, count(*) AS row_count,
           CASE
               WHEN person_id IN (SELECT case_person_id FROM control_map) THEN 'case'
               WHEN person_id IN (SELECT control_person_id FROM control_map) THEN 'control'
               ELSE 'outside'
           END AS role
    FROM events
    GROUP BY table_name, person_id
), listed AS (
    SELECT unnest(['VISIT_OCCURRENCE', 'CONDITION_OCCURRENCE', 'DRUG_EXPOSURE', 'PROCEDURE_OCCURRENCE',
        'MEASUREMENT', 'OBSERVATION']) AS table_name
)
SELECT table_name, role, coalesce(sum(h.row_count), 0)::BIGINT AS row_count, count(h.row_count) AS person_count,
       coalesce(max(h.row_count), 0) AS most_rows
FROM (SELECT table_name, unnest(['case', 'control', 'outside']) AS role FROM listed)
LEFT JOIN histories h USING (table_name, role)
GROUP BY table_name, role
