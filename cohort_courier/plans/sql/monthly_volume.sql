-- Each event table's rows by month, beside those of the month before.
WITH events AS (
    SELECT 'VISIT_OCCURRENCE' AS table_name, visit_occurrence_id AS row_id, person_id,
        visit_start_date AS event_date FROM visit_occurrence
    UNION ALL SELECT 'CONDITION_OCCURRENCE', condition_occurrence_id, person_id,
        condition_start_date FROM condition_occurrence
    UNION ALL SELECT 'DRUG_EXPOSURE', drug_exposure_id, person_id, drug_exposure_start_date FROM drug_exposure
    UNION ALL SELECT 'PROCEDURE_OCCURRENCE', procedure_occurrence_id, person_id,
        procedure_date FROM procedure_occurrence
    UNION ALL SELECT 'MEASUREMENT', measurement_id, person_id, measurement_date FROM measurement
    UNION ALL SELECT 'OBSERVATION', observation_id, person_id, observation_date FROM observation
), months AS (
    SELECT table_name, date_trunc('month', event_date)::DATE AS month_start, count(*) AS row_count,
           count(DISTINCT row_id) AS id_count, count(DISTINCT person_id) AS person_count
    FROM events
    GROUP BY ALL
)
SELECT m.*, coalesce(p.row_count, 0) AS previous_count
FROM months m
LEFT JOIN months p ON p.table_name = m.table_name AND p.month_start + INTERVAL 1 MONTH = m.month_start
