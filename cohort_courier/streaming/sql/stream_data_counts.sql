-- Each event table's rows per day.
WITH events AS (
    SELECT 'VISIT_OCCURRENCE' AS table_name, visit_start_date AS event_date FROM visit_occurrence
    UNION ALL SELECT 'CONDITION_OCCURRENCE', condition_start_date FROM condition_occurrence
    UNION ALL SELECT 'DRUG_EXPOSURE', drug_exposure_start_date FROM drug_exposure
    UNION ALL SELECT 'PROCEDURE_OCCURRENCE', procedure_date FROM procedure_occurrence
    UNION ALL SELECT 'MEASUREMENT', measurement_date FROM measurement
    UNION ALL SELECT 'OBSERVATION', observation_date FROM observation
)
SELECT table_name, event_date, count(*) AS row_count FROM events GROUP BY ALL
