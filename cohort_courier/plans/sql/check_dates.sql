-- Impossible and inconsistent dates of each event table.
WITH events AS (
    SELECT 'VISIT_OCCURRENCE' AS table_name, person_id, visit_start_date AS event_date,
        visit_start_datetime AS event_time, visit_end_date AS end_date FROM visit_occurrence
    UNION ALL SELECT 'CONDITION_OCCURRENCE', person_id, condition_start_date, condition_start_datetime,
        condition_end_date FROM condition_occurrence
    UNION ALL SELECT 'DRUG_EXPOSURE', person_id, drug_exposure_start_date, drug_exposure_start_datetime,
        drug_exposure_end_date FROM drug_exposure
    UNION ALL SELECT 'PROCEDURE_OCCURRENCE', person_id, procedure_date, procedure_datetime,
        NULL FROM procedure_occurrence
    UNION ALL SELECT 'MEASUREMENT', person_id, measurement_date, measurement_datetime, NULL FROM measurement
    UNION ALL SELECT 'OBSERVATION', person_id, observation_date, observation_datetime, NULL FROM observation
), listed AS (
    SELECT unnest(['VISIT_OCCURRENCE', 'CONDITION_OCCURRENCE', 'DRUG_EXPOSURE', 'PROCEDURE_OCCURRENCE',
        'MEASUREMENT', 'OBSERVATION']) AS table_name
)
SELECT table_name, count(event_date) AS row_count,
       count(*) FILTER (year(event_date) < year_of_birth) AS before_birth,
       count(*) FILTER (event_date > DATE '2024-03-15') AS after_run,
       count(*) FILTER (event_time::DATE <> event_date) AS time_mismatch,
       if(table_name IN ('VISIT_OCCURRENCE', 'CONDITION_OCCURRENCE', 'DRUG_EXPOSURE'),
          count(*) FILTER (end_date < event_date), NULL) AS end_before_start
FROM listed LEFT JOIN events USING (table_name) LEFT JOIN person USING (person_id)
GROUP BY table_name
