-- Each event table's rows up to, and after, the example site's update date.
WITH events AS (
    SELECT 'VISIT_OCCURRENCE' AS table_name, visit_start_date AS event_date FROM visit_occurrence
    UNION ALL SELECT 'CONDITION_OCCURRENCE', condition_start_date FROM condition_occurrence
    UNION ALL SELECT 'DRUG_EXPOSURE', drug_exposure_start_date FROM drug_exposure
    UNION ALL SELECT 'PROCEDURE_OCCURRENCE', procedure_date FROM procedure_occurrence
    UNION ALL SELECT 'MEASUREMENT', measurement_date FROM measurement
    UNION ALL SELECT 'OBSERVATION', observation_date FROM observation
), listed AS (
    SELECT unnest(['VISIT_OCCURRENCE', 'CONDITION_OCCURRENCE', 'DRUG_EXPOSURE', 'PROCEDURE_OCCURRENCE',
        'MEASUREMENT', 'OBSERVATION']) AS table_name, DATE '2024-03-15' - 14 AS update_date
)
SELECT table_name, update_date,
       count(*) FILTER (event_date <= update_date) AS record_count,
       count(*) FILTER (event_date > update_date) AS held_count,
       max(event_date) FILTER (event_date <= update_date) AS last_date
FROM listed LEFT JOIN events USING (table_name)
GROUP BY table_name, update_date
