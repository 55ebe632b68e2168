-- Events more than 60 days after the end of their person's last visit with a discharge as dead.
WITH events AS (
    SELECT 'VISIT_OCCURRENCE' AS table_name, person_id, visit_start_date AS event_date FROM visit_occurrence
    UNION ALL SELECT 'CONDITION_OCCURRENCE', person_id, condition_start_date FROM condition_occurrence
    UNION ALL SELECT 'DRUG_EXPOSURE', person_id, drug_exposure_start_date FROM drug_exposure
    UNION ALL SELECT 'PROCEDURE_OCCURRENCE', person_id, procedure_date FROM procedure_occurrence
    UNION ALL SELECT 'MEASUREMENT', person_id, measurement_date FROM measurement
    UNION ALL SELECT 'OBSERVATION', person_id, observation_date FROM observation
), deaths AS (
    SELECT person_id, max(coalesce(visit_end_date, visit_start_date)) AS death_date
    FROM visit_occurrence WHERE discharge_to_concept_id = 4216643 GROUP BY person_id
)
SELECT table_name, person_id, death_date, count(*) AS row_count, max(event_date) AS last_date
FROM events JOIN deaths USING (person_id)
WHERE event_date - death_date > 60
GROUP BY table_name, person_id, death_date
