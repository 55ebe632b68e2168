-- Each person's first and last event date.
WITH events AS (
    SELECT person_id, visit_start_date AS event_date FROM visit_occurrence
    UNION ALL SELECT person_id, condition_start_date FROM condition_occurrence
    UNION ALL SELECT person_id, drug_exposure_start_date FROM drug_exposure
    UNION ALL SELECT person_id, procedure_date FROM procedure_occurrence
    UNION ALL SELECT person_id, measurement_date FROM measurement
    UNION ALL SELECT person_id, observation_date FROM observation
)
SELECT person_id AS observation_period_id, person_id,
       min(event_date)::TIMESTAMP AS observation_period_start_date,
       max(event_date)::TIMESTAMP AS observation_period_end_date,
       44814724::BIGINT AS period_type_concept_id
FROM events
GROUP BY person_id
