-- Events that no version of their visit accounts for.
WITH events AS (
    SELECT 'CONDITION_OCCURRENCE' AS table_name, condition_occurrence_id AS row_id, person_id, visit_occurrence_id,
        condition_start_date AS event_date FROM condition_occurrence
    UNION ALL SELECT 'DRUG_EXPOSURE', drug_exposure_id, person_id, visit_occurrence_id,
        drug_exposure_start_date FROM drug_exposure
    UNION ALL SELECT 'PROCEDURE_OCCURRENCE', procedure_occurrence_id, person_id, visit_occurrence_id,
        procedure_date FROM procedure_occurrence
    UNION ALL SELECT 'MEASUREMENT', measurement_id, person_id, visit_occurrence_id, measurement_date FROM measurement
    UNION ALL SELECT 'OBSERVATION', observation_id, person_id, visit_occurrence_id, observation_date FROM observation
)
SELECT *, if(EXISTS (
    SELECT 1 FROM visit_occurrence v WHERE v.visit_occurrence_id = e.visit_occurrence_id AND v.person_id = e.person_id
), 'outside_visit', 'other_person') AS problem
FROM events e
WHERE visit_occurrence_id IN (SELECT visit_occurrence_id FROM visit_occurrence)
  AND NOT EXISTS (
    SELECT 1 FROM visit_occurrence v
    WHERE v.visit_occurrence_id = e.visit_occurrence_id AND v.person_id = e.person_id
      AND e.event_date BETWEEN v.visit_start_date AND coalesce(v.visit_end_date, e.event_date)
  )
