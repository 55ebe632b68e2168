-- The distinct observations of cases and controls.
SELECT observation_id, person_id, observation_concept_id, observation_date, value_as_number, value_as_string
FROM (SELECT DISTINCT * FROM observation)
WHERE (person_id IN (SELECT case_person_id FROM control_map)
    OR person_id IN (SELECT control_person_id FROM control_map))
