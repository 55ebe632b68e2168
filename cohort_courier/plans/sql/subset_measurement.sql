-- The measurements of cases and controls.
SELECT *
FROM measurement
WHERE (person_id IN (SELECT case_person_id FROM control_map)
    OR person_id IN (SELECT control_person_id FROM control_map))
