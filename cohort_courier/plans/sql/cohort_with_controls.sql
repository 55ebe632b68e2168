-- The ids of cases and controls, each once.
SELECT case_person_id AS person_id FROM control_map
UNION SELECT control_person_id FROM control_map WHERE control_person_id IS NOT NULL
