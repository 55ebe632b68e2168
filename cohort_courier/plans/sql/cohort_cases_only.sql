-- The ids of the cases, each once.
SELECT case_person_id AS person_id FROM control_map GROUP BY ALL
