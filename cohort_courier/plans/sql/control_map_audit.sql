-- What speaks against each case-control pair.
WITH pairs AS (
    SELECT case_person_id, control_person_id, count(*) AS row_count
    FROM control_map
    WHERE control_person_id IS NOT NULL
    GROUP BY ALL
)
SELECT pairs.*, count(*) OVER (PARTITION BY control_person_id) AS cases_of_control,
       control_person_id IN (SELECT case_person_id FROM control_map) AS control_is_case,
       case_person_id IN (SELECT person_id FROM pre_cohort)
           AND control_person_id IN (SELECT person_id FROM pre_cohort) AS both_screened,
       a.gender_concept_id = b.gender_concept_id AS same_gender,
       abs(a.year_of_birth - b.year_of_birth) AS birth_year_gap
FROM pairs
LEFT JOIN person a ON a.person_id = case_person_id
LEFT JOIN person b ON b.person_id = control_person_id
