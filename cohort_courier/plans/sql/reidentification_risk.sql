-- Cohort members by gender, birth year and zip.
SELECT gender_concept_id, year_of_birth, nullif(trim(zip, ' '), '') AS zip, count(*) AS person_count,
       count(*) < 3 AS at_risk
FROM person LEFT JOIN patient_location USING (location_id)
WHERE (person_id IN (SELECT case_person_id FROM control_map)
    OR person_id IN (SELECT control_person_id FROM control_map))
GROUP BY 1, 2, 3
