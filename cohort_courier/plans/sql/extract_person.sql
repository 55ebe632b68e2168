-- Patients without the day and time of their birth.
SELECT * EXCLUDE (day_of_birth, birth_datetime, gender_source_concept_id)
FROM person
