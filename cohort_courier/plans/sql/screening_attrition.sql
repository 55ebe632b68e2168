-- Every patient by the first of the example study's rules that applies.
WITH tests AS (
    SELECT person_id, value_as_concept_id FROM measurement
    WHERE measurement_concept_id IN (2004002597, 2004000476) AND measurement_date >= DATE '2020-01-01'
), diagnoses AS (
    SELECT person_id, condition_concept_id AS concept_id, condition_start_date AS day FROM condition_occurrence
    WHERE condition_start_date >= DATE '2020-01-01'
), suggestive AS (
    SELECT * FROM diagnoses WHERE concept_id IN (2001003696, 2001015106, 2001008841)
), reasons AS (
    SELECT CASE
        WHEN person_id IN (SELECT person_id FROM tests WHERE value_as_concept_id = 2000000191) THEN 'positive_test'
        WHEN person_id IN (SELECT person_id FROM diagnoses WHERE concept_id = 2001010423) THEN 'certain_diagnosis'
        WHEN person_id IN (
            SELECT person_id FROM suggestive GROUP BY person_id, day HAVING count(DISTINCT concept_id) > 1
        ) THEN 'suggestive_diagnoses'
        WHEN person_id IN (SELECT person_id FROM suggestive) THEN 'inconclusive_diagnosis'
        WHEN person_id NOT IN (SELECT person_id FROM tests) THEN 'never_tested'
        WHEN person_id IN (
            SELECT person_id FROM visit_occurrence GROUP BY person_id
            HAVING max(visit_start_date) - min(visit_start_date) >= 10
        ) THEN 'no_positive_test'
        ELSE 'too_short_in_care' END AS reason
    FROM person
)
SELECT CASE WHEN reason IN ('positive_test', 'certain_diagnosis', 'suggestive_diagnoses') THEN 'case'
            WHEN reason = 'no_positive_test' THEN 'possible_control'
            ELSE 'excluded' END AS outcome,
       reason, count(*) AS person_count
FROM reasons
GROUP BY reason
