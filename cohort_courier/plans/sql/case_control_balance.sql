-- Means of cases and controls, and their distance in pooled standard deviations.
WITH people AS (
    SELECT person_id IN (SELECT case_person_id FROM control_map) AS is_case, year_of_birth,
           (gender_concept_id = 8532)::BIGINT AS female,
           (SELECT count(DISTINCT visit_occurrence_id) FROM visit_occurrence v WHERE v.person_id = p.person_id)
               AS visits
    FROM person p
    WHERE (person_id IN (SELECT case_person_id FROM control_map)
        OR person_id IN (SELECT control_person_id FROM control_map))
), listed AS (
    SELECT unnest(['year_of_birth', 'female', 'visits']) AS feature
)
SELECT feature, count(*) FILTER (is_case) AS case_count, count(*) FILTER (NOT is_case) AS control_count,
       avg(x) FILTER (is_case) AS case_mean, avg(x) FILTER (NOT is_case) AS control_mean,
       (case_mean - control_mean)
           / nullif(sqrt((var_samp(x) FILTER (is_case) + var_samp(x) FILTER (NOT is_case)) / 2), 0)
           AS standardised_difference
FROM listed LEFT JOIN (FROM people UNPIVOT (x FOR feature IN (year_of_birth, female, visits))) USING (feature)
GROUP BY feature
