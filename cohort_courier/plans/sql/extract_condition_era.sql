-- An era opens where no earlier record of the diagnosis ends within 30 days.
WITH spans AS (
    SELECT condition_occurrence_id AS id, person_id, condition_concept_id AS concept,
        condition_start_date AS first_day,
           if(condition_end_date >= condition_start_date, condition_end_date, condition_start_date)
               AS last_day
    FROM condition_occurrence
    WHERE condition_concept_id <> 0
), openings AS (
    SELECT DISTINCT person_id, concept, first_day AS era_start
    FROM spans s
    WHERE NOT EXISTS (
        SELECT 1 FROM spans e
        WHERE e.person_id = s.person_id AND e.concept = s.concept
          AND e.first_day < s.first_day AND s.first_day - e.last_day <= 30
    )
), placed AS (
    SELECT s.*, o.era_start
    FROM spans s
    ASOF JOIN openings o ON s.person_id = o.person_id AND s.concept = o.concept AND s.first_day >= o.era_start
)
SELECT min(id) AS condition_era_id, person_id, concept AS condition_concept_id,
    era_start::TIMESTAMP AS condition_era_start_date,
       max(last_day)::TIMESTAMP AS condition_era_end_date, count(DISTINCT id) AS condition_occurrence_count
FROM placed
GROUP BY person_id, concept, era_start
