-- An era opens where no earlier exposure ends within 30 days; its covered days are counted one by one.
WITH spans AS (
    SELECT drug_exposure_id AS id, person_id, drug_concept_id AS concept, drug_exposure_start_date AS first_day,
           if(drug_exposure_end_date >= drug_exposure_start_date, drug_exposure_end_date, drug_exposure_start_date)
               AS last_day
    FROM drug_exposure
    WHERE drug_concept_id <> 0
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
SELECT min(id) AS drug_era_id, person_id, concept AS drug_concept_id, era_start::TIMESTAMP AS drug_era_start_date,
       max(last_day)::TIMESTAMP AS drug_era_end_date, count(DISTINCT id) AS drug_exposure_count,
       max(last_day) - era_start + 1 - count(DISTINCT covered) AS gap_days
FROM (SELECT *, unnest(generate_series(first_day - era_start, last_day - era_start)) AS covered FROM placed)
GROUP BY person_id, concept, era_start
