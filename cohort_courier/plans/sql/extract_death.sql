-- One death per person who was discharged as dead.
SELECT person_id, max(coalesce(visit_end_date, visit_start_date))::TIMESTAMP AS death_date,
       max(visit_end_datetime) AS death_datetime, 38003569::BIGINT AS death_type_concept_id,
       0::BIGINT AS cause_concept_id, NULL::VARCHAR AS cause_source_value, 0::BIGINT AS cause_source_concept_id
FROM visit_occurrence
WHERE discharge_to_concept_id = 4216643
GROUP BY person_id
