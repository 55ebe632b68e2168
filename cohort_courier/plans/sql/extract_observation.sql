-- De-identified observations.
SELECT * REPLACE (
    observation_date::TIMESTAMP AS observation_date,
    NULL::BIGINT AS visit_detail_id,
    NULL::VARCHAR AS unit_source_value,
    NULL::VARCHAR AS qualifier_source_value
)
FROM observation
