-- De-identified observations without what the file format loses.
SELECT * REPLACE (
    observation_date::TIMESTAMP AS observation_date,
    NULL::BIGINT AS visit_detail_id,
    NULL::VARCHAR AS unit_source_value,
    NULL::VARCHAR AS qualifier_source_value,
    date_trunc('second', observation_datetime) AS observation_datetime,
    nullif(regexp_replace(value_as_string, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '')
        AS value_as_string,
    nullif(regexp_replace(observation_source_value, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '')
        AS observation_source_value
)
FROM observation
