-- De-identified measurements without what the file format loses.
SELECT * REPLACE (
    measurement_date::TIMESTAMP AS measurement_date,
    NULL::TIMESTAMP AS measurement_time,
    NULL::BIGINT AS visit_detail_id,
    NULL::VARCHAR AS unit_source_value,
    NULL::VARCHAR AS value_source_value,
    date_trunc('second', measurement_datetime) AS measurement_datetime,
    nullif(regexp_replace(measurement_source_value, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '')
        AS measurement_source_value
)
FROM measurement
