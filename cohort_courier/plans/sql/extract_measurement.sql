-- De-identified measurements.
SELECT * REPLACE (
    measurement_date::TIMESTAMP AS measurement_date,
    NULL::TIMESTAMP AS measurement_time,
    NULL::BIGINT AS visit_detail_id,
    NULL::VARCHAR AS unit_source_value,
    NULL::VARCHAR AS value_source_value
)
FROM measurement
