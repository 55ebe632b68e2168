-- De-identified diagnoses.
SELECT * EXCLUDE (provider_id) REPLACE (
    condition_start_date::TIMESTAMP AS condition_start_date,
    condition_end_date::TIMESTAMP AS condition_end_date,
    NULL::VARCHAR AS stop_reason,
    NULL::BIGINT AS visit_detail_id,
    NULL::VARCHAR AS condition_status_source_value
)
FROM condition_occurrence
