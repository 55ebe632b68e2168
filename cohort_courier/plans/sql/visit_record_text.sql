-- Each visit's record, put together field by field.
WITH fields AS (
    SELECT visit_occurrence_id, [
        visit_occurrence_id::VARCHAR,
        person_id::VARCHAR,
        visit_concept_id::VARCHAR,
        strftime(visit_start_date, '%Y-%m-%d %H:%M:%S'),
        strftime(visit_start_datetime, '%Y-%m-%d %H:%M:%S'),
        strftime(visit_end_date, '%Y-%m-%d %H:%M:%S'),
        strftime(visit_end_datetime, '%Y-%m-%d %H:%M:%S'),
        visit_type_concept_id::VARCHAR,
        provider_id::VARCHAR,
        care_site_id::VARCHAR,
        visit_source_value,
        visit_source_concept_id::VARCHAR,
        admitting_source_concept_id::VARCHAR,
        admitting_source_value,
        discharge_to_concept_id::VARCHAR,
        discharge_to_source_value,
        preceding_visit_occurrence_id::VARCHAR
    ] AS texts
    FROM visit_occurrence
)
SELECT visit_occurrence_id, array_to_string([
    concat('"', regexp_replace(regexp_replace(text, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '["\\]', '\\\0', 'g'),
        '"')
    FOR text IN texts
], '|') AS record
FROM fields
