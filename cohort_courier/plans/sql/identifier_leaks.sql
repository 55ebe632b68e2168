-- Free text that holds one of its own person's identifiers.
WITH texts AS (
    SELECT 'OBSERVATION' AS table_name, observation_id AS row_id, person_id, value_as_string AS text FROM observation
    UNION ALL SELECT 'NOTE', note_id, person_id, note_text FROM note
), identifiers AS (
    SELECT person_id, 'record_number' AS kind, trim(person_source_value, ' ') AS identifier FROM person
    UNION ALL
    SELECT person_id, 'street_address', trim(address_1, ' ') FROM person JOIN patient_location USING (location_id)
)
SELECT DISTINCT table_name, row_id, person_id, kind
FROM texts JOIN identifiers USING (person_id)
WHERE identifier <> '' AND contains(
    translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
    translate(identifier, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
)
