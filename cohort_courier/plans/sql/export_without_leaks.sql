-- The delivered records of both tables; blanked are those whose id has a version with its own person's identifier.
WITH texts AS (
    SELECT 'OBSERVATION' AS table_name, observation_id AS row_id, person_id, value_as_string AS text, true AS sent
    FROM observation
    UNION ALL
    SELECT 'NOTE', note_id, person_id, note_text,
           note_text IS NOT NULL AND person_id IN (SELECT person_id FROM pre_cohort)
    FROM note
), identifiers AS (
    SELECT person_id, trim(person_source_value, ' ') AS identifier FROM person
    UNION ALL SELECT person_id, trim(address_1, ' ') FROM person JOIN patient_location USING (location_id)
), leaks AS (
    SELECT DISTINCT table_name, row_id, true AS leaking
    FROM texts JOIN identifiers USING (person_id)
    WHERE identifier <> '' AND contains(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        translate(identifier, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
    )
)
SELECT table_name, count(*) FILTER (sent) AS record_count,
       count(*) FILTER (sent AND leaking IS NULL AND regexp_matches(text, '[^\x00-\x20]')) AS text_count,
       count(*) FILTER (sent AND leaking) AS blanked_count
FROM (VALUES ('OBSERVATION'), ('NOTE')) AS listed (table_name)
LEFT JOIN texts USING (table_name)
LEFT JOIN leaks USING (table_name, row_id)
GROUP BY table_name
