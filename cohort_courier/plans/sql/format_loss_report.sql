-- The values that the format will null, trim or cut. A row of nulls keeps the columns of an empty table.
WITH cells AS (
    SELECT 'PERSON' AS table_name, * FROM (
        SELECT COLUMNS(['person_source_value', 'gender_source_value', 'race_source_value',
            'ethnicity_source_value'])::VARCHAR
        FROM (SELECT 1) LEFT JOIN person ON true
    ) UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL SELECT 'VISIT_OCCURRENCE', * FROM (
        SELECT COLUMNS(['visit_source_value', 'admitting_source_value', 'discharge_to_source_value',
            'visit_start_datetime', 'visit_end_datetime'])::VARCHAR
        FROM (SELECT 1) LEFT JOIN visit_occurrence ON true
    ) UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL SELECT 'MEASUREMENT', * FROM (
        SELECT COLUMNS(['measurement_datetime', 'measurement_source_value'])::VARCHAR
        FROM (SELECT 1) LEFT JOIN measurement ON true
    ) UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL SELECT 'OBSERVATION', * FROM (
        SELECT COLUMNS(['observation_datetime', 'value_as_string', 'observation_source_value'])::VARCHAR
        FROM (SELECT 1) LEFT JOIN observation ON true
    ) UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
)
SELECT table_name, column_name, count(cell) AS value_count, count(*) FILTER (trimmed = '') AS nulled_count,
       count(*) FILTER (trimmed NOT IN ('', cell)) AS trimmed_count,
       count(*) FILTER (column_name LIKE '%datetime' AND cell LIKE '%.%') AS cut_count
FROM (SELECT *, regexp_replace(cell, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS trimmed FROM cells)
GROUP BY table_name, column_name
