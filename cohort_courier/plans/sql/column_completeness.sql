-- Null and blank values of every column. A row that is not `present` keeps the columns of an empty table.
WITH cells AS (
    SELECT 'PERSON' AS table_name, * FROM (
        SELECT COLUMNS(*)::VARCHAR
        FROM (SELECT *, 1 AS present FROM person UNION ALL BY NAME SELECT NULL AS present)
    ) UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE present)))
    UNION ALL SELECT 'VISIT_OCCURRENCE', * FROM (
        SELECT COLUMNS(*)::VARCHAR
        FROM (SELECT *, 1 AS present FROM visit_occurrence UNION ALL BY NAME SELECT NULL AS present)
    ) UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE present)))
    UNION ALL SELECT 'CONDITION_OCCURRENCE', * FROM (
        SELECT COLUMNS(*)::VARCHAR
        FROM (SELECT *, 1 AS present FROM condition_occurrence UNION ALL BY NAME SELECT NULL AS present)
    ) UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE present)))
    UNION ALL SELECT 'DRUG_EXPOSURE', * FROM (
        SELECT COLUMNS(*)::VARCHAR
        FROM (SELECT *, 1 AS present FROM drug_exposure UNION ALL BY NAME SELECT NULL AS present)
    ) UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE present)))
    UNION ALL SELECT 'PROCEDURE_OCCURRENCE', * FROM (
        SELECT COLUMNS(*)::VARCHAR
        FROM (SELECT *, 1 AS present FROM procedure_occurrence UNION ALL BY NAME SELECT NULL AS present)
    ) UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE present)))
    UNION ALL SELECT 'MEASUREMENT', * FROM (
        SELECT COLUMNS(*)::VARCHAR
        FROM (SELECT *, 1 AS present FROM measurement UNION ALL BY NAME SELECT NULL AS present)
    ) UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE present)))
    UNION ALL SELECT 'OBSERVATION', * FROM (
        SELECT COLUMNS(*)::VARCHAR
        FROM (SELECT *, 1 AS present FROM observation UNION ALL BY NAME SELECT NULL AS present)
    ) UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE present)))
    UNION ALL SELECT 'LOCATION', * FROM (
        SELECT COLUMNS(*)::VARCHAR
        FROM (SELECT *, 1 AS present FROM patient_location UNION ALL BY NAME SELECT NULL AS present)
    ) UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE present)))
    UNION ALL SELECT 'PROVIDER', * FROM (
        SELECT COLUMNS(*)::VARCHAR
        FROM (SELECT *, 1 AS present FROM provider UNION ALL BY NAME SELECT NULL AS present)
    ) UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE present)))
)
SELECT table_name, column_name, count(present) AS row_count, count(present) - count(cell) AS null_count,
       count(*) FILTER (regexp_full_match(cell, '[\x00-\x20]*')) AS blank_count,
       (row_count - null_count - blank_count) / nullif(row_count, 0) AS filled_share
FROM cells
GROUP BY table_name, column_name
