-- Ids that name no row. A row that is not `present` keeps the columns of an empty table.
WITH known AS (
    SELECT 'person_id' AS id_column, person_id AS id FROM person
    UNION SELECT 'provider_id', provider_id FROM provider
    UNION SELECT 'location_id', location_id FROM patient_location
    UNION SELECT 'visit_occurrence_id', visit_occurrence_id FROM visit_occurrence
), links AS (
    SELECT 'PERSON' AS table_name, * FROM (
        SELECT provider_id, location_id, 1 AS present FROM person
        UNION ALL BY NAME SELECT NULL AS present
    ) UNPIVOT INCLUDE NULLS (link FOR column_name IN (COLUMNS(* EXCLUDE present)))
    UNION ALL SELECT 'VISIT_OCCURRENCE', * FROM (
        SELECT person_id, provider_id, preceding_visit_occurrence_id, 1 AS present FROM visit_occurrence
        UNION ALL BY NAME SELECT NULL AS present
    ) UNPIVOT INCLUDE NULLS (link FOR column_name IN (COLUMNS(* EXCLUDE present)))
    UNION ALL SELECT 'CONDITION_OCCURRENCE', * FROM (
        SELECT person_id, provider_id, visit_occurrence_id, 1 AS present FROM condition_occurrence
        UNION ALL BY NAME SELECT NULL AS present
    ) UNPIVOT INCLUDE NULLS (link FOR column_name IN (COLUMNS(* EXCLUDE present)))
    UNION ALL SELECT 'DRUG_EXPOSURE', * FROM (
        SELECT person_id, provider_id, visit_occurrence_id, 1 AS present FROM drug_exposure
        UNION ALL BY NAME SELECT NULL AS present
    ) UNPIVOT INCLUDE NULLS (link FOR column_name IN (COLUMNS(* EXCLUDE present)))
    UNION ALL SELECT 'PROCEDURE_OCCURRENCE', * FROM (
        SELECT person_id, provider_id, visit_occurrence_id, 1 AS present FROM procedure_occurrence
        UNION ALL BY NAME SELECT NULL AS present
    ) UNPIVOT INCLUDE NULLS (link FOR column_name IN (COLUMNS(* EXCLUDE present)))
    UNION ALL SELECT 'MEASUREMENT', * FROM (
        SELECT person_id, provider_id, visit_occurrence_id, 1 AS present FROM measurement
        UNION ALL BY NAME SELECT NULL AS present
    ) UNPIVOT INCLUDE NULLS (link FOR column_name IN (COLUMNS(* EXCLUDE present)))
    UNION ALL SELECT 'OBSERVATION', * FROM (
        SELECT person_id, provider_id, visit_occurrence_id, 1 AS present FROM observation
        UNION ALL BY NAME SELECT NULL AS present
    ) UNPIVOT INCLUDE NULLS (link FOR column_name IN (COLUMNS(* EXCLUDE present)))
)
SELECT table_name, column_name, count(present) AS row_count, count(present) - count(link) AS null_count,
       count(link) FILTER (id IS NULL) AS orphan_count, count(DISTINCT link) FILTER (id IS NULL) AS orphan_ids
FROM links LEFT JOIN known ON id = link AND id_column = replace(column_name, 'preceding_', '')
GROUP BY table_name, column_name
