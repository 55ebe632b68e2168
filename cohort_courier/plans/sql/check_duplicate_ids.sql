-- Repeated ids with their rows and their distinct whole rows.
SELECT 'VISIT_OCCURRENCE' AS table_name, visit_occurrence_id AS row_id, count(*) AS row_count,
    count(DISTINCT t) AS version_count
FROM visit_occurrence t GROUP BY ALL HAVING count(*) > 1
UNION ALL SELECT 'CONDITION_OCCURRENCE', condition_occurrence_id, count(*), count(DISTINCT t)
FROM condition_occurrence t GROUP BY ALL HAVING count(*) > 1
UNION ALL SELECT 'DRUG_EXPOSURE', drug_exposure_id, count(*), count(DISTINCT t)
FROM drug_exposure t GROUP BY ALL HAVING count(*) > 1
UNION ALL SELECT 'PROCEDURE_OCCURRENCE', procedure_occurrence_id, count(*), count(DISTINCT t)
FROM procedure_occurrence t GROUP BY ALL HAVING count(*) > 1
UNION ALL SELECT 'MEASUREMENT', measurement_id, count(*), count(DISTINCT t)
FROM measurement t GROUP BY ALL HAVING count(*) > 1
UNION ALL SELECT 'OBSERVATION', observation_id, count(*), count(DISTINCT t)
FROM observation t GROUP BY ALL HAVING count(*) > 1
UNION ALL SELECT 'NOTE', note_id, count(*), count(DISTINCT t)
FROM note t GROUP BY ALL HAVING count(*) > 1
