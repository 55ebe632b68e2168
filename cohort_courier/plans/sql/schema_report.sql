-- The sources' columns without the dropped ones, in the types that the extracts give them.
SELECT upper(replace(table_name, 'patient_', '')) AS table_name,
       (row_number() OVER (PARTITION BY table_name ORDER BY ordinal_position))::INTEGER AS position,
       column_name,
       CASE
           WHEN data_type IN ('DATE', 'TIMESTAMP') OR column_name = 'measurement_time' THEN 'timestamp'
           WHEN column_name IN ('provider_name', 'npi', 'dea', 'provider_source_value') THEN 'bigint'
           WHEN data_type = 'VARCHAR' THEN 'string'
           ELSE lower(data_type)
       END AS data_type
FROM information_schema.columns
WHERE table_name IN ('person', 'visit_occurrence', 'condition_occurrence', 'drug_exposure', 'procedure_occurrence',
    'measurement', 'observation', 'patient_location', 'provider')
  AND table_name || '.' || column_name NOT IN (
    'person.day_of_birth', 'person.birth_datetime', 'person.gender_source_concept_id',
    'condition_occurrence.provider_id', 'drug_exposure.verbatim_end_date'
  )
