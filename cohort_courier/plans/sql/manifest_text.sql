-- The two lines of the manifest of the example site whose dates are shifted upstream.
SELECT 1 AS line_no,
       '"SITE_ABBREV"|"SITE_NAME"|"CONTACT_NAME"|"CONTACT_EMAIL"|"CDM_NAME"|"CDM_VERSION"|"VOCABULARY_VERSION"|'
       || '"PHENOTYPE_YN"|"PHENOTYPE_VERSION"|"SHIFT_DATE_YN"|"MAX_NUM_SHIFT_DAYS"|"RUN_DATE"|"UPDATE_DATE"|'
       || '"NEXT_SUBMISSION_DATE"' AS line
UNION ALL
SELECT 2, concat(
    '"VALE"|"St Orvex''s ""East"" Clinic"|"Tevra Oskelum"|"exports@example.invalid"|"OMOP"|"5.3.1"|"',
    replace(max(vocabulary_version), '"', '""'), '"|"Y"|"', replace(max(phenotype_version), '"', '""'),
    '"|"Y"|"UNKNOWN"|"2024-03-15"|"2024-03-01"|"2024-04-14"'
)
FROM pre_cohort
