-- The example site's manifest.
SELECT 'VALE' AS SITE_ABBREV, 'St Orvex''s Clinic' AS SITE_NAME, 'Tevra Oskelum' AS CONTACT_NAME,
       'exports@example.invalid' AS CONTACT_EMAIL, 'OMOP' AS CDM_NAME, '5.3.1' AS CDM_VERSION,
       max(vocabulary_version) AS VOCABULARY_VERSION, 'Y' AS PHENOTYPE_YN,
       max(phenotype_version) AS PHENOTYPE_VERSION, 'N' AS SHIFT_DATE_YN, 'NA' AS MAX_NUM_SHIFT_DAYS,
       TIMESTAMP '2024-03-15' AS RUN_DATE, TIMESTAMP '2024-03-01' AS UPDATE_DATE,
       TIMESTAMP '2024-03-15' AS NEXT_SUBMISSION_DATE
FROM pre_cohort
