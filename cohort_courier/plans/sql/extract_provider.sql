-- Providers without what could identify the site.
SELECT * REPLACE (
    NULL::BIGINT AS provider_name,
    NULL::BIGINT AS npi,
    NULL::BIGINT AS dea,
    NULL::BIGINT AS year_of_birth,
    NULL::BIGINT AS provider_source_value
)
FROM provider
