-- De-identified drug exposures.
SELECT * EXCLUDE (verbatim_end_date) REPLACE (
    drug_exposure_start_date::TIMESTAMP AS drug_exposure_start_date,
    drug_exposure_end_date::TIMESTAMP AS drug_exposure_end_date,
    NULL::VARCHAR AS stop_reason,
    NULL::VARCHAR AS sig,
    NULL::BIGINT AS visit_detail_id
)
FROM drug_exposure
