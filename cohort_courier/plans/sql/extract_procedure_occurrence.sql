-- De-identified procedures.
SELECT * REPLACE (
    procedure_date::TIMESTAMP AS procedure_date,
    NULL::BIGINT AS visit_detail_id,
    NULL::VARCHAR AS modifier_source_value
)
FROM procedure_occurrence
