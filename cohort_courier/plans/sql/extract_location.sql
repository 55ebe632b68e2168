-- Homes without street addresses.
SELECT * REPLACE (
    NULL::VARCHAR AS address_1,
    NULL::VARCHAR AS address_2,
    NULL::VARCHAR AS location_source_value
)
FROM patient_location
