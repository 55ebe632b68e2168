-- Visits with dates as timestamps.
SELECT * REPLACE (
    visit_start_date::TIMESTAMP AS visit_start_date,
    visit_end_date::TIMESTAMP AS visit_end_date
)
FROM visit_occurrence
