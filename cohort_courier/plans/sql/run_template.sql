-- The example template with its values filled in.
WITH events AS (
    SELECT 'MEASUREMENT' AS table_name, person_id, measurement_date AS event_date FROM measurement
    UNION ALL SELECT 'OBSERVATION', person_id, observation_date FROM observation
)
SELECT table_name, person_id, 'St Orvex''s; -- East' AS site_name, count(*) AS row_count,
       max(event_date) - 14 AS offset_date
FROM events
WHERE event_date >= DATE '2020-01-01'
GROUP BY table_name, person_id
