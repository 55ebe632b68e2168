-- Each measurement's date at its text time, where that is valid.
WITH checked AS (
    SELECT *, trim(measurement_time, ' ') AS clock,
           regexp_full_match(clock, '[0-9]{2}:[0-5][0-9](:[0-5][0-9])?') AND clock < '24' AS valid
    FROM measurement
)
SELECT measurement_id, measurement_time, measurement_date + if(valid, clock, NULL)::TIME AS measured_at,
       CASE WHEN coalesce(clock, '') = '' THEN 'missing' WHEN valid THEN 'ok' ELSE 'malformed' END AS status
FROM checked
