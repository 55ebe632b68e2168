-- Each measurement with the first reason that keeps it out of the file.
WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY measurement) AS copy_no FROM measurement
)
SELECT measurement_id, person_id, measurement_date,
       CASE
           WHEN copy_no > 1 THEN 'repeat'
           WHEN count(*) FILTER (copy_no = 1) OVER (PARTITION BY measurement_id) > 1 THEN 'conflicting_id'
           WHEN person_id NOT IN (SELECT person_id FROM person) THEN 'unknown_person'
           WHEN measurement_date > DATE '2024-03-15' THEN 'future_date'
           ELSE 'exported'
       END AS status
FROM numbered
