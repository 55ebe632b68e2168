-- Each person's smallest reachable id, spread along the ties until nothing changes.
WITH RECURSIVE people AS (
    SELECT case_person_id AS person_id FROM control_map
    UNION SELECT control_person_id FROM control_map WHERE control_person_id IS NOT NULL
), ties AS (
    SELECT case_person_id AS one, control_person_id AS other FROM control_map
    UNION SELECT control_person_id, case_person_id FROM control_map
), labelled(person_id, group_id) USING KEY (person_id) AS (
    SELECT person_id, person_id FROM people
    UNION ALL
    SELECT other, min(changed.group_id)
    FROM labelled changed
    JOIN ties ON one = changed.person_id
    JOIN recurring.labelled known ON known.person_id = other
    WHERE changed.group_id < known.group_id
    GROUP BY other
)
SELECT person_id, group_id, count(*) OVER same_group AS group_size,
       count(*) FILTER (person_id IN (SELECT case_person_id FROM control_map)) OVER same_group AS case_count
FROM labelled
WINDOW same_group AS (PARTITION BY group_id)
