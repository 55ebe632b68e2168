-- Each member's role and distinct controls.
SELECT case_person_id AS person_id, 'case' AS role, count(DISTINCT control_person_id) AS control_count
FROM control_map
GROUP BY ALL
UNION
SELECT control_person_id, 'control', 0
FROM control_map
WHERE control_person_id NOT IN (SELECT case_person_id FROM control_map)
