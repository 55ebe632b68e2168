-- Histories walked forward from their first visits; a visit that no walk reaches is circular.
WITH RECURSIVE links AS (
    SELECT visit_occurrence_id AS id, min(preceding_visit_occurrence_id) AS link FROM visit_occurrence GROUP BY ALL
), walked AS (
    SELECT id, id AS first_visit_id, 0::BIGINT AS depth, if(link IS NULL, 'complete', 'broken') AS status
    FROM links
    WHERE link IS NULL OR link NOT IN (SELECT id FROM links)
    UNION ALL
    SELECT links.id, first_visit_id, depth + 1, status FROM walked JOIN links ON links.link = walked.id
)
SELECT id AS visit_occurrence_id, first_visit_id, depth, coalesce(status, 'circular') AS status
FROM links LEFT JOIN walked USING (id)
