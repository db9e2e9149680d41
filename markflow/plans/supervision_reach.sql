WITH RECURSIVE links AS (
    SELECT DISTINCT userid AS above, instanceid AS below FROM role_holders
    WHERE lower(role) = 'supervisor' AND contextlevel = 30
), chains AS (
    SELECT above AS supervisor_id, below AS person, 1 AS links FROM links
    UNION
    SELECT c.supervisor_id, l.below, c.links + 1 FROM chains c JOIN links l ON l.above = c.person WHERE c.links < 100
), reached AS (
    SELECT supervisor_id, person, min(links) AS links FROM chains GROUP BY ALL
)
SELECT supervisor_id, count(*) FILTER (person <> supervisor_id AND links = 1) AS direct,
       count(*) FILTER (person <> supervisor_id) AS total,
       coalesce(max(links) FILTER (person <> supervisor_id), 0) AS levels,
       bool_or(person = supervisor_id) AS circular
FROM reached GROUP BY supervisor_id
