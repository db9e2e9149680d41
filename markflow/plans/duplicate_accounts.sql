WITH RECURSIVE vals AS (
    SELECT id, 1 AS place, 'idnumber' AS kind, lower(trim(idnumber)) AS v FROM lms_users WHERE deleted = 0
    UNION ALL SELECT id, 2, 'username', lower(trim(username)) FROM lms_users WHERE deleted = 0
    UNION ALL SELECT id, 3, 'email', lower(trim(email)) FROM lms_users WHERE deleted = 0
), pairs AS (
    SELECT DISTINCT a.id AS a, b.id AS b, a.place, a.kind
    FROM vals a JOIN vals b ON a.place = b.place AND a.v = b.v AND a.id <> b.id
    WHERE a.v <> ''
), reach AS (
    SELECT a, b FROM pairs
    UNION SELECT r.a, p.b FROM reach r JOIN pairs p ON p.a = r.b
), grouped AS (
    SELECT a AS userid, least(a, min(b)) AS group_id FROM reach GROUP BY a
)
SELECT userid, group_id, count(*) OVER (PARTITION BY group_id) AS accounts,
       (SELECT list(kind ORDER BY place) FROM (SELECT DISTINCT kind, place FROM pairs WHERE a = userid)) AS shared
FROM grouped
