-- The last valid record of each person matched to a live user: tier 1 by
-- external id, username and e-mail; tier 2 by username and e-mail; tier 3 by
-- external id; the lowest user id within the first tier that hits.
WITH obj AS (
  SELECT DISTINCT seq, body FROM people_feed
  WHERE json_valid(body) AND json_type(body) = 'OBJECT'
), valid AS (
  SELECT seq,
         json_extract_string(body, '$.id') AS person_id,
         json_extract_string(body, '$.username') AS raw_username,
         json_extract_string(body, '$.userprincipalname') AS upn,
         json_extract_string(body, '$.email') AS email
  FROM obj
  WHERE list_has_all(json_keys(body), ['id', 'username', 'firstname', 'lastname', 'email', 'mobile',
        'landline', 'organisation', 'modified', 'assessorgroup', 'trainingsupervisorid', 'agents'])
), latest AS (
  SELECT seq, person_id, email,
         CASE WHEN upn IS NOT NULL AND upn <> '' THEN lower(upn) ELSE lower(raw_username) END AS username
  FROM valid
  QUALIFY row_number() OVER (PARTITION BY person_id ORDER BY seq DESC) = 1
), cand AS (
  SELECT id, idnumber, username, email FROM lms_users WHERE deleted = 0
), t1 AS (
  SELECT idnumber, username, email, min(id) AS id FROM cand WHERE idnumber <> '' GROUP BY ALL
), t2 AS (
  SELECT username, email, min(id) AS id FROM cand GROUP BY ALL
), t3 AS (
  SELECT idnumber, min(id) AS id FROM cand WHERE idnumber <> '' GROUP BY ALL
)
SELECT l.seq, l.person_id, coalesce(t1.id, t2.id, t3.id) AS userid,
       CAST(CASE WHEN t1.id IS NOT NULL THEN 1 WHEN t2.id IS NOT NULL THEN 2
                 WHEN t3.id IS NOT NULL THEN 3 END AS INTEGER) AS tier
FROM latest l
LEFT JOIN t1 ON t1.idnumber = l.person_id AND t1.username = l.username AND t1.email = l.email
LEFT JOIN t2 ON t2.username = l.username AND t2.email = l.email
LEFT JOIN t3 ON t3.idnumber = l.person_id
