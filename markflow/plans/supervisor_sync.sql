-- Supervisor role holders of each known learner made equal to the agents of
-- the learner's last valid record: add, keep or remove per (learner, holder).
WITH obj AS (
  SELECT DISTINCT seq, body FROM people_feed
  WHERE json_valid(body) AND json_type(body) = 'OBJECT'
), valid AS (
  SELECT seq, json_extract_string(body, '$.id') AS person_id, json_extract(body, '$.agents') AS agents
  FROM obj
  WHERE list_has_all(json_keys(body), ['id', 'username', 'firstname', 'lastname', 'email', 'mobile',
        'landline', 'organisation', 'modified', 'assessorgroup', 'trainingsupervisorid', 'agents'])
), latest AS (
  SELECT * FROM valid QUALIFY row_number() OVER (PARTITION BY person_id ORDER BY seq DESC) = 1
), ext AS (
  SELECT idnumber, min(id) AS uid FROM lms_users
  WHERE deleted = 0 AND idnumber IS NOT NULL AND idnumber <> '' GROUP BY idnumber
), scope AS (
  SELECT e.uid AS learner_id, l.agents FROM latest l JOIN ext e ON e.idnumber = l.person_id
  WHERE json_type(l.agents) = 'ARRAY' AND json_array_length(l.agents) > 0
), desired AS (
  SELECT DISTINCT s.learner_id, e.uid AS holder_id
  FROM scope s, unnest(CAST(s.agents AS JSON[])) AS a(agent)
  JOIN ext e ON e.idnumber = json_extract_string(a.agent, '$.id')
), cur AS (
  SELECT DISTINCT instanceid AS learner_id, userid AS holder_id FROM role_holders
  WHERE role = 'supervisor' AND contextlevel = 30 AND instanceid IN (SELECT learner_id FROM scope)
)
SELECT coalesce(d.learner_id, c.learner_id) AS learner_id,
       coalesce(d.holder_id, c.holder_id) AS holder_id,
       CASE WHEN d.learner_id IS NOT NULL AND c.learner_id IS NOT NULL THEN 'keep'
            WHEN d.learner_id IS NOT NULL THEN 'add' ELSE 'remove' END AS op
FROM desired d FULL JOIN cur c ON d.learner_id = c.learner_id AND d.holder_id = c.holder_id
