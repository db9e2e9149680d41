-- Each valid activity record resolved to course, user, quiz module and
-- completion criterion; the first lookup that misses is the reason.
WITH obj AS (
  SELECT seq, body FROM activity_feed
  WHERE json_valid(body) AND json_type(body) = 'OBJECT'
), keyed AS (
  SELECT seq, body,
         json_keys(body)
         || CASE WHEN json_type(body, '$.person') = 'OBJECT'
                 THEN list_transform(json_keys(body, '$.person'), lambda k: 'person.' || k) ELSE [] END
         || CASE WHEN json_type(body, '$.course') = 'OBJECT'
                 THEN list_transform(json_keys(body, '$.course'), lambda k: 'course.' || k) ELSE [] END
         || CASE WHEN json_type(body, '$.activity') = 'OBJECT'
                 THEN list_transform(json_keys(body, '$.activity'), lambda k: 'activity.' || k) ELSE [] END AS present
  FROM obj
), v AS (
  SELECT seq,
         json_extract_string(body, '$.person.id') AS person_id,
         json_extract_string(body, '$.person.username') AS person_username,
         json_extract_string(body, '$.course.id') AS course_id,
         json_extract_string(body, '$.course.code') AS course_code,
         json_extract_string(body, '$.activity.name') AS activity_name,
         json_extract_string(body, '$.activity.type') AS activity_type
  FROM keyed
  WHERE list_has_all(present, ['id', 'person.id', 'person.username', 'course.id', 'course.code',
        'activity.id', 'activity.name', 'activity.type', 'modified'])
), c_id AS (
  SELECT lower(idnumber) AS k, min(id) AS id FROM courses WHERE idnumber <> '' GROUP BY 1
), c_code AS (
  SELECT lower(shortname) AS k, min(id) AS id FROM courses GROUP BY 1
), u_id AS (
  SELECT lower(idnumber) AS k, min(id) AS id FROM lms_users WHERE deleted = 0 AND idnumber <> '' GROUP BY 1
), u_name AS (
  SELECT lower(username) AS k, min(id) AS id FROM lms_users WHERE deleted = 0 GROUP BY 1
), q AS (
  SELECT course, lower(trim(name)) AS k, min(id) AS quiz, arg_min(cmid, id) AS cmid FROM quizzes GROUP BY 1, 2
), crit AS (
  SELECT DISTINCT criterion.course AS course, criterion.criteriaid AS criteriaid
  FROM quiz_state WHERE criterion IS NOT NULL
), r AS (
  SELECT v.seq, coalesce(ci.id, cc.id) AS courseid, coalesce(ui.id, un.id) AS userid,
         string_split(v.activity_type, '_') AS parts, v.activity_name
  FROM v
  LEFT JOIN c_id ci ON ci.k = lower(v.course_id)
  LEFT JOIN c_code cc ON cc.k = lower(v.course_code)
  LEFT JOIN u_id ui ON ui.k = lower(v.person_id)
  LEFT JOIN u_name un ON un.k = lower(v.person_username)
)
SELECT r.seq, r.courseid, r.userid, q.quiz,
       CASE WHEN crit.criteriaid IS NOT NULL THEN q.cmid END AS criteriaid,
       CASE WHEN r.courseid IS NULL THEN 'course not found'
            WHEN r.userid IS NULL THEN 'user not found'
            WHEN coalesce(len(r.parts) <> 2, true) THEN 'bad type'
            WHEN coalesce(lower(r.parts[2]) <> 'quiz', true) THEN 'module not found'
            WHEN q.quiz IS NULL THEN 'activity not found'
            WHEN crit.criteriaid IS NULL THEN 'criterion not found' END AS reason
FROM r
LEFT JOIN q ON q.course = r.courseid AND q.k = lower(trim(r.activity_name))
LEFT JOIN crit ON crit.course = r.courseid AND crit.criteriaid = q.cmid
