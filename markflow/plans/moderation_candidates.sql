-- Written attempts with full marks whose grade a rostered assessor set in the
-- last year, each with the latest such event, for moderation samples.
WITH prog AS (
  SELECT u.id AS userid, p.fullname AS programme
  FROM lms_users u, unnest(u.programmes) AS x(pid)
  JOIN programmes p ON p.id = x.pid
  QUALIFY row_number() OVER (PARTITION BY u.id ORDER BY p.id) = 1
)
SELECT a.uniqueid, a.id AS attempt_id, e.userid AS assessor_id,
       m.firstname || ' ' || m.lastname AS assessor, c.fullname AS course_name,
       a.attempt, a.timefinish, e.timecreated AS assessed_at, a.userid,
       u.firstname || ' ' || u.lastname AS learner, pr.programme, q.name AS quiz_name,
       CAST(100 AS DECIMAL(10, 5)) AS grade_pct
FROM attempts a
JOIN quizzes q ON q.id = a.quiz
JOIN courses c ON c.id = q.course
JOIN quiz_state s ON s.userid = a.userid AND s.quiz = a.quiz
JOIN activity_log e ON e.objectid = s.grade.id
JOIN lms_users m ON m.id = e.userid
JOIN lms_users u ON u.id = a.userid
JOIN prog pr ON pr.userid = a.userid
WHERE q.sumgrades > 0 AND a.sumgrades = q.sumgrades
  AND trim(q.name) ILIKE 'Written Assessment%'
  AND lower(e.action) = 'graded' AND lower(e.target) = 'user'
  AND e.userid BETWEEN 1 AND 20 AND e.timecreated > 1706745600 - 31492800
QUALIFY row_number() OVER (PARTITION BY a.uniqueid ORDER BY e.timecreated DESC, e.id DESC) = 1
ORDER BY assessed_at DESC, uniqueid
