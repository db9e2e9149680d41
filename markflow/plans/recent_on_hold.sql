-- On-hold attempts after the third at auto-marked quizzes, modified in the last
-- half year, with a grade written in the same second, for learners who have a
-- workplace supervisor.
WITH prog AS (
  SELECT u.id AS userid, arg_min(p.fullname, p.id) AS programme
  FROM lms_users u, unnest(u.programmes) AS x(pid)
  JOIN programmes p ON p.id = x.pid
  WHERE p.fullname IS NOT NULL
  GROUP BY u.id
), supervisor AS (
  SELECT r.instanceid AS userid, arg_min(h.firstname || ' ' || h.lastname, h.id) AS supervisor
  FROM role_holders r JOIN lms_users h ON h.id = r.userid
  WHERE lower(r.role) = 'supervisor' AND r.contextlevel = 30
  GROUP BY r.instanceid
)
SELECT a.id AS attempt_id, a.attempt, a.timefinish, a.userid, u.firstname, u.lastname,
       u.username, u.idnumber, u.phone1, u.department, pr.programme,
       c.id AS course_id, c.fullname AS course_name, q.name AS quiz_name,
       s.override.attempts AS allowance,
       CASE WHEN q.sumgrades = 0 THEN NULL
            ELSE CAST(round(CAST(a.sumgrades * 1000 / q.sumgrades AS DECIMAL(38, 10)), 0) / 10 AS DECIMAL(10, 5)) END AS grade_pct,
       s.grade.feedback AS feedback, sv.supervisor,
       make_timestamp((a.timefinish + CASE
            WHEN CAST(strftime(make_timestamp(a.timefinish * 1000000), '%U') AS INTEGER) > 39
              OR CAST(strftime(make_timestamp(a.timefinish * 1000000), '%U') AS INTEGER) < 14
            THEN 46800 ELSE 43200 END) * 1000000) AS local_submitted
FROM attempts a
JOIN quizzes q ON q.id = a.quiz
JOIN courses c ON c.id = q.course
JOIN quiz_state s ON s.userid = a.userid AND s.quiz = a.quiz
JOIN lms_users u ON u.id = a.userid
JOIN supervisor sv ON sv.userid = a.userid
LEFT JOIN prog pr ON pr.userid = a.userid
WHERE q.preferredbehaviour <> 'deferredfeedback'
  AND a.attempt > 3 AND 1706745600 - a.timemodified < 15778458
  AND EXISTS (SELECT 1 FROM grade_history h
              WHERE h.itemid = q.gradeitemid AND h.userid = a.userid AND h.timemodified = a.timemodified)
  AND lower(s.grade.feedback) LIKE '%on hold%'
  AND (s.grade.finalgrade IS NULL OR s.grade.finalgrade < 10)
  AND (s.override.attempts IS NULL OR s.override.attempts <= a.attempt)
  AND c.category <> 11
  AND u.suspended = 0 AND u.id NOT BETWEEN 1 AND 8
  AND NOT (lower(u.firstname) LIKE 'demo%' OR lower(u.firstname) LIKE 'test%')
ORDER BY timefinish, firstname, lastname, quiz_name, attempt_id
