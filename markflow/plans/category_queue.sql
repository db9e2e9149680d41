-- Written attempts in the chosen categories (2 and 3) that are not passed,
-- not complete and have no override, one row per attempt.
SELECT DISTINCT a.id AS attempt_id, a.attempt, a.timefinish, a.userid, u.firstname, u.lastname,
       u.username, u.idnumber, u.phone1, u.department,
       c.id AS course_id, c.fullname AS course_name, q.name AS quiz_name,
       CAST(floor((1706745600 - a.timefinish + 43200) / 86400) AS INTEGER) AS age_days,
       CASE WHEN floor((1706745600 - a.timefinish + 43200) / 86400) > 14 THEN 'red'
            WHEN floor((1706745600 - a.timefinish + 43200) / 86400) > 3 THEN 'orange'
            ELSE 'green' END AS band
FROM attempts a
JOIN quizzes q ON q.id = a.quiz
JOIN courses c ON c.id = q.course
JOIN quiz_state s ON s.userid = a.userid AND s.quiz = a.quiz
JOIN lms_users u ON u.id = a.userid
WHERE c.category IN (2, 3) AND q.preferredbehaviour = 'deferredfeedback' AND a.timefinish <> 0
  AND s.grade IS NOT NULL AND (s.grade.finalgrade IS NULL OR s.grade.finalgrade < 10)
  AND (s.completion.completionstate IS NULL OR s.completion.completionstate NOT IN (1, 2))
  AND s.override.attempts IS NULL
  AND u.suspended = 0 AND u.id NOT BETWEEN 1 AND 8
  AND NOT (lower(u.firstname) LIKE 'demo%' OR lower(u.firstname) LIKE 'test%')
  AND EXISTS (SELECT 1 FROM lms_users u2, unnest(u2.programmes) AS x(pid)
              JOIN programmes p ON p.id = x.pid
              WHERE u2.id = a.userid AND p.fullname IS NOT NULL)
ORDER BY timefinish, firstname, course_name, quiz_name, attempt_id
