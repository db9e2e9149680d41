-- Marked written attempts of national-group learners, per attempt and named programme.
WITH grp AS (
  SELECT userid, min(data) AS g FROM profile_data WHERE fieldid = 6 GROUP BY userid
)
SELECT DISTINCT a.id AS attempt_id, a.attempt, a.timefinish, a.userid, u.firstname, u.lastname,
       u.username, u.idnumber, u.phone1, u.department, p.fullname AS programme,
       c.id AS course_id, c.fullname AS course_name, q.name AS quiz_name,
       s.grade.timemodified AS graded_at
FROM attempts a
JOIN quizzes q ON q.id = a.quiz
JOIN courses c ON c.id = q.course
JOIN quiz_state s ON s.userid = a.userid AND s.quiz = a.quiz
JOIN lms_users u ON u.id = a.userid
JOIN grp g ON g.userid = a.userid
JOIN (SELECT u2.id AS userid, x.pid FROM lms_users u2, unnest(u2.programmes) AS x(pid)) up ON up.userid = a.userid
JOIN programmes p ON p.id = up.pid
WHERE q.preferredbehaviour = 'deferredfeedback' AND a.timefinish <> 0
  AND a.sumgrades IS NOT NULL AND s.grade IS NOT NULL
  AND u.suspended = 0 AND u.id NOT BETWEEN 1 AND 8
  AND NOT (lower(u.firstname) LIKE 'demo%' OR lower(u.firstname) LIKE 'test%')
  AND upper(trim(g.g)) = 'NATIONAL'
  AND p.fullname IS NOT NULL AND c.category <> 11
ORDER BY graded_at DESC, attempt DESC, attempt_id
