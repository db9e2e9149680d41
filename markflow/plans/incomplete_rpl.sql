-- Quizzes credited as prior learning whose module is still incomplete and whose
-- course completion was never set.
SELECT s.id AS quiz_state_id, s.userid, u.firstname, u.lastname,
       c.fullname AS course_name, q.name AS quiz_name, s.completion.completionstate AS completionstate,
       CAST(NULL AS BIGINT) AS course_completed, s.grade.overridden AS overridden,
       s.grade.information AS information, s.criterion.rpl AS rpl
FROM quiz_state s
JOIN quizzes q ON q.id = s.quiz
JOIN courses c ON c.id = q.course
JOIN lms_users u ON u.id = s.userid
WHERE s.criterion.rpl <> '' AND s.completion.completionstate = 0 AND s.grade IS NOT NULL
  AND s.userid <> 2
  AND NOT coalesce(list_bool_or(list_transform(u.course_completions,
        lambda x: x.course = c.id AND x.timecompleted IS NOT NULL)), false)
ORDER BY firstname, quiz_state_id
