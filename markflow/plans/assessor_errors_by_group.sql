WITH named AS (
    SELECT userid, coalesce(nullif(upper(trim(data)), ''), 'NOT ASSIGNED') AS group_name, data
    FROM profile_data WHERE fieldid = 6
), errors AS (
    SELECT DISTINCT a.id, p.id AS programid, a.userid
    FROM attempts a
    JOIN quizzes q ON q.id = a.quiz AND q.preferredbehaviour = 'deferredfeedback' AND q.course NOT IN (1, 2)
    JOIN quiz_state s ON s.userid = a.userid AND s.quiz = a.quiz
    JOIN lms_users u ON u.id = a.userid
    JOIN programmes p ON list_contains(u.programmes, p.id)
    JOIN course_completions c ON c.userid = a.userid AND c.course = q.course AND c.status = 50
    WHERE a.attempt = 1 AND s.override.attempts > 1 AND s.completion.completionstate = 0
      AND s.criterion IS NOT NULL AND coalesce(s.criterion.rpl, '') = ''
      AND u.suspended = 0 AND u.id NOT BETWEEN 1 AND 8 AND NOT regexp_matches(lower(u.firstname), '^(demo|test)')
), counts AS (
    SELECT coalesce(n.group_name, 'NOT ASSIGNED') AS group_name, count(*) AS n, count(DISTINCT e.userid) AS learners
    FROM errors e LEFT JOIN (SELECT userid, arg_min(group_name, data) AS group_name FROM named GROUP BY userid) n USING (userid)
    GROUP BY 1
)
SELECT group_name, coalesce(n, 0) AS rows, coalesce(learners, 0) AS learners, n IS NULL AS empty
FROM (SELECT group_name FROM named UNION SELECT 'NOT ASSIGNED') LEFT JOIN counts USING (group_name)
