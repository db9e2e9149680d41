WITH wanted AS (
    SELECT DISTINCT u.id AS userid, upper(trim(coalesce(u.department, ''))) AS employer, p.id AS programid, c.course
    FROM lms_users u JOIN programmes p ON list_contains(u.programmes, p.id)
    LEFT JOIN (SELECT id, unnest(courses) AS course FROM programmes) c ON c.id = p.id
    WHERE u.suspended = 0 AND u.deleted = 0 AND NOT regexp_matches(lower(u.firstname), '^(demo|test)')
), per_learner AS (
    SELECT userid, employer, programid, count(w.course) AS courses,
           count(w.course) FILTER (EXISTS (SELECT 1 FROM course_completions d
               WHERE d.userid = w.userid AND d.course = w.course AND d.status IN (50, 75))) AS completed
    FROM wanted w GROUP BY ALL
)
SELECT employer, programid, count(DISTINCT userid) AS learners, CAST(sum(courses) AS BIGINT) AS courses,
       CAST(sum(completed) AS BIGINT) AS completed, count(*) FILTER (courses > 0 AND completed = courses) AS finished,
       CASE WHEN sum(courses) > 0 THEN sum(completed) / sum(courses) END AS progress
FROM per_learner
GROUP BY GROUPING SETS ((employer, programid), (employer), ())
