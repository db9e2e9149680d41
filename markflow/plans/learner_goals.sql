-- Goals of learner 1000000 , whatever the plan.
SELECT DISTINCT g.planid, g.courseid, p.id AS programid, g.startdate, g.enddate, c.fullname AS course_name,
       c.shortname AS course_shortname, d.status AS completion_status, d.timecompleted AS course_completed,
       p.fullname AS programme
FROM lms_users u, unnest(u.goals) AS x(g), unnest(u.course_completions) AS y(d)
JOIN courses c ON c.id = g.courseid
JOIN programmes p ON list_contains(u.programmes, p.id)
WHERE u.id = 1000000 AND d.course = g.courseid AND g.enddate > 0
