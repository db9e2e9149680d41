WITH goals AS (
    SELECT u.id AS userid, u.programmes, u.course_completions AS done, unnest(u.goals) AS g
    FROM lms_users u
    WHERE suspended = 0 AND NOT regexp_matches(lower(firstname), '^(demo|test)')
)
SELECT DISTINCT userid, g.planid AS planid, g.courseid AS courseid, c.fullname AS course_name,
       (SELECT list(p.id ORDER BY p.id) FROM programmes p
        WHERE list_contains(goals.programmes, p.id) AND lower(p.fullname) <> 'demo programme') AS programids
FROM goals JOIN courses c ON c.id = g.courseid
WHERE lower(c.shortname) NOT LIKE 'zz%'
  AND len(list_filter(done, lambda d: d.course = g.courseid AND d.timecompleted IS NULL)) > 0
  AND NOT EXISTS (SELECT 1 FROM programmes p
                  WHERE list_contains(goals.programmes, p.id) AND list_contains(p.courses, g.courseid))
  AND EXISTS (SELECT 1 FROM programmes p
              WHERE list_contains(goals.programmes, p.id) AND lower(p.fullname) <> 'demo programme')
