-- Each learner's advisor: the lowest-id staff member who holds that role on them.
WITH holder AS (
  SELECT r.instanceid AS userid, min(h.id) AS advisor_id
  FROM role_holders r JOIN lms_users h ON h.id = r.userid
  WHERE lower(r.role) = 'advisor' AND r.contextlevel = 30
    AND lower(h.email) LIKE '%@staff.example.com'
  GROUP BY r.instanceid
)
SELECT u.id AS userid, a.advisor_id,
       CASE WHEN a.advisor_id IS NULL THEN 'Not assigned'
            ELSE s.firstname || ' ' || s.lastname END AS advisor
FROM lms_users u
LEFT JOIN holder a ON a.userid = u.id
LEFT JOIN lms_users s ON s.id = a.advisor_id
WHERE u.id > 400
