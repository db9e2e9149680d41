-- The learners that user 50 holds a role on, with their visible programmes.
SELECT DISTINCT u.id AS userid, u.firstname, u.lastname,
       CAST(to_timestamp(u.timecreated) AT TIME ZONE 'UTC' AS DATE) AS created,
       CASE WHEN u.lastaccess = 0 THEN 'never'
            ELSE strftime(to_timestamp(u.lastaccess) AT TIME ZONE 'UTC', '%d/%m/%Y') END AS lastaccess_label,
       CASE WHEN u.lastaccess <> 0 AND (1706745600 - u.lastaccess + 43200) // 86400 <= 10000
            THEN CAST((1706745600 - u.lastaccess + 43200) // 86400 AS INT) END AS idle_days,
       p.fullname AS programme, p.id AS programid
FROM role_holders r
JOIN lms_users u ON u.id = r.instanceid
JOIN programmes p ON list_contains(u.programmes, p.id)
WHERE r.userid = 50 AND r.contextlevel = 30 AND u.suspended = 0 AND p.visible = '1'
  AND NOT EXISTS (SELECT 1 FROM profile_data f WHERE f.userid = u.id AND f.fieldid = 12 AND f.data = '1')
