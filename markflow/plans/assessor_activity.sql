-- Questions marked by hand per rostered assessor and UTC day, in the last year.
SELECT l.userid, u.username, u.firstname || ' ' || u.lastname AS fullname,
       CAST(to_timestamp(l.timecreated) AT TIME ZONE 'UTC' AS DATE) AS day,
       count(*) AS marked,
       strftime(CAST(to_timestamp(l.timecreated) AT TIME ZONE 'UTC' AS DATE), '%d/%m/%Y') AS day_label,
       strftime(CAST(to_timestamp(l.timecreated) AT TIME ZONE 'UTC' AS DATE), '%d %B %Y') AS day_long
FROM activity_log l
JOIN lms_users u ON u.id = l.userid
WHERE lower(l.action) = 'graded' AND lower(l.target) = 'question_manually'
  AND l.userid BETWEEN 1 AND 20
  AND floor((1706745600 - l.timecreated + 43200) / 86400) < 365
GROUP BY ALL
ORDER BY day DESC, l.userid
