SELECT courseid, CAST(to_timestamp(timecreated) AT TIME ZONE 'UTC' AS DATE) AS day,
       count(*) AS events, count(DISTINCT userid) AS people,
       count(*) FILTER (lower(action) = 'submitted' AND lower(target) = 'attempt') AS submitted,
       count(*) FILTER (lower(action) = 'graded' AND lower(target) = 'question_manually') AS marked
FROM activity_log
GROUP BY ALL
