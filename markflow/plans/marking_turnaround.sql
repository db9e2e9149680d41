SELECT m.usermodified AS assessor_id,
       CAST(date_trunc('month', make_timestamp(a.timemodified * 1000000)) AS DATE) AS month,
       count(*) AS marked,
       count(*) FILTER (WHERE a.timemodified - a.timefinish > 604800) AS late,
       CAST(median(a.timemodified - a.timefinish) AS DOUBLE) AS median_wait
FROM attempts a
JOIN quizzes q ON q.id = a.quiz AND q.preferredbehaviour = 'deferredfeedback'
JOIN (
    SELECT * FROM grade_history WHERE usermodified IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY itemid, userid, timemodified ORDER BY id DESC) = 1
) m ON m.itemid = q.gradeitemid AND m.userid = a.userid AND m.timemodified = a.timemodified
WHERE a.timefinish > 0 AND a.preview = 0 AND a.sumgrades IS NOT NULL
GROUP BY ALL
