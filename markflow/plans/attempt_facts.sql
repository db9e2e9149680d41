-- Every attempt whose quiz, course, learner and grade record exist.
SELECT a.id AS attempt_id, a.quiz, a.userid, a.attempt, a.preview, a.timefinish, a.timemodified, a.sumgrades,
       q.sumgrades AS quiz_sumgrades, q.preferredbehaviour = 'deferredfeedback' AS written,
       c.id AS course_id, c.category, s.grade.finalgrade AS finalgrade, s.grade.feedback AS feedback,
       s.grade.timemodified AS grade_modified, s.override.attempts AS allowance,
       s.completion.completionstate AS completionstate, u.suspended
FROM attempts a
JOIN quizzes q ON q.id = a.quiz
JOIN courses c ON c.id = q.course
JOIN lms_users u ON u.id = a.userid
JOIN quiz_state s ON s.userid = a.userid AND s.quiz = a.quiz AND s.grade IS NOT NULL
