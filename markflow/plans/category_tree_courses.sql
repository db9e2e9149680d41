-- Courses at or below category 3.
SELECT id AS course_id, category, category_path
FROM courses
WHERE category_path || '/' LIKE '%/3/%'
