WITH RECURSIVE links AS (
    SELECT 'student ' || student_id AS a, 'enrollment ' || nullif(enrollment_id, 0) AS b
    FROM activities
    UNION SELECT 'enrollment ' || nullif(enrollment_id, 0), 'person ' || person_id FROM enrollments
    UNION SELECT 'person ' || person_id, 'email ' || nullif(lower(email), '') FROM contacts
),
edges AS (SELECT a, b FROM links UNION SELECT b, a FROM links),
students AS (
    SELECT DISTINCT student_id, 'student ' || student_id AS node
    FROM activities
    WHERE student_id IS NOT NULL
),
reached AS (
    SELECT student_id, node FROM students
    UNION
    SELECT student_id, b FROM reached JOIN edges ON a = node
)
SELECT r.student_id, min(s.student_id) AS group_id, count(*) AS group_size
FROM reached r
JOIN students s USING (node)
GROUP BY r.student_id
