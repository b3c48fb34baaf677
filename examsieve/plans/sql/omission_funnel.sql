-- uses: recode_responses
WITH steps(step, rule) AS (VALUES (0, 'start'), (1, 'old_key'), (2, 'repeat'), (3, 'too_fast')),
recoded AS (
    SELECT r.*, step AS recoded_at FROM recode_responses r LEFT JOIN steps ON rule = omit_reason
),
counts AS (
    SELECT step, rule, count(activity_id) AS omitted_rows, count(DISTINCT activity_id) AS sittings,
           count(DISTINCT student_id) AS students
    FROM steps
    LEFT JOIN recoded ON orig_response IS NULL OR recoded_at <= step
    GROUP BY ALL
)
SELECT *, omitted_rows - lag(omitted_rows) OVER in_order AS added_rows,
       sittings - lag(sittings) OVER in_order AS added_sittings,
       students - lag(students) OVER in_order AS added_students
FROM counts
WINDOW in_order AS (ORDER BY step)
