-- uses: distinct_responses
SELECT student_id, count(DISTINCT activity_id) AS sittings, count(*) AS response_rows
FROM distinct_responses
GROUP BY student_id
HAVING count(raw_response) = 0
