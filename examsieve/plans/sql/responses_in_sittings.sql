-- uses: distinct_responses
SELECT r.*, a.template_name, a.timestamp_created
FROM distinct_responses r
JOIN (SELECT DISTINCT * FROM activities) a USING (student_id, activity_id)
