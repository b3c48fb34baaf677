-- uses: unwanted_sittings, disqualify_sittings, recode_responses, form_lengths
WITH judged AS (
    SELECT s.*,
           coalesce(d.reason, objection,
                    CASE WHEN attempts / num_questions < 0.75 THEN 'low_attempt_rate' END) AS so_far
    FROM unwanted_sittings s
    JOIN disqualify_sittings d USING (activity_id)
    LEFT JOIN (
        SELECT activity_id, count(*) FILTER (attempted) AS attempts FROM recode_responses GROUP BY ALL
    ) USING (activity_id)
    LEFT JOIN form_lengths f ON f.template_name = s.template_name
)
SELECT activity_id, student_id, enrollment_id, template_id,
       CASE WHEN so_far IS NOT NULL THEN so_far
            WHEN timestamp_created IS NOT NULL AND row_number() OVER (
                     PARTITION BY student_id, template_name, so_far
                     ORDER BY timestamp_created NULLS LAST, activity_id
                 ) > 1 THEN 'retake'
            WHEN lacks_position THEN 'missing_position' END AS reason
FROM judged
