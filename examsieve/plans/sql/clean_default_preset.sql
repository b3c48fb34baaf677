-- uses: unwanted_sittings, merged_test_maps, prepare_responses, key_versions
WITH screened AS (
    SELECT s.*, num_questions, response_threshold,
           coalesce(fault, CASE WHEN m.template_name IS NULL THEN 'unmapped_form'
                                WHEN minutes > minutes_allowed THEN 'over_time' END) AS disqualifier
    FROM unwanted_sittings s
    LEFT JOIN merged_test_maps m ON m.template_name = s.template_name AND m.section_title IS NULL
),
recoded AS (
    SELECT *,
           content_item_id IN (SELECT content_item_id FROM key_versions WHERE is_superseded)
           OR (timestamp_created IS NOT NULL AND rank() OVER (
                   PARTITION BY student_id, content_item_id
                   ORDER BY timestamp_created NULLS LAST, activity_id, item_position NULLS LAST
               ) > 1) AS omitted
    FROM prepare_responses
    WHERE activity_id IN (SELECT activity_id FROM screened WHERE disqualifier IS NULL)
),
judged AS (
    SELECT *,
           coalesce(disqualifier, objection, CASE
               WHEN activity_status IS NULL OR activity_status NOT IN ('completed', '4')
                    THEN 'incomplete'
               WHEN attempts / nullif(num_questions, 0) < response_threshold THEN 'low_attempt_rate'
               WHEN lacks_position THEN 'missing_position' END) AS reason
    FROM screened
    LEFT JOIN (
        SELECT activity_id, count(response) FILTER (NOT omitted) AS attempts,
               coalesce(sum(item_score) FILTER (NOT omitted), 0) AS score
        FROM recoded
        GROUP BY ALL
    ) USING (activity_id)
)
SELECT activity_id, student_id, reason, if(reason IS NULL, attempts, NULL) AS num_attempted,
       if(reason IS NULL, score, NULL) AS raw_correct
FROM judged
