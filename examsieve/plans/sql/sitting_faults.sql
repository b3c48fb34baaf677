-- uses: prepare_responses
-- Every prepared sitting, with the first fault that can be seen without a test map.
WITH sittings AS (
    SELECT activity_id, student_id, enrollment_id, template_id, template_name, timestamp_created,
           tutor_mode, activity_status, count(*) AS row_count,
           sum(coalesce(milliseconds_used, 0)) / 60000 AS minutes,
           count(content_item_name) FILTER (content_item_id <> -1)
               > count(DISTINCT content_item_name) FILTER (content_item_id <> -1) AS has_duplicate,
           bool_or(response IS NULL AND item_score = 1) AS has_impossible,
           bool_or(milliseconds_used < 0) AS has_negative,
           bool_or(item_section_position IS NULL) AS lacks_position
    FROM prepare_responses
    GROUP BY ALL
)
SELECT *,
       CASE WHEN bool_or(activity_status = 'reset'
                         OR (regexp_matches(template_name, '\p{Nd}') AND suffix(template_name, '_d'))
                 ) OVER (PARTITION BY student_id) THEN 'deleted_student'
            WHEN has_duplicate THEN 'duplicate_item'
            WHEN enrollment_id = 0 THEN 'missing_enrollment'
            WHEN has_impossible THEN 'impossible_score'
            WHEN has_negative THEN 'negative_time' END AS fault
FROM sittings
