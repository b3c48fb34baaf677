-- uses: responses_in_sittings, merged_test_maps
WITH timed AS (
    SELECT *, coalesce(milliseconds_used, 0) AS spent,
           sum(spent) OVER (PARTITION BY activity_id, section_title) AS spent_on_section
    FROM responses_in_sittings
),
sittings AS (
    SELECT activity_id, student_id, template_name, sum(spent) / 60000 AS total_minutes,
           max(spent_on_section) FILTER (section_title IS NOT NULL) / 60000 AS max_section_minutes,
           max(spent) / 60000 AS max_item_minutes
    FROM timed
    GROUP BY ALL
)
SELECT activity_id, student_id, total_minutes, max_section_minutes, max_item_minutes,
       CASE WHEN total_minutes > minutes_allowed THEN 'over_time'
            WHEN max_item_minutes > 10 THEN 'slow_item'
            WHEN max_section_minutes > 18 THEN 'slow_section'
            WHEN total_minutes > 35 THEN 'slow_sitting' END AS reason
FROM sittings s
LEFT JOIN merged_test_maps m ON m.template_name = s.template_name AND m.section_title IS NULL
