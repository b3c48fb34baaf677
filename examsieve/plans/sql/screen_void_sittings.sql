SELECT DISTINCT activity_id, student_id,
       CASE WHEN activity_status = 'reset'
                 OR (regexp_matches(template_name, '\p{Nd}') AND suffix(template_name, '_d'))
                 THEN 'deleted'
            WHEN activity_status IS NULL OR activity_status NOT IN ('completed', '4')
                 THEN 'incomplete'
            WHEN activity_id IN (
                SELECT activity_id FROM analyst_lists WHERE list_name = 'excluded_activity'
            ) THEN 'listed' END AS reason,
       coalesce(answers, 0) AS response_rows
FROM activities
LEFT JOIN (
    SELECT activity_id, count(*) AS answers FROM (SELECT DISTINCT * FROM responses) GROUP BY ALL
) USING (activity_id)
