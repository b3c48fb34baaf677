-- uses: sitting_faults, excluded_enrollments
-- Every prepared sitting, with the first objection to its purchase or its mode.
SELECT *,
       CASE WHEN list_contains(categories, 'free_trial') THEN 'free_trial'
            WHEN list_contains(categories, 'online_companion') THEN 'online_companion'
            WHEN list_contains(categories, 'repeat_purchase') THEN 'repeat_purchase'
            WHEN tutor_mode THEN 'tutor_mode'
            WHEN suffix(lower(template_name), '_untimed') THEN 'untimed' END AS objection
FROM sitting_faults
LEFT JOIN (
    SELECT enrollment_id, list(category) AS categories FROM excluded_enrollments GROUP BY ALL
) USING (enrollment_id)
