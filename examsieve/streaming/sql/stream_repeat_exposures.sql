-- uses: responses_in_sittings
SELECT student_id, content_item_id, count(DISTINCT activity_id) AS exposures,
       first(activity_id ORDER BY timestamp_created, activity_id) AS first_activity_id,
       min(timestamp_created) AS first_created, max(timestamp_created) AS last_created
FROM responses_in_sittings
WHERE content_item_id <> -1 AND timestamp_created IS NOT NULL
GROUP BY student_id, content_item_id
HAVING exposures >= 2
