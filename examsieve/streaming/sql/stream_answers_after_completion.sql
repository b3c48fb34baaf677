-- uses: distinct_submissions
SELECT event_id, activity_id, item_id, event_timestamp, item_score
FROM distinct_submissions s
WHERE EXISTS (
    FROM activity_events c
    WHERE c.event_type = 'complete' AND c.activity_id = s.activity_id
      AND c.event_timestamp < s.event_timestamp
      AND s.event_timestamp <= c.event_timestamp + INTERVAL 24 HOURS
)
