-- uses: last_events, last_submissions
SELECT parent_instance_id, item_id, e.event_id AS last_event_id, e.event_type AS last_event_type,
       e.time_test_total AS last_milliseconds, e.time_review_total,
       s.event_id AS submission_event_id, s.event_timestamp AS submitted_timestamp,
       s.choice_native_position AS raw_response, s.item_score
FROM last_events e
LEFT JOIN last_submissions s USING (parent_instance_id, item_id)
