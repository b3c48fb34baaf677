-- uses: last_submissions
SELECT parent_instance_id, item_id, activity_id, event_id, event_timestamp,
       choice_native_position AS raw_response, item_score, time_test_total
FROM last_submissions
