-- uses: last_events, last_submissions
WITH sections AS (
    SELECT DISTINCT activity_id, section_id, section_title
    FROM activity_events
    WHERE section_title IS NOT NULL
),
placed AS (
    SELECT DISTINCT student_id, activity_id, section_id, section_title, parent_instance_id, item_id,
           item_name, item_position, scorable
    FROM (FROM item_events WHERE event_type = 'add_content')
    JOIN (FROM activities WHERE source_system = 'platform') USING (activity_id)
    JOIN sections USING (activity_id, section_id)
    WHERE activity_id IN (SELECT activity_id FROM activity_events WHERE event_type = 'start')
),
trial_items AS (
    SELECT DISTINCT item_id, 1 AS field_test
    FROM item_catalogue
    WHERE list_contains(tag_names, 'fieldtest')
),
question_types AS (
    SELECT DISTINCT item_id, interaction_type FROM item_catalogue WHERE item_type = 'question'
)
SELECT DISTINCT student_id, p.activity_id, p.item_position, section_title,
       p.item_id AS content_item_id, p.item_name AS content_item_name, interaction_type,
       coalesce(s.time_test_total, e.time_test_total) AS milliseconds_used,
       p.scorable AS is_scored, s.item_scored_response AS scored_response,
       s.choice_native_position AS raw_response,
       if(s.event_id IS NOT NULL, 'responded', if(milliseconds_used > 100, 'omitted', 'not-reached'))
           AS item_status,
       field_test, s.item_score, date_trunc('second', s.event_timestamp) AS item_submitted_timestamp,
       e.is_reviewed, e.time_review_total AS milliseconds_review_total,
       e.time_explanation_total AS milliseconds_review_explanation
FROM placed p
LEFT JOIN trial_items USING (item_id)
LEFT JOIN question_types USING (item_id)
LEFT JOIN last_submissions s
  ON s.parent_instance_id = p.parent_instance_id AND s.item_id = p.item_id
 AND s.section_id = p.section_id
LEFT JOIN last_events e
  ON e.parent_instance_id = p.parent_instance_id AND e.item_id = p.item_id
 AND e.activity_id = p.activity_id
