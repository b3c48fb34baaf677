-- uses: prepare_content
WITH sittings AS (
    SELECT template_name, min(item_position)::BIGINT AS first_place,
           max(item_position) AS last_place,
           coalesce(max(item_position) FILTER (raw_response IS NOT NULL), first_place - 1) AS got_to
    FROM responses r
    JOIN activities USING (student_id, activity_id)
    SEMI JOIN prepare_content c
      ON c.content_item_id = r.content_item_id AND c.content_item_name = lower(r.content_item_name)
    WHERE lower(activity_status) = 'completed' AND template_name IS NOT NULL
      AND item_position IS NOT NULL AND content_item_id <> -1
      AND coalesce(activity_type, '') NOT IN ('qbank', 'adaptive-qbank', 'test.qbank')
    GROUP BY template_name, activity_id
)
SELECT template_name, count(*) AS sittings, avg((got_to = last_place)::INT) AS reached_end,
       avg(((got_to - first_place + 1) / (last_place - first_place + 1) >= 0.75)::INT)
           AS reached_three_quarters,
       avg(last_place - got_to) AS mean_unreached
FROM sittings
GROUP BY template_name
