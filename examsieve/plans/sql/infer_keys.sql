-- uses: prepare_responses
SELECT content_item_name, content_item_id, item_section_position, response AS inferred_key,
       timestamp_created AS last_seen
FROM prepare_responses
WHERE item_score = 1 AND response IS NOT NULL AND timestamp_created IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY content_item_name
    ORDER BY timestamp_created DESC, content_item_id DESC, item_section_position NULLS LAST, response
) = 1
