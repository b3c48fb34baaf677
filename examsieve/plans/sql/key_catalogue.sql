-- uses: prepare_responses
WITH keys AS (
    SELECT 'declared' AS key_source, content_item_name, content_item_id, correct_answer AS answer_key
    FROM prepare_responses
    UNION
    SELECT 'observed', content_item_name, content_item_id, response
    FROM prepare_responses WHERE item_score = 1
),
levels AS (
    SELECT key_source, 'name' AS item_level, content_item_name AS item, answer_key FROM keys
    UNION
    SELECT key_source, 'id', content_item_id::VARCHAR, answer_key FROM keys
)
SELECT *, count(*) OVER (PARTITION BY key_source, item_level, item) AS key_count,
       key_count > 1 AS conflicting
FROM levels
WHERE answer_key IS NOT NULL
