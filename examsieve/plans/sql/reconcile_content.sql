-- uses: distinct_responses
WITH answered AS (
    SELECT content_item_id, item AS content_item_name, count(*) AS response_rows
    FROM distinct_responses
    GROUP BY ALL
),
described AS (
    SELECT DISTINCT content_item_id, lower(content_item_name) AS content_item_name
    FROM content_info
    WHERE content_item_id IS NOT NULL AND content_item_name IS NOT NULL
)
SELECT content_item_id, content_item_name, 'responses_only' AS side, response_rows
FROM answered ANTI JOIN described USING (content_item_id, content_item_name)
UNION ALL
SELECT content_item_id, content_item_name, 'content_only', 0
FROM described ANTI JOIN answered USING (content_item_id, content_item_name)
