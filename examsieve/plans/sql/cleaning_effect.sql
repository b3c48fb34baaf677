-- uses: prepare_responses, clean_responses
WITH raw AS (
    SELECT content_item_name, count(*) AS raw_attempts, avg(item_score / max_points) AS raw_p_value
    FROM prepare_responses
    WHERE response IS NOT NULL AND item_score IS NOT NULL AND max_points > 0
    GROUP BY content_item_name
),
kept AS (
    SELECT content_item_name, count(*) AS attempts, avg(item_score / max_points) AS clean_p_value
    FROM clean_responses
    WHERE attempted AND item_score IS NOT NULL AND max_points > 0
    GROUP BY content_item_name
)
SELECT raw.*, coalesce(attempts, 0) AS clean_attempts, clean_p_value,
       clean_p_value - raw_p_value AS shift
FROM raw
LEFT JOIN kept USING (content_item_name)
