-- uses: clean_responses
WITH credits AS (
    SELECT content_item_name, date_trunc('month', timestamp_created)::DATE AS month_start,
           item_score / max_points AS credit
    FROM clean_responses
    WHERE attempted AND item_score IS NOT NULL AND timestamp_created IS NOT NULL AND max_points > 0
),
months AS (
    SELECT content_item_name, month_start, count(*) AS attempts, avg(credit) AS p_value
    FROM credits
    GROUP BY ALL
)
SELECT m.*, count(credit) AS prior_attempts, avg(credit) AS prior_p_value
FROM months m
LEFT JOIN credits c ON c.content_item_name = m.content_item_name AND c.month_start < m.month_start
GROUP BY ALL
