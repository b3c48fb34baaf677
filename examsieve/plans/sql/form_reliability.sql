-- uses: clean_responses
WITH scores AS (
    SELECT template_name, activity_id, content_item_name, sum(item_score) AS score
    FROM clean_responses
    WHERE activity_id NOT IN (
        SELECT activity_id FROM activities
        WHERE activity_type IN ('qbank', 'adaptive-qbank', 'test.qbank')
    )
    GROUP BY ALL
),
grid AS (
    SELECT template_name, activity_id, content_item_name, coalesce(score, 0) AS score
    FROM (SELECT DISTINCT template_name, activity_id FROM scores)
    JOIN (SELECT DISTINCT template_name, content_item_name FROM scores) USING (template_name)
    LEFT JOIN scores USING (template_name, activity_id, content_item_name)
),
totals AS (
    SELECT template_name, count(*) AS sittings, avg(total) AS mean_total,
           var_pop(total) AS variance_total, count(DISTINCT total) > 1 AS varies
    FROM (SELECT template_name, sum(score) AS total FROM grid GROUP BY template_name, activity_id)
    GROUP BY template_name
),
items AS (
    SELECT template_name, count(*) AS k, sum(spread) AS item_variance
    FROM (
        SELECT template_name, var_pop(score) AS spread
        FROM grid
        GROUP BY template_name, content_item_name
    )
    GROUP BY template_name
)
SELECT template_name, sittings, k AS item_count, mean_total, variance_total,
       CASE WHEN k > 1 AND varies THEN k / (k - 1) * (1 - item_variance / variance_total) END AS alpha
FROM totals
JOIN items USING (template_name)
