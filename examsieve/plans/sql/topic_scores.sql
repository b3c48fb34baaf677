-- uses: clean_responses
WITH used AS (
    SELECT *, avg(item_score) OVER (PARTITION BY content_item_id, content_item_name) AS mean_score
    FROM clean_responses
    WHERE attempted AND item_score IS NOT NULL AND max_points > 0
),
tags AS (
    SELECT DISTINCT item_id AS content_item_id, lower(item_name) AS content_item_name,
           unnest(tag_names) AS topic
    FROM item_catalogue
)
SELECT student_id, topic, count(*) AS attempts, sum(item_score) AS points,
       sum(max_points) AS points_possible, points / points_possible AS mastery,
       sum(mean_score) AS expected_points
FROM used
JOIN tags USING (content_item_id, content_item_name)
WHERE lower(topic) <> 'fieldtest'
GROUP BY student_id, topic
