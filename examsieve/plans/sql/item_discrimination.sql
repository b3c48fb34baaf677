-- uses: clean_responses
SELECT template_name, content_item_name, count(*) AS attempts, avg(item_score) AS mean_score,
       avg(rest) AS mean_rest,
       CASE WHEN count(DISTINCT item_score) > 1 AND count(DISTINCT rest) > 1
            THEN corr(item_score, rest) END AS discrimination
FROM (SELECT *, raw_correct - item_score AS rest FROM clean_responses)
WHERE attempted AND item_score IS NOT NULL
GROUP BY template_name, content_item_name
