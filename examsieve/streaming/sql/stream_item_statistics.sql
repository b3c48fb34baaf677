-- uses: last_submissions
SELECT item_id, count(*) AS answers, count(*) FILTER (time_test_total <= 5000) AS too_fast,
       answers - too_fast AS attempts,
       coalesce(sum(item_score) FILTER ((time_test_total <= 5000) IS NOT TRUE), 0) AS total_score,
       total_score / nullif(attempts, 0) / nullif(points, 0) AS p_value
FROM last_submissions
LEFT JOIN (SELECT item_id, max(max_score) AS points FROM item_catalogue GROUP BY ALL) USING (item_id)
GROUP BY item_id, points
