-- uses: clean_responses
-- Per score level, a and b count the others' right and wrong attempts, and c and d the legacy ones.
WITH levels AS (
    SELECT content_item_name, count(*)::DOUBLE AS n,
           count(*) FILTER (source_system <> 'legacy' AND item_score >= max_points) AS a,
           count(*) FILTER (source_system <> 'legacy' AND item_score < max_points) AS b,
           count(*) FILTER (source_system = 'legacy' AND item_score >= max_points) AS c,
           count(*) FILTER (source_system = 'legacy' AND item_score < max_points) AS d
    FROM clean_responses
    JOIN (SELECT DISTINCT activity_id, source_system FROM activities) USING (activity_id)
    WHERE attempted AND item_score IS NOT NULL AND max_points > 0 AND source_system IS NOT NULL
    GROUP BY content_item_name, template_name, floor(raw_correct)
)
SELECT content_item_name, sum(c + d)::BIGINT AS focal_attempts, sum(a + b)::BIGINT AS other_attempts,
       sum(a * d / n) / nullif(sum(b * c / n), 0) AS odds_ratio,
       -2.35 * ln(nullif(odds_ratio, 0)) AS delta,
       greatest(abs(sum(a) - sum((a + b) * (a + c) / n)) - 0.5, 0) ** 2 / nullif(
           sum((a + b) * (c + d) / n * (a + c) * (b + d) / n / nullif(n - 1, 0)), 0
       ) AS chi_square
FROM levels
GROUP BY content_item_name
