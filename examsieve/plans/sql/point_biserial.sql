SELECT feature, count(x) AS pair_rows, avg(x) FILTER (y = 1) AS mean_correct,
       avg(x) FILTER (y = 0) AS mean_wrong,
       CASE WHEN min(x) < max(x) AND count(DISTINCT y) FILTER (x IS NOT NULL) = 2
            THEN corr(x, y) END AS correlation
FROM (
    SELECT scored_response AS y,
           unnest(['milliseconds_used', 'item_position', 'item_section_position', 'is_reviewed',
                   'milliseconds_review_total', 'milliseconds_review_explanation']) AS feature,
           unnest([milliseconds_used, item_position, item_section_position, is_reviewed,
                   milliseconds_review_total, milliseconds_review_explanation]) AS x
    FROM responses
    WHERE scored_response IN (0, 1)
)
GROUP BY feature
