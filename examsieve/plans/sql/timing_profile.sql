SELECT item AS content_item_name, count(ms) AS answered, avg(ms) AS mean_ms,
       stddev_samp(ms) AS stddev_ms, min(ms) AS min_ms, quantile_cont(ms, 0.25) AS q1_ms,
       quantile_cont(ms, 0.5) AS median_ms, quantile_cont(ms, 0.75) AS q3_ms, max(ms) AS max_ms,
       count(*) FILTER (ms <= 0) AS non_positive,
       count(*) FILTER (milliseconds_used <= 5000) AS would_recode
FROM (
    SELECT DISTINCT *, lower(content_item_name) AS item,
           CASE WHEN raw_response IS NOT NULL THEN milliseconds_used END AS ms
    FROM responses
    WHERE milliseconds_used IS NOT NULL
)
GROUP BY ROLLUP (item)
HAVING item IS NOT NULL OR grouping(item) = 1
