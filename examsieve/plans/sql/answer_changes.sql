-- uses: distinct_submissions
SELECT item_id, count(*) AS instances, count(*) FILTER (sent > 1) AS resubmitted,
       count(*) FILTER (scores[-1] > scores[1]) AS gained,
       count(*) FILTER (scores[-1] < scores[1]) AS lost,
       coalesce(sum(scores[-1] - scores[1]), 0) AS net_points
FROM (
    SELECT item_id, count(*) AS sent, list(item_score ORDER BY event_timestamp, event_id) AS scores
    FROM distinct_submissions
    WHERE parent_instance_id IS NOT NULL AND item_id IS NOT NULL
    GROUP BY parent_instance_id, item_id
)
GROUP BY item_id
