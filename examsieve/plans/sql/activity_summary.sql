-- uses: first_exposures
SELECT *, raw_correct / nullif(points_offered, 0) AS p_total,
       raw_correct / nullif(points_attempted, 0) AS p_plus
FROM (
    SELECT activity_id, student_id, template_name, timestamp_created, timestamp_completed,
           num_attempted, coalesce(sum(item_score), 0) AS raw_correct,
           coalesce(sum(max_points), 0) AS points_offered,
           coalesce(sum(max_points) FILTER (item_status = 'responded'), 0) AS points_attempted
    FROM first_exposures
    GROUP BY ALL
)
