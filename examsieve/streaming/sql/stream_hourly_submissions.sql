-- uses: distinct_submissions
SELECT date_trunc('hour', event_timestamp) AS hour_start, template_name, count(*) AS submissions,
       count(*) FILTER (time_test_total <= 5000) AS too_fast,
       count(*) FILTER (loaded_timestamp > event_timestamp + INTERVAL 24 HOURS) AS loaded_late
FROM distinct_submissions
LEFT JOIN (SELECT DISTINCT * FROM activities) USING (activity_id)
GROUP BY ALL
