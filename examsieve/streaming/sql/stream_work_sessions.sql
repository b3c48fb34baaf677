WITH marked AS (
    SELECT *, event_timestamp > lag(event_timestamp) OVER (
                  PARTITION BY activity_id ORDER BY event_timestamp
              ) + INTERVAL 30 MINUTES AS opens_session
    FROM (SELECT DISTINCT * FROM item_events)
),
numbered AS (
    SELECT *, count(*) FILTER (opens_session) OVER (
                  PARTITION BY activity_id ORDER BY event_timestamp
              ) AS session_no
    FROM marked
)
SELECT activity_id, min(event_timestamp) AS session_start, max(event_timestamp) AS session_end,
       count(*) AS event_count,
       count(*) FILTER (event_type = 'interact' AND is_submitted = 1) AS submissions
FROM numbered
GROUP BY activity_id, session_no
