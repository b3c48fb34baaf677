-- uses: prepare_responses
WITH shown AS (
    SELECT *, count(*) OVER (PARTITION BY activity_id) AS row_count
    FROM prepare_responses
    WHERE activity_id IN (
        SELECT activity_id FROM activities
        WHERE activity_type IN ('qbank', 'adaptive-qbank', 'test.qbank')
    )
    QUALIFY content_item_id <> -1
),
kept AS (FROM shown QUALIFY count(response) OVER (PARTITION BY activity_id) >= 5),
sessions AS (
    SELECT activity_id, student_id, timestamp_created, row_count, count(response) AS num_attempted,
           sum(coalesce(item_score, 0)) AS raw_correct
    FROM kept
    GROUP BY ALL
)
SELECT activity_id, student_id,
       CASE WHEN timestamp_created IS NOT NULL THEN row_number() OVER (
           PARTITION BY student_id ORDER BY timestamp_created NULLS LAST, activity_id
       ) END::INT AS session_order,
       row_count, num_attempted, raw_correct, raw_correct / row_count AS p_total,
       raw_correct / num_attempted AS p_plus,
       sum(raw_correct) OVER student AS overall_correct,
       (sum(num_attempted) OVER student)::BIGINT AS overall_attempted,
       sum(raw_correct) OVER student / (SELECT count(DISTINCT content_item_name) FROM kept)
           AS overall_p_total,
       sum(raw_correct) OVER student / sum(num_attempted) OVER student AS overall_p_plus
FROM sessions
WINDOW student AS (PARTITION BY student_id)
