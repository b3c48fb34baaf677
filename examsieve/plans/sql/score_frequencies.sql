-- uses: clean_responses
SELECT content_item_name, bucket, CASE WHEN bucket = 'scored' THEN item_score END AS score,
       count(*) AS frequency
FROM (
    SELECT DISTINCT student_id, content_item_name, item_score, item_status,
           CASE WHEN item_status IS NULL THEN 'omitted'
                WHEN item_status IN ('omitted', 'not-reached') THEN item_status
                ELSE 'scored' END AS bucket
    FROM clean_responses
)
WHERE bucket <> 'scored' OR item_score IS NOT NULL
GROUP BY ALL
