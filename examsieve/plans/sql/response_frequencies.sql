-- uses: clean_responses
SELECT content_item_name, bucket, CASE WHEN bucket = 'answered' THEN answer END AS response,
       count(*) AS frequency
FROM (
    SELECT DISTINCT student_id, content_item_name, response AS answer, item_status,
           CASE WHEN item_status IS NULL THEN 'omitted'
                WHEN item_status IN ('omitted', 'not-reached') THEN item_status
                ELSE 'answered' END AS bucket
    FROM clean_responses
)
WHERE bucket <> 'answered' OR answer IS NOT NULL
GROUP BY ALL
