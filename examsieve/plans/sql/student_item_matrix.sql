-- uses: first_exposures
SELECT student_id, content_item_name,
       coalesce(code, item_score::VARCHAR, '-99') AS score_cell,
       coalesce(code, response, '-99') AS response_cell,
       coalesce(code, milliseconds_used::VARCHAR, '-99') AS milliseconds_cell
FROM (
    SELECT *, CASE WHEN NOT seen THEN '-99' WHEN NOT attempted THEN '.' END AS code
    FROM first_exposures
)
QUALIFY row_number() OVER (
    PARTITION BY student_id, content_item_name
    ORDER BY timestamp_created NULLS LAST, activity_id, item_position NULLS LAST
) = 1
